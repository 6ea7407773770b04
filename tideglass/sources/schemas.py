"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, isnotnull, lit, when
from pyspark.sql.types import StructType

from tideglass.functions.coercion import coerce

Columns = Mapping[str, str]

# The partition column of the track tables that this library writes.
RECEIVED_DATE = "received_date"

UNREADABLE = "unreadable"

_RING_TYPE = "array<struct<lon: double, lat: double>>"
_BLOCK_COLUMNS = {
    "height": "int",
    "width": "int",
    "row_off": "int",
    "col_off": "int",
    "block_width": "int",
    "pixels": "array<int>",
}

AOI = {
    "aoi_id": "bigint",
    "aoi_name": "string",
    "description": "string",
    "min_lat": "double",
    "max_lat": "double",
    "min_lon": "double",
    "max_lon": "double",
    "geom": _RING_TYPE,
    "created_at": "timestamp",
}

FEED_MESSAGES = {
    "message_id": "bigint",
    "feed": "string",
    "received_at": "timestamp",
    "http_status": "int",
    "payload": "string",
}

TOPIC_RECORDS = {
    "topic": "string",
    "partition_no": "bigint",
    "record_offset": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

OFFSET_COMMITS = {
    "group_id": "string",
    "topic": "string",
    "partition_no": "bigint",
    "committed_offset": "bigint",
    "committed_at": "timestamp",
}

VESSEL_TRACKS = {
    "id": "bigint",
    "mmsi": "bigint",
    "vessel_name": "string",
    "latitude": "double",
    "longitude": "double",
    "speed_knots": "decimal(6,2)",
    "heading": "decimal(6,2)",
    "course": "decimal(6,2)",
    "nav_status": "int",
    "source": "string",
    "received_at": "timestamp",
    "created_at": "timestamp",
}

AIRCRAFT_TRACKS = {
    "id": "bigint",
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude_m": "decimal(10,2)",
    "velocity_ms": "decimal(8,2)",
    "heading": "decimal(6,2)",
    "vertical_rate": "decimal(8,2)",
    "squawk": "string",
    "source": "string",
    "received_at": "timestamp",
    "created_at": "timestamp",
}

SCENE_CATALOG = {
    "product_id": "string",
    "product_name": "string",
    "collection_name": "string",
    "product_type": "string",
    "content_start": "timestamp",
    "cloud_cover": "double",
    "footprint": _RING_TYPE,
    "published_at": "timestamp",
}

DOWNLOAD_BLOCKS = {
    "download_id": "bigint",
    "aoi_id": "bigint",
    "archive_name": "string",
    "downloaded_at": "timestamp",
    "member_no": "int",
    "member_name": "string",
    "epsg": "int",
    "x0": "double",
    "y0": "double",
    "pixel_m": "double",
    **_BLOCK_COLUMNS,
}

BAND_TILES = {
    "aoi_id": "bigint",
    "scene_date": "string",
    "band": "string",
    "processed_at": "timestamp",
    "x0": "double",
    "y0": "double",
    "dx": "double",
    "dy": "double",
    **_BLOCK_COLUMNS,
}

IMAGERY_FILES = {
    "file_path": "string",
    "aoi_id": "bigint",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
    "file_text": "string",
}

ANOMALY_EVENTS = {
    "id": "bigint",
    "aoi_id": "bigint",
    "date_old": "string",
    "date_new": "string",
    "row_px": "int",
    "col_px": "int",
    "patch_size": "int",
    "mean_delta": "double",
    "max_delta": "double",
    "ndvi_score": "double",
    "cnn_score": "double",
    "confidence": "double",
    "detected_at": "timestamp",
    "loaded_at": "timestamp",
}

MODEL_WEIGHTS = {
    "tensor_name": "string",
    "shape": "array<int>",
    "weights": "array<float>",
}

TABLES: Mapping[str, Columns] = {
    "aoi": AOI,
    "feed_messages": FEED_MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "vessel_tracks": VESSEL_TRACKS,
    "aircraft_tracks": AIRCRAFT_TRACKS,
    "scene_catalog": SCENE_CATALOG,
    "download_blocks": DOWNLOAD_BLOCKS,
    "band_tiles": BAND_TILES,
    "imagery_files": IMAGERY_FILES,
    "anomaly_events": ANOMALY_EVENTS,
    "model_weights": MODEL_WEIGHTS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*nulls).filter(lit(False))


def conform_to_schema(
    df: DataFrame, columns: Columns, name_unreadable: bool = False
) -> DataFrame:
    """Conform data exported by another system to one of the schemas above.

    Column names match case-insensitively, and extra columns are dropped. Missing columns, and values
    that :func:`coerce` can't convert, become null. If ``name_unreadable`` is set, an ``UNREADABLE``
    column lists the columns that failed conversion in each row.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, failed_columns = [], []
    for target in StructType.fromDDL(to_ddl(columns)):
        value = lit(None).cast(target.dataType)
        if field := source_fields.get(target.name):
            value = coerce(col(field.name), field.dataType, target.dataType)
            failed_columns.append(
                when(isnotnull(field.name) & value.isNull(), target.name)
            )
        select_exprs.append(value.alias(target.name))
    if name_unreadable:
        select_exprs.append(
            array_compact(array(*failed_columns).cast("array<string>")).alias(
                UNREADABLE
            )
        )
    return df.select(*select_exprs)
