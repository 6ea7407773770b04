"""Helpers for building test rows and writing them to a data directory as Parquet."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideglass.settings import DEFAULT_AS_OF
from tideglass.sources.schemas import TABLES, to_ddl

NOW = DEFAULT_AS_OF


def add_rows(data_dir: Path | str, **tables: Sequence[Mapping]) -> str:
    """Append the given rows to each named table as a new Parquet file. Omitted columns are null."""
    for name, rows in tables.items():
        decimal_columns = [
            column
            for column, dtype in TABLES[name].items()
            if dtype.startswith("decimal")
        ]
        converted_rows = [
            {
                **row,
                **{
                    c: Decimal(str(row[c]))
                    for c in decimal_columns
                    if row.get(c) is not None
                },
            }
            for row in rows
        ]
        table = pa.Table.from_pylist(
            converted_rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def with_ids(rows: Sequence[Mapping]) -> list[dict]:
    """Return the rows with a sequential ``id``, starting at 1."""
    return [{**row, "id": row_id} for row_id, row in enumerate(rows, 1)]


def area(
    aoi_id: int, vertices: Sequence[tuple[float, float]], name: str = "area"
) -> dict:
    """Build an ``aoi`` row from the (lon, lat) vertices of its polygon."""
    lons, lats = zip(*vertices)
    bbox = {
        "min_lat": min(lats),
        "max_lat": max(lats),
        "min_lon": min(lons),
        "max_lon": max(lons),
    }
    ring = [{"lon": lon, "lat": lat} for lon, lat in [*vertices, vertices[0]]]
    return {"aoi_id": aoi_id, "aoi_name": name, "geom": ring, **bbox}


def vessel_ping(
    mmsi: int, at: datetime, lat: float, lon: float, speed: float | None = 0, **extra
) -> dict:
    """Build a ``vessel_tracks`` row without an id."""
    return {
        "mmsi": mmsi,
        "received_at": at,
        "latitude": lat,
        "longitude": lon,
        "speed_knots": speed,
        **extra,
    }


def aircraft_ping(icao24: str, at: datetime, lat: float, lon: float, **extra) -> dict:
    """Build an ``aircraft_tracks`` row without an id."""
    return {
        "icao24": icao24,
        "received_at": at,
        "latitude": lat,
        "longitude": lon,
        **extra,
    }


def topic_record(offset: int, at: datetime, partition_no: int = 0, **payload) -> dict:
    """Build a ``topic_records`` row for the vessel topic."""
    position = {
        "topic": "ais.vessels",
        "partition_no": partition_no,
        "record_offset": offset,
    }
    return {**position, "received_at": at, "payload": json.dumps(payload)}


def event(**overrides) -> dict:
    """Build an ``anomaly_events`` row without an id."""
    patch_key = {
        "aoi_id": 1,
        "date_old": "20260310",
        "date_new": "20260320",
        "row_px": 0,
        "col_px": 0,
    }
    return {**patch_key, "patch_size": 16, "confidence": 0.5, **overrides}


def frame(body: Mapping, **meta) -> str:
    """Build the JSON payload of a vessel message."""
    return json.dumps({"MetaData": meta, "Message": body})


def _blocks(image: np.ndarray, **common_fields) -> list[dict]:
    height, width = image.shape
    return [
        {
            **common_fields,
            "height": height,
            "width": width,
            "row_off": row,
            "col_off": col,
            "block_width": min(32, width - col),
            "pixels": image[row : row + 32, col : col + 32].ravel().tolist(),
        }
        for row in range(0, height, 32)
        for col in range(0, width, 32)
    ]


def raster_rows(
    aoi_id: int,
    day: str,
    band: str,
    image: np.ndarray,
    x0: float = -0.2,
    y0: float = 0.2,
    step: float = 0.0093,
) -> list[dict]:
    """Split an image into ``band_tiles`` rows."""
    grid = {"x0": x0, "y0": y0, "dx": step, "dy": step}
    return _blocks(
        image, aoi_id=aoi_id, scene_date=day, band=band, processed_at=NOW, **grid
    )


def download_rows(
    download_id: int,
    aoi_id: int,
    archive_name: str,
    at: datetime,
    members: Mapping[str, np.ndarray],
    epsg: int,
    x0: float,
    y0: float,
    pixel_m: float,
) -> list[dict]:
    """Split an archive's images, keyed by member name, into ``download_blocks`` rows."""
    archive = {
        "download_id": download_id,
        "aoi_id": aoi_id,
        "archive_name": archive_name,
        "downloaded_at": at,
    }
    grid = {"epsg": epsg, "x0": x0, "y0": y0, "pixel_m": pixel_m}
    return [
        block
        for member_no, (name, image) in enumerate(members.items())
        for block in _blocks(
            image, member_no=member_no, member_name=name, **archive, **grid
        )
    ]
