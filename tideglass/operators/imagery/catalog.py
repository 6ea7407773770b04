"""Search the product catalogue and select band images from downloaded archives."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    lit,
    split_part,
    substring,
    when,
)

from tideglass.functions.geo import BBOX_COLUMNS
from tideglass.functions.pixels import NEAR_INFRARED, RED
from tideglass.functions.polygons import ring_edges, intersects_bbox
from tideglass.functions.times import timestamp_literal
from tideglass.operators.core.grids import CELL, box_cell, cover_boxes
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import first_per_key, last_per_key, top_per_key

# Atmospherically corrected Sentinel-2 products, and the resolutions of their usable images.
COLLECTION = "SENTINEL-2"
PRODUCT_TYPE = "S2MSI2A"
RESOLUTIONS = ("10m", "20m")

_PRODUCT_COLUMNS = ("product_id", "product_name", "content_start", "cloud_cover")


def search_scenes(
    catalog: DataFrame,
    areas: DataFrame,
    as_of: datetime,
    lookback_days: float = 30,
    limit: int = 5,
    least_cloudy: bool = False,
) -> DataFrame:
    """Return the latest products whose footprint intersects each area's bounding box.

    The top-ranked product is marked ``selected``. With ``least_cloudy``, products are ranked by
    lowest cloud cover first, then by recency.
    """
    sensing_time = col("content_start")
    envelope = {
        "south": array_min("footprint.lat"),
        "north": array_max("footprint.lat"),
        "west": array_min("footprint.lon"),
        "east": array_max("footprint.lon"),
    }
    products = (
        catalog.filter(
            (col("collection_name") == COLLECTION)
            & (col("product_type") == PRODUCT_TYPE)
        )
        .filter(
            (sensing_time > timestamp_literal(as_of - timedelta(days=lookback_days)))
            & (sensing_time < timestamp_literal(as_of))
        )
        .select(*_PRODUCT_COLUMNS, "footprint")
        .dropDuplicates(["product_id"])
        .withColumns(envelope)
    )
    # Two boxes can share many cells. Deduplicate by keeping the south-west cell of their overlap.
    is_reference_cell = col(CELL) == box_cell(
        greatest("south", "min_lat"), greatest("west", "min_lon")
    )
    matches = (
        lookup_join(
            cover_boxes(products, list(envelope)),
            cover_boxes(areas.select("aoi_id", *BBOX_COLUMNS)),
            [CELL],
        )
        .filter(is_reference_cell & intersects_bbox(ring_edges("footprint")))
        .select("aoi_id", *_PRODUCT_COLUMNS)
    )
    cloud_order = [asc_nulls_last("cloud_cover")] if least_cloudy else []
    ranked = top_per_key(
        matches,
        ["aoi_id"],
        [*cloud_order, sensing_time.desc(), "product_id"],
        limit,
        "scene_rank",
    )
    return ranked.select(
        "aoi_id",
        "scene_rank",
        *_PRODUCT_COLUMNS,
        (col("scene_rank") == 1).alias("selected"),
    )


def list_archive_members(download_blocks: DataFrame) -> DataFrame:
    """Return one row per image in each downloaded archive, without reading pixel data."""
    first_blocks = download_blocks.filter((col("row_off") == 0) & (col("col_off") == 0))
    return first_blocks.drop("row_off", "col_off", "block_width", "pixels")


def join_members_to_products(members: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the archive members that belong to ``products`` (``aoi_id``, ``product_name``)."""
    archive_keys = products.select(
        "aoi_id", concat("product_name", lit(".zip")).alias("archive_name")
    )
    return lookup_join(members, archive_keys, ["aoi_id", "archive_name"], "left_semi")


def select_band_members(members: DataFrame) -> DataFrame:
    """Select the first red and first near-infrared image from each area's latest download."""
    downloads = members.select("aoi_id", "downloaded_at", "download_id")
    latest_downloads = last_per_key(
        downloads, ["aoi_id"], ["downloaded_at", "download_id"]
    )
    suffix = f"({'|'.join(RESOLUTIONS)})\\.jp2"
    bands = [
        when(col("member_name").rlike(f"_{b}_{suffix}"), b)
        for b in (RED, NEAR_INFRARED)
    ]
    images = members.withColumn("band", explode(array(*bands))).filter(
        isnotnull("band")
    )
    sensing_time = split_part("archive_name", lit("_"), lit(3))
    return (
        first_per_key(images, ["download_id", "band"], ["member_no"])
        .join(latest_downloads, "download_id", "left_semi")
        .withColumn("scene_date", substring(sensing_time, 1, 8))
    )
