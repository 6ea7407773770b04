"""Search for assets by bounding box or geodesic radius and return their latest matching ping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from tideglass.functions.geo import BBOX_COLUMNS, bbox_centre, circle_bbox
from tideglass.functions.geodesic import MIN_GEODESIC_RATIO, geodesic_km
from tideglass.operators.core.sequences import PING_ORDER
from tideglass.operators.core.spatial import box_join, geodesic_join

_ASSET_KEYS = ("kind", "asset_id")
_PING_COLUMNS = ("id", "latitude", "longitude", "received_at")


def get_area_midpoints(areas: DataFrame) -> DataFrame:
    """Return the centre of each area's bounding box as ``aoi_id``, ``lat`` and ``lon``."""
    return areas.withColumns(dict(zip(("lat", "lon"), bbox_centre()))).select(
        "aoi_id", "lat", "lon"
    )


def build_search_boxes(
    boxes: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Return bounding boxes that cover every position :func:`search` can match."""
    circle_bounds = circle_bbox("lat", "lon", radius_km / MIN_GEODESIC_RATIO)
    return boxes.select(*BBOX_COLUMNS).union(centres.select(*circle_bounds))


def search(
    assets: DataFrame, boxes: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Return the match count and latest matching ping per ``aoi_id``, ``shape`` and asset.

    Box and circle boundaries are inclusive. ``distance_km`` is the distance from the circle's
    centre to the latest ping, or null for a box.
    """
    pings = assets.select(*_ASSET_KEYS, *_PING_COLUMNS)
    box_matches = box_join(pings, boxes).withColumn("shape", lit("box"))
    circle_matches = geodesic_join(pings, centres, radius_km).withColumn(
        "shape", lit("circle")
    )
    latest_ping = max_by(struct(*_PING_COLUMNS), struct(*PING_ORDER))
    asset_matches = (
        box_matches.unionByName(circle_matches, allowMissingColumns=True)
        .groupBy("aoi_id", "shape", *_ASSET_KEYS, "lat", "lon")
        .agg(count("*").alias("pings"), latest_ping.alias("latest"))
    )
    distance = geodesic_km("lat", "lon", "latest.latitude", "latest.longitude")
    centre_distance = when(col("shape") == "circle", distance).alias("distance_km")
    result = asset_matches.select(
        "aoi_id", "shape", *_ASSET_KEYS, "pings", "latest.*", centre_distance
    )
    return result.withColumnRenamed("id", "ping_id")
