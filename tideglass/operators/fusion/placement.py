"""Geolocate events and build map markers for events and areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullifzero

from tideglass.functions.columns import clamp
from tideglass.functions.geo import (
    BBOX_COLUMNS,
    bbox_centre,
    bbox_outline,
    circle_outline,
)
from tideglass.functions.labels import anomaly_id
from tideglass.functions.pixels import RED
from tideglass.functions.times import display_date
from tideglass.operators.core.joins import lookup_join

# Event location estimates assume the area's bounding box is this many patches across.
PATCHES_PER_SIDE = 24
FULL_PATCH_SIZE = 512

SITE_COLUMNS = ["lat", "lon"]


def _patch_size() -> Column:
    return coalesce(nullifzero("patch_size"), lit(FULL_PATCH_SIZE)).cast("double")


def _patch_centre(offset_column: str) -> Column:
    return col(offset_column) + _patch_size() / 2


def geolocate_events(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate each event's centre, dropping events without a known area, patch or confidence.

    The estimate needs no raster, so it also works for events whose scenes are no longer archived.
    """

    def normalize_offset(offset_column: str) -> Column:
        return clamp(
            _patch_centre(offset_column) / (_patch_size() * PATCHES_PER_SIDE), 0.0, 1.0
        )

    south, north, west, east = map(col, BBOX_COLUMNS)
    is_complete = isnotnull("row_px") & isnotnull("col_px") & isnotnull("confidence")
    return lookup_join(
        events.filter(is_complete), areas.select("aoi_id", *BBOX_COLUMNS), ["aoi_id"]
    ).select(
        *events.columns,
        (north - normalize_offset("row_px") * (north - south)).alias("lat"),
        (west + normalize_offset("col_px") * (east - west)).alias("lon"),
    )


def build_event_markers(
    events: DataFrame, rasters: DataFrame, radius_km: float
) -> DataFrame:
    """Build markers with a correlation ring and, if the older scene is archived, a true centre."""
    grids = rasters.filter(col("band") == RED).select(
        "aoi_id", col("scene_date").alias("date_old"), "x0", "y0", "dx", "dy"
    )
    return lookup_join(events, grids, ["aoi_id", "date_old"], "left").select(
        "id",
        anomaly_id().alias("anomaly_id"),
        display_date("date_old").alias("date_old"),
        display_date("date_new").alias("date_new"),
        *SITE_COLUMNS,
        circle_outline(*SITE_COLUMNS, radius_km).alias("ring"),
        (col("y0") - _patch_centre("row_px") * col("dy")).alias("true_lat"),
        (col("x0") + _patch_centre("col_px") * col("dx")).alias("true_lon"),
    )


def build_area_markers(areas: DataFrame) -> DataFrame:
    """Return each area's centre and bounding box outline."""
    lat, lon = bbox_centre()
    return areas.select(
        "aoi_id",
        "aoi_name",
        lat.alias("lat"),
        lon.alias("lon"),
        bbox_outline().alias("outline"),
    )
