"""List archived scenes and select pairs to compare, without reading pixel data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tideglass.functions.pixels import NEAR_INFRARED, RED

SCENE_KEYS = ("aoi_id", "scene_date")
RASTER_KEYS = (*SCENE_KEYS, "band")
GRID_COLUMNS = ("height", "width", "x0", "y0", "dx", "dy")
PAIR_KEYS = ("aoi_id", "date_old", "date_new")

COMPARABLE_STATUSES = ("ready", "needs_alignment")


def rasters(tiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per raster with the grid and ``extra_cols`` of its first block."""
    first_blocks = tiles.filter((col("row_off") == 0) & (col("col_off") == 0))
    return first_blocks.select(*RASTER_KEYS, *GRID_COLUMNS, *extra_cols)


def scenes(tiles: DataFrame) -> DataFrame:
    """Return one row per scene with the red band's ``grid``, which is null for incomplete scenes.

    A complete scene has a red and a near-infrared raster of equal size.
    """
    red, infrared = (
        F.max(when(col("band") == band, struct(*GRID_COLUMNS)))
        for band in (RED, NEAR_INFRARED)
    )
    # An area has at most one scene per day, so partitioning by area also suits downstream steps.
    partitioned = rasters(tiles).repartition("aoi_id")
    return partitioned.groupBy(*SCENE_KEYS).agg(
        when(is_same_size(red, infrared), red).alias("grid")
    )


def is_same_size(grid: Column, other: Column) -> Column:
    """Check whether two grids have the same height and width."""
    return (grid.height == other.height) & (grid.width == other.width)


def get_latest_pairs(
    tiles: DataFrame, date_pair: tuple[str, str] | None = None
) -> DataFrame:
    """Return each area's two latest scenes, or those in ``date_pair``, as grids ``old`` and ``new``.

    ``status`` is 'too_few', 'incomplete', 'needs_alignment' or 'ready'.
    """
    date_filter = col("scene_date").isin(*date_pair) if date_pair else lit(True)
    sorted_scenes = sort_array(
        collect_list(when(date_filter, struct("scene_date", "grid")))
    ).alias("scenes")
    has_pair = size("scenes") >= 2
    old, new = (when(has_pair, try_element_at("scenes", lit(idx))) for idx in (-2, -1))
    status = (
        when(~has_pair, "too_few")
        .when(old.grid.isNull() | new.grid.isNull(), "incomplete")
        .when(is_same_size(old.grid, new.grid), "ready")
        .otherwise("needs_alignment")
    )
    return (
        scenes(tiles)
        .groupBy("aoi_id")
        .agg(sorted_scenes)
        .select(
            "aoi_id",
            col("scenes.scene_date").alias("scene_dates"),
            old.scene_date.alias("date_old"),
            new.scene_date.alias("date_new"),
            status.alias("status"),
            old.grid.alias("old"),
            new.grid.alias("new"),
        )
    )


def filter_comparable_pairs(pairs: DataFrame) -> DataFrame:
    """Filter the output of :func:`get_latest_pairs` to pairs that can be compared."""
    return pairs.filter(col("status").isin(*COMPARABLE_STATUSES)).select(
        *PAIR_KEYS, "old", "new"
    )


def skipped(pairs: DataFrame) -> DataFrame:
    """Return the areas from :func:`get_latest_pairs` that can't be compared, with the ``reason``."""
    skipped_pairs = pairs.filter(~col("status").isin(*COMPARABLE_STATUSES))
    return skipped_pairs.select("aoi_id", col("status").alias("reason"))


def get_pair_status_by_area(pairs: DataFrame, areas: DataFrame) -> DataFrame:
    """Return :func:`get_latest_pairs` dates and status for all areas, even those without rasters."""
    return (
        areas.select("aoi_id")
        .join(pairs, "aoi_id", "left")
        .select(
            "aoi_id",
            coalesce("scene_dates", array()).alias("scene_dates"),
            "date_old",
            "date_new",
            coalesce("status", lit("too_few")).alias("status"),
        )
    )


def get_consecutive_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each complete scene with the next complete scene of the same area."""
    area_window = Window.partitionBy("aoi_id").orderBy("scene_date")
    return (
        scenes(tiles)
        .filter(isnotnull("grid"))
        .select(
            "aoi_id",
            lag("scene_date").over(area_window).alias("date_old"),
            col("scene_date").alias("date_new"),
            lag("grid").over(area_window).alias("old"),
            col("grid").alias("new"),
        )
        .filter(isnotnull("date_old"))
    )
