"""Image crops and pixel quality metrics for event patches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    transform,
)

from tideglass.functions.columns import clamp, floor_to, steps
from tideglass.functions.labels import classify_by_threshold
from tideglass.functions.pixels import (
    BLOCK_SIZE,
    BRIGHT_LEVEL,
    CHANNELS,
    DARK_LEVEL,
    display_level,
    stretch_limits,
)
from tideglass.operators.core.joins import lookup_join, pruning_join
from tideglass.operators.core.ranking import last_per_key
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery.previews import build_grey_previews
from tideglass.operators.imagery.scenes import RASTER_KEYS, SCENE_KEYS, rasters

HIGH_NODATA_THRESHOLD = 0.25
CROP_SIDE = 320

# Minimum bright-pixel fraction for each class. Bright pixels indicate cloud or haze.
_BRIGHTNESS_THRESHOLDS = {"high": 0.35, "moderate": 0.15}

_WINDOW_KEYS = [*RASTER_KEYS, "top", "left", "window_h", "window_w"]


def compute_event_windows(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute each event's window in its 'before' and 'after' scenes, clamped to raster bounds."""
    row, col, size = (
        F.col(name).cast("bigint") for name in ("row_px", "col_px", "patch_size")
    )
    height, width = F.col("height"), F.col("width")
    top = clamp(row, 0, height - 1)
    left = clamp(col, 0, width - 1)
    sides = stack(lit(2), lit("before"), "date_old", lit("after"), "date_new")
    patches = events.filter(row.isNotNull() & col.isNotNull() & (size > 0)).select(
        "id",
        "aoi_id",
        "row_px",
        "col_px",
        "patch_size",
        sides.alias("side", "scene_date"),
    )
    display_rasters = last_per_key(
        rasters(tiles).select(*RASTER_KEYS, "height", "width"), SCENE_KEYS, ["band"]
    )
    return lookup_join(patches, display_rasters, SCENE_KEYS).select(
        "id",
        "side",
        *RASTER_KEYS,
        top.cast("int").alias("top"),
        left.cast("int").alias("left"),
        least(size, height - top).cast("int").alias("window_h"),
        least(size, width - left).cast("int").alias("window_w"),
        (least(row, col, height - row - size, width - col - size) < size / 4).alias(
            "near_edge"
        ),
    )


def _extract_window_blocks(windows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Extract each distinct window as a standalone image by cropping the blocks it overlaps.

    Windows are deduplicated, so duplicate events and events clamped to the same window are only
    processed once.
    """
    top, left, row_off, col_off = map(F.col, ("top", "left", "row_off", "col_off"))
    bottom = top + F.col("window_h") - 1
    right = left + F.col("window_w") - 1
    required_blocks = (
        windows.select(*_WINDOW_KEYS)
        .distinct()
        .withColumn(
            "row_off", explode(steps(floor_to(top, BLOCK_SIZE), bottom, BLOCK_SIZE))
        )
        .withColumn(
            "col_off", explode(steps(floor_to(left, BLOCK_SIZE), right, BLOCK_SIZE))
        )
    )

    first_row = greatest(top, row_off)
    first_col = greatest(left, col_off)
    rows = sequence(first_row, least(bottom, row_off + (BLOCK_SIZE - 1)))
    overlap_width = least(right, col_off + (BLOCK_SIZE - 1)) - first_col + 1

    def slice_row(row: Column) -> Column:
        return F.slice(
            "pixels",
            (row - row_off) * F.col("block_width") + first_col - col_off + 1,
            overlap_width,
        )

    join_keys = [*RASTER_KEYS, "row_off", "col_off"]
    blocks = pruning_join(
        tiles.select(*join_keys, "block_width", "pixels"),
        required_blocks,
        join_keys,
        "scene_date",
    )
    return blocks.withColumn("pixels", flatten(transform(rows, slice_row))).select(
        *_WINDOW_KEYS,
        F.col("window_h").alias("height"),
        F.col("window_w").alias("width"),
        (first_row - top).alias("row_off"),
        (first_col - left).alias("col_off"),
        overlap_width.alias("block_width"),
        "pixels",
    )


def _compute_histograms(blocks: DataFrame) -> DataFrame:
    """Compute each window's ``histogram`` (at most 65,536 entries) and stretch limits."""
    counts = (
        blocks.withColumn("value", explode("pixels"))
        .groupBy(*_WINDOW_KEYS, "value")
        .count()
    )
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *stretch_limits("value", F.col("count") * CHANNELS),
        collect_list(struct("value", "count")).alias("histogram"),
    )


def build_crop_images(
    events: DataFrame, tiles: DataFrame, max_size: int = CROP_SIDE
) -> DataFrame:
    """Build a contrast-stretched greyscale crop per event and side, downsampled if too large."""
    windows = materialize(compute_event_windows(events, tiles))
    images = build_grey_previews(
        _extract_window_blocks(windows, tiles), max_size, _WINDOW_KEYS
    )
    size_cols = F.col("preview_height").alias("crop_h"), F.col("preview_width").alias(
        "crop_w"
    )
    return lookup_join(windows, images, _WINDOW_KEYS).select(
        "id", "side", *size_cols, "mean_level", "levels"
    )


def build_patch_crop_rows(
    events: DataFrame, tiles: DataFrame, max_size: int = CROP_SIDE
) -> DataFrame:
    """Explode :func:`build_crop_images` output into one row of ``levels`` per ``crop_row``."""
    row_levels = F.slice("levels", F.col("crop_row") * F.col("crop_w") + 1, "crop_w")
    return (
        build_crop_images(events, tiles, max_size)
        .withColumn("crop_row", explode(steps(0, F.col("crop_h") - 1)))
        .select("id", "side", "crop_row", row_levels.cast("array<int>").alias("levels"))
    )


def compute_patch_quality(events: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute nodata and bright-pixel fractions and a near-edge flag per event and side."""
    windows = materialize(compute_event_windows(events, tiles))

    def compute_fraction(predicate: Callable[[Column], Column]) -> Column:
        def count_pixels(entries: Column) -> Column:
            return aggregate(entries, lit(0.0), lambda acc, entry: acc + entry["count"])

        matching = F.filter(
            "histogram", lambda entry: predicate(display_level(entry.value))
        )
        return count_pixels(matching) / count_pixels(F.col("histogram"))

    # Nodata pixels always map to level 0, so the dark fraction includes them.
    fractions = _compute_histograms(_extract_window_blocks(windows, tiles)).select(
        *_WINDOW_KEYS,
        compute_fraction(lambda level: level <= DARK_LEVEL).alias("nodata_fraction"),
        compute_fraction(lambda level: level >= BRIGHT_LEVEL).alias("bright_fraction"),
    )
    return lookup_join(windows, fractions, _WINDOW_KEYS).select(
        "id",
        "side",
        "window_h",
        "window_w",
        "nodata_fraction",
        "bright_fraction",
        "near_edge",
        (F.col("nodata_fraction") >= HIGH_NODATA_THRESHOLD).alias("high_nodata"),
        classify_by_threshold("bright_fraction", _BRIGHTNESS_THRESHOLDS, "ok").alias(
            "brightness"
        ),
    )
