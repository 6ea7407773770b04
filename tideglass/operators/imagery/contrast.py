"""Contrast stretching for full-resolution scenes. Pixels are 16-bit, so histograms stay small."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tideglass.functions.pixels import (
    BRIGHT_LEVEL,
    CHANNELS,
    NEAR_INFRARED,
    RED,
    STRETCH_PERCENTILES,
    stretch_limits,
)
from tideglass.operators.core.arrow import (
    split_batches,
    pack_bytes,
    unpack_lists,
    values,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.quantiles import histogram_quantiles
from tideglass.operators.imagery.blocks import (
    BLOCKS_PER_BATCH,
    compute_partial_histograms,
    stretch,
)
from tideglass.operators.imagery.scenes import GRID_COLUMNS, RASTER_KEYS, SCENE_KEYS
from tideglass.operators.imagery.vegetation import join_scene_bands

_IMAGE_BLOCK_COLUMNS = (
    *SCENE_KEYS,
    *GRID_COLUMNS,
    "lo",
    "hi",
    "row_off",
    "col_off",
    "block_width",
)
_CHANNELS_AND_SUMS_SCHEMA = """
    red binary, green binary, blue binary,
    pixel_count int, red_sum bigint, green_sum bigint, bright_count bigint
"""


def compute_shared_stretch_limits(tiles: DataFrame) -> DataFrame:
    """Compute stretch limits per area and band across all dates, so scenes are comparable."""
    keys = ["aoi_id", "band"]
    quantiles = dict(zip(("lo", "hi"), STRETCH_PERCENTILES))
    histogram = (
        compute_partial_histograms(tiles, keys)
        .groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
    )
    return histogram_quantiles(histogram, keys, "value", quantiles).withColumnRenamed(
        "count", "pixel_count"
    )


def build_false_colour_blocks(tiles: DataFrame) -> DataFrame:
    """Render each complete scene as contrast-stretched false-colour blocks.

    The near-infrared band maps to the red channel, and the red band to green and blue. Channels
    store one byte per pixel in row-major order. Each block also includes its partial sums.
    """
    channel_weight = when(col("band") == RED, 2).otherwise(1)
    limits = (
        compute_partial_histograms(
            tiles.filter(col("band").isin(RED, NEAR_INFRARED)), RASTER_KEYS
        )
        .groupBy(*SCENE_KEYS)
        .agg(*stretch_limits("value", col("count") * channel_weight))
    )
    blocks = lookup_join(join_scene_bands(tiles), limits, SCENE_KEYS)
    schema = f"{blocks.select(*_IMAGE_BLOCK_COLUMNS).schema.toDDL()}, {_CHANNELS_AND_SUMS_SCHEMA}"
    return blocks.select(*_IMAGE_BLOCK_COLUMNS, "red", "infrared").mapInArrow(
        _render_false_colour, schema
    )


def _render_false_colour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCKS_PER_BATCH):
        (red_band, offsets), (nir_band, _) = (
            unpack_lists(batch.column(band)) for band in ("red", "infrared")
        )
        pixel_counts = np.diff(offsets)
        lo, hi = (np.repeat(limit, pixel_counts) for limit in values(batch, "lo", "hi"))
        red, green = stretch(nir_band, lo, hi), stretch(red_band, lo, hi)
        is_bright = red + 2 * green.astype(np.int16) >= BRIGHT_LEVEL * CHANNELS
        red_sum, green_sum, bright_count = (
            np.add.reduceat(layer, offsets[:-1], dtype=np.int64)
            for layer in (red, green, is_bright)
        )
        yield append_columns(
            batch.select(_IMAGE_BLOCK_COLUMNS),
            red=pack_bytes(red, offsets),
            green=pack_bytes(green, offsets),
            blue=pack_bytes(green, offsets),
            pixel_count=pixel_counts,
            red_sum=red_sum,
            green_sum=green_sum,
            bright_count=bright_count,
        )


def summarize_false_colour(blocks: DataFrame) -> DataFrame:
    """Return each false-colour image's stretch limits, mean levels and bright-pixel fraction."""
    sum_cols = {
        "mean_red": "red_sum",
        "mean_green": "green_sum",
        "bright_fraction": "bright_count",
    }
    return blocks.groupBy(*SCENE_KEYS, "lo", "hi").agg(
        *[
            (F.sum(sum_col) / F.sum("pixel_count")).alias(name)
            for name, sum_col in sum_cols.items()
        ]
    )
