"""Cloud-free baselines: the median of all clear observations of each pixel."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by

from tideglass.functions.pixels import BLOCK_SIZE, NEAR_INFRARED, RED
from tideglass.functions.times import timestamp_literal
from tideglass.operators.core.arrow import group_starts, append_columns
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.imagery.alignment import CLEAR_VALUE_RANGE
from tideglass.operators.imagery.blocks import unstack_blocks
from tideglass.operators.imagery.regridding import (
    TARGET_BLOCK_KEYS,
    apply_by_target_block,
    sample_source_blocks,
    build_target_blocks,
)
from tideglass.operators.imagery.scenes import SCENE_KEYS, scenes
from tideglass.sources.schemas import BAND_TILES

_BLOCK_COLUMNS = ("row_off", "col_off", "block_width")
_MOSAIC_KEYS = ("aoi_id", "grid_date", "target")


def build_mosaic_blocks(tiles: DataFrame) -> DataFrame:
    """Build a median composite of each AOI's complete scenes, one row per block.

    Scenes are regridded by their coordinates onto the latest complete scene's grid (``target``).
    ``red`` and ``nir`` hold per-pixel medians, rounded down, over the observations that are clear
    in both bands, or 0 if there are none. ``clear_counts`` holds the number of such observations.
    A single shuffle groups each block's observations, with at most one scene per day.
    """
    aoi_window = Window.partitionBy("aoi_id")
    complete_scenes = scenes(tiles).filter(isnotnull("grid"))
    grid_mappings = complete_scenes.select(
        *SCENE_KEYS,
        col("grid").alias("source"),
        F.max("scene_date").over(aoi_window).alias("grid_date"),
        max_by("grid", "scene_date").over(aoi_window).alias("target"),
    )
    red_nir_tiles = tiles.filter(col("band").isin(RED, NEAR_INFRARED))
    blocks = lookup_join(
        red_nir_tiles.select(*SCENE_KEYS, "band", *_BLOCK_COLUMNS, "pixels"),
        grid_mappings,
        SCENE_KEYS,
    )
    layers_ddl = "red array<int>, nir array<int>, clear_counts array<int>"
    schema = (
        f"{blocks.select(*_MOSAIC_KEYS, *_BLOCK_COLUMNS).schema.toDDL()}, {layers_ddl}"
    )
    return apply_by_target_block(
        blocks,
        "aoi_id",
        ["scene_date", *_BLOCK_COLUMNS, "band"],
        _compute_pixel_medians,
        schema,
    )


def mosaics_to_tiles(mosaics: DataFrame, processed_at: datetime) -> DataFrame:
    """Convert :func:`build_mosaic_blocks` output to ``band_tiles`` rows dated by ``grid_date``."""
    unpivoted_bands = F.stack(lit(2), lit(RED), "red", lit(NEAR_INFRARED), "nir").alias(
        "band", "pixels"
    )
    dated_mosaics = mosaics.withColumns(
        {
            "scene_date": col("grid_date"),
            "processed_at": timestamp_literal(processed_at),
        }
    )
    return dated_mosaics.select("*", "target.*", unpivoted_bands).select(*BAND_TILES)


def _compute_pixel_medians(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Compute per-pixel band medians and clear observation counts for each target block.

    Rows in ``pieces`` must be ordered in pairs: red, then near-infrared. A single sort per band
    orders the observations of all pixels.
    """
    is_block_start = group_starts(pieces, ["aoi_id", *TARGET_BLOCK_KEYS])
    target_blocks, in_bounds_mask = build_target_blocks(
        pieces.filter(is_block_start), *_MOSAIC_KEYS
    )
    pixels = sample_source_blocks(pieces).reshape(-1, 2, BLOCK_SIZE**2)
    pair_idx, pixel_idx = np.nonzero(
        ((pixels >= CLEAR_VALUE_RANGE[0]) & (pixels <= CLEAR_VALUE_RANGE[1])).all(
            axis=1
        )
    )
    pixel_ids = (is_block_start[::2].cumsum() - 1)[pair_idx] * BLOCK_SIZE**2 + pixel_idx
    counts = np.bincount(pixel_ids, minlength=in_bounds_mask.size)
    offsets = counts.cumsum() - counts

    layers = {}
    for band_idx, name in enumerate(("red", "nir")):
        sorted_values = np.append(
            np.sort(pixel_ids << 16 | pixels[pair_idx, band_idx, pixel_idx]) & 0xFFFF, 0
        )
        layers[name] = (
            (
                sorted_values[offsets + (counts - 1) // 2]
                + sorted_values[offsets + counts // 2]
            )
            // 2
            * (counts > 0)
        )
    layers["clear_counts"] = counts
    stacks = {
        name: layer.astype(np.int32).reshape(in_bounds_mask.shape)
        for name, layer in layers.items()
    }
    return append_columns(
        target_blocks,
        **{
            name: unstack_blocks(stack, in_bounds_mask)
            for name, stack in stacks.items()
        },
    )
