"""Blockwise nearest-neighbour resampling onto another grid in the same coordinate system.

Each block has ``source`` and ``target`` grid structs with the fields in ``GRID_COLUMNS``. A target
pixel takes the value of the source pixel containing its centre (left and top edges inclusive).
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, floor, least, lit, sequence, when

from tideglass.functions.columns import clamp, floor_to
from tideglass.functions.pixels import BLOCK_SIZE
from tideglass.operators.core.arrow import (
    split_batches,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.imagery.blocks import (
    BLOCKS_PER_BATCH,
    PIXEL_OFFSETS,
    stack_blocks,
)

TARGET_BLOCK_KEYS = ("target_row_off", "target_col_off")

# Offset, size, origin, pixel size and direction for the row and column axes.
_AXES = (("row_off", "height", "y0", "dy", -1), ("col_off", "width", "x0", "dx", 1))


def apply_by_target_block(
    blocks: DataFrame,
    image_key: str,
    order: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group source blocks by target block and apply ``func`` to batches of whole, sorted groups."""
    source, target = col("source"), col("target")
    for offset, size, origin, pixel_size, direction in _AXES:
        shift = (source[origin] - target[origin]) * direction
        edges = col(offset), least(col(offset) + BLOCK_SIZE, source[size])
        start, end = (
            (shift + edge * source[pixel_size]) / target[pixel_size] - 0.5
            for edge in edges
        )
        first = ceil(clamp(start - 1e-3, 0, target[size])).cast("int")
        last = floor(clamp(end + 1e-3, -1, target[size] - 1)).cast("int")
        target_offsets = when(
            first <= last, sequence(floor_to(first, BLOCK_SIZE), last, lit(BLOCK_SIZE))
        )
        blocks = blocks.withColumn(f"target_{offset}", explode(target_offsets))
    keys = [image_key, *TARGET_BLOCK_KEYS]
    return (
        blocks.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(
            lambda batches: map(
                func, rebatch_by_group(split_batches(batches, BLOCKS_PER_BATCH), keys)
            ),
            schema,
        )
    )


def sample_source_blocks(batch: pa.RecordBatch) -> np.ndarray:
    """Resample each source block onto its square target block, filling uncovered pixels with 0."""
    axis_indices = []
    for offset, _, origin, pixel_size, direction in _AXES:
        source_offsets, target_offsets = (
            column[:, None] for column in values(batch, offset, f"target_{offset}")
        )
        from_origin = (
            (target_offsets + PIXEL_OFFSETS + 0.5)
            * _get_grid_field(batch, "target", pixel_size)
            * direction
        )
        centres = _get_grid_field(batch, "target", origin) + from_origin
        source_indices = np.floor(
            (centres - _get_grid_field(batch, "source", origin))
            * direction
            / _get_grid_field(batch, "source", pixel_size)
        )
        axis_indices.append(
            np.clip(source_indices - source_offsets, -1, BLOCK_SIZE).astype(np.int64)
        )
    padded = np.pad(stack_blocks(batch, "pixels")[0], ((0, 0), (0, 1), (0, 1)))
    return padded[
        np.arange(len(padded))[:, None, None],
        axis_indices[0][:, :, None],
        axis_indices[1][:, None, :],
    ]


def build_target_blocks(
    batch: pa.RecordBatch, *passthrough_cols: str
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return target block positions and in-bounds pixel masks, given one row per target block."""
    row_off, col_off = values(batch, *TARGET_BLOCK_KEYS)
    row_mask = (
        PIXEL_OFFSETS < _get_grid_field(batch, "target", "height") - row_off[:, None]
    )
    col_mask = (
        PIXEL_OFFSETS < _get_grid_field(batch, "target", "width") - col_off[:, None]
    )
    position_cols = {
        "row_off": row_off,
        "col_off": col_off,
        "block_width": col_mask.sum(axis=1, dtype=np.int32),
    }
    return (
        append_columns(batch.select(passthrough_cols), **position_cols),
        row_mask[:, :, None] & col_mask[:, None, :],
    )


def _get_grid_field(
    batch: pa.RecordBatch, grid_col: str, field_name: str
) -> np.ndarray:
    return np.asarray(batch.column(grid_col).field(field_name))[:, None]
