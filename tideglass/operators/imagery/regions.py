"""Connected-component labelling of changed pixels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_list,
    explode,
    monotonically_increasing_id,
    shiftright,
)

from tideglass.functions.pixels import BLOCK_SIZE
from tideglass.operators.core.arrow import (
    split_batches,
    pack_lists,
    unpack_lists,
    values,
    append_columns,
)
from tideglass.operators.core.components import (
    connected_components,
    min_component_labels,
)
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery.blocks import BLOCKS_PER_BATCH
from tideglass.operators.imagery.scenes import PAIR_KEYS

_FRAGMENT_SCHEMA = """
    aoi_id bigint, date_old string, date_new string, first_pixel bigint, pixel_count bigint,
    max_row bigint, min_col bigint, max_col bigint, delta_sum double, corners array<bigint>
"""


def find_changed_regions(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return one row per 8-connected region of changed pixels.

    Each block is labelled independently. Fragments that share a pixel corner are then merged
    across blocks, so only fragments are shuffled and a region can be any size.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_block_fragments(batch, threshold)
            for batch in split_batches(batches, BLOCKS_PER_BATCH)
        )

    fragments = materialize(
        blocks.mapInArrow(label_batches, _FRAGMENT_SCHEMA).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    # At most four fragments share a corner, so the collected lists stay small.
    edges = (
        fragments.select(*PAIR_KEYS, "node", explode("corners").alias("corner"))
        .groupBy(*PAIR_KEYS, "corner")
        .agg(collect_list("node").alias("nodes"))
        .select(array_min("nodes").alias("a"), explode("nodes").alias("b"))
    )
    first_pixel = F.min("first_pixel")
    return (
        fragments.join(connected_components(edges), "node", "left")
        .groupBy(*PAIR_KEYS, coalesce("component", "node").alias("region"))
        .agg(
            shiftright(first_pixel, 32).cast("int").alias("first_row"),
            first_pixel.bitwiseAND(0xFFFFFFFF).cast("int").alias("first_col"),
            F.sum("pixel_count").alias("pixel_count"),
            F.max("max_row").cast("int").alias("max_row"),
            F.min("min_col").cast("int").alias("min_col"),
            F.max("max_col").cast("int").alias("max_col"),
            (F.sum("delta_sum") / F.sum("pixel_count")).alias("mean_delta"),
        )
        .drop("region")
    )


def _find_block_fragments(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Find the connected components of changed pixels within each block of the batch."""
    deltas, offsets = unpack_lists(batch.column("deltas"))
    row_off, col_off, width = values(batch, "row_off", "col_off", "block_width")
    changed_indices = np.flatnonzero(deltas >= threshold)
    block_index = np.searchsorted(offsets, changed_indices, side="right") - 1
    row, col = np.divmod(changed_indices - offsets[block_index], width[block_index])

    labels = _label_within_blocks(batch.num_rows, block_index, row, col)
    order = np.argsort(labels, kind="stable")
    _, starts, fragment_index, counts = np.unique(
        labels[order], return_index=True, return_inverse=True, return_counts=True
    )
    block_index = block_index[order]
    row = row[order] + row_off[block_index]
    col = col[order] + col_off[block_index]
    fragment_stats = {
        "first_pixel": row[starts] << 32 | col[starts],
        "pixel_count": counts,
        "max_row": np.maximum.reduceat(row, starts),
        "min_col": np.minimum.reduceat(col, starts),
        "max_col": np.maximum.reduceat(col, starts),
        "delta_sum": np.add.reduceat(deltas[changed_indices[order]], starts),
        "corners": _find_border_corners(len(starts), fragment_index, row, col),
    }
    return append_columns(
        batch.select(PAIR_KEYS).take(block_index[starts]), **fragment_stats
    )


def _label_within_blocks(
    num_blocks: int, block_index: np.ndarray, row: np.ndarray, col: np.ndarray
) -> np.ndarray:
    # Stack blocks vertically with empty padding so neighbour lookups never cross into another block.
    stride = BLOCK_SIZE + 2
    flat_index = (block_index * stride + row) * stride + col
    pixel_ids = np.full(num_blocks * stride * stride, -1, dtype=np.int32)
    pixel_ids[flat_index] = np.arange(len(flat_index))
    neighbours = pixel_ids[flat_index[:, None] + [1, stride - 1, stride, stride + 1]]
    is_connected = neighbours >= 0
    return min_component_labels(
        len(flat_index), np.nonzero(is_connected)[0], neighbours[is_connected]
    )


def _find_border_corners(
    num_fragments: int, fragment_index: np.ndarray, row: np.ndarray, col: np.ndarray
) -> pa.ListArray:
    """Return each fragment's distinct pixel corners that lie on its block's border."""
    corner_rows = row[:, None] + [0, 0, 1, 1]
    corner_cols = col[:, None] + [0, 1, 0, 1]
    on_border = (corner_rows % BLOCK_SIZE == 0) | (corner_cols % BLOCK_SIZE == 0)
    pairs = np.stack(
        [
            (corner_rows << 32 | corner_cols)[on_border],
            fragment_index[np.nonzero(on_border)[0]],
        ]
    )
    pairs = pairs[:, np.lexsort(pairs)]
    corners, corner_fragments = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
    return pack_lists(
        corners, np.searchsorted(corner_fragments, np.arange(num_fragments + 1))
    )
