"""Vectorized NumPy operations on raster blocks, padded to equal size and stacked within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideglass.functions.pixels import BLOCK_SIZE, MAX_LEVEL
from tideglass.operators.core.arrow import (
    group_starts,
    split_batches,
    pack_lists,
    unpack_lists,
    values,
    append_columns,
)

# Small enough for a batch's arrays to fit in the CPU cache.
BLOCKS_PER_BATCH = 256

PIXEL_OFFSETS = np.arange(BLOCK_SIZE)


def stack_blocks(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of blocks padded to (blocks, 32, 32), and a mask of non-padding pixels."""
    pixels, offsets = unpack_lists(batch.column(column))
    (widths,) = values(batch, "block_width")
    heights = np.diff(offsets) // widths
    valid_mask = (PIXEL_OFFSETS < heights[:, None])[:, :, None] & (
        PIXEL_OFFSETS < widths[:, None]
    )[:, None, :]
    stack = np.zeros(valid_mask.shape, pixels.dtype)
    stack[valid_mask] = pixels
    return stack, valid_mask


def unstack_blocks(stack: np.ndarray, valid_mask: np.ndarray) -> pa.ListArray:
    """Convert a padded stack back to an Arrow list array; the inverse of :func:`stack_blocks`."""
    return pack_lists(
        stack[valid_mask], np.append(0, valid_mask.sum(axis=(1, 2)).cumsum())
    )


def compute_ndvi(red: np.ndarray, near_infrared: np.ndarray) -> np.ndarray:
    """Compute NDVI, returning 0 where both bands are nodata."""
    return (near_infrared - red) / np.maximum(near_infrared + red, 1)


def stretch(
    pixels: np.ndarray, lo: np.ndarray | float, hi: np.ndarray | float
) -> np.ndarray:
    """Map pixels to display levels using a linear contrast stretch from ``lo`` to ``hi``."""
    return (np.clip((pixels - lo) / (hi - lo), 0, 1) * MAX_LEVEL).astype(np.uint8)


def compute_partial_histograms(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count pixels by ``keys`` and ``value`` within each batch; callers must sum the counts."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * BLOCKS_PER_BATCH):
            batch = batch.sort_by([(key, "ascending") for key in keys])
            pixels, offsets = unpack_lists(batch.column("pixels"))
            start_idx = np.flatnonzero(group_starts(batch, keys))
            groups = np.split(pixels, offsets[start_idx[1:]])
            unique_values, counts = zip(
                *(np.unique(group, return_counts=True) for group in groups)
            )
            key_rows = batch.select(keys).take(
                np.repeat(start_idx, [len(group) for group in unique_values])
            )
            yield append_columns(
                key_rows,
                value=np.concatenate(unique_values),
                count=np.concatenate(counts),
            )

    schema = f"{tiles.select(*keys).schema.toDDL()}, value int, count bigint"
    return tiles.select(*keys, "pixels").mapInArrow(count_values, schema)
