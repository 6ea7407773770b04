"""Downsampled greyscale previews of whole rasters."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tideglass.functions.pixels import CHANNELS, STRETCH_PERCENTILES
from tideglass.operators.core.arrow import (
    group_starts,
    list_column,
    unpack_lists,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.imagery.blocks import stretch
from tideglass.operators.imagery.scenes import RASTER_KEYS

# Top offset, left offset and weighted sums of a partial preview.
PartialPreview = tuple[int, int, np.ndarray]

_PIXELS_PER_CHUNK = 1024
_SIZE_COLUMNS = ("height", "preview_height", "width", "preview_width")
_PARTIAL_PREVIEW_SCHEMA = """
    height int, preview_height int, width int, preview_width int,
    part_top bigint, part_left bigint, across bigint, sums array<double>
"""
_PREVIEW_SCHEMA = """
    preview_height int, preview_width int,
    lo double, hi double, mean_level double, levels array<smallint>
"""


def build_grey_previews(
    tiles: DataFrame, max_size: int, keys: Sequence[str] = RASTER_KEYS
) -> DataFrame:
    """Downsample each raster with a triangle filter and stretch it into row-major ``levels``.

    The filter is linear, so each task pre-aggregates its own blocks and shuffles only the partial
    sums, which are never larger than the preview. ``keys`` identify each image. Blocks may be of
    any size.
    """
    key_schema = tiles.select(*keys).schema.toNullable().toDDL()
    longest_side = greatest("height", "width", lit(max_size))

    def scale_dimension(dimension: str) -> Column:
        return greatest(
            (F.col(dimension).cast("bigint") * max_size / longest_side).cast("int"),
            lit(1),
        )

    return (
        tiles.withColumns(
            {
                "preview_height": scale_dimension("height"),
                "preview_width": scale_dimension("width"),
            }
        )
        .select(*keys, *_SIZE_COLUMNS, "row_off", "col_off", "block_width", "pixels")
        .mapInArrow(
            lambda batches: _downsample_blocks(batches, keys),
            f"{key_schema}, {_PARTIAL_PREVIEW_SCHEMA}",
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            lambda batches: _merge_partial_previews(batches, keys),
            f"{key_schema}, {_PREVIEW_SCHEMA}",
        )
    )


def _compute_filter_weights(
    size: int, shrunk: int, first: int, count: int
) -> tuple[int, np.ndarray]:
    """Return the starting preview index and the filter weights for a range of source pixels.

    Weights are scaled to whole numbers so that results don't depend on summation order and a
    uniform raster produces an exactly uniform preview.
    """
    start = max(first * shrunk // size - 1, 0)
    targets = np.arange(start, min((first + count) * shrunk // size + 2, shrunk))
    distances = (2 * np.arange(first, first + count) + 1) * shrunk - (
        2 * targets[:, None] + 1
    ) * size
    return start, np.maximum(2.0 * size - abs(distances), 0)


def _add(parts: Sequence[PartialPreview]) -> PartialPreview:
    """Sum overlapping partial previews over their combined bounding box."""
    top = min(part[0] for part in parts)
    left = min(part[1] for part in parts)
    bottom = max(row + sums.shape[0] for row, _, sums in parts)
    right = max(col + sums.shape[1] for _, col, sums in parts)
    total = np.zeros((bottom - top, right - left))
    for row, col, sums in parts:
        total[row - top :, col - left :][: sums.shape[0], : sums.shape[1]] += sums
    return top, left, total


def _downsample_blocks(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate blocks into one partial preview of weighted sums per batch and raster."""
    get_weights = lru_cache(maxsize=4096)(_compute_filter_weights)
    for batch in batches:
        pixels, offsets = unpack_lists(batch.column("pixels"))
        image_keys = zip(*(batch.column(name).to_pylist() for name in keys))
        geometries = np.column_stack(
            values(batch, *_SIZE_COLUMNS, "row_off", "col_off", "block_width")
        ).tolist()
        first_index_by_key, parts = {}, defaultdict(list)
        for index, (key, geometry) in enumerate(zip(image_keys, geometries)):
            (
                height,
                preview_height,
                width,
                preview_width,
                row_off,
                col_off,
                block_width,
            ) = geometry
            block = pixels[offsets[index] : offsets[index + 1]].reshape(-1, block_width)
            top, row_weights = get_weights(height, preview_height, row_off, len(block))
            left, col_weights = get_weights(width, preview_width, col_off, block_width)
            parts[first_index_by_key.setdefault(key, index)].append(
                (top, left, row_weights @ block @ col_weights.T)
            )
        tops, lefts, sums = zip(*map(_add, parts.values()))
        rasters = batch.select([*keys, *_SIZE_COLUMNS]).take(list(parts))
        widths = [part.shape[1] for part in sums]
        yield append_columns(
            rasters,
            part_top=tops,
            part_left=lefts,
            across=widths,
            sums=list_column(sums),
        )


def _merge_partial_previews(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum each raster's partial previews, normalize by the weights and stretch the contrast."""
    for batch in rebatch_by_group(batches, keys):
        sums, offsets = unpack_lists(batch.column("sums"))
        flat_parts = zip(
            *values(batch, "part_top", "part_left", "across"),
            np.split(sums, offsets[1:-1]),
        )
        parts = [
            (top, left, part.reshape(-1, width))
            for top, left, width, part in flat_parts
        ]
        starts = np.flatnonzero(group_starts(batch, keys))
        sizes = np.column_stack(values(batch, *_SIZE_COLUMNS))[starts].tolist()
        previews = [
            _stretch_contrast(
                _add(parts[start:end])[2]
                / np.outer(_total(*size[:2]), _total(*size[2:]))
            )
            for start, end, size in zip(starts, [*starts[1:], len(parts)], sizes)
        ]
        lows, highs, levels = zip(*previews)
        rasters = batch.select([*keys, "preview_height", "preview_width"]).take(starts)
        means = [image.mean() for image in levels]
        yield append_columns(
            rasters, lo=lows, hi=highs, mean_level=means, levels=list_column(levels)
        )


def _total(size: int, shrunk: int) -> np.ndarray:
    """Return the total filter weight of each preview pixel along one axis."""
    total = np.zeros(shrunk)
    for offset in range(0, size, _PIXELS_PER_CHUNK):
        start, weights = _compute_filter_weights(
            size, shrunk, offset, min(_PIXELS_PER_CHUNK, size - offset)
        )
        total[start : start + len(weights)] += weights.sum(axis=1)
    return total


def _stretch_contrast(image: np.ndarray) -> tuple[float, float, np.ndarray]:
    lo, hi = np.quantile(np.repeat(image, CHANNELS), STRETCH_PERCENTILES)
    hi = hi if hi > lo else lo + 1
    return lo, hi, stretch(image, lo, hi).astype(np.int16)
