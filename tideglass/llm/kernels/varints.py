"""Vectorized varint encoding of non-negative integer lists as compact Arrow columns.

Each list is an ``array<binary>`` of byte *planes*. The first plane holds the lowest seven bits of
every value, plus a continuation bit that is set if the value continues in the next plane.
"""

import numpy as np
import pyarrow as pa

from tideglass.llm.kernels.arrays import concat_ranges
from tideglass.llm.kernels.text import string_bytes
from tideglass.operators.core.arrow import pack_bytes, pack_lists

PACKED_INTEGERS_TYPE = "array<binary>"


def pack_integers(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Varint-encode the lists delimited by ``offsets``, or all values as one list if omitted."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    planes = []
    while not planes or len(values):
        has_more = values > 127
        planes.append(
            pack_bytes(values.astype(np.uint8) | has_more.view(np.uint8) << 7, offsets)
        )
        indices = np.flatnonzero(has_more)
        values = values.take(indices) >> 7
        offsets = np.searchsorted(indices, offsets)
    n_lists = len(offsets) - 1
    by_list = np.arange(len(planes) * n_lists).reshape(len(planes), n_lists).T.ravel()
    return pack_lists(
        pa.concat_arrays(planes).take(by_list), len(planes) * np.arange(n_lists + 1)
    )


def unpack_integers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into flattened values and list offsets."""
    lists = column.combine_chunks()
    n_planes = (
        np.diff(np.asarray(lists.offsets)) if len(lists) else np.zeros(0, np.int64)
    )
    planes = lists.flatten()
    plane_indices = concat_ranges(np.zeros_like(n_planes), n_planes)
    values = np.zeros(0, np.int64)
    for plane_idx in reversed(range(n_planes.max(initial=1))):
        plane, offsets = string_bytes(planes.filter(plane_indices == plane_idx))
        high_bits = values
        values = np.zeros(len(plane), np.int64)
        values[np.flatnonzero(plane > 127)] = high_bits << 7
        values |= plane & 127
    return values, offsets


def _list_starts(count: int, offsets: np.ndarray | None) -> np.ndarray:
    is_start = np.zeros(count + 1, bool)
    is_start[0 if offsets is None else offsets] = True
    return is_start[:-1]


def pack_sorted(
    columns: list[np.ndarray], offsets: np.ndarray | None = None
) -> list[pa.ListArray]:
    """Pack lists of sorted rows, storing deltas where earlier columns match the previous row."""
    reset_mask = _list_starts(len(columns[0]), offsets)
    packed = []
    for column in columns:
        deltas = column - np.roll(column, 1) * ~reset_mask
        packed.append(pack_integers(deltas, offsets))
        reset_mask |= deltas != 0
    return packed


def unpack_sorted(packed: list[pa.ChunkedArray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode the output of :func:`pack_sorted` into columns and list offsets."""
    columns, prefix_changed = [], False
    for column in packed:
        deltas, offsets = unpack_integers(column)
        reset_mask = _list_starts(len(deltas), offsets) | prefix_changed
        sums = np.cumsum(deltas)
        columns.append(sums - np.maximum.accumulate((sums - deltas) * reset_mask))
        prefix_changed = reset_mask | (deltas != 0)
    return columns, offsets


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Pack positive values with long runs, encoding each repeat of the previous value as 0."""
    is_run_start = _list_starts(len(values), offsets) | (values != np.roll(values, 1))
    return pack_integers(values * is_run_start, offsets)


def unpack_runs(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack_runs` into flattened values."""
    values = unpack_integers(column)[0]
    run_starts = np.flatnonzero(values != 0)
    return np.repeat(values[run_starts], np.diff(run_starts, append=len(values)))


def pack_words(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack lists of hashes, floats or other 64-bit values into a plain binary column."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    return pack_bytes(values.view(np.uint8), 8 * offsets)


def unpack_words(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_words` into flattened values and list offsets."""
    data, offsets = string_bytes(column.combine_chunks())
    return data.view(dtype), offsets // 8
