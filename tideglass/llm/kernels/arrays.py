"""Utilities for ragged arrays: many short lists stored as a flat values array plus offsets."""

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def generate_seeds(count: int, stream: int = 0) -> np.ndarray:
    """Generate deterministic pseudorandom 64-bit integers, different for each ``stream``."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(stream << 32))
        * GOLDEN_GAMMA
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list independently of the others. Empty lists sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def split_by_weight(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split into (start, stop) ranges whose weight exceeds ``limit`` by at most their last item."""
    boundaries = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return list(zip(boundaries, boundaries[1:]))


def argsort_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the row indices for a stable lexicographic sort of non-negative columns.

    Sorting plain integers is several times faster than ``argsort``. Starting from the last column,
    each pass packs as many columns as fit into a sort key, with the row's current index in the low
    bits, and then extracts the indices from the sorted keys.
    """
    n_rows = len(columns[0])
    index_bits = n_rows.bit_length()
    sort_indices = None
    remaining = list(columns)
    while remaining:
        keys, used_bits = np.zeros(n_rows, np.int64), 0
        while remaining:
            column_bits = int(remaining[-1].max(initial=0)).bit_length()
            if used_bits and used_bits + column_bits + index_bits > 63:
                break
            keys |= np.left_shift(remaining.pop(), used_bits, dtype=np.int64)
            used_bits += column_bits
        keys = keys if sort_indices is None else keys.take(sort_indices)
        if used_bits + index_bits > 63:
            permutation = np.argsort(keys, kind="stable")
        else:
            keys <<= index_bits
            keys |= np.arange(n_rows)
            keys.sort()
            permutation = np.bitwise_and(keys, (1 << index_bits) - 1, out=keys)
        sort_indices = (
            permutation if sort_indices is None else sort_indices.take(permutation)
        )
    return sort_indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in ascending key order, and each row's dense rank."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    ranks = np.empty(len(keys), np.int64)
    ranks[sort_indices] = np.cumsum(starts) - 1
    return sort_indices[starts], ranks


def row_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Encode rows of non-negative columns as non-negative keys that preserve order and equality."""
    keys = np.zeros(len(columns[0]), np.int64)
    bound = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if bound * base > 1 << 63:
            keys, bound = factorize_keys(keys)[1], len(keys)
        keys *= base
        keys += column
        bound *= base
    return keys
