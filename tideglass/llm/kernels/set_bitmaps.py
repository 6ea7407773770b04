"""Parity bitmaps of sets, used to prune most dissimilar pairs without comparing their elements.

Each element toggles one bit, so the Hamming distance between two bitmaps is a lower bound on the
size of the sets' symmetric difference. A bitmap's width in 64-bit words is a power of two that
grows with the set size. XOR-folding it gives the same set's bitmap at any smaller width.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tideglass.llm.kernels.arrays import (
    factorize_keys,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_keys,
    argsort_rows,
    run_offsets,
    sorted_distinct,
    split_by_weight,
)

_BITS_PER_ELEMENT = 2
_MIN_WORDS = 8
_WORDS_PER_BATCH = 1 << 16


def set_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set sizes, concatenated bitmap words and word offsets for lists of 64-bit hashes."""
    # Replace each hash's high bits with its list index so that one sort deduplicates all lists.
    hash_bits = 63 - len(offsets).bit_length()
    list_prefixes = np.arange(len(offsets)) << hash_bits
    bit_idx = hashes.view(np.int64) & (1 << hash_bits) - 1
    bit_idx |= np.repeat(list_prefixes[:-1], np.diff(offsets))
    bit_idx = sorted_distinct(bit_idx)
    sizes = np.diff(np.searchsorted(bit_idx, list_prefixes))
    widths = _bitmap_widths(sizes)
    word_offsets = lengths_to_offsets(widths)
    bit_idx &= np.repeat(64 * widths - 1, sizes)
    bit_idx += np.repeat(64 * word_offsets[:-1], sizes)
    toggle_counts = np.zeros(64 * word_offsets[-1], np.uint8)
    np.add.at(toggle_counts, bit_idx, np.uint8(1))
    return sizes, np.packbits(toggle_counts & 1).view(np.uint64), word_offsets


def candidate_row_mask(
    tile_ids: np.ndarray,
    component_ids: np.ndarray,
    sizes: np.ndarray,
    words: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the sets that may meet the Jaccard threshold with another set in their tile.

    Pairs with equal ``component_ids`` are already connected and are ignored.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_sizes = -(-sizes * numerator // denominator)
    max_sizes = sizes * denominator // numerator
    order, probe_rows, starts, counts = _find_candidate_ranges(
        tile_ids, component_ids, sizes, min_sizes, max_sizes
    )
    # Compare each set at the width of its smallest possible match, folding wider bitmaps to fit.
    widths = _bitmap_widths(sizes)
    probe_widths = _bitmap_widths(min_sizes[probe_rows])
    is_candidate = np.zeros(len(sizes), bool)
    for width in np.unique(probe_widths):
        probe_idx = np.flatnonzero(probe_widths == width)
        eligible = (widths >= width) & (sizes <= max_sizes[probe_rows[probe_idx]].max())
        bitmaps = _fold_bitmaps(words, widths, eligible, width)
        bitmap_idx = np.cumsum(eligible) - 1
        for left, right in _iter_pair_batches(
            probe_rows[probe_idx],
            starts[probe_idx],
            counts[probe_idx],
            _WORDS_PER_BATCH // width,
        ):
            right = order.take(right)
            diff_bits = bitmaps.take(bitmap_idx.take(left), axis=0)
            diff_bits ^= bitmaps.take(bitmap_idx.take(right), axis=0)
            distances = np.einsum("ij->i", np.bitwise_count(diff_bits), dtype=np.int64)
            size_sums = sizes.take(left) + sizes.take(right)
            candidates = np.flatnonzero(
                distances * (denominator + numerator)
                <= size_sums * (denominator - numerator)
            )
            candidates = candidates[
                component_ids[left[candidates]] != component_ids[right[candidates]]
            ]
            is_candidate[left[candidates]] = is_candidate[right[candidates]] = True
    return is_candidate


def _bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    n_words = np.maximum(_MIN_WORDS, sizes * _BITS_PER_ELEMENT / 64)
    return 1 << np.ceil(np.log2(n_words)).astype(np.int64)


def _fold_bitmaps(
    words: np.ndarray, widths: np.ndarray, mask: np.ndarray, width: int
) -> np.ndarray:
    """XOR-fold each bitmap selected by ``mask`` into a row of ``width`` words."""
    chunks = words.take(
        concat_ranges(lengths_to_offsets(widths)[:-1][mask], widths[mask])
    ).reshape(-1, width)
    return np.bitwise_xor.reduceat(
        chunks, lengths_to_offsets(widths[mask] // width)[:-1]
    )


def _find_candidate_ranges(
    tile_ids: np.ndarray,
    component_ids: np.ndarray,
    sizes: np.ndarray,
    min_sizes: np.ndarray,
    max_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a sort order, the probe rows, and the start and length of their candidate ranges.

    The ranges index into the sort order. Each pair of rows with compatible sizes in a tile is
    covered exactly once, unless both rows belong to the tile's largest component.
    """
    representatives, group_ids = factorize_keys(
        row_keys([tile_ids, factorize_keys(component_ids)[1]])
    )
    groups_by_size = argsort_rows([tile_ids[representatives], np.bincount(group_ids)])
    in_largest = np.isin(
        group_ids, groups_by_size[run_offsets(tile_ids[representatives])[1:] - 1]
    )
    stride = int(max_sizes.max()) + 1
    keys = (2 * tile_ids + in_largest) * stride + sizes
    order = np.argsort(keys)
    keys = keys[order]
    positions = np.flatnonzero(~in_largest[order])
    rows = order[positions]
    other_base = 2 * tile_ids[rows] * stride
    largest_base = (2 * tile_ids[rows] + 1) * stride
    starts = np.concatenate(
        [positions + 1, np.searchsorted(keys, largest_base + min_sizes[rows])]
    )
    stops = np.searchsorted(
        keys,
        np.concatenate([other_base + max_sizes[rows], largest_base + max_sizes[rows]]),
        "right",
    )
    non_empty = stops > starts
    return (
        order,
        np.tile(rows, 2)[non_empty],
        starts[non_empty],
        (stops - starts)[non_empty],
    )


def _iter_pair_batches(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start, stop in split_by_weight(counts, max(1, batch_size)):
        batch = slice(start, stop)
        yield np.repeat(rows[batch], counts[batch]), concat_ranges(
            starts[batch], counts[batch]
        )
