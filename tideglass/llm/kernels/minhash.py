"""Shingles, MinHash signatures, LSH band keys and parity bitmaps for ragged arrays of symbols."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tideglass.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_keys,
    generate_seeds,
)
from tideglass.operators.core.arrow import pack_bytes

_EMPTY_BIN_HASH = np.uint32(2**32 - 1)
_DENSIFICATION_ATTEMPTS = 8


def _shingles(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return all sliding windows as columns, a mask of the valid ones, and their per-list offsets.

    A window is valid if it lies within one list. Non-empty lists shorter than ``width`` are
    zero-padded to one full window.
    """
    lengths = np.diff(offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    symbols = np.insert(symbols, np.repeat(offsets[1:], padded_lengths - lengths), 0)
    valid = np.ones(len(symbols), bool)
    for from_end in range(1, width):
        valid[np.cumsum(padded_lengths)[padded_lengths > 0] - from_end] = False
    n_windows = max(0, len(symbols) - width + 1)
    columns = [symbols[shift : shift + n_windows] for shift in range(width)]
    return (
        columns,
        valid[:n_windows],
        lengths_to_offsets(np.maximum(0, padded_lengths - width + 1)),
    )


def shingle_hashes(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash, in the symbols' unsigned dtype, and the per-list offsets."""
    columns, valid, offsets = _shingles(symbols, offsets, width)
    hashes = np.zeros(len(valid), symbols.dtype)
    multiplier = GOLDEN_GAMMA.astype(symbols.dtype)
    for column in columns:
        hashes += column
        hashes *= multiplier
        hashes ^= hashes >> 4 * symbols.itemsize - 1
    return hashes[valid], offsets


def shingle_ids(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingle_hashes`, but return collision-free ids instead of hashes."""
    columns, valid, offsets = _shingles(symbols + 1, offsets, width)
    return row_keys(columns)[valid], offsets


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return each list's minimum hash, with one row per permutation. Empty lists get 0."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    values = hashes.astype(np.uint32) | 1
    min_hashes = np.empty((n_samples, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        min_hashes, generate_seeds(n_samples).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((n_samples, len(non_empty)), np.uint32)
    signatures[:, non_empty] = min_hashes
    return signatures


def one_permutation_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Like :func:`minhash_signatures` for 32-bit hashes, at the cost of about one permutation.

    Each sample is the minimum hash in its bin. Empty bins are filled from a fixed random sequence
    of other bins (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
    If that fails, which happens only for short lists, the sample falls back to its own permutation.
    """
    lengths = np.diff(offsets)
    min_hashes = np.full((n_samples, len(lengths)), _EMPTY_BIN_HASH)
    flat_idx = ((hashes >> 16) * n_samples >> 16) * len(lengths)
    flat_idx += np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
    np.minimum.at(min_hashes.ravel(), flat_idx, hashes)
    signatures = min_hashes
    for source_bins in generate_seeds(_DENSIFICATION_ATTEMPTS * n_samples, 3).reshape(
        -1, n_samples
    ) % np.uint64(n_samples):
        candidates = min_hashes.take(source_bins, axis=0)
        candidates |= (signatures != _EMPTY_BIN_HASH) * _EMPTY_BIN_HASH
        signatures = np.minimum(signatures, candidates, out=candidates)

    incomplete = np.flatnonzero((signatures == _EMPTY_BIN_HASH).any(axis=0))
    fallback_hashes = hashes.take(
        concat_ranges(offsets[incomplete], lengths[incomplete])
    )
    fallback = minhash_signatures(
        fallback_hashes, lengths_to_offsets(lengths[incomplete]), n_samples
    )
    signatures[:, incomplete] = np.where(
        signatures[:, incomplete] == _EMPTY_BIN_HASH,
        fallback,
        signatures[:, incomplete],
    )
    return signatures


def parity_bitmaps(
    list_idx: np.ndarray, hashes: np.ndarray, n_lists: int, n_bits: int
) -> np.ndarray:
    """Build one bitmap per list as a row of 64-bit words, toggling one bit for each hash."""
    bit_idx = list_idx * n_bits + (hashes % np.uint64(n_bits)).astype(np.int64)
    parity = (
        np.bincount(bit_idx.ravel(), minlength=n_lists * n_bits).astype(np.uint8) & 1
    )
    return np.packbits(parity).view(np.uint64).reshape(n_lists, n_bits // 64)


def hamming_distances(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance (popcount of the XOR) for each pair of rows."""
    return np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1, dtype=np.int64)


def matrix_to_binary_array(words: np.ndarray) -> pa.Array:
    """Convert a matrix of 64-bit words to a binary column with one value per row."""
    return pack_bytes(
        words.ravel().view(np.uint8), 8 * words.shape[1] * np.arange(len(words) + 1)
    )


class LshBanding(NamedTuple):
    """LSH banding scheme: two sets are candidates if all ``rows`` samples of any band match."""

    bands: int
    rows: int

    @classmethod
    def strictest(
        cls, n_samples: int, threshold: float, max_false_negative_rate: float
    ) -> Self:
        """Choose the most rows per band that meet the false negative limit at the threshold."""
        for rows in range(n_samples, 0, -1):
            if (1 - threshold**rows) ** (n_samples // rows) <= max_false_negative_rate:
                return cls(n_samples // rows, rows)
        raise ValueError(
            f"{n_samples} samples are too few for this threshold and chance"
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return 64-bit band keys with one row per set and one column per band."""
        keys = np.repeat(
            generate_seeds(self.bands, 1)[:, None], signatures.shape[1], axis=1
        )
        for row in range(self.rows):
            keys *= GOLDEN_GAMMA
            keys += signatures[row * self.bands : (row + 1) * self.bands]
        return np.ascontiguousarray(mix64(keys).T)
