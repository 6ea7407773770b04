"""Class-conditional byte-level Kneser-Ney language models for words.

Each word is left-padded with spaces and terminated by a space. An n-gram of up to eight bytes is
packed into one integer, with the predicted byte in the lowest position. Dropping the lowest byte
gives the n-gram's context, and dropping the highest gives its backoff n-gram.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tideglass.llm.kernels.arrays import (
    find,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tideglass.llm.kernels.text import LOW_BYTE_MASKS, string_bytes

_ALPHABET_SIZE = 256
_BITS_PER_BYTE = np.uint64(8)


class NgramLevel(NamedTuple):
    """The sorted observed n-grams and contexts of one order, with their natural-log weights.

    The highest order has one weight column per class; lower orders have a single shared column.
    """

    grams: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def word_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each word, and the per-word offsets."""
    data, offsets = string_bytes(words)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + 8 * np.arange(1, len(words) + 1)
    padded = np.full(len(data) + 8 * len(words) + 8, ord(" "), np.uint8)
    padded[concat_ranges(starts, lengths)] = data
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    ngrams = windows[concat_ranges(starts - 7, lengths + 1)].astype(np.uint64)
    return ngrams & LOW_BYTE_MASKS[order], lengths_to_offsets(lengths + 1)


def marginalize_counts(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate counts to a lower order, returning the sorted observed n-grams and their counts."""
    observed = counts.any(axis=1)
    suffixes, inverse = np.unique(
        ngrams[observed] & LOW_BYTE_MASKS[order], return_inverse=True
    )
    return suffixes, np.stack(
        [
            np.bincount(inverse, column).astype(np.int32)
            for column in counts[observed].T
        ],
        1,
    )


def estimate(
    ngrams: np.ndarray, counts: np.ndarray, order: int, *strengths: float
) -> list[NgramLevel]:
    """Estimate the levels from order 1 up, given sorted n-grams and a ``counts`` column per class.

    Each class discounts its own counts and interpolates with a shared Kneser-Ney model built from
    the pooled counts (pooled continuation counts at lower orders). A smoothing strength is added to
    each class's backoff mass, so classes differ only in contexts with enough observations.
    With multiple ``strengths``, the highest level's columns are ordered by strength, then class.
    """
    tables = [(ngrams, counts.sum(axis=1))]
    for lower_order in range(order - 1, 0, -1):
        tables.insert(
            0, np.unique(tables[0][0] & LOW_BYTE_MASKS[lower_order], return_counts=True)
        )

    levels: list[NgramLevel] = []
    for lower_order, (level_ngrams, pooled_counts) in enumerate(tables):
        base_probs = np.exp(
            log_probabilities(levels, level_ngrams & LOW_BYTE_MASKS[lower_order])
        )[:, 0]
        levels.append(
            _build_interpolated_level(
                level_ngrams, pooled_counts, base_probs, strength=0.0
            )
        )

    shared_level = levels.pop()
    base_probs = np.exp(shared_level.log_probability[:, 0])
    class_levels = [
        _build_interpolated_level(ngrams, column, base_probs, strength)
        for strength in strengths
        for column in counts.T
    ]
    class_log_probs = np.hstack([level.log_probability for level in class_levels])
    class_log_backoff = np.hstack([level.log_backoff for level in class_levels])
    return [
        *levels,
        NgramLevel(
            ngrams,
            class_log_probs,
            shared_level.contexts,
            class_log_backoff + shared_level.log_backoff,
        ),
    ]


def _build_interpolated_level(
    ngrams: np.ndarray, counts: np.ndarray, base_probs: np.ndarray, strength: float
) -> NgramLevel:
    n1 = np.sum(counts == 1) + 1
    n2 = np.sum(counts == 2) + 1
    discounts = np.minimum(counts, n1 / (n1 + 2 * n2))
    offsets = run_offsets(ngrams >> _BITS_PER_BYTE)
    context_idx = parent_indices(offsets)
    totals = list_sums(counts, offsets) + strength
    backoff = (list_sums(discounts, offsets) + strength) / totals
    probs = (counts - discounts) / totals[context_idx] + backoff[
        context_idx
    ] * base_probs
    contexts = ngrams[offsets[:-1]] >> _BITS_PER_BYTE
    return NgramLevel(
        ngrams, np.log(probs)[:, None], contexts, np.log(backoff)[:, None]
    )


def log_probabilities(levels: list[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the per-class log probability of each n-gram's last byte given its context."""
    if not levels:
        return np.full((len(ngrams), 1), -np.log(_ALPHABET_SIZE))
    *lower_levels, (level_ngrams, log_probability, contexts, log_backoff) = levels
    result = np.empty((len(ngrams), log_probability.shape[1]))
    ngram_idx = find(level_ngrams, ngrams)
    result[ngram_idx >= 0] = log_probability[ngram_idx[ngram_idx >= 0]]
    unseen = np.flatnonzero(ngram_idx < 0)
    result[unseen] = log_probabilities(
        lower_levels, ngrams[unseen] & LOW_BYTE_MASKS[len(lower_levels)]
    )
    context_idx = find(contexts, ngrams[unseen] >> _BITS_PER_BYTE)
    result[unseen[context_idx >= 0]] += log_backoff[context_idx[context_idx >= 0]]
    return result


def word_log_likelihoods(levels: list[NgramLevel], words: pa.Array) -> np.ndarray:
    """Return log-likelihoods with one row per class and one column per word."""
    ngrams, offsets = word_ngrams(words, len(levels))
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return np.stack(
        [
            list_sums(column[inverse], offsets)
            for column in log_probabilities(levels, distinct).T
        ]
    )
