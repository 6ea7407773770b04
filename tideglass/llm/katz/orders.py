"""Discounting and shard assignment for the n-grams of one order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tideglass.llm.kernels.arrays import GOLDEN_GAMMA

# Counts above this threshold are considered reliable and aren't discounted, as in Katz's paper.
DISCOUNT_THRESHOLD = 5
SMALL_COUNTS = range(1, DISCOUNT_THRESHOLD + 2)


@dataclass(frozen=True)
class NgramOrder:
    """Discounts and partitioning for the table of ``n``-grams.

    Each n-gram is a row of word ids: the context in reverse order, then the predicted word.

    A count is stored as a *code*: twice the count, plus 1 if nothing was discounted in its context.
    Such a context gets one extra occurrence instead, so that no word has zero probability after it.

    ``freed[r]`` is the Good-Turing discount subtracted from a count of r, and ``freed_in_all`` is
    the total discount over the table. A context is split into one part per ``part_tokens``
    occurrences. Shards are stored in ``buckets``, each processed by one task.
    """

    n: int
    shards: int
    buckets: int
    part_tokens: int
    freed: Sequence[float] = ()
    freed_in_all: float = 0.0

    @property
    def id_columns(self) -> list[str]:
        return [f"id{index}" for index in range(self.n)]

    def discounted(self, frequencies: Sequence[int]) -> Self:
        """Return a copy with discounts computed from the count-of-counts for ``SMALL_COUNTS``.

        A count is left undiscounted if sparse data gives it a ratio outside (0, 1].
        """
        freq = dict(zip(SMALL_COUNTS, frequencies))
        cutoff_mass = (DISCOUNT_THRESHOLD + 1) * freq[DISCOUNT_THRESHOLD + 1]
        discounts = [0.0] * (DISCOUNT_THRESHOLD + 2)
        for count in range(1, DISCOUNT_THRESHOLD + 1):
            if freq[count] and cutoff_mass < freq[1]:
                good_turing = (count + 1) * freq[count + 1] / (count * freq[count])
                ratio = (good_turing - cutoff_mass / freq[1]) / (
                    1 - cutoff_mass / freq[1]
                )
                discounts[count] = count * (1 - ratio) if 0 < ratio <= 1 else 0.0
        total_discount = sum(discounts[count] * freq[count] for count in SMALL_COUNTS)
        return replace(self, freed=tuple(discounts), freed_in_all=total_discount)

    def freed_from(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.freed, counts, mode="clip")

    def probability(self, codes: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        """Return the discounted probability of seen n-grams, given their context ``totals``."""
        counts = codes >> 1
        return (counts - self.freed_from(counts)) / (totals + (codes & 1))

    def parts(self, totals: np.ndarray) -> np.ndarray:
        """Return the number of consecutive shards each context is split across."""
        return np.clip(-(-totals // self.part_tokens), 1, self.shards)

    def first_shard(self, contexts: list[np.ndarray]) -> np.ndarray:
        return _hash_partition(contexts, self.shards)

    def shard_of(self, ngrams: list[np.ndarray], totals: np.ndarray) -> np.ndarray:
        shard = self.first_shard(ngrams[:-1])
        split_indices = np.flatnonzero(totals > self.part_tokens)
        salt = _hash_partition(
            [ngrams[-1][split_indices]], self.parts(totals[split_indices])
        )
        shard[split_indices] = (shard[split_indices] + salt) % self.shards
        return shard


def _hash_partition(
    columns: list[np.ndarray], n_partitions: np.ndarray | int
) -> np.ndarray:
    """Assign each row a partition id below ``n_partitions`` using multiplicative hashing."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes *= GOLDEN_GAMMA
    return (hashes >> np.uint64(32)).view(np.int64) * n_partitions >> 32


def backoff_mass(
    discounts: np.ndarray | float, totals: np.ndarray | int
) -> np.ndarray | float:
    """Return the probability mass each context reserves for words never seen after it."""
    return (discounts + (discounts == 0)) / (totals + (discounts == 0))


def count_of_counts(counts: np.ndarray) -> list[int]:
    """Return how often each value in ``SMALL_COUNTS`` occurs in ``counts``."""
    return [int(np.count_nonzero(counts == count)) for count in SMALL_COUNTS]
