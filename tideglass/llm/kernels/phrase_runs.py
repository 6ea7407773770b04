"""Sorted runs of phrase counts: spilled from a trie, partitioned by prefix, serialized and merged.

A *term* is a word prefixed with its language tag, as in ``en:word``. Each run stores its own term
dictionary, with 1-based ids assigned in byte order. All runs therefore sort phrases the same way,
and words are never identified by hash alone or through a corpus-wide dictionary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideglass.llm.kernels import arrays, varints
from tideglass.llm.kernels.hat_trie import HatTrie
from tideglass.llm.kernels.text import (
    binary_array,
    split_batches_by_text_size,
    hash_strings,
    dictionary_encode_strings,
    split_words,
    string_bytes,
)
from tideglass.operators.core.arrow import list_column, pack_lists

TAG_DELIMITER = ":"

# Phrases never span a segment delimiter. Word delimiters only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

_ADDS_PER_BLOCK = 4


def _binary_scalar(text: str) -> pa.Scalar:
    return pa.scalar(text.encode(), pa.large_binary())


def _encode_terms(terms: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode terms, returning 1-based ids and the dictionary in byte order."""
    indices, dictionary = dictionary_encode_strings(terms)
    order = np.asarray(pc.sort_indices(dictionary))
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(1, len(order) + 1)
    return ranks[indices], dictionary.take(order)


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray | int, term_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each prefix extended by one term."""
    return arrays.mix64(term_hashes + prefix_hashes)


@dataclass(frozen=True)
class SortedRun:
    """Distinct phrases in ascending order. ``words`` has one row per position, zero-padded."""

    terms: pa.Array
    words: np.ndarray
    counts: np.ndarray

    def routes(self, hot_prefixes: np.ndarray) -> np.ndarray:
        """Return the hash of each phrase's shortest prefix that is not in ``hot_prefixes``."""
        term_hashes = hash_strings(self.terms)
        routing_keys = np.zeros(len(self.counts), np.uint64)
        active = np.arange(len(self.counts))
        for depth, words in enumerate(self.words):
            if depth:
                should_extend = (
                    arrays.find(hot_prefixes, routing_keys[active]) >= 0
                ) & (words[active] > 0)
                active = active[should_extend]
            routing_keys[active] = _extend_prefix_hashes(
                routing_keys[active], term_hashes[words[active] - 1]
            )
        return routing_keys

    def packets(self, partitions: np.ndarray) -> dict[str, pa.Array]:
        """Serialize to columns with one row per partition, each a run with only the terms it uses."""
        order = arrays.argsort_rows([partitions])
        partitions = partitions[order]
        words = self.words.take(order, axis=1)
        offsets = arrays.run_offsets(partitions)
        local_ids = np.zeros(len(self.terms) + 1, words.dtype)
        used_terms = []
        for start, stop in pairwise(offsets):
            partition_words = words[:, start:stop]
            ids = arrays.sorted_distinct(
                np.append(partition_words, partition_words.dtype.type(0))
            )
            local_ids[ids] = np.arange(len(ids))
            partition_words[:] = local_ids[partition_words]
            used_terms.append(ids[1:] - 1)
        term_idx = list_column(used_terms)
        terms = pack_lists(self.terms.take(term_idx.values), term_idx.offsets)
        packed = varints.pack_sorted(list(words), offsets)
        return {
            "partition": pa.array(partitions[offsets[:-1]]),
            "terms": pc.binary_join(terms, _binary_scalar(" ")).cast(pa.binary()),
            "counts": varints.pack_integers(self.counts[order], offsets),
            **{f"words_{position}": column for position, column in enumerate(packed)},
        }

    @staticmethod
    def packet_schema(max_words: int) -> str:
        """Return the DDL schema of the :meth:`packets` output."""
        names = ["counts", *(f"words_{position}" for position in range(max_words))]
        packed_fields = ", ".join(
            f"{name} {varints.PACKED_INTEGERS_TYPE}" for name in names
        )
        return f"partition bigint, terms binary, {packed_fields}"

    @classmethod
    def merged(cls, packets: pa.Table) -> Self:
        """Merge serialized runs into one, summing the counts for each phrase."""
        term_lists = pc.split_pattern(
            packets["terms"].cast(pa.large_binary()).combine_chunks(), " "
        )
        ids, terms = _encode_terms(term_lists.values)
        packed = [
            packets[name] for name in packets.column_names if name.startswith("words_")
        ]
        columns, offsets = varints.unpack_sorted(packed)
        term_offsets = np.repeat(
            np.asarray(term_lists.offsets)[:-1] - 1, np.diff(offsets)
        )
        words = np.stack(
            [ids[column + term_offsets] * (column > 0) for column in columns]
        )
        # Remapping ids preserves each run's order, so the stable sort only has to merge the runs.
        keys = arrays.row_keys(list(words))
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(arrays.run_starts(keys[order]))
        counts, _ = varints.unpack_integers(packets["counts"])
        return cls(
            terms,
            words.take(order[group_starts], axis=1),
            np.add.reduceat(counts[order], group_starts),
        )

    def frequent(self, min_count: int) -> pa.Table:
        """Return the tag, phrase and count of phrases occurring at least ``min_count`` times.

        Each tag also gets a row with an empty phrase that holds its total word count.
        """
        is_unigram = self.words[1] == 0
        tags, _ = self._untagged(self.words[0, is_unigram])
        unigrams = pa.table({"tag": tags, "n": self.counts[is_unigram]})
        totals = unigrams.group_by("tag", use_threads=False).aggregate([("n", "sum")])

        term_ids = self.words[:, self.counts >= min_count].T
        offsets = arrays.lengths_to_offsets(np.count_nonzero(term_ids, axis=1))
        tags, words = self._untagged(term_ids[term_ids > 0])
        phrases = pc.binary_join(pack_lists(words, offsets), " ")
        parts = [
            (totals["tag"], pa.repeat("", len(totals)), totals["n_sum"]),
            (tags.take(offsets[:-1]), phrases, self.counts[self.counts >= min_count]),
        ]
        return pa.concat_tables(
            pa.table(list(part), ["tag", "phrase", "count"]) for part in parts
        )

    def _untagged(self, ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
        parts = pc.split_pattern(
            self.terms.take(ids - 1).cast(pa.string()), TAG_DELIMITER, max_splits=1
        )
        return pc.list_element(parts, 0), pc.list_element(parts, 1)


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases in batches with ``tag`` and ``text`` columns, using bounded memory.

    Word ids are local to a block of ``block_words`` words. The trie is spilled at the end of each
    block, or earlier if it reaches ``spill_entries`` entries.
    """

    max_words: int
    block_words: int = 1 << 19
    spill_entries: int = 3 << 18

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[SortedRun]:
        """Yield sorted runs that together count each phrase occurrence exactly once."""
        trie = HatTrie(self.max_words, self._bits)
        for block, max_lengths in self._blocks(batches):
            ids, terms = _encode_terms(block)
            boundaries = np.linspace(
                0, len(max_lengths), _ADDS_PER_BLOCK + 1, dtype=int
            )
            for start, stop in pairwise(boundaries):
                trie.add(self._phrases(ids, max_lengths, np.arange(start, stop)))
                if len(trie) >= (self.spill_entries if stop < len(max_lengths) else 1):
                    yield self._spilled(trie, terms)

    def prefix_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of how often each ``prefix`` starts a longer phrase.

        Prefixes are hashed as in :meth:`SortedRun.routes`.
        """
        for block, max_lengths in self._blocks(batches):
            term_hashes = hash_strings(block)
            starts = np.arange(len(max_lengths))
            prefix_hashes = np.zeros(len(max_lengths), np.uint64)
            for position in range(self.max_words - 1):
                can_extend = max_lengths[starts] > position + 1
                starts = starts[can_extend]
                prefix_hashes = _extend_prefix_hashes(
                    prefix_hashes[can_extend], term_hashes[starts + position]
                )
                distinct, counts = np.unique(
                    prefix_hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch({"prefix": distinct, "count": counts})

    @property
    def _bits(self) -> int:
        return 63 // self.max_words

    @property
    def _shifts(self) -> np.ndarray:
        return self._bits * np.arange(self.max_words)[::-1]

    def _phrases(
        self, ids: np.ndarray, max_lengths: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the packed keys of the phrases of every length that begin at ``starts``."""
        keys = [np.zeros(len(starts), np.int64)]
        for position, shift in enumerate(self._shifts):
            can_extend = max_lengths[starts] > position
            starts = starts[can_extend]
            keys.append(keys[-1][can_extend] | ids[starts + position] << shift)
        return np.concatenate(keys[1:])

    def _spilled(self, trie: HatTrie, terms: pa.Array) -> SortedRun:
        keys, counts = trie.spill()
        words = [
            (keys >> shift & (1 << self._bits) - 1).astype(np.int32)
            for shift in self._shifts
        ]
        return SortedRun(terms, np.stack(words), counts)

    def _blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield blocks of terms with the maximum phrase length at each start position.

        A block may end mid-text, in which case it overlaps the next to complete its last phrases.
        """
        block_size = min(self.block_words, (1 << self._bits) - 1 - self.max_words)
        size_with_overlap = block_size + self.max_words - 1
        terms = pa.chunked_array([], pa.large_binary())
        max_lengths = np.zeros(0, np.int8)
        for batch in split_batches_by_text_size(batches):
            batch_terms, batch_max_lengths = self._terms(batch)
            terms = pa.chunked_array([*terms.chunks, batch_terms])
            max_lengths = np.append(max_lengths, batch_max_lengths)
            while len(max_lengths) >= size_with_overlap:
                yield terms[:size_with_overlap].combine_chunks(), max_lengths[
                    :block_size
                ]
                terms = terms[block_size:]
                max_lengths = max_lengths[block_size:]
        if len(max_lengths):
            yield terms.combine_chunks(), max_lengths

    def _terms(self, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = string_bytes(batch.column("text"))
        is_delimiter = bytes(code in SEGMENT_DELIMITERS for code in range(256))
        delimiter_idx = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(is_delimiter), bool)
        )
        boundaries = arrays.sorted_distinct(np.append(delimiter_idx, text_offsets))
        words, segment_offsets = split_words(
            binary_array(data, boundaries), SEGMENT_DELIMITERS + WORD_DELIMITERS
        )
        remaining_words = np.repeat(
            segment_offsets[1:], np.diff(segment_offsets)
        ) - np.arange(len(words))
        row_idx = arrays.parent_indices(
            segment_offsets[np.searchsorted(boundaries, text_offsets)]
        )
        tags = batch.column("tag").cast(pa.large_binary()).take(row_idx)
        terms = pc.binary_join_element_wise(tags, words, _binary_scalar(TAG_DELIMITER))
        return terms, np.minimum(remaining_words, self.max_words).astype(np.int8)
