"""Corpus-side logic: build document blocks, create shard requests and apply the responses."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tideglass.llm.katz.orders import NgramOrder, backoff_mass
from tideglass.llm.kernels.arrays import (
    factorize_keys,
    list_sums,
    lengths_to_offsets,
    argsort_rows,
    run_offsets,
    split_by_weight,
)
from tideglass.llm.kernels.text import (
    split_batches_by_text_size,
    hash_strings,
    split_words,
)
from tideglass.llm.kernels.varints import (
    PACKED_INTEGERS_TYPE,
    pack_integers,
    pack_runs,
    pack_sorted,
    pack_words,
    unpack_integers,
    unpack_sorted,
    unpack_words,
)
from tideglass.operators.core.arrow import pack_lists

# ``tokens`` indexes into the block's word dictionary, which holds hashes at first and ids later.
_DOCUMENTS_SCHEMA = (
    "block bigint, doc_id array<bigint>, train array<boolean>, n_tokens array<bigint>"
)
HASHED_SCHEMA = f"{_DOCUMENTS_SCHEMA}, tokens {PACKED_INTEGERS_TYPE}, n_distinct bigint, hashes binary"
SCORED_SCHEMA = f"{_DOCUMENTS_SCHEMA}, n_known array<bigint>, base_score array<double>, score array<double>"

# Words are never empty, so the empty string's hash can be used for the end-of-document token.
_END_HASH = 0

# Per-token arrays use 32 bits where possible; wider values are processed in batches of this size.
_TOKENS_PER_BATCH = 1 << 16


def numbered_schema(n: int) -> str:
    """Return the schema of blocks scored up to order ``n``, used as input to the next order."""
    code_cols = [f"codes{order}" for order in range(1, n + 1)]
    return ", ".join(
        [
            SCORED_SCHEMA,
            *(
                f"{name} {PACKED_INTEGERS_TYPE}"
                for name in ("tokens", "ids", *code_cols)
            ),
        ]
    )


def hashed_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents into blocks, flushing each once it reaches ``block_tokens`` tokens."""
    block_id = TaskContext.get().partitionId() << 32
    buffer = []
    n_tokens = 0
    for batch in split_batches_by_text_size(batches, min(1 << 20, 4 * block_tokens)):
        words, offsets = split_words(batch.column("text"))
        documents = batch.drop_columns("text").append_column(
            "n_tokens", np.diff(offsets) + 1
        )
        buffer.append(
            (documents, np.insert(hash_strings(words), offsets[1:], _END_HASH))
        )
        if (n_tokens := n_tokens + len(words) + len(batch)) >= block_tokens:
            yield _build_hashed_block(block_id, *zip(*buffer))
            block_id, buffer, n_tokens = block_id + 1, [], 0
    if buffer:
        yield _build_hashed_block(block_id, *zip(*buffer))


def _build_hashed_block(
    block_id: int, doc_batches: tuple, hashes: tuple
) -> pa.RecordBatch:
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    documents = pa.concat_batches(doc_batches)
    return pa.record_batch(
        {
            "block": [block_id],
            **{
                name: _cell(documents.column(name))
                for name in ("doc_id", "train", "n_tokens")
            },
            "tokens": pack_integers(np.asarray(encoded.indices)),
            "n_distinct": [len(encoded.dictionary)],
            "hashes": pack_words(np.asarray(encoded.dictionary)),
        }
    )


def _cell(items: np.ndarray | pa.Array) -> pa.ListArray:
    return pack_lists(items, np.array([0, len(items)]))


class _ShardRouting:
    """The distinct n-grams of selected tokens in request order: by shard, then ascending.

    ``places`` holds the token positions in that order, and ``offsets`` marks the boundaries between
    distinct n-grams.
    """

    def __init__(
        self,
        order: NgramOrder,
        positions: np.ndarray,
        ngrams: list[np.ndarray],
        ids: np.ndarray,
        totals: np.ndarray,
    ):
        """Route ``ngrams``, given as block-local indices into the ascending ``ids``, to shards."""
        shard_ids = np.empty(len(positions), np.int32)
        for batch in _batch_slices(len(positions)):
            shard_ids[batch] = order.shard_of(
                [ids.take(column[batch]) for column in ngrams], totals[batch]
            )
        sort_indices = argsort_rows([shard_ids, *ngrams])
        self._ids = ids
        self._grams = [column.take(sort_indices) for column in ngrams]
        self._shard = shard_ids
        self.places = positions.take(sort_indices)
        del sort_indices
        self.offsets = _downcast(run_offsets(*self._grams))

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram ``offsets`` and each n-gram's shard id, a few shards at a time."""
        shard_offsets = np.searchsorted(
            self.offsets, lengths_to_offsets(np.bincount(self._shard, minlength=1))
        )
        shard_sizes = np.diff(shard_offsets)
        for start, stop in split_by_weight(shard_sizes, _TOKENS_PER_BATCH):
            offsets = self.offsets[
                shard_offsets[start] : shard_offsets[stop] + 1
            ].astype(np.int64)
            yield offsets, np.repeat(np.arange(start, stop), shard_sizes[start:stop])

    def ids(self, offsets: np.ndarray) -> list[np.ndarray]:
        return [self._ids.take(column.take(offsets[:-1])) for column in self._grams]


class Block:
    """One row of a blocks table. In n-gram contexts, the end token doubles as the start token."""

    def __init__(self, row: pa.Table):
        self._row = row
        self._unpacked: dict[str, np.ndarray] = {}
        self.tokens = self._integers("tokens")
        self.lengths = self._listed("n_tokens")
        self.offsets = lengths_to_offsets(self.lengths)

    def word_packets(self, unigrams: NgramOrder) -> pa.Table:
        """Build packets with each distinct word's hash and its count in the training documents."""
        hashes, sort_indices, packet_offsets, headers = self._word_routes(unigrams)
        counts = np.bincount(self.tokens[self._training()], minlength=len(hashes))
        payload = pack_words(hashes[sort_indices], packet_offsets), pack_integers(
            counts[sort_indices], packet_offsets
        )
        return pa.table({**headers, **dict(zip(("hashes", "counts"), payload))})

    def with_words(
        self, responses: pa.Table, unigrams: NgramOrder, tokens: int, words: int
    ) -> pa.Table:
        """Return the block with unigram scores.

        ``tokens`` is the model's total token count and ``words`` is its vocabulary size.
        """
        sort_indices = self._word_routes(unigrams)[1]
        ids, codes = (unpack_integers(responses[name])[0] for name in ("ids", "codes"))
        unique_indices, ranks = factorize_keys(ids)
        remapped_tokens = _restore_order(ranks, sort_indices)[self.tokens]
        ids = ids[unique_indices]
        codes = codes[unique_indices]

        probability = np.full(
            len(codes), backoff_mass(unigrams.freed_in_all, tokens), float
        )
        probability[codes > 0] = unigrams.probability(codes[codes > 0], tokens)
        word_metrics = {
            "n_known": codes > 0,
            "base_score": np.log10(((codes >> 1) + 1) / (tokens + words + 1)),
            "score": np.log10(probability),
        }
        return self._with(
            **{
                name: _cell(list_sums(values[remapped_tokens], self.offsets))
                for name, values in word_metrics.items()
            },
            tokens=pack_integers(remapped_tokens),
            ids=pack_sorted([ids])[0],
            codes1=pack_integers(codes),
        )

    def count_packets(self, order: NgramOrder, tokens: int) -> pa.Table:
        """Build packets of distinct training n-grams with counts and lower-order statistics."""
        totals = self._totals(order.n)
        routes = self._gram_routes(order, self._training(), totals)
        lower_codes, lower_totals = self._below(order.n, tokens)
        tables = []
        for offsets, shards in routes.parts():
            packet_offsets, packets = self._gram_packets(
                order, routes.ids(offsets), shards
            )
            ngram_positions = routes.places.take(offsets[:-1]).astype(np.int64)
            is_split = totals.take(ngram_positions) > order.part_tokens
            packets["counts"] = pack_integers(
                np.diff(offsets) << 1 | is_split, packet_offsets
            )
            packets["lower_codes"] = pack_integers(
                lower_codes.take(ngram_positions), packet_offsets
            )
            packets["lower_totals"] = pack_runs(
                lower_totals[ngram_positions], packet_offsets
            )
            tables.append(pa.table(packets))
        return pa.concat_tables(tables).combine_chunks()

    def question_packets(self, order: NgramOrder) -> pa.Table:
        """Build lookup requests for distinct non-training n-grams, skipping unseen contexts."""
        totals = self._totals(order.n)
        routes = self._gram_routes(order, ~self._training() & (totals > 0), totals)
        tables = [
            pa.table(self._gram_packets(order, routes.ids(offsets), shards)[1])
            for offsets, shards in routes.parts()
        ]
        return pa.concat_tables(tables).combine_chunks()

    def with_answers(
        self, responses: pa.Table, order: NgramOrder, lower: NgramOrder, tokens: int
    ) -> pa.Table:
        """Return the block scored at the next order: one step of the backoff recursion per token.

        For a seen n-gram, its probability replaces the lower-order probability. For an unseen
        n-gram, the lower-order probability is multiplied by the context's backoff weight.
        """
        totals = self._totals(order.n)
        codes, score_deltas = self._answered(responses, order, totals)
        lower_codes, lower_totals = self._below(order.n, tokens)
        for batch in _batch_slices(len(codes)):
            seen = batch.start + np.flatnonzero(codes[batch] > 0)
            lower_probability = lower.probability(lower_codes[seen], lower_totals[seen])
            score_deltas[seen] = np.log10(
                order.probability(codes[seen], totals[seen]) / lower_probability
            )
        score = self._listed("score") + list_sums(score_deltas, self.offsets)
        return self._with(
            score=_cell(score), **{f"codes{order.n}": pack_integers(codes)}
        )

    def _answered(
        self, responses: pa.Table, order: NgramOrder, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's n-gram code and, where the code is 0, its log10 backoff weight."""

        def get_request_order(is_training: bool) -> tuple[bool, np.ndarray, np.ndarray]:
            routes = self._gram_routes(
                order, (self._training() == is_training) & (totals > 0), totals
            )
            return is_training, routes.places, np.diff(routes.offsets)

        requests = get_request_order(True), get_request_order(False)
        codes = np.zeros(len(totals), np.int64)
        log_backoff = np.zeros(len(totals))
        for is_training, positions, counts in requests:
            matching_responses = responses.filter(
                pc.equal(responses["counted"], is_training)
            )
            ngram_codes = _downcast(unpack_integers(matching_responses["codes"])[0])
            weights = np.repeat(
                unpack_words(matching_responses["log_backoff"], float)[0],
                counts[ngram_codes == 0],
            )
            codes[positions] = token_codes = np.repeat(ngram_codes, counts)
            log_backoff[positions[token_codes == 0]] = weights
        return _downcast(codes), log_backoff

    def _integers(self, name: str) -> np.ndarray:
        if name not in self._unpacked:
            self._unpacked[name] = _downcast(unpack_integers(self._row[name])[0])
        return self._unpacked[name]

    def _listed(self, name: str) -> np.ndarray:
        return np.asarray(self._row[name][0].values)

    def _with(self, **columns: pa.Array) -> pa.Table:
        return pa.table(
            {**dict(zip(self._row.column_names, self._row.columns)), **columns}
        )

    def _training(self) -> np.ndarray:
        return np.repeat(self._listed("train"), self.lengths)

    def _previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def _codes(self, n: int) -> np.ndarray:
        """Return the code of the n-gram ending at each token."""
        codes = self._integers(f"codes{n}")
        return codes.take(self.tokens) if n == 1 else codes

    def _totals(self, n: int) -> np.ndarray:
        """Return the training count of each token's context (the preceding n - 1 tokens)."""
        n_training_docs = self._integers("codes1")[self.tokens[-1]] >> 1
        return self._previous(self._codes(n - 1) >> 1, n_training_docs)

    def _below(self, n: int, tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's code and context total at order ``n - 1``."""
        totals = (
            self._totals(n - 1) if n > 2 else np.broadcast_to(tokens, len(self.tokens))
        )
        return self._codes(n - 1), totals

    def _addressed(self, shard_ids: np.ndarray) -> tuple[np.ndarray, dict]:
        """Return packet offsets and headers (shard and block ids) for items sorted by shard."""
        packet_offsets = run_offsets(shard_ids)
        block_ids = np.full(len(packet_offsets) - 1, self._row["block"][0].as_py())
        return packet_offsets, {
            "shard": shard_ids[packet_offsets[:-1]].astype(np.int64),
            "block": block_ids,
        }

    def _word_routes(
        self, unigrams: NgramOrder
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict]:
        hashes = unpack_words(self._row["hashes"], np.int64)[0]
        shard_ids = hashes % unigrams.shards
        sort_indices = argsort_rows([shard_ids])
        return hashes, sort_indices, *self._addressed(shard_ids[sort_indices])

    def _gram_routes(
        self, order: NgramOrder, mask: np.ndarray, totals: np.ndarray
    ) -> _ShardRouting:
        positions = _downcast(np.flatnonzero(mask))
        shifted = self.tokens
        context = []
        for _ in range(order.n - 1):
            shifted = self._previous(shifted, self.tokens[-1])
            context.append(shifted[mask])
        (ids,), _ = unpack_sorted([self._row["ids"]])
        return _ShardRouting(
            order, positions, [*context, self.tokens[mask]], ids, totals[mask]
        )

    def _gram_packets(
        self, order: NgramOrder, ids: list[np.ndarray], shards: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        packet_offsets, headers = self._addressed(shards)
        return packet_offsets, {
            **headers,
            **dict(zip(order.id_columns, pack_sorted(ids, packet_offsets))),
        }


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they can still be doubled without overflow."""
    return values.astype(np.int32) if values.max(initial=0) < 1 << 30 else values


def _batch_slices(n_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _TOKENS_PER_BATCH)
        for start in range(0, n_tokens, _TOKENS_PER_BATCH)
    )


def _restore_order(values: np.ndarray, sort_indices: np.ndarray) -> np.ndarray:
    """Restore the original order of ``values`` by inverting the ``sort_indices`` permutation."""
    restored = np.empty_like(values)
    restored[sort_indices] = values
    return restored
