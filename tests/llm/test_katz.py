"""Test Katz backoff against a dict-based reference model that is verified to be normalised."""

import math
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    frame,
    with_conflicting_columns,
    extract_words,
)
from tideglass.llm.katz import blocks, shards
from tideglass.llm.katz.blocks import Block
from tideglass.llm.katz.model import KatzModel, fit_and_score
from tideglass.llm.katz.orders import NgramOrder
from tideglass.llm.kernels.varints import pack_sorted, unpack_integers, unpack_sorted

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.having = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = [*[START] * (self.order - 1), *extract_words(text), END]
        ends = range(self.order - 1, len(tokens))
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end]) for end in ends
        ]

    def ratio(self, context_len: int, count: int) -> float:
        n1 = self.having[context_len, 1]
        n6 = self.having[context_len, 6]
        if count > 5 or 6 * n6 >= n1:
            return 1
        adjusted = (
            (count + 1)
            * self.having[context_len, count + 1]
            / self.having[context_len, count]
        )
        ratio = (adjusted / count - 6 * n6 / n1) / (1 - 6 * n6 / n1)
        return ratio if 0 < ratio <= 1 else 1

    def seen(self, context: tuple) -> dict[str, float]:
        counts = self.after.get(context, {})
        discounted = {
            word: count * self.ratio(len(context), count)
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context: tuple) -> float:
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return 1 - sum(self.seen(()).values())
        return self.weight(context) * self.probability(context[1:], word)

    def scores(self, text: str | None) -> tuple:
        ngrams = self.events(text)
        counts = self.after.get((), Counter())
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            sum(math.log10((counts[word] + 1) / smoothed_total) for _, word in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(scores_df, rows, reference: ReferenceKatzModel) -> None:
    def sort_results(results):
        return sorted((str(doc_id), *metrics) for doc_id, *metrics in results)

    expected = sort_results((doc_id, *reference.scores(text)) for doc_id, text in rows)
    for row, expected_row in zip(
        sort_results(scores_df.collect()), expected, strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(5)
    texts = [generator.line(generator.randint(0, 80)) for _ in range(100)]
    texts += ["Always the SAME words"] * 400 + [
        "always different",
        "the same thing",
        "la " * 50_000,
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, 4)]


def training_texts(rows) -> list[str | None]:
    return [text for doc_id, text in rows if doc_id is not None and doc_id % 4]


def test_reference_model_probabilities_sum_to_one(rows):
    reference = ReferenceKatzModel(training_texts(rows), 3)
    for context in [
        *list(reference.after)[::150],
        ("always", "the"),
        ("never", "seen"),
        (START, START),
    ]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order, shard_size", [(1, 10**6), (3, 10**6), (4, 2000)])
def test_scores_match_reference_across_shard_sizes(
    spark, rows, tmp_path, order, shard_size
):
    docs = with_conflicting_columns(frame(spark, rows))
    model, scores_df = fit_and_score(
        docs, str(tmp_path), col("doc_id") % 4 != 0, order, shard_size
    )
    reference = ReferenceKatzModel(training_texts(rows), order)
    assert (model.tokens, model.words) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )
    assert_scores(scores_df, rows, reference)


def test_saved_model_scores_new_documents(spark, rows, tmp_path):
    model_dir = str(tmp_path / "the model's folder")
    fit_and_score(frame(spark, rows[:-1]), model_dir, order=2, shard_size=1000)
    new_rows = [
        (1, TextGenerator(5).line(300)),
        (2, "always new words, always wordy, always the end"),
    ]
    reference = ReferenceKatzModel([text for _, text in rows[:-1]], 2)
    assert_scores(
        KatzModel.load(spark, model_dir).score(frame(spark, new_rows)),
        new_rows,
        reference,
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_are_zero_without_training_rows(spark, rows, tmp_path):
    _, scores_df = fit_and_score(frame(spark, rows), str(tmp_path), lit(False), order=2)
    assert_scores(scores_df, rows, ReferenceKatzModel([], 2))


def test_count_packets_peak_memory_is_under_90_bytes_per_token():
    n_tokens = 1_000_000
    documents = pa.record_batch(
        {"doc_id": [1], "train": [True], "n_tokens": [n_tokens]}
    )
    hashes = np.append(
        np.random.default_rng(5).integers(1, 5000, n_tokens - 1), 0
    ).astype(np.uint64)
    block = Block(pa.table(blocks._build_hashed_block(0, (documents,), (hashes,))))
    unigrams = NgramOrder(1, 1, 1, n_tokens).discounted([0] * 6)
    requests = block.word_packets(unigrams)
    responses = shards.word_answers(requests, shards.counted_words(requests), unigrams)
    row = block.with_words(responses, unigrams, n_tokens, 5000)

    tracemalloc.start()
    try:
        packets = Block(row).count_packets(NgramOrder(2, 100, 1, n_tokens), n_tokens)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert packets["shard"].to_pylist() == list(range(100))
    assert (unpack_integers(packets["counts"])[0] >> 1).sum() == n_tokens
    assert peak_bytes < 90 * n_tokens


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**40)), max_size=9),
        max_size=5,
    )
)
def test_pack_sorted_round_trip(groups):
    rows = np.array(
        [row for group in groups for row in sorted(group)], np.int64
    ).reshape(-1, 2)
    offsets = np.cumsum([0, *map(len, groups)])
    packed = [
        pa.chunked_array([column]) for column in pack_sorted(list(rows.T), offsets)
    ]
    columns, unpacked_offsets = unpack_sorted(packed)
    assert np.array_equal(columns, rows.T) and np.array_equal(unpacked_offsets, offsets)
