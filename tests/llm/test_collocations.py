"""Test the trie, phrase counts and collocations against plain Python references."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    frame,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_table, to_sorted_tuples
from tideglass.llm.collocations import (
    CollocationRule,
    cohesion_score,
    mine_collocations,
)
from tideglass.llm.kernels.hat_trie import HatTrie
from tideglass.llm.kernels.phrase_runs import PhraseCounter
from tideglass.llm.phrase_counts import CountingPlan, count_phrases
from tideglass.llm.queries import phrase_collocations
from tideglass.llm.specifications import COLLOCATIONS

COLUMNS = "lang rank phrase a l r n score".split()

# Force block boundaries inside texts, early trie spills, and three partitioning passes.
LOW_MEMORY_PLAN = CountingPlan(
    partition_bytes=6000, fan_out=3, sampled_share=1, block_words=700, spill_entries=500
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    generator = TextGenerator(12, vocabulary=40)
    languages = ["en", "en", "de", None, "und", "", "a: b+%é"]
    texts = [
        generator.prose(120) + " New York City! new\tyork" * (n % 3) for n in range(60)
    ]
    texts += [
        generator.prose(9000),
        "ha " * 50,
        "É é\x85x a\x00b . , x\vy " * 12,
        "é 🙂.ｚ 🙂." * 11,
    ]
    docs = [*EDGE_CASE_ROWS, *enumerate(texts)]
    return [(*doc, languages[index % len(languages)]) for index, doc in enumerate(docs)]


def reference_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = extract_words(segment, r"[^\x20\x09]+")
            for size in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(size)))
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def reference_collocations(rows: list[tuple], rule: CollocationRule) -> list[tuple]:
    counts = reference_counts(rows, rule.max_words)
    result = []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(
            count for phrase, count in lang_counts.items() if len(phrase) == 1
        )
        candidates = {
            f" {' '.join(phrase)} ": (phrase, count)
            for phrase, count in lang_counts.items()
            if len(phrase) > 1 and count >= rule.min_count
        }
        scored = []
        for padded, (phrase, count) in candidates.items():
            longer_counts = [
                n for other, (_, n) in candidates.items() if padded in other != padded
            ]
            if not any(
                100 * longer_count >= rule.fragment_percent * count
                for longer_count in longer_counts
            ):
                split_counts = [
                    (lang_counts[phrase[:k]], lang_counts[phrase[k:]])
                    for k in range(1, len(phrase))
                ]
                scores = [
                    10**6 * count * count // (left * right)
                    for left, right in split_counts
                ]
                weakest_split = split_counts[scores.index(min(scores))]
                scored.append(
                    (" ".join(phrase), count, *weakest_split, total_words, min(scores))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[: rule.top], 1)]
    return sorted(result)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([2, 8, 100]),
    st.sampled_from([1.1, 1.5, 4.0]),
)
def test_trie_matches_counter_for_any_burst_threshold(seed, burst_entries, skew):
    digits = np.minimum(np.random.default_rng(seed).zipf(skew, (3, 5, 200)), 2**21 - 2)
    batches = digits[0] << 42 | digits[1] << 21 | digits[2] - 1
    trie = HatTrie(3, 21, burst_entries)
    for batch in batches:
        trie.add(batch)
    expected = sorted(Counter(batches.ravel()).items())
    assert len(trie) == len(expected)
    assert list(zip(*trie.spill())) == expected and len(trie) == 0


@pytest.mark.parametrize(
    "max_words, plan", [(3, CountingPlan()), (3, LOW_MEMORY_PLAN), (5, LOW_MEMORY_PLAN)]
)
def test_phrase_counts_match_reference(spark, rows, max_words, plan):
    counts = count_phrases(frame(spark, rows, "lang"), max_words, plan=plan)
    expected = reference_counts(rows, max_words).items()
    assert to_sorted_tuples(counts.phrases, "lang", "phrase", "count") == sorted(
        (lang, " ".join(phrase), count) for (lang, phrase), count in expected
    )


def test_phrases_with_hot_prefix_are_partitioned_by_third_word():
    text = ". ".join(f"of the w{number}" for number in range(3000))
    counter = PhraseCounter(3)
    batch = pa.record_batch({"tag": ["en"], "text": [text]})
    prefixes = pa.Table.from_batches(counter.prefix_counts([batch]))["prefix"]
    (run,) = counter.runs([batch])

    def max_partition_fraction(hot_prefixes: np.ndarray) -> float:
        return max(Counter(run.routes(hot_prefixes) % 20).values()) / len(run.counts)

    assert max_partition_fraction(np.zeros(0, np.uint64)) > 1 / 3
    assert (
        max_partition_fraction(np.sort(np.asarray(prefixes).view(np.uint64))) < 1.2 / 20
    )


@pytest.mark.parametrize(
    "rule", [CollocationRule(top=25), CollocationRule(4, 3, 80), CollocationRule(2, 5)]
)
def test_collocations_match_brute_force(spark, rows, rule, as_if_huge):
    docs = with_conflicting_columns(frame(spark, rows, "lang"))
    assert to_sorted_tuples(
        mine_collocations(docs, rule), *COLUMNS
    ) == reference_collocations(rows, rule)


def test_drops_fragment_at_exact_threshold_and_counts_overlaps(spark):
    text = "a b c." * 10 + "a b." * 10 + "b c." * 11 + "z " * 12
    actual = mine_collocations(frame(spark, [(1, text, None)], "lang"))
    assert to_sorted_tuples(actual, *COLUMNS) == [
        ("und", 1, "z z z", 10, 12, 11, 84, 757_575),
        ("und", 2, "b c", 21, 31, 21, 84, 677_419),
        ("und", 3, "a b c", 10, 20, 21, 84, 238_095),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15 + 1),
        (9 * 10**15, 9 * 10**15, 9 * 10**15),
        (7, 2**62, 2**62),
    ]
    actual = (
        spark.createDataFrame(counts, "a long, l long, r long")
        .select(cohesion_score())
        .collect()
    )
    assert [score for (score,) in actual] == [999_999, 1_000_000, 0]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " .\n", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(frame(spark, rows, "lang")).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(COLLOCATIONS).to_arrow_table()
    assert_same_table(phrase_collocations(spark, sample_dir).toArrow(), expected)
    assert expected.num_rows > 100
