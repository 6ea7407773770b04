"""Test source mixing against an iterative reference allocation of per-source targets."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
    extract_words,
)
from tideglass.llm.mixing import Mixture, mix_sources, plan_mix

MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_copies=2)


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(3)
    sources = generator.choices(
        ["web", "Books", "code", "äther", "news", None], [9, 1, 3, 2, 4, 2], k=400
    )
    rows = [
        (doc_id, generator.line(1 + int(generator.lognormvariate(3, 1))), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (500, "w " * 30_000, "web"),
        (501, "", "silent"),
        *[(502, "a b c d e", "news")] * 40,
    ]
    return rows + [(*row, "code") for row in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(
        with_conflicting_columns(frame(spark, rows, "source")), MIXTURE
    ).collect()


def expected_source_targets(
    rows, weights: dict | None = None, volume=1.5, max_copies=2
) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, volume * sum(sizes.values())
    while True:
        uncapped = {
            source: weights.get(source, 1)
            for source in sources
            if source not in targets
        }
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped_targets = {
            source: max_copies * sizes[source]
            for source in uncapped
            if allocations[source] > max_copies * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, budget = targets | capped_targets, budget - sum(
            capped_targets.values()
        )


def test_sizes_and_targets_match_reference(rows, plan):
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in plan
    ) == to_multiset(
        (doc_id, source, len(extract_words(text))) for doc_id, text, source in rows
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_source_targets(rows)
    )


def test_rates_are_exponential_in_size_and_meet_targets(rows, plan):
    for source, target in expected_source_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=2e-6
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-300 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_are_rounded_rates_and_approximate_targets(rows, plan):
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    assert all(row.copies == 1 for row in plan if row.size == 0)
    for source, target in expected_source_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        abs_error = abs(sum(row.copies * row.size for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2
        assert source == "web" or abs_error <= 0.01 * target


def test_mix_matches_plan_regardless_of_row_order(spark, rows, plan, as_if_huge):
    docs = with_conflicting_columns(frame(spark, rows[::-1], "source"))
    mixed_df = mix_sources(docs, MIXTURE)
    assert mixed_df.columns == docs.columns
    assert to_multiset(
        (row.doc_id, len(extract_words(row.text)), row.copies)
        for row in mixed_df.collect()
    ) == to_multiset(
        (row.doc_id, row.size, "own copies") for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize("volume, limit", [(0.05, 1), (5, 3)])
def test_named_weights_with_small_or_unreachable_volume(spark, rows, volume, limit):
    weights = {"web": 0.5, None: 4}
    actual = plan_mix(
        frame(spark, rows, "source"), Mixture(weights, volume, limit)
    ).collect()
    targets = expected_source_targets(rows, weights, volume, limit)
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert sum(row.rate * row.size for row in actual) == pytest.approx(
        sum(targets.values()), rel=2e-6
    )
    assert max(row.copies for row in actual) == limit


def test_handles_empty_input_and_rejects_zero_weight(spark):
    assert mix_sources(frame(spark, [], "source"), MIXTURE).count() == 0
    with pytest.raises(ValueError):
        Mixture(weights=(1, 0))
