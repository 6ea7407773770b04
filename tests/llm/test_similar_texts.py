"""Test near-duplicate detection for documents and lines against an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
    extract_words,
)
from tests.support import session_settings
from tideglass.llm import linking
from tideglass.llm.kernels.minhash import LshBanding, hamming_distances
from tideglass.llm.kernels.set_bitmaps import candidate_row_mask, set_bitmaps
from tideglass.llm.line_dedup import LineSimilarity, dedup_lines
from tideglass.llm.near_dedup import (
    DocumentSimilarity,
    drop_near_duplicates,
    near_duplicates,
)
from tideglass.llm.prefix_filter import prefix_groups
from tideglass.llm.scratch import ScratchDirectory
from tideglass.session import ROWS_PER_SLICE


def shingles(symbols, width: int) -> set:
    starts = range(max(1, len(symbols) - width + 1) if symbols else 0)
    return {tuple(symbols[start : start + width]) for start in starts}


def find_component_roots(sets: list[set], threshold: str) -> list[int]:
    roots = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and Fraction(
            overlap, len(sets[a]) + len(sets[b]) - overlap
        ) >= Fraction(threshold):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def expected_components(rows, width: int, threshold: str) -> list[tuple]:
    rows = sort_by_id(rows)
    sets = [shingles(extract_words(text), width) for _, text in rows]
    root_ids = [rows[root][0] for root in find_component_roots(sets, threshold)]
    return [
        (row[0], len(shingle_set), root_id, row[0] == root_id)
        for row, shingle_set, root_id in zip(rows, sets, root_ids)
    ]


@pytest.fixture(scope="module")
def documents():
    generator = TextGenerator(10)
    texts = [generator.line(generator.randint(1, 120)) for _ in range(40)]
    base = generator.line(100)
    texts += [generator.edited(base, edits % 6) for edits in range(45)]
    for _ in range(12):
        texts.append(base := generator.edited(base, 1))
    numbered_words = [f"w{number}" for number in range(24)]
    texts += [" ".join(numbered_words[:length]) for length in (15, 19, 22)]
    texts += [
        "Two  WORDS",
        "two\nwords",
        "two words two",
        "É a",
        "é a",
        texts[0].replace(" ", "\t"),
    ]
    long_text = generator.line(60_000)
    texts += [long_text, generator.edited(long_text, 300)]
    generator.shuffle(texts)
    return [*EDGE_CASE_ROWS, (None, texts[0]), *enumerate(texts)]


@pytest.mark.parametrize("width, threshold", [(3, "0.85"), (5, "0.8")])
def test_components_match_all_pairs_reference(spark, documents, width, threshold):
    docs = with_conflicting_columns(frame(spark, documents))
    actual = near_duplicates(docs, DocumentSimilarity(width, float(threshold)))
    assert to_multiset(actual.collect()) == to_multiset(
        expected_components(documents, width, threshold)
    )


def test_splitting_large_groups_into_small_tiles_preserves_components(
    spark, documents, as_if_huge
):
    docs = with_conflicting_columns(frame(spark, documents))
    deduped_df = drop_near_duplicates(docs)
    expected = [
        row[:2] for row in expected_components(set(documents), 5, "0.8") if row[3]
    ]
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, len(shingles(extract_words(row.text), 5)))
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_thousands_of_near_duplicates_form_one_component(spark):
    generator = TextGenerator(11)
    base = generator.line(150)
    rows = [
        (doc_id, f"{generator.edited(base, 1)} {doc_id}") for doc_id in range(5, 3005)
    ]
    actual = near_duplicates(frame(spark, rows)).groupBy("component_id").count()
    assert to_multiset(actual.collect()) == to_multiset([(5, 3000)])


def test_odd_sketches_estimate_high_similarities():
    generator = TextGenerator(12)
    similarity = DocumentSimilarity()
    originals = [generator.line(400) for _ in range(200)]
    texts = originals + [
        generator.edited(text, 1 + i % 8) for i, text in enumerate(originals)
    ]
    sketches = similarity.signatures(pa.array(texts))["sketch"].to_pylist()
    sketch_words = np.array([np.frombuffer(sketch, np.uint64) for sketch in sketches])
    estimates = similarity.estimate(
        hamming_distances(sketch_words, np.arange(200), np.arange(200, 400))
    )
    sets = [shingles(text.split(), 5) for text in texts]
    errors = estimates - [len(a & b) / len(a | b) for a, b in zip(sets, sets[200:])]
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025


def test_lsh_banding_maximises_rows_per_band_for_target_recall():
    assert LshBanding.strictest(144, 0.8, 1e-3) == LshBanding(bands=24, rows=6)
    with pytest.raises(ValueError):
        LshBanding.strictest(4, 0.5, 1e-6)


def expected_texts(rows) -> list[tuple]:
    line_records = [
        (row, line_no, line.strip(" \t\v\f\r").encode().lower().decode())
        for row in sort_by_id(set(rows))
        for line_no, line in enumerate((row[1] or "").split("\n"))
    ]
    roots = find_component_roots(
        [shingles(line, 5) for _, _, line in line_records], "0.8"
    )
    retained_keys = {line_records[root][:2] for root in roots}
    result = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (row, line_no) in retained_keys
        ]
        result.append(
            (
                row[0],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.fixture(scope="module")
def pages():
    generator = TextGenerator(4)
    base_lines = [generator.line(generator.randint(1, 30)) for _ in range(25)]
    footer = generator.line(25)
    lines = [
        *base_lines,
        *generator.choices(base_lines, k=30),
        *(generator.edited(line, 1) for line in base_lines),
    ]
    lines += [generator.edited(footer, edits % 4) for edits in range(40)]
    lines += [
        "",
        "",
        "  ",
        "ok",
        "OK\r",
        " ok",
        "ok!",
        "漢字🙂",
        "漢字🙂",
        "abcdefgh",
        "abcdefghi",
    ]
    lines += [long_line := generator.line(20_000), long_line + " more"]
    generator.shuffle(lines)
    return [
        *EDGE_CASE_ROWS,
        *((i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)),
    ]


def test_line_dedup_keeps_first_line_per_component(spark, pages):
    actual = dedup_lines(with_conflicting_columns(frame(spark, pages)))
    assert to_multiset(actual.collect()) == to_multiset(expected_texts(pages))


def test_line_dedup_with_small_tiles_and_salted_joins(spark, pages, as_if_huge):
    actual = dedup_lines(frame(spark, pages), LineSimilarity(miss_chance=1e-6))
    assert to_multiset(actual.collect()) == to_multiset(expected_texts(pages))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert to_multiset(near_duplicates(frame(spark, rows)).collect()) == to_multiset(
        (doc_id, 0, doc_id, True) for doc_id, _ in rows
    )
    assert to_multiset(dedup_lines(frame(spark, rows)).collect()) == to_multiset(
        expected_texts(rows)
    )


def templated_pages(count: int, suffix_lengths: range) -> list[tuple[int, str]]:
    """Generate pages with 150 words of shared boilerplate followed by words unique to each page."""
    generator = TextGenerator(count)
    boilerplate = generator.line(150)
    suffixes = (
        " ".join(f"p{n}w{k}" for k in range(generator.choice(suffix_lengths)))
        for n in range(count)
    )
    return [
        (doc_id, f"{boilerplate} {suffix}") for doc_id, suffix in enumerate(suffixes)
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_every_similar_pair_shares_a_prefix_group(spark, threshold):
    generator = TextGenerator(14, vocabulary=12)
    rows = [(node, generator.line(generator.randint(1, 14))) for node in range(300)]
    texts = frame(spark, rows).selectExpr(
        "doc_id AS node", "doc_id AS component", "text"
    )
    with ScratchDirectory(spark, "prefixes") as scratch:
        memberships_df = prefix_groups(
            texts, DocumentSimilarity(1).hashes, Fraction(threshold), scratch
        )
        pivots = [set() for _ in rows]
        for pivot, node in memberships_df.collect():
            pivots[node].add(pivot)
    sets = [set(text.split()) for _, text in rows]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50 and all(
        pivots[a] & pivots[b] for a, b in similar_pairs
    )


def test_templated_pages_match_reference_with_few_cross_slice_comparisons(
    spark, monkeypatch
):
    rows = templated_pages(500, range(5, 60))
    rows += [(1000 + doc_id, f"{text} again") for doc_id, text in rows[::10]]
    cross_slice_counts = []
    original_forests = linking._forests

    def forests_spy(texts, similarity):
        cross_slice_counts.append(texts.filter("low <> high").count())
        return original_forests(texts, similarity)

    monkeypatch.setattr(linking, "_forests", forests_spy)
    with session_settings(spark, {ROWS_PER_SLICE: "200"}):
        actual = near_duplicates(
            frame(spark, rows), DocumentSimilarity(3, 0.85)
        ).collect()
    assert to_multiset(actual) == to_multiset(expected_components(rows, 3, "0.85"))
    assert sum(cross_slice_counts) < len(rows) / 5


def test_dissimilar_texts_in_large_group_are_pruned_before_tiling(spark, monkeypatch):
    generator = TextGenerator(15, vocabulary=300)
    lines = [generator.line(60) for _ in range(1000)]
    lines += [f"{line} too" for line in lines[:10]]
    texts = frame(spark, list(enumerate(lines))).withColumnRenamed("doc_id", "node")
    groups = texts.selectExpr("0L AS pivot", "node", "1L AS shared")
    tiled_row_counts = []
    original_forests = linking._forests

    def forests_spy(texts, similarity):
        tiled_row_counts.append(texts.count())
        return original_forests(texts, similarity)

    monkeypatch.setattr(linking, "_forests", forests_spy)
    with ScratchDirectory(spark, "strangers") as scratch:
        components_df = linking.find_similarity_components(
            groups, lambda nodes: texts.join(nodes, "node"), LineSimilarity(), scratch
        )
        component_by_node = dict(components_df.collect())
    assert len(component_by_node) == 20 and len(set(component_by_node.values())) == 10
    assert all(
        component_by_node[node] == component_by_node[1000 + node] for node in range(10)
    )
    assert sum(tiled_row_counts) < 50


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_mixed_width_bitmaps_have_no_false_negatives_and_few_false_positives(threshold):
    generator = TextGenerator(16)
    similarity = LineSimilarity()
    lengths = [*range(9, 700, 5), 5124]
    lines = [
        "".join(generator.choices(ascii_lowercase, k=length)) for length in lengths
    ]
    truncated = [
        line[: 4 + (len(line) - 4) * generator.choice([2, 3, 4, 5]) // 5]
        for line in lines
    ]
    batches = map(pa.array, (lines, truncated[:3], truncated[3:]))
    batch_bitmaps = [set_bitmaps(*similarity.hashes(batch)) for batch in batches]
    sizes, bitmap_words, _ = map(np.concatenate, zip(*batch_bitmaps))
    tile_ids = np.tile(np.arange(len(lines)) % 3, 2)
    component_ids = np.array(
        [generator.choice([-1, -2, row]) for row in range(len(tile_ids))]
    )
    sets = [shingles(line, 5) for line in lines + truncated]
    has_match = np.zeros(len(tile_ids), bool)
    for a, b in combinations(range(len(sets)), 2):
        if tile_ids[a] == tile_ids[b] and component_ids[a] != component_ids[b]:
            jaccard = Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            has_match[[a, b]] |= jaccard >= Fraction(threshold)
    is_candidate = candidate_row_mask(
        tile_ids, component_ids, sizes, bitmap_words, Fraction(threshold)
    )
    assert sizes.tolist() == list(map(len, sets))
    assert has_match.sum() > 20 and is_candidate[has_match].all()
    assert threshold == "0.3" or is_candidate[~has_match].mean() < 0.05


@pytest.mark.parametrize("length", [9, 14, 44, 204])
def test_lines_at_similarity_threshold_share_an_lsh_band(length):
    generator = TextGenerator(length)
    similarity = LineSimilarity()
    lines = ["".join(generator.choices(ascii_lowercase, k=length)) for _ in range(4000)]
    truncated = [line[: 4 + (length - 4) * 4 // 5] for line in lines]
    original_bands, truncated_bands = (
        np.frombuffer(b"".join(similarity.bands(pa.array(batch)).to_pylist()), np.int64)
        for batch in (lines, truncated)
    )
    assert (original_bands == truncated_bands).reshape(len(lines), -1).any(
        axis=1
    ).mean() > 0.995
