"""Test exact deduplication against a reference that groups by the full text."""

import hashlib

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
)
from tideglass.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(8)
    texts = [generator.prose(generator.randint(1, 300)) for _ in range(25)]
    texts += [
        texts[0] + " ",
        texts[0].upper(),
        "a.b.",
        "b.a.",
        "a.b.a.b.",
        "x" * 300_000,
    ]
    texts += ["x" * 299_999 + "y", "." * 5000, "." * 5001]
    return [
        *EDGE_CASE_ROWS,
        (None, texts[1]),
        *enumerate(texts + generator.choices(texts, k=40)),
    ]


def expected_duplicates(rows) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        result.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return result


def test_duplicate_groups_match_reference(spark, rows):
    actual = find_exact_duplicates(with_conflicting_columns(frame(spark, rows)))
    assert to_multiset(actual.collect()) == to_multiset(expected_duplicates(rows))


def test_chunk_hash_collisions_do_not_merge_distinct_texts(spark, rows, as_if_huge):
    actual = find_exact_duplicates(frame(spark, rows), chunk_bytes=2, hash_bits=1)
    assert to_multiset(actual.collect()) == to_multiset(expected_duplicates(rows))


def test_keeps_one_row_per_text_and_preserves_columns(spark, rows):
    docs = with_conflicting_columns(frame(spark, rows))
    deduplicated = drop_exact_duplicates(docs)
    expected = {
        (row[0], row[1] or "")
        for row, result in zip(rows, expected_duplicates(rows))
        if result[3]
    }
    assert deduplicated.columns == docs.columns
    assert to_multiset(
        (row.doc_id, row.text or "", row.key) for row in deduplicated.collect()
    ) == to_multiset((*expected_row, "own key") for expected_row in expected)


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = TextGenerator(3).prose(5000)
    docs = frame(spark, [(0, text), (1, "Something new. " + text)])
    chunks = (
        content_defined_chunks(docs, 500, doc=col("doc_id")).orderBy("place").collect()
    )
    before, after = ([row.chunk for row in chunks if row.doc == doc] for doc in (0, 1))
    assert "".join(before) == text and len(before) > 30
    assert before[2:] == after[len(after) - len(before) + 2 :]


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, [])
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
