"""Test the pipeline per stage and end to end on a corpus with known toxic and duplicate texts."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, parse_json

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
)
from tests.support import session_settings
from tideglass.llm.corpus import read_documents
from tideglass.operators.core.staging import materialize
from tideglass.session import BROADCAST_BYTES

TOXIC_DOC_IDS = set(range(0, 200, 8))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a corpus where documents 200-209 duplicate 1-10 and 210-219 nearly duplicate 11-20."""
    generator = TextGenerator(20)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    # "zhlob" is a made-up insult that marks a document as toxic.
    texts = [
        generator.line(150) + " zhlob" * 6 * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(200)
    ]
    texts += texts[1:11] + [generator.edited(text, 1) for text in texts[11:21]]
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        frame(spark, rows + [(*row, None) for row in EDGE_CASE_ROWS], "source")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(150)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_stages_produce_expected_rows_and_match_full_run(spark, data_dir, tmp_path):
    docs = read_documents(spark, data_dir)
    columns = docs.columns
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
        assert docs.columns == columns

    assert id_counts[0] - id_counts[1] == Counter(TOXIC_DOC_IDS | {207, 215})
    assert id_counts[1] - id_counts[2] == Counter(
        [1, 2, 3, 4, 5, 6, 7, 9, 10, -7, None, 9003]
    )
    assert id_counts[2] - id_counts[3] == Counter(set(range(210, 220)) - {215})
    assert set(id_counts[4]) <= set(id_counts[3]) and id_counts[
        4
    ].total() == pytest.approx(1.5 * id_counts[3].total(), rel=0.05)

    tokenized = corpus_pipeline.run(spark, data_dir).collect()
    assert all(len(row.ids) == row.n_tokens for row in tokenized)
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in tokenized
    ) == to_multiset(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in docs.collect()
    )


def test_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, [], "source"), data_dir).count() == 0


def test_stages_preserve_map_column_and_long_text_with_broadcast_disabled(
    spark, data_dir
):
    generator = TextGenerator(20)
    long_text = generator.line(200_000)
    short_text = generator.line(150)
    rows = [
        (1, long_text, "a"),
        (2, long_text, "a"),
        (3, f"{long_text} more", "a"),
        *[(4, short_text, "b")] * 2,
    ]
    extra_columns = {
        "meta": create_map(lit("url"), "source"),
        "raw": parse_json(lit("[1]")),
    }
    docs, ids_by_stage = frame(spark, rows, "source").withColumns(extra_columns), []
    with session_settings(spark, {BROADCAST_BYTES: "0"}):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = materialize(stage(spark, docs, data_dir))
            ids_by_stage.append(
                sorted(row.doc_id for row in docs.filter("meta.url = source").collect())
            )
        tokenized = (
            corpus_pipeline.tokenize(spark, docs, data_dir).filter("doc_id = 2").first()
        )
    assert ids_by_stage[:3] == [[1, 2, 3, 4, 4], [2, 3, 4], [2, 4]] and set(
        ids_by_stage[3]
    ) == {2, 4}
    assert tokenized.decoded_sha256 == hashlib.sha256(long_text.encode()).hexdigest()
