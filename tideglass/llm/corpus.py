"""Corpus table readers and helpers for keying, deduplicating and replicating document rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.ranking import first_per_key
from tideglass.operators.core.staging import materialize_with_totals, size_in_bytes
from tideglass.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REPLICATION_BATCH_SIZE = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which has a ``toxic`` label (1 or 0) for a subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, with one row per turn: conv_id, turn, role and text."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: vec_id, embedding and label."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_cols)


def earliest(key_col: str, *extra_cols: str) -> Column:
    """Aggregate to a struct of the minimum :func:`document_key` and its ``extra_cols``.

    Null ids sort last.
    """
    return F.min(
        struct(col(f"{key_col}.doc_id").isNull().alias("unnamed"), key_col, *extra_cols)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the decimal id's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def deduplicate_by_key(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter the output of :func:`keyed_rows` to one row per retained key.

    ``decisions`` holds a ``kept`` flag and an ``n_rows`` count for each ``key``. Only dropped or
    duplicated keys are joined, which avoids shuffling the texts as long as that set is small.
    """
    affected_keys = decisions.filter(~col("kept") | (col("n_rows") > 1)).select(
        "key", "kept"
    )
    affected_keys, stats = materialize_with_totals(
        affected_keys, size=size_in_bytes(affected_keys), repeated=count_if("kept")
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return size_aware_join(
            keyed_docs,
            keys.select("key"),
            stats["size"],
            ["key"],
            how,
            identifying=True,
        )

    unique_docs = filter_by_keys(affected_keys, "anti")
    if not stats["repeated"]:
        return unique_docs
    duplicate_docs = filter_by_keys(affected_keys.filter("kept"), "semi")
    return unique_docs.unionByName(
        first_per_key(duplicate_docs, ["key"], [xxhash64(to_json("row"))])
    )


def replicate_rows(df: DataFrame, count_col: str = "n_rows") -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive."""
    batch_starts = explode(
        sequence(lit(0), col(count_col) - 1, lit(_REPLICATION_BATCH_SIZE))
    )
    batch = sequence(
        lit(1), least(col(count_col) - col("_done"), lit(_REPLICATION_BATCH_SIZE))
    )
    replicated = df.withColumn("_done", batch_starts).withColumn(
        "_repeat", explode(batch)
    )
    return replicated.drop(count_col, "_done", "_repeat")
