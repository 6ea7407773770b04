"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Every stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return rows from their input with the schema unchanged. Null text is treated as empty, ids may
be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tideglass.llm.byte_bpe import round_trip
from tideglass.llm.corpus import read_documents, tokenizer_file
from tideglass.llm.exact_dedup import drop_exact_duplicates
from tideglass.llm.mixing import mix_sources
from tideglass.llm.near_dedup import drop_near_duplicates
from tideglass.llm.queries import (
    RANK_FILE,
    TRAINING_MIXTURE,
    token_digests,
    toxicity_model,
)
from tideglass.llm.scratch import ScratchDirectory, write_table
from tideglass.llm.toxicity import drop_toxic
from tideglass.session import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each document at most twice."""
    return mix_sources(docs, TRAINING_MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token ids, token count, and digests of the ids and decoded text."""
    return round_trip(docs, tokenizer_file(RANK_FILE)).select(
        "doc_id", "ids", *token_digests()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``sf_dir``, write the result to a new Parquet directory and return it.

    Each stage is checkpointed to shared storage and read back by the next, so losing an executor
    recomputes at most one stage. The intermediate tables are deleted at the end.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            resolve_output_dir(spark, output_dir, "corpus"),
        )
