"""Queries that run each operator on a full table in a data directory and report the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    try_sum,
)

from tideglass.llm.byte_bpe import round_trip
from tideglass.llm.chat import chat_digests, format_chats, decode_chats
from tideglass.llm.collocations import mine_collocations
from tideglass.llm.corpus import (
    in_fold,
    read_documents,
    read_embeddings,
    read_labels,
    tokenizer_file,
)
from tideglass.llm.exact_dedup import find_exact_duplicates
from tideglass.llm.katz.model import fit_and_score
from tideglass.llm.licenses import scan_licenses
from tideglass.llm.line_dedup import dedup_lines
from tideglass.llm.mixing import Mixture, plan_mix
from tideglass.llm.near_dedup import DocumentSimilarity, near_duplicates
from tideglass.llm.token_files import TokenStream
from tideglass.llm.toxicity import SAMPLE_BYTES, THRESHOLD, ToxicityModel, fit_toxicity
from tideglass.llm.vector_codes import compress_vectors
from tideglass.operators.core.joins import lookup_join
from tideglass.session import resolve_output_dir

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_copies=2)
NEAR_DUPLICATE_SIMILARITY = DocumentSimilarity(shingle_words=3, threshold=0.85)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe explicit mentions of a
    license name. ``labels`` also includes template matches. ``score`` is the highest containment:
    1 for an explicit mention and 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    num_mentions = size("phrases").cast("long")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        num_mentions.alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "matches.label")).alias("labels"),
        greatest(
            array_max("matches.containment"), (num_mentions > 0).cast("double")
        ).alias("score"),
        size("matches").cast("long").alias("n_matches"),
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a toxicity model on the labeled documents in ``data_dir``, holding out one third."""
    labels = read_labels(spark, data_dir).filter(~in_fold(1, 3))
    return fit_toxicity(
        read_documents(spark, data_dir), labels, sample_bytes=sample_bytes
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    score = toxicity_model(spark, data_dir, sample_bytes).score().alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", in_fold(1, 3).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir))


def near_dedup(
    spark: SparkSession,
    data_dir: str,
    similarity: DocumentSimilarity = NEAR_DUPLICATE_SIMILARITY,
) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the canonical document."""
    return near_duplicates(read_documents(spark, data_dir), similarity)


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = TRAINING_MIXTURE
) -> DataFrame:
    """Return the number of copies and words that each document contributes to the training mix."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mix(read_documents(spark, data_dir), mixture).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def katz_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus.

    The raw score mostly reflects text length, so use ``score_per_token`` to compare documents.
    """
    held_out = in_fold(2, 7)
    model_path = resolve_output_dir(spark, model_dir, "katz-model")
    model, scores = fit_and_score(
        read_documents(spark, data_dir), model_path, training=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") / col("n_tokens")).alias("score_per_token"),
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    stream = TokenStream(spark, resolve_output_dir(spark, output_dir, "tokens"))
    stream.write(
        read_documents(spark, data_dir), tokenizer_file(TOKENIZER_FILE, tokenizer_dir)
    )
    return stream.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenized = round_trip(
        read_documents(spark, data_dir), tokenizer_file(RANK_FILE, tokenizer_dir)
    )
    return tokenized.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the n_tokens, ids_sha256 (of space-separated decimal ids) and decoded_sha256 columns."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations for training, decode the token ids and return digests of the result."""
    rank_file = tokenizer_file(RANK_FILE, tokenizer_dir)
    return chat_digests(decode_chats(format_chats(turns, rank_file), rank_file)).drop(
        "n_tokens"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return mine_collocations(read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code in hex, its quantization error and its label's total."""
    codebooks, encoded = compress_vectors(
        read_embeddings(spark, data_dir), carried=["label"]
    )
    labeled = encoded.withColumn("group", struct("carried.label"))
    label_errors = labeled.groupBy("group").agg(try_sum("error").alias("label_error"))
    return lookup_join(labeled, label_errors, ["group"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
