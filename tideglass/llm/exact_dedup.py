"""Exact deduplication by comparing manifests of content-defined chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tideglass.llm.corpus import (
    document_key,
    replicate_rows,
    keyed_rows,
    deduplicate_by_key,
    text_or_empty,
)
from tideglass.llm.scratch import releasing_shuffles
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.staging import (
    materialize,
    materialize_with_size,
    with_columns_evaluated_once,
)

# Chunks end only at segment boundaries: after a line, a sentence or a long run without either.
_SEGMENT_PATTERN = r"(?s)[^\n.]{0,1024}+.?"
_MAX_SEGMENTS = 256


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, hash_bits: int = 64
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every input row.

    Rows are grouped by identical text, and the largest id in each group is kept. Null and empty
    texts share a group. A null id is kept only if its group has no non-null id. Duplicate rows
    count towards ``group_size`` and get the same result. Texts are compared in full regardless of
    length. Extra columns may have any name and type, and empty input produces no rows.

    Texts are split into chunks of about ``chunk_bytes``, and each chunk gets an identifier that is
    verified against its content, so the result depends on neither ``chunk_bytes`` nor
    ``hash_bits``. Chunks are deduplicated within each task and shuffled once. Later stages shuffle
    only the manifests (ordered lists of chunk identifiers).
    """
    decisions = replicate_rows(_resolve_duplicates(docs, chunk_bytes, hash_bits))
    return decisions.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, hash_bits: int = 64
) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, preserving all columns."""
    decisions = _resolve_duplicates(docs, chunk_bytes, hash_bits)
    return deduplicate_by_key(keyed_rows(docs, document_key()), decisions).select(
        "row.*"
    )


def content_defined_chunks(
    docs: DataFrame, chunk_bytes: int, **extra_cols: Column
) -> DataFrame:
    """Split each text into one row per ``chunk``, with its index ``place`` and ``extra_cols``.

    A segment's own hash determines whether it ends a chunk, with probability proportional to its
    length, so an edit does not affect chunks further on. An empty text produces one empty chunk.
    """
    segments = col("_segments")
    ends = col("_ends")

    def is_boundary(position: Column) -> Column:
        segment = get(segments, position - 1)
        is_hash_boundary = pmod(xxhash64(segment), lit(chunk_bytes)) < octet_length(
            segment
        )
        return is_hash_boundary | (position == size(segments))

    def build_chunks(end: Column, index: Column) -> Column:
        first_position = coalesce(get(ends, index - 1), lit(0)) + 1
        return transform(
            sequence(first_position, end, lit(_MAX_SEGMENTS)),
            lambda start: concat_ws(
                "", F.slice(segments, start, least(end - start + 1, lit(_MAX_SEGMENTS)))
            ),
        )

    columns = {
        **extra_cols,
        "_segments": regexp_extract_all(text_or_empty(), lit(_SEGMENT_PATTERN), 0),
    }
    df = with_columns_evaluated_once(docs.select("doc_id", "text"), **columns).select(
        *columns
    )
    df = with_columns_evaluated_once(
        df, _ends=F.filter(sequence(lit(1), size(segments)), is_boundary)
    )
    chunks = flatten(transform(ends, build_chunks))
    return df.select(*extra_cols, posexplode(chunks).alias("place", "chunk"))


def _build_chunk_manifests(
    docs: DataFrame, chunk_bytes: int, hash_bits: int
) -> DataFrame:
    """Return the chunk manifest (``recipe``), ``text_sha256`` and ``n_rows`` per document key.

    A chunk is identified by its hash. On a hash collision, the identifier also includes its text.
    """
    chunk_hash = shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits).alias("hash")
    distinct_chunks = (
        content_defined_chunks(docs, chunk_bytes).select("chunk").distinct()
    )
    collisions = distinct_chunks.groupBy(chunk_hash).count().filter(col("count") > 1)
    with releasing_shuffles(docs.sparkSession):
        collisions, collision_bytes = materialize_with_size(collisions)

    chunks = content_defined_chunks(
        docs, chunk_bytes, key=document_key(), text_sha256=sha2(text_or_empty(), 256)
    )
    colliding_chunk = when(col("count").isNotNull(), col("chunk")).alias("chunk")
    manifest_entry = struct(
        "place", struct("hash", colliding_chunk).alias("identifier")
    )
    return (
        size_aware_join(
            chunks.select("*", chunk_hash),
            collisions,
            collision_bytes,
            ["hash"],
            "left",
        )
        .select("key", "text_sha256", manifest_entry.alias("step"))
        .groupBy("key", "text_sha256")
        .agg(
            sort_array(collect_set("step"))["identifier"].alias("recipe"),
            count_if(col("step.place") == 0).alias("n_rows"),
        )
    )


def _resolve_duplicates(docs: DataFrame, chunk_bytes: int, hash_bits: int) -> DataFrame:
    manifests = materialize(_build_chunk_manifests(docs, chunk_bytes, hash_bits))
    groups = manifests.groupBy("recipe").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    keep_id = coalesce("keep_id", "key.doc_id")
    return lookup_join(
        manifests, groups.filter(col("group_size") > 1), ["recipe"], "left"
    ).select(
        "key",
        "n_rows",
        "text_sha256",
        keep_id.alias("keep_id"),
        coalesce("group_size", "n_rows").alias("group_size"),
        keep_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )
