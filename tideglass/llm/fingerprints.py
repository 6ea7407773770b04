"""I-Match fingerprints with randomised lexicons.

Each document is reduced to its mid-IDF terms, which are then hashed (Chowdhury et al.,
"Collection Statistics for Fast Duplicate Document Detection"). Changing one term changes the hash,
so a hash is computed for each of several random lexicon subsets (Kołcz, Chowdhury and Alspector,
"Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization"). Subset
sizes decay geometrically: dense subsets distinguish between near-duplicates, while sparse subsets
are robust to heavy editing, for both short and long documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    ln,
    lower,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tideglass.llm.corpus import text_or_empty
from tideglass.llm.scratch import releasing_shuffles
from tideglass.llm.term_table import TermTable
from tideglass.operators.core.staging import (
    materialize_coalesced,
    with_columns_evaluated_once,
)

_SEPARATORS = r"[^\p{L}\p{N}]+"
_MAX_SUBSETS = 32


@dataclass(frozen=True)
class Lexicon:
    """Mid-IDF terms and the parameters used to sample them into subsets."""

    table: TermTable
    subsets: int
    thinning: float
    seed: int

    @property
    def terms(self) -> DataFrame:
        """Each ``term`` hash and its ``entry``: 32 hash bits, then a subset membership bitmask."""
        return self.table.rows


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 2.3,
    max_idf: float = 7.0,
    n_subsets: int = _MAX_SUBSETS,
    thinning: float = 0.8,
    seed: int = 0,
    boilerplate_threshold: float = 0.75,
) -> Lexicon:
    """Build a lexicon of the terms within the IDF range, plus boilerplate terms.

    Terms are lower-cased runs of letters and digits, and IDF is ln(rows / rows with the term). The
    default range covers terms found in about 0.1% to 10% of rows, so the lexicon size levels off as
    the corpus grows. Subset k (zero-based) includes each term with probability ``thinning ** k``.

    A large cluster of exact or near-duplicates pushes all of its terms below ``min_idf``. To
    compensate, a row is treated as boilerplate if the fraction of its terms below ``min_idf`` is at
    least ``boilerplate_threshold``. Terms that are too common only because of such rows are kept.
    """
    if not 1 <= n_subsets <= _MAX_SUBSETS:
        raise ValueError(f"There must be 1 to {_MAX_SUBSETS} subsets")
    n_rows = docs.count()
    idf = ln(lit(n_rows) / col("count"))
    words = docs.select(explode(_distinct_words()).alias("word"))
    doc_freqs = words.groupBy(xxhash64("word").alias("term")).count()
    entry = _entry(col("term"), n_subsets, thinning, seed)
    with releasing_shuffles(docs.sparkSession):
        doc_freqs = materialize_coalesced(doc_freqs.filter(idf <= max_idf))
        common_terms = doc_freqs.filter(idf < min_idf).select("term")
        boilerplate_freqs, n_boilerplate = _count_boilerplate_terms(
            docs, common_terms, boilerplate_threshold
        )
        non_boilerplate_freq = col("count") - col("copies")
        is_boilerplate_term = (col("copies") > 1) & (
            non_boilerplate_freq <= (n_rows - n_boilerplate) * math.exp(-min_idf)
        )
        selected = doc_freqs.join(boilerplate_freqs, "term", "left").filter(
            (idf >= min_idf) | is_boilerplate_term
        )
        terms = selected.select("term", entry.alias("entry"))
        return Lexicon(TermTable.of(terms), n_subsets, thinning, seed)


def compute_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    columns: Sequence[str] = ("doc_id",),
    min_terms: int = 3,
    replaced_per_term: int = 10,
) -> DataFrame:
    """Return ``columns`` and a ``fingerprint`` for each row, based only on the row's full text.

    A fingerprint has one dash-separated part per subset: the hash of the text's sorted distinct
    terms in that subset, or an empty string if there are none.

    Too few terms would make unrelated texts collide, so a text with at most ``min_terms`` lexicon
    terms also uses all of its out-of-vocabulary (OOV) terms. Each additional lexicon term replaces
    ``replaced_per_term`` OOV terms, in hash order, until only lexicon terms remain, as is typical
    for ordinary prose. This keeps all fingerprints comparable, and no single word changes more than
    a few of the selected terms.

    A text with no terms, including a null or empty one, is treated as a single term. Duplicate rows
    each get a fingerprint, extra columns may have any name, and empty input produces no rows.
    """
    # Unlike a struct, aliases let Spark recognise that the input partitioning is preserved.
    aliases = [f"_{index}" for index in range(len(columns))]
    aliased = docs.select(*columns, "text").toDF(*aliases, "text")
    with_terms = with_columns_evaluated_once(
        aliased,
        terms=_terms_or_fallback(sort_array(_terms()), xxhash64(text_or_empty())),
    )
    with_entries = lexicon.table.with_entries(with_terms.drop("text"))
    with_entries = with_columns_evaluated_once(
        with_entries, known=array_compact("entries")
    )
    known_entries = col("known")

    n_replaced = greatest(size(known_entries) - min_terms, lit(0)) * replaced_per_term
    n_fallback = size("terms") - size(known_entries) - n_replaced
    oov_terms = F.filter("terms", lambda _, index: isnull(get("entries", index)))
    sampling_params = lexicon.subsets, lexicon.thinning, lexicon.seed
    fallback_entries = transform(
        F.slice(oov_terms, 1, n_fallback), lambda term: _entry(term, *sampling_params)
    )
    selected_entries = when(
        n_fallback > 0, concat(known_entries, fallback_entries)
    ).otherwise(known_entries)
    with_selected = with_columns_evaluated_once(
        with_entries, counting=sort_array(selected_entries)
    )
    parts = transform(_subset_hashes(lexicon.subsets), lambda part: F.hex(part))
    return with_selected.select(*aliases, array_join(parts, "-", "")).toDF(
        *columns, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching subset hashes (0 to 1), ignoring subsets empty in both."""
    matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when(concat_ws("", a, b) != "", a.eqNullSafe(b)),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _count_boilerplate_terms(
    docs: DataFrame, common_terms: DataFrame, threshold: float
) -> tuple[DataFrame, int]:
    """Return the number of boilerplate rows per common term (``copies``) and in total.

    A row is boilerplate if the fraction of its terms in ``common_terms`` is at least ``threshold``.
    """
    table = TermTable.of(common_terms.withColumn("entry", col("term")))
    with_entries = table.with_entries(
        with_columns_evaluated_once(docs.select("text"), terms=_terms()).drop("text")
    )
    matched_terms = array_compact("entries")
    boilerplate = with_entries.filter(
        size(matched_terms) >= greatest(threshold * size("terms"), lit(1))
    )
    # Append a null sentinel term to every row so the same aggregation also yields the row count.
    exploded_term = explode(array_append(matched_terms, lit(None).cast("long"))).alias(
        "term"
    )
    counts = (
        boilerplate.select(exploded_term)
        .groupBy("term")
        .agg(count("*").alias("copies"))
    )
    counts = materialize_coalesced(counts)
    return (
        counts,
        counts.filter(col("term").isNull()).agg(F.sum("copies")).first()[0] or 0,
    )


def _entry(term: Column, n_subsets: int, thinning: float, seed: int) -> Column:
    def compute_membership_bit(subset: int) -> Column:
        sample_hash = shiftrightunsigned(xxhash64(term, lit(subset), lit(seed)), 32)
        return shiftleft((sample_hash < thinning**subset * 2**32).cast("long"), subset)

    return sum(
        map(compute_membership_bit, range(n_subsets)), shiftleft(term, _MAX_SUBSETS)
    )


def _subset_hashes(n_subsets: int) -> Column:
    """Hash each subset, pre-filtering in groups of eight so sparse subsets scan few entries."""

    def filter_by_mask(entries: Column, mask: Column | int) -> Column:
        return F.filter(entries, lambda entry: entry.bitwiseAND(mask) != 0)

    def get_subset_entries(subsets: tuple[int, ...]) -> Column:
        masks = [1 << subset for subset in subsets]
        prefiltered = array_repeat(
            filter_by_mask(col("counting"), sum(masks)), len(masks)
        )
        return zip_with(prefiltered, lit(masks), filter_by_mask)

    subset_entries = concat(*map(get_subset_entries, batched(range(n_subsets), 8)))
    return transform(
        subset_entries, lambda entries: when(size(entries) > 0, xxhash64(entries))
    )


def _terms_or_fallback(terms: Column, fallback: Column) -> Column:
    """Return ``terms``, or ``[fallback]`` if it is empty, evaluating ``terms`` only once."""

    def fill_if_empty(values: Column) -> Column:
        return when(size(values) > 0, values).otherwise(array(fallback))

    return transform(array(terms), fill_if_empty)[0]


def _terms() -> Column:
    return transform(_distinct_words(), lambda word: xxhash64(word))


def _distinct_words() -> Column:
    return array_remove(array_distinct(split(lower(text_or_empty()), _SEPARATORS)), "")
