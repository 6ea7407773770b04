"""Collocation mining: find the most strongly associated phrases in each language."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    substr,
    when,
    xxhash64,
)

from tideglass.llm.phrase_counts import CountingPlan, PhraseCounts, count_phrases
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import first_per_key, with_row_number, top_per_key
from tideglass.operators.core.staging import materialize_coalesced
from tideglass.session import shuffle_partitions

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
_PART_KEY = ["lang", "part"]


@dataclass(frozen=True)
class CollocationRule:
    """Thresholds for candidate phrases and the number of results per language.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is
    dropped as a fragment if a longer candidate containing it accounts for at least
    ``fragment_percent`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs: DataFrame,
    rule: CollocationRule = CollocationRule(),
    plan: CountingPlan = CountingPlan(),
) -> DataFrame:
    """Return the top phrases per language according to :func:`score_phrases`.

    Each row includes the phrase's ``rank`` and the language's total word count ``n``. Score ties
    are broken by descending frequency, then by UTF-8 byte order. Languages with no candidates
    produce no rows. See :func:`count_phrases` for the handling of null, empty and very long texts,
    null languages, duplicate rows, extra columns and empty input.
    """
    counts = count_phrases(docs, rule.max_words, rule.min_count, plan)
    order_by = [desc("score"), desc("a"), "phrase"]
    # Take the top candidates per salted key, then rank them with a range sort, so that no single
    # task has to process an entire language.
    salt = pmod(xxhash64("phrase"), lit(shuffle_partitions(docs.sparkSession)))
    salted = score_phrases(counts, rule).withColumn("heat", salt)
    top_per_salt = top_per_key(salted, ["lang", "heat"], order_by, rule.top, "place")
    ranked = with_row_number(
        materialize_coalesced(top_per_salt), ["lang"], order_by, "rank"
    )
    return lookup_join(
        ranked.filter(col("rank") <= rule.top), counts.totals, ["lang"]
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut")


def score_phrases(
    counts: PhraseCounts, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Score each non-fragment candidate at its lowest-scoring split point.

    ``a`` is the phrase count. Splitting after ``cut`` words gives left and right parts with counts
    ``l`` and ``r``. ``score`` is their symmetric conditional probability a^2 / (l * r), computed
    exactly in whole millionths. Ties go to the earliest split point.
    """
    words = split("phrase", " ")
    candidates = counts.phrases.filter(col("phrase").contains(" "))
    candidates = candidates.select(*_PHRASE_KEY, col("count").alias("a"))
    splits = _drop_fragments(candidates, rule).withColumn(
        "cut", explode(sequence(lit(1), size(words) - 1))
    )
    prefix = expr("substring_index(phrase, ' ', cut)")
    sides = posexplode(array(prefix, substr("phrase", F.length(prefix) + 2)))
    parts = materialize_coalesced(splits).select("*", sides.alias("side", "part"))

    # Each part is at least as frequent as its phrase, so the lookup always finds a match.
    part_counts = counts.phrases.filter(size(words) < rule.max_words).withColumnRenamed(
        "phrase", "part"
    )
    joined = lookup_join(
        parts,
        part_counts.join(parts.select(*_PART_KEY).distinct(), _PART_KEY),
        _PART_KEY,
    )
    split_counts = (
        joined.repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(
            *[
                F.max(when(col("side") == side, col("count"))).alias(name)
                for side, name in enumerate("lr")
            ]
        )
    )
    return first_per_key(
        split_counts.withColumn("score", cohesion_score()),
        _PHRASE_KEY,
        ["score", "cut"],
    )


def cohesion_score() -> Column:
    """Compute floor(1,000,000 * a^2 / (l * r)) in 38-digit integers, for counts up to 10^16."""
    phrase_count, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in "alr"
    )
    return call_function(
        "div", phrase_count * phrase_count * SCORE_SCALE, left_count * right_count
    )


def _drop_fragments(candidates: DataFrame, rule: CollocationRule) -> DataFrame:
    words = split("phrase", " ")
    subphrase_exprs = [
        when(
            (size(words) > length) & (size(words) >= offset + length),
            array_join(F.slice(words, offset + 1, length), " "),
        )
        for length in range(2, rule.max_words)
        for offset in range(rule.max_words - length + 1)
    ]
    if not subphrase_exprs:
        return candidates
    subphrases = candidates.withColumn(
        "phrase", explode(array(*subphrase_exprs))
    ).dropna(subset="phrase")
    max_parent_counts = subphrases.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("around"))
    is_fragment = col("around") * 100 >= col("a") * rule.fragment_percent
    joined = candidates.join(max_parent_counts, _PHRASE_KEY, "left")
    return joined.filter(~is_fragment.eqNullSafe(True)).drop("around")
