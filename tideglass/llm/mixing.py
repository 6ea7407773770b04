"""Resample sources to target weights using entropy balancing.

Among all per-document sampling rates that meet each source's target word count, entropy balancing
picks those closest to sampling every document once (Hainmueller, "Entropy Balancing for Causal
Effects"). The rates are ``min(max_copies, exp(tilt * size))``, where ``tilt`` is the source's
Lagrange multiplier in the convex dual. They are then rounded to integer copy counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    format_string,
    get,
    greatest,
    lag,
    least,
    lit,
    ln,
    regexp_count,
    row_number,
    sequence,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tideglass.llm.corpus import (
    WORD_PATTERN,
    document_key,
    keyed_rows,
    deduplicate_by_key,
    text_or_empty,
)
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.ranking import with_row_number
from tideglass.operators.core.staging import (
    materialize,
    materialize_with_count,
    materialize_with_size,
    materialize_with_totals,
)

_TOLERANCE = 1e-6
_MAX_STEPS = 100
_CELLS_PER_TASK = 500_000


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a mix of sources.

    ``weights`` is either a mapping from source name to weight (default 1), or a sequence assigned
    round-robin to the sources in code point order, nulls last. The word budget is ``volume`` times
    the corpus word count, split across sources by weight. No document is sampled more than
    ``max_copies`` times, and any resulting shortfall is redistributed to the other sources.
    ``seed`` breaks ties between documents of equal length.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(self.volume, self.max_copies, *weights) <= 0:
            raise ValueError("The weights, the volume and max_copies must be positive")

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per source."""
        source = col("stratum.source")
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), value)
                for name, value in self.weights.items()
            ]
            return coalesce(*cases, lit(1.0))
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(
            lit([float(value) for value in self.weights]), index % len(self.weights)
        )

    def rate(self) -> Column:
        """Return a document's sampling rate, i.e. its expected number of copies."""
        exponent = col("tilt") * col("size")
        below_limit = exponent < math.log(self.max_copies)
        return when(below_limit, exp(exponent)).otherwise(float(self.max_copies))


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return doc_id, source, size, source_size, target, rate and copies for every input row.

    Sizes and targets are word counts. Each source's sampled total is within half a document of its
    target, where that document is one of the shortest whose rate could be rounded either way. The
    plan is independent of row order and partitioning.

    A null source is treated as a separate source, a text with no words is sampled once, and
    duplicate rows count as separate documents. Null text is treated as empty, and long text is not
    truncated. Other columns may have any name and type. Empty input returns no rows.
    """
    return _build_mix_plan(docs, mixture).select(
        "key.doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, with all its columns, according to its copy count from :func:`plan_mix`.

    Rows with the same id, source and text are all emitted as copies of one representative row.
    """
    plan = materialize(_build_mix_plan(docs, mixture).select("key", "copies"))
    key_counts = plan.groupBy("key").agg(
        count("*").alias("n_rows"), lit(True).alias("kept")
    )
    unique_rows = deduplicate_by_key(
        keyed_rows(docs, document_key("source")), key_counts
    )
    selected, selected_size = materialize_with_size(plan.filter(col("copies") > 0))
    sampled = size_aware_join(
        unique_rows, selected, selected_size, ["key"], identifying=True
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _build_mix_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute rates and copies per *cell*, the group of documents with the same source and size."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = materialize(
        docs.select(
            document_key("source").alias("key"), struct("source").alias("stratum"), size
        )
    )
    cell_keys = ["stratum", "size"]
    cells, num_cells = materialize_with_count(
        sizes.groupBy(*cell_keys).agg(count("*").alias("members"))
    )
    cells = cells.coalesce(1 + num_cells // _CELLS_PER_TASK)
    quotas = _round_to_quotas(
        _solve_sampling_rates(cells, _compute_source_targets(cells, mixture), mixture)
    )

    ranked = with_row_number(
        sizes, cell_keys, [xxhash64("key", lit(mixture.seed)), "key"], "draw"
    )
    copies = expr("quota div members + int(draw <= quota % members)")
    return lookup_join(ranked, quotas, cell_keys).withColumn("copies", copies)


def _compute_source_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and ``usual_size`` (word-weighted mean size).

    Targets are allocated by water-filling: sources saturate in order of capacity per unit weight.
    Each source yields a candidate level, in words per unit weight, by assuming that exactly the
    preceding sources are saturated. The highest candidate is the true level.
    """
    words = col("members") * col("size")
    sources = cells.groupBy("stratum").agg(
        F.sum(words).alias("source_size"),
        try_divide(F.sum(words * col("size").cast("double")), F.sum(words)).alias(
            "usual_size"
        ),
    )
    capacity = col("source_size") * float(mixture.max_copies)
    weight = col("weight")
    all_sources = Window.partitionBy()
    by_capacity = Window.orderBy(capacity / weight, "stratum")
    budget = mixture.volume * F.sum("source_size").over(all_sources)
    allocated = F.sum(capacity).over(by_capacity) - capacity
    remaining_weight = (
        F.sum(weight).over(all_sources) - F.sum(weight).over(by_capacity) + weight
    )
    target = least(capacity, weight * F.max("level").over(all_sources))
    return (
        sources.withColumn("weight", mixture.weight())
        .withColumn("level", (budget - allocated) / remaining_weight)
        .select("stratum", "source_size", "usual_size", target.alias("target"))
    )


def _solve_sampling_rates(
    cells: DataFrame, targets: DataFrame, mixture: Mixture
) -> DataFrame:
    """Add a ``rate`` to each cell by solving the dual with Newton's method.

    The gradient is a source's expected word count minus its target, and the Hessian is diagonal.
    The rate cap makes the gradient non-smooth, so the solver falls back to bisection whenever a
    Newton step leaves the interval that brackets the tilt.
    """
    log_ratio = coalesce(ln(try_divide("target", "source_size")), lit(0.0))
    saturated = col("target") >= col("source_size") * mixture.max_copies
    initial_tilt = when(saturated, math.log(mixture.max_copies)).otherwise(
        log_ratio / col("usual_size")
    )
    bounds = {"low": least(log_ratio, lit(0.0)), "high": greatest(log_ratio, lit(0.0))}
    duals, duals_size = materialize_with_size(
        targets.withColumns({"tilt": initial_tilt, **bounds})
    )

    rate = mixture.rate()
    tilt = col("tilt")
    gradient = col("gradient")
    words = rate * col("members") * col("size")
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    # Round off floating-point noise from the summation order so that reruns are reproducible.
    newton = format_string("%.9e", tilt - try_divide(gradient, "hessian")).try_cast(
        "double"
    )
    in_bounds = (newton > col("low")) & (newton < col("high"))
    next_tilt = (
        when(converged, tilt)
        .when(in_bounds, newton)
        .otherwise((col("low") + col("high")) / 2)
    )
    next_bounds = {
        "low": when(gradient < 0, tilt).otherwise(col("low")),
        "high": when(gradient > 0, tilt).otherwise(col("high")),
    }
    state_columns = duals.columns
    for _ in range(_MAX_STEPS):
        derivatives = (
            size_aware_join(cells, duals, duals_size, ["stratum"])
            .groupBy(*state_columns)
            .agg(
                (F.sum(words) - col("target")).alias("gradient"),
                F.sum(when(rate < mixture.max_copies, words * col("size"))).alias(
                    "hessian"
                ),
            )
        )
        duals, totals = materialize_with_totals(
            derivatives.withColumns(next_bounds).withColumn("tilt", next_tilt),
            open=count_if(~converged),
        )
        if not totals["open"]:
            return size_aware_join(cells, duals, duals_size, ["stratum"]).withColumn(
                "rate", rate
            )
    raise ArithmeticError(f"Entropy balancing didn't converge in {_MAX_STEPS} steps")


def _round_to_quotas(cells: DataFrame) -> DataFrame:
    """Add an integer ``quota`` of copies to each cell, rounding each document's rate up or down.

    Rounding the cumulative sum of a source's expected copies preserves its length distribution. The
    remaining word surplus or deficit is then corrected starting from the shortest documents. Each
    window partition has one row per distinct size, regardless of the source's document count.
    """
    by_source = Window.partitionBy("stratum")
    by_size = by_source.orderBy("size")
    num_docs = col("members")
    size = col("size")
    quota = col("quota")
    min_quota = num_docs * floor("rate")
    max_quota = num_docs * ceil("rate")

    cumulative_copies = floor(F.sum(num_docs * col("rate")).over(by_size) + 0.5)
    initial_quota = col("so_far") - lag("so_far", 1, 0).over(by_size)
    residual = col("target") - F.sum(quota * size).over(by_source)
    slack = when(col("missing") > 0, max_quota - quota).otherwise(quota - min_quota)
    remaining = F.abs("missing") - (F.sum(slack * size).over(by_size) - slack * size)
    adjustment = least(
        slack, greatest(lit(0), floor(try_divide(remaining, size) + 0.5))
    )
    return (
        cells.withColumn("so_far", cumulative_copies)
        .withColumn("quota", greatest(min_quota, least(max_quota, initial_quota)))
        .withColumn("missing", residual)
        .withColumn("quota", quota + signum("missing").cast("long") * adjustment)
        .select("stratum", "size", "members", "source_size", "target", "rate", "quota")
    )
