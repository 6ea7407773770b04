"""Quantiles of groups that are too large for one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor, size, when

from tideglass.functions.columns import lerp
from tideglass.operators.core.joins import lookup_join


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute each key's total ``count`` and one discrete quantile per named fraction.

    A quantile is the smallest value whose cumulative frequency reaches the fraction.
    ``histogram`` has a ``count`` per key and value. Values must have low cardinality, such as
    16-bit pixels, to bound the number of rows per key.
    """
    key_window = Window.partitionBy(*keys)
    count_cols = {
        "_so_far": F.sum("count").over(key_window.orderBy(value_col)),
        "_total": F.sum("count").over(key_window),
    }

    def quantile(fraction: float) -> Column:
        reaches_fraction = col("_so_far") >= col("_total") * fraction
        return F.min(when(reaches_fraction, col(value_col))).cast("double")

    return (
        histogram.withColumns(count_cols)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *[quantile(q).alias(name) for name, q in fractions.items()]
        )
    )


def exact_percentiles(
    binned: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    bin_counts: DataFrame | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles per key for high-cardinality values.

    Each row of ``binned`` has an array of ``values`` that all fall into its ``bin``; bins must
    follow value order and be bounded in number. The first pass counts the values per bin, unless
    ``bin_counts`` already provides each ``count``. The second ranks only bins with a target rank.
    """
    if bin_counts is None:
        bin_counts = binned.groupBy(*keys, "bin").agg(
            F.sum(size("values")).alias("count")
        )
    positions = {
        name: (col("_total") - 1) * fraction for name, fraction in fractions.items()
    }
    offset = col("_before")
    row_count = col("_rows")

    key_window = Window.partitionBy(*keys)
    contains_rank = [
        (offset <= ceil(pos)) & (floor(pos) < offset + row_count)
        for pos in positions.values()
    ]
    target_bins = (
        bin_counts.select(*keys, "bin", col("count").alias("_rows"))
        .withColumn(
            "_before", F.sum(row_count).over(key_window.orderBy("bin")) - row_count
        )
        .withColumn("_total", F.sum(row_count).over(key_window))
        .filter(reduce(operator.or_, contains_rank))
        .drop("_rows")
    )

    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    ranked = (
        lookup_join(binned, target_bins, [*keys, "bin"])
        .withColumn("value", explode("values"))
        .groupBy(*target_bins.columns, "value")
        .agg(count("*").alias("_rows"))
        .withColumn("_rank", offset + F.sum(row_count).over(bin_window) - row_count)
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("_rank") <= rank, col("value")))

    def percentile(pos: Column) -> Column:
        return lerp(
            value_at_rank(floor(pos)), value_at_rank(ceil(pos)), pos - floor(pos)
        )

    percentile_cols = [percentile(pos).alias(name) for name, pos in positions.items()]
    return ranked.groupBy(*keys, "_total").agg(*percentile_cols).drop("_total")
