"""First, last and top-N rows, row numbers and running sums per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize

SortOrder = Sequence[Column | str]


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(values, struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return each key's first row by ``order``. Each task shuffles one row per key."""
    return _extreme_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return each key's last row by ``order`` (nulls first). Each task shuffles one row per key."""
    return _extreme_per_key(df, keys, order, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return each key's first ``n`` rows, numbered from 1 in ``output_col``.

    Spark applies the limit in every task before the shuffle, so hot keys are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, for groups of any size. ``order`` must be a total order.

    A range sort splits large groups across partitions. Row numbers in each partition are then
    offset by the key's row count in earlier partitions, so the window only processes those counts.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_part").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = partition_stats.select(
        *keys, "_part", (running_count - col("_last")).alias("_shift")
    )
    row_number = col("_place") + col("_shift")
    return lookup_join(sorted_df, offsets, [*keys, "_part"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over each key's preceding rows, for groups of any size.

    As in :func:`with_row_number`, sums are computed within each range partition and then offset.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumn("_part", spark_partition_id())
    )

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: SortOrder
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partition_keys = [*keys, "_part"]
    totals = sorted_df.groupBy(*partition_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *partition_keys, sum_preceding("_total", keys, ["_part"]).alias("_shift")
    )
    running_sum = sum_preceding(value_col, partition_keys, order) + col("_shift")
    return lookup_join(sorted_df, offsets, partition_keys).select(
        *df.columns, running_sum.alias(output_col)
    )
