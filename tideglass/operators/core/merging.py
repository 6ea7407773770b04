"""Upserts between two tables that each have unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

LAST_ACTION = "last_action"


def init_merge_target(df: DataFrame) -> DataFrame:
    """Initialize a target table for :func:`merge_newer` by marking every row 'kept'."""
    return df.withColumn(LAST_ACTION, lit("kept"))


def is_upserted() -> Column:
    """Return whether :func:`merge_newer` inserted or updated a row."""
    return col(LAST_ACTION) != "kept"


def merge_newer(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing a row only if its update is strictly newer.

    A null timestamp is treated as the oldest. Every row is marked 'inserted', 'updated' or 'kept'.
    """
    value_cols = [name for name in updates.columns if name not in keys]
    old, new = col("_old"), col("_new")

    def tag_update(action: str) -> Column:
        return new.withField(LAST_ACTION, lit(action))

    is_newer = coalesce(new[time_col] > old[time_col], new[time_col].isNotNull())
    merged = (
        when(old.isNull(), tag_update("inserted"))
        .when(is_newer, tag_update("updated"))
        .otherwise(old)
    )
    return (
        init_merge_target(target)
        .select(*keys, struct(*value_cols, LAST_ACTION).alias("_old"))
        .join(
            updates.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
        )
        .withColumn("_merged", merged)
        .select(*keys, "_merged.*")
    )
