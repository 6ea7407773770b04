"""Marking bad rows instead of dropping them or raising, so that jobs can account for every one."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

REJECT_REASON = "reject_reason"


def with_reject_reason(df: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Set ``REJECT_REASON`` to the name of the first matching rule, keeping any existing reason."""
    existing_reason = [col(REJECT_REASON)] if REJECT_REASON in df.columns else []
    new_reasons = [
        when(condition, reason) for reason, condition in reject_rules.items()
    ]
    return df.withColumn(REJECT_REASON, coalesce(*existing_reason, *new_reasons))


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the records with no reject reason, dropping that column."""
    return df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(df: DataFrame) -> DataFrame:
    """Return the records that have a reject reason."""
    return df.filter(col(REJECT_REASON).isNotNull())
