"""Skew-tolerant session windows over a batch table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, session_window, when

from tideglass.functions.times import micros, slot


def sessionize(
    pings: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Group each key's pings into sessions with gaps of at most ``max_gap``.

    Each session has ``start_at``, ``end_at``, a ``pings`` count and the totals of ``sum_cols``.
    Pings are pre-aggregated into time buckets of width ``max_gap``, which can't span two sessions.
    Only each bucket's first and last timestamps enter the session window, even for hot keys.
    """
    sum_cols = ("pings", *sum_cols)
    buckets = pings.withColumn("pings", lit(1)).groupBy(
        *keys, slot("received_at", max_gap)
    )
    buckets = buckets.agg(
        array(F.min("received_at"), F.max("received_at")).alias("ends"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    totals = [
        F.sum(when(col("end_no") == 0, col(name))).alias(name) for name in sum_cols
    ]
    return (
        buckets.select("*", posexplode("ends").alias("end_no", "at"))
        .groupBy(*keys, session_window("at", f"{micros(max_gap)} microseconds"))
        .agg(F.min("at").alias("start_at"), F.max("at").alias("end_at"), *totals)
        .drop("session_window")
    )
