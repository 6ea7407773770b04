"""Compute current and historical consumer group lag."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    last,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    zeroifnull,
)

from tideglass.functions.columns import steps
from tideglass.functions.times import micros, slot, slot_start
from tideglass.operators.core.staging import materialize
from tideglass.operators.feeds.records import AIRCRAFT, VESSELS

log = logging.getLogger(__name__)

GroupTopicPairs = Sequence[tuple[str, str]]

MONITORED_PAIRS = tuple(
    (kind.consumer_group, kind.topic) for kind in (VESSELS, AIRCRAFT)
)
CHECK_SECONDS = 30

_GROUP_TOPIC_KEY = ["group_id", "topic"]
_PARTITION_KEY = [*_GROUP_TOPIC_KEY, "partition_no"]


def _select_monitored(
    records: DataFrame, commits: DataFrame, pairs: GroupTopicPairs
) -> tuple[DataFrame, DataFrame]:
    """Return records once per monitored group of their topic, and those groups' non-null commits."""
    pairs_array = lit([list(pair) for pair in dict.fromkeys(pairs)]).cast(
        "array<array<string>>"
    )
    is_monitored_topic = col("topic").isin([topic for _, topic in pairs])
    commits = commits.filter(
        is_monitored_topic & col("group_id").isin([group for group, _ in pairs])
    )
    records = (
        records.filter(is_monitored_topic)
        .withColumn("_pair", explode(pairs_array))
        .filter(col("_pair")[1] == col("topic"))
        .withColumn("group_id", col("_pair")[0])
    )
    is_monitored_pair = array_contains(pairs_array, array(*_GROUP_TOPIC_KEY))
    return records, commits.filter(is_monitored_pair & isnotnull("committed_offset"))


def _end_offset() -> Column:
    return (F.max("record_offset") + 1).alias("end_offset")


def _latest_commit() -> Column:
    """Select the latest committed offset rather than the highest, because a group can be rewound."""
    latest = F.max(struct("committed_at", "committed_offset"))
    return latest.committed_offset.alias("committed_offset")


def partition_lag(
    records: DataFrame, commits: DataFrame, pairs: GroupTopicPairs = MONITORED_PAIRS
) -> DataFrame:
    """Compute the current lag of each (group, topic) pair in every non-empty partition."""
    records, commits = _select_monitored(records, commits, pairs)
    end_offsets = records.groupBy(*_PARTITION_KEY).agg(_end_offset())
    committed_offsets = commits.groupBy(*_PARTITION_KEY).agg(_latest_commit())
    committed = zeroifnull("committed_offset")
    return end_offsets.join(committed_offsets, _PARTITION_KEY, "left").select(
        *_PARTITION_KEY,
        committed.alias("committed_offset"),
        "end_offset",
        (col("end_offset") - committed).alias("lag_records"),
    )


def lag_report(
    records: DataFrame, commits: DataFrame, pairs: GroupTopicPairs = MONITORED_PAIRS
) -> DataFrame:
    """Return a snapshot of :func:`partition_lag` with each pair's total and maximum lag.

    Logs a warning for monitored topics without partitions, since they don't appear in the report.
    """
    lag = materialize(partition_lag(records, commits, pairs))
    non_empty_topics = {row.topic for row in lag.select("topic").distinct().collect()}
    for group, topic in pairs:
        if topic not in non_empty_topics:
            log.warning("Topic %s, monitored for %s, has no partitions", topic, group)
    totals = lag.groupBy(*_GROUP_TOPIC_KEY).agg(
        F.sum("lag_records").alias("group_lag"),
        F.max("lag_records").alias("group_max_lag"),
    )
    return lag.join(broadcast(totals), _GROUP_TOPIC_KEY)  # One row per monitored pair.


def lag_history(
    records: DataFrame,
    commits: DataFrame,
    pairs: GroupTopicPairs = MONITORED_PAIRS,
    check_seconds: int = CHECK_SECONDS,
) -> DataFrame:
    """Reconstruct the lag at every check interval while each topic was receiving records.

    Records and commits are pre-aggregated per partition and check, so a partition's window size
    depends on the number of checks rather than on its record volume.
    """
    interval = timedelta(seconds=check_seconds)
    records, commits = _select_monitored(records, commits, pairs)

    def next_check(time_col: str) -> Column:
        return ceil(unix_micros(time_col) / micros(interval)).alias("check")

    end_offsets = records.groupBy(*_PARTITION_KEY, next_check("received_at")).agg(
        _end_offset()
    )
    committed_offsets = commits.groupBy(
        *_PARTITION_KEY, next_check("committed_at")
    ).agg(_latest_commit())
    last_checks = records.groupBy(*_GROUP_TOPIC_KEY).agg(
        slot(F.max("received_at"), interval).alias("last_check")
    )

    window = Window.partitionBy(*_PARTITION_KEY).orderBy("check")
    committed = zeroifnull(last("committed_offset", ignorenulls=True).over(window))
    periods = end_offsets.unionByName(
        committed_offsets, allowMissingColumns=True
    ).select(
        *_GROUP_TOPIC_KEY,
        "check",
        (lead("check").over(window) - 1).alias("until"),
        (F.max("end_offset").over(window) - committed).alias("lag"),
    )
    return (
        periods.filter(isnotnull("lag"))
        .join(broadcast(last_checks), _GROUP_TOPIC_KEY)  # One row per monitored pair.
        .withColumn("check", explode(steps("check", least("until", "last_check"))))
        .groupBy(*_GROUP_TOPIC_KEY, slot_start("check", interval).alias("checked_at"))
        .agg(
            count("*").alias("partition_count"),
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
