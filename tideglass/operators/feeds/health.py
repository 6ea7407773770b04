"""Per-partition health checks for consumer groups."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tideglass.functions.times import HOUR
from tideglass.operators.feeds.lag import MONITORED_PAIRS, GroupTopicPairs

log = logging.getLogger(__name__)

MARK_KEY = ("group_id", "topic", "partition_no")
STALL_TIMEOUT = HOUR

_MAX_LOGGED_TOPICS = 100


def offset_marks(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate the offset state for health checks as maxima, which a stream can update in any order.

    Each partition has a row with a null group_id, its ``end_offset`` and its latest ``received_at``.
    Each group's row for that partition has its ``latest`` commit with a non-null offset and its
    ``highest`` committed offset.
    """
    commit = struct("committed_at", "committed_offset")
    return (
        records.drop("payload")
        .unionByName(commits, allowMissingColumns=True)
        .groupBy(*MARK_KEY)
        .agg(
            (F.max("record_offset") + 1).alias("end_offset"),
            F.max("received_at").alias("received_at"),
            F.max(when(isnotnull("committed_offset"), commit)).alias("latest"),
            F.max("committed_offset").alias("highest"),
        )
    )


def get_monitored_pairs(
    offsets: DataFrame, required_pairs: GroupTopicPairs = MONITORED_PAIRS
) -> DataFrame:
    """Return the distinct (group_id, topic) pairs that have commits or are in ``required_pairs``."""
    exploded_pairs = explode(
        lit([list(pair) for pair in required_pairs]).cast("array<array<string>>")
    )
    pairs = offsets.sparkSession.range(1, numPartitions=1).select(
        exploded_pairs.alias("pair")
    )
    committed_pairs = offsets.filter(isnotnull("group_id")).select("group_id", "topic")
    return committed_pairs.union(
        pairs.select(col("pair")[0], col("pair")[1])
    ).distinct()


def partition_health(
    offsets: DataFrame, required_pairs: GroupTopicPairs = MONITORED_PAIRS
) -> DataFrame:
    """Compute the lag and ``health`` of every monitored pair in each non-empty partition."""
    end_offsets = offsets.filter(isnull("group_id")).drop(
        "group_id", "latest", "highest"
    )
    committed_offsets = offsets.select(*MARK_KEY, "latest.*", "highest")
    committed = zeroifnull("committed_offset")
    lag = col("end_offset") - committed
    rewound_by = zeroifnull("highest") - committed
    health = (
        when(isnull("committed_at"), "never_committed")
        .when(lag <= 0, "caught_up")
        .when(rewound_by > 0, "rewound")
        .when(col("received_at") > col("committed_at") + lit(STALL_TIMEOUT), "stalled")
        .otherwise("behind")
    )
    partitions = get_monitored_pairs(offsets, required_pairs).join(end_offsets, "topic")
    return partitions.join(committed_offsets, list(MARK_KEY), "left").select(
        *MARK_KEY,
        "committed_at",
        lag.alias("lag_records"),
        rewound_by.alias("rewound_by"),
        health.alias("health"),
    )


def warn_of_empty_topics(
    offsets: DataFrame, required_pairs: GroupTopicPairs = MONITORED_PAIRS
) -> None:
    """Warn about monitored topics without partitions, since they have no rows in the health report."""
    topics = get_monitored_pairs(offsets, required_pairs).select("topic")
    empty_topics = topics.subtract(offsets.filter(isnull("group_id")).select("topic"))
    for (topic,) in empty_topics.orderBy("topic").take(_MAX_LOGGED_TOPICS):
        log.warning("The watched topic %s has no partitions", topic)
