"""Streaming consumer monitoring that reads each record and commit once, even across restarts.

Spark's state store holds a few maxima or a short timeline per partition and consumer group,
regardless of the number of records in the topics.
"""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from tideglass.operators.core.staging import materialize
from tideglass.operators.feeds import health, timelines
from tideglass.operators.feeds.lag import MONITORED_PAIRS, GroupTopicPairs
from tideglass.operators.feeds.timelines import (
    PARTITION_KEY,
    ConsumerLag,
    OffsetSummary,
)
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.running import Job, start, start_with_state
from tideglass.streaming.sinks import UpsertTable, schema_of

_HEALTH_SCHEMA = """
    group_id string, topic string, partition_no bigint, committed_at timestamp, lag_records bigint,
    rewound_by bigint, health string
"""
_DELAYS_SCHEMA = f"topic string, partition_no bigint, {ConsumerLag.SCHEMA}"
_MARKS_PER_CHUNK = 50_000


def maintain_latest_offsets(
    records: DataFrame, table_dir: str, trigger: TriggerConfig = TriggerConfig()
) -> Job:
    """Maintain the maximum ``record_offset`` per topic and partition."""
    keys = ["topic", "partition_no"]
    latest_offsets = records.groupBy(*keys).agg(
        F.max("record_offset").alias("record_offset")
    )
    table = UpsertTable(table_dir, schema_of(latest_offsets), keys)
    return start(latest_offsets, table.upsert, table, trigger, "update", reported=True)


class ConsumerHealth:
    """Maintains a table of :func:`health.partition_health`, with one check per micro-batch."""

    def __init__(
        self,
        records: DataFrame,
        commits: DataFrame,
        table_dir: str,
        monitored_pairs: GroupTopicPairs = MONITORED_PAIRS,
    ):
        self._changes = health.offset_marks(records, commits)
        self._always = monitored_pairs
        self._table = UpsertTable(table_dir, _HEALTH_SCHEMA, health.MARK_KEY)
        self._marks = UpsertTable(
            f"{table_dir}/_state/marks", schema_of(self._changes), health.MARK_KEY
        )
        self._checked = False

    def start(self, trigger: TriggerConfig = TriggerConfig()) -> Job:
        """Start or resume the health checks."""
        return start(
            self._changes, self._check, self._table, trigger, "update", reported=True
        )

    def run(self, trigger: TriggerConfig = TriggerConfig()) -> DataFrame:
        """Run until the stream ends. Warn about empty topics even if there was no new data."""
        result = self.start(trigger).result()
        if not self._checked:
            health.warn_of_empty_topics(
                self._marks.read(result.sparkSession), self._always
            )
        return result

    def _check(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        self._marks.upsert(updates, batch_id)
        offsets = materialize(self._marks.read(spark, before=batch_id + 1))
        previous_health = self._table.read(spark, before=batch_id)
        self._table.upsert(
            health.partition_health(offsets, self._always).subtract(previous_health),
            batch_id,
        )
        health.warn_of_empty_topics(offsets, self._always)
        self._checked = True


def maintain_consumer_delays(
    records: DataFrame,
    commits: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    monitored_pairs: GroupTopicPairs = MONITORED_PAIRS,
) -> Job:
    """Maintain each group's :class:`ConsumerLag`, updating only partitions with new data."""
    updates = (
        timelines.summarize_offsets_by_minute(records, commits)
        .groupBy(*PARTITION_KEY)
        .transformWithState(
            _ConsumerDelayProcessor(monitored_pairs), _DELAYS_SCHEMA, "Update", "None"
        )
        .withColumns(
            {name: timestamp_micros(name) for name in ("checked_at", "unread_since")}
        )
    )
    table = UpsertTable(table_dir, schema_of(updates), health.MARK_KEY)
    return start_with_state(updates, table.upsert, table, trigger)


class _ConsumerDelayProcessor(StatefulProcessor):
    def __init__(self, monitored_pairs: GroupTopicPairs):
        self._always = monitored_pairs
        self._row = Row(*PARTITION_KEY, *ConsumerLag._fields)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._marks = handle.getListState("marks", OffsetSummary.SCHEMA)

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        summaries = [OffsetSummary(*stored) for stored in self._marks.get()]
        for chunk in batched(rows, _MARKS_PER_CHUNK):
            summaries = timelines.compact_offset_summaries(
                summaries + [OffsetSummary(*row[len(key) :]) for row in chunk]
            )
        self._marks.put([tuple(summary) for summary in summaries])
        monitored_groups = [group for group, topic in self._always if topic == key[0]]
        for lag in timelines.compute_consumer_lags(summaries, monitored_groups):
            yield self._row(*key, *lag)
