"""Consumer lag monitoring for the vessel and aircraft topics."""

import itertools
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideglass.operators.core.staging import materialize
from tideglass.operators.feeds import lag
from tideglass.operators.feeds.records import AIRCRAFT, VESSELS
from tideglass.session import resolve_output_dir
from tideglass.sources.tables import TriggerConfig, table_path
from tideglass.sources.topics import TopicSource
from tideglass.streaming.offsets import maintain_latest_offsets
from tideglass.streaming.progress import OUTCOMES, OffsetCommitLog

log = logging.getLogger(__name__)

_GROUP_PARTITION_KEYS = ["group_id", "topic", "partition_no"]


def watch_topic_stores(
    spark: SparkSession,
    data_dir: str,
    vessel_table_dir: str | None = None,
    aircraft_table_dir: str | None = None,
    kafka_servers: str | None = None,
    topic_dirs: tuple[str, str] | None = None,
    interval_seconds: float = lag.CHECK_SECONDS,
    checks: int | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Periodically log the lag of both topic consumers, until stopped or for ``checks`` iterations.

    Consumers are identified by their target tables, which default to those in ``data_dir``.
    ``topic_dirs`` holds the vessel and aircraft topic directories. Returns the last lag report,
    with one row per partition. Each check reads only the records added since the previous one;
    set ``state_dir`` to persist that progress across runs.
    """
    commit_logs = [
        OffsetCommitLog(
            VESSELS, vessel_table_dir or table_path(data_dir, "vessel_tracks")
        ),
        OffsetCommitLog(
            AIRCRAFT, aircraft_table_dir or table_path(data_dir, "aircraft_tracks")
        ),
    ]
    sources = [
        TopicSource(kafka_servers, topic_dir)
        for topic_dir in topic_dirs or (None, None)
    ]
    vessels, aircraft = (
        source.stream(spark, data_dir, topic, TriggerConfig()).filter(
            col("topic") == topic
        )
        for source, topic in zip(sources, (VESSELS.topic, AIRCRAFT.topic))
    )
    state_dir = resolve_output_dir(spark, state_dir, "topic_ends")
    for check_no in itertools.count(1):
        partition_lag = _check(vessels.union(aircraft), commit_logs, state_dir)
        for group_lag in (
            partition_lag.select("group_id", "group_lag").distinct().collect()
        ):
            log.info("%s is %d records behind", *group_lag)
        if checks is not None and check_no >= checks:
            return partition_lag
        time.sleep(interval_seconds)


def _check(
    records: DataFrame, commit_logs: Sequence[OffsetCommitLog], state_dir: str
) -> DataFrame:
    """Compute consumer lag per partition.

    Commits are read before end offsets so that a running consumer never appears ahead of its topic.
    """
    spark = records.sparkSession
    commits = materialize(commit_logs[0].read(spark).union(commit_logs[1].read(spark)))
    group_topic_pairs = [
        (commit_log.kind.consumer_group, commit_log.kind.topic)
        for commit_log in commit_logs
    ]
    return (
        lag.lag_report(
            maintain_latest_offsets(records, state_dir).result(),
            commits,
            group_topic_pairs,
        )
        .join(
            commits.select(*_GROUP_PARTITION_KEYS, *OUTCOMES),
            _GROUP_PARTITION_KEYS,
            "left",
        )
        .fillna(0, list(OUTCOMES))
        .select(
            *_GROUP_PARTITION_KEYS,
            "end_offset",
            "committed_offset",
            "lag_records",
            "group_lag",
            *OUTCOMES
        )
    )
