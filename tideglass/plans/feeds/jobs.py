"""Ingestion jobs. Each returns its target's contents and resumes when rerun on the same target.

Rejected messages go to ``reject_dir``, which defaults to the target path with a ``_rejects``
suffix. Topic consumers similarly record their committed offsets under ``_commits``.
"""

from pyspark.sql import DataFrame, SparkSession

from tideglass.operators.feeds import adsb, ais
from tideglass.operators.feeds.records import AIRCRAFT, VESSELS, TrackKind, parse_topic
from tideglass.session import resolve_output_dir
from tideglass.sources.tables import TriggerConfig, read_table, stream_feed
from tideglass.sources.topics import TopicSource
from tideglass.streaming import ingest
from tideglass.streaming.progress import OffsetCommitLog


def _resolve_targets(
    spark: SparkSession, name: str, target_dir: str | None, reject_dir: str | None
) -> tuple[str, str]:
    target_dir = resolve_output_dir(spark, target_dir, name).rstrip("/")
    return target_dir, reject_dir or f"{target_dir}_rejects"


def ais_feed_publish(
    spark: SparkSession,
    data_dir: str,
    topic_dir: str | None = None,
    reject_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Normalize the raw vessel feed and publish its position reports to a topic directory."""
    records = ais.vessel_records(stream_feed(spark, data_dir, pace))
    job = ingest.publish(
        records, *_resolve_targets(spark, VESSELS.topic, topic_dir, reject_dir), pace
    )
    return job.result().drop("received_at")


def adsb_feed_publish(
    spark: SparkSession,
    data_dir: str,
    topic_dir: str | None = None,
    reject_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Flatten the polled aircraft snapshots and publish airborne aircraft to a topic directory."""
    records = adsb.aircraft_records(stream_feed(spark, data_dir, pace))
    job = ingest.publish(
        records, *_resolve_targets(spark, AIRCRAFT.topic, topic_dir, reject_dir), pace
    )
    return job.result().drop("received_at")


def poll_adsb_feed(
    spark: SparkSession,
    data_dir: str,
    topic_dir: str,
    interval_seconds: float = adsb.POLL_SECONDS,
) -> DataFrame:
    """Publish new aircraft snapshots at a fixed interval until the stream is stopped."""
    return adsb_feed_publish(
        spark, data_dir, topic_dir, pace=TriggerConfig(interval_seconds)
    )


def _store_topic(
    kind: TrackKind,
    records: DataFrame,
    table_dir: str | None,
    reject_dir: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    targets = _resolve_targets(records.sparkSession, "tracks", table_dir, reject_dir)
    job = ingest.store_tracks(
        parse_topic(records, kind),
        kind,
        *targets,
        pace,
        progress=OffsetCommitLog(kind, targets[0]),
    )
    return job.result().drop("id", "created_at")


def vessel_topic_store(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    reject_dir: str | None = None,
    source: TopicSource = TopicSource(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Consume the vessel topic and append its valid records to a vessel track table."""
    records = source.stream(spark, data_dir, VESSELS.topic, pace)
    return _store_topic(VESSELS, records, table_dir, reject_dir, pace)


def aircraft_topic_store(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    reject_dir: str | None = None,
    source: TopicSource = TopicSource(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Consume the aircraft topic and append its valid records to an aircraft track table."""
    records = source.stream(spark, data_dir, AIRCRAFT.topic, pace)
    return _store_topic(AIRCRAFT, records, table_dir, reject_dir, pace)


def _store_feed(
    kind: TrackKind,
    records: DataFrame,
    areas_dir: str,
    table_dir: str | None,
    reject_dir: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    targets = _resolve_targets(records.sparkSession, "tracks", table_dir, reject_dir)
    job = ingest.store_tracks(
        records,
        kind,
        *targets,
        pace,
        areas=lambda spark: read_table(spark, areas_dir, "aoi"),
    )
    return job.result().drop("id", "created_at")


def vessel_feed_to_tracks(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    reject_dir: str | None = None,
    areas_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest raw vessel frames within the areas' bounding boxes directly into a track table.

    ``areas_dir`` is the data directory containing the ``aoi`` table and defaults to ``data_dir``.
    """
    records = ais.parse_frames(stream_feed(spark, data_dir, pace))
    return _store_feed(
        VESSELS, records, areas_dir or data_dir, table_dir, reject_dir, pace
    )


def aircraft_feed_to_tracks(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    reject_dir: str | None = None,
    areas_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest airborne aircraft within the areas' bounding boxes directly into a track table.

    ``areas_dir`` is the data directory containing the ``aoi`` table and defaults to ``data_dir``.
    """
    records = adsb.parse_polls(stream_feed(spark, data_dir, pace))
    return _store_feed(
        AIRCRAFT, records, areas_dir or data_dir, table_dir, reject_dir, pace
    )
