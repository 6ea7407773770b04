"""Streaming jobs. Each returns its persisted table and resumes when restarted on that table.

Results are independent of arrival order, batch sizes and restarts. Jobs that accept ``keep_days``
can trade this guarantee for bounded state: they evict days more than ``keep_days`` behind their
latest ping, and write late pings for those days to ``<table_dir>_rejects``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tideglass.operators.feeds.lag import CHECK_SECONDS, MONITORED_PAIRS
from tideglass.operators.fusion.placement import geolocate_events
from tideglass.session import resolve_output_dir
from tideglass.settings import EpisodeRule, LoiterRule, NearbyRule, OverflightRule
from tideglass.sources.tables import (
    TriggerConfig,
    read_tables,
    stream_feed,
    stream_table,
)
from tideglass.streaming import aggregates, incremental, keyed
from tideglass.streaming.offsets import ConsumerHealth, maintain_consumer_delays
from tideglass.streaming.placing import stream_to_track_store
from tideglass.streaming.priorities import LivePriorities
from tideglass.streaming.retries import RetryDeduplicator
from tideglass.streaming.roster import current_fleet, track_fleet_changes


def stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a single table with the latest position of every vessel and aircraft."""
    vessels = stream_table(spark, data_dir, "vessel_tracks", pace)
    aircraft = stream_table(spark, data_dir, "aircraft_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "latest_positions")
    return aggregates.latest_positions(vessels, aircraft, table_dir, pace).result()


def stream_current_fleet(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    hours: float = 24.0,
    silence_hours: float = 2.0,
) -> DataFrame:
    """Maintain recently seen assets' position and status; timers flag and evict inactive ones."""
    vessels = stream_table(spark, data_dir, "vessel_tracks", pace)
    aircraft = stream_table(spark, data_dir, "aircraft_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "current_fleet")
    lookback = timedelta(hours=hours)
    silence_timeout = timedelta(hours=silence_hours)
    return current_fleet(
        vessels, aircraft, table_dir, pace, lookback, silence_timeout
    ).result()


def stream_event_priorities(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    hours: float = 24.0,
    silence_hours: float = 2.0,
    rule: NearbyRule = NearbyRule(),
) -> DataFrame:
    """Update each event's priority as assets approach, leave or stop reporting.

    Every priority change is also recorded in ``<table_dir>_shifts``.
    """

    def load_geolocated_events() -> DataFrame:
        return geolocate_events(*read_tables(spark, data_dir, "anomaly_events", "aoi"))

    vessels = stream_table(spark, data_dir, "vessel_tracks", pace)
    aircraft = stream_table(spark, data_dir, "aircraft_tracks", pace)
    lookback = timedelta(hours=hours)
    silence_timeout = timedelta(hours=silence_hours)
    priorities = LivePriorities(
        load_geolocated_events,
        resolve_output_dir(spark, table_dir, "event_priorities"),
        rule,
    )
    return priorities.start(
        track_fleet_changes(vessels, aircraft, lookback, silence_timeout), pace
    ).result()


def stream_track_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write both ping streams to the spatial track store and return a summary per grid cell."""
    vessels = stream_table(spark, data_dir, "vessel_tracks", pace)
    aircraft = stream_table(spark, data_dir, "aircraft_tracks", pace)
    store_dir = resolve_output_dir(spark, store_dir, "track_store")
    return stream_to_track_store(vessels, aircraft, store_dir, pace).result()


def stream_anomaly_proximity_alerts(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_confidence: float = 0.65,
    radius_km: float = 5.0,
) -> DataFrame:
    """Alert on vessels that approach a high-confidence change event after its detection."""
    events, areas = read_tables(spark, data_dir, "anomaly_events", "aoi")
    eligible_events = events.filter(
        (col("confidence") >= min_confidence) & isnotnull("detected_at")
    )
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "proximity_alerts")
    return aggregates.proximity_alerts(
        pings, geolocate_events(eligible_events, areas), radius_km, table_dir, pace
    ).result()


def stream_ais_dedup(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate vessel observations from the AIS feed."""
    messages = stream_feed(spark, data_dir, pace)
    table_dir = resolve_output_dir(spark, table_dir, "observations")
    return incremental.deduplicate_observations(messages, table_dir, pace).result()


def stream_aircraft_flights(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    keep_days: int | None = None,
) -> DataFrame:
    """Sessionize aircraft pings into flights."""
    pings = stream_table(spark, data_dir, "aircraft_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "flights")
    return keyed.flights(pings, table_dir, pace, keep_days=keep_days).result()


def stream_loitering_windows(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rule: LoiterRule = keyed.WINDOW_RULE,
    window_hours: int = 3,
    keep_days: int | None = None,
) -> DataFrame:
    """Raise loitering alerts over sliding windows that start every hour."""
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "loitering_alerts")
    return keyed.maintain_loitering_windows(
        pings, table_dir, pace, rule, window_hours, keep_days
    ).result()


def stream_vessel_state_changes(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit a state change whenever a vessel starts or stops moving."""
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "state_changes")
    return incremental.state_changes(pings, table_dir, pace).result()


def stream_low_overflights(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rule: OverflightRule = OverflightRule(),
) -> DataFrame:
    """Join the two ping streams to detect aircraft flying over vessels at low altitude."""
    aircraft = stream_table(spark, data_dir, "aircraft_tracks", pace)
    vessels = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "low_overflights")
    return incremental.low_overflights(
        aircraft, vessels, table_dir, pace, rule
    ).result()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    silence_hours: float = 2.0,
    keep_days: int | None = None,
) -> DataFrame:
    """Alert when a vessel's silence timeout expires; retract alerts invalidated by late pings."""
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "silence_alerts")
    silence_timeout = timedelta(hours=silence_hours)
    return keyed.silence_alerts(
        pings, table_dir, pace, silence_timeout, keep_days
    ).result()


def stream_area_presence(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    absence_minutes: float = 60.0,
    keep_days: int | None = None,
) -> DataFrame:
    """Track which vessels are in each area, closing a visit when its absence timeout expires."""
    (areas,) = read_tables(spark, data_dir, "aoi")
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "area_presence")
    absence_timeout = timedelta(minutes=absence_minutes)
    return keyed.area_presence(
        pings, areas, table_dir, pace, absence_timeout, keep_days
    ).result()


def stream_loitering_episodes(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    rule: EpisodeRule = EpisodeRule(),
    keep_days: int | None = None,
) -> DataFrame:
    """Track each vessel's low-speed episodes of any duration and flag the loitering ones."""
    pings = stream_table(spark, data_dir, "vessel_tracks", pace)
    table_dir = resolve_output_dir(spark, table_dir, "loitering_episodes")
    return keyed.loitering_episodes(pings, table_dir, pace, rule, keep_days).result()


def stream_topic_retry_filter(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_delay_minutes: float = 60.0,
    reject_dir: str | None = None,
) -> DataFrame:
    """Deduplicate producer retries on both topics and count record outcomes by hour.

    Records with no event time, or received too long before or after it, go to ``reject_dir``.
    """
    records = stream_table(spark, data_dir, "topic_records", pace)
    records = records.filter(col("topic").isin([topic for _, topic in MONITORED_PAIRS]))
    table_dir = resolve_output_dir(spark, table_dir, "first_records")
    max_delay = timedelta(minutes=max_delay_minutes)
    deduplicator = RetryDeduplicator(
        table_dir, reject_dir or f"{table_dir}_rejects", max_delay
    )
    return deduplicator.start(records, pace).result()


def stream_consumer_health(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    pairs: tuple[tuple[str, str], ...] = MONITORED_PAIRS,
) -> DataFrame:
    """Report each consumer group's partitions that are lagging, stalled, rewound or never read.

    Monitors every (group, topic) with a committed offset, plus the given ``pairs``.
    """
    records = stream_table(spark, data_dir, "topic_records", pace)
    commits = stream_table(spark, data_dir, "offset_commits", pace)
    table_dir = resolve_output_dir(spark, table_dir, "consumer_health")
    return ConsumerHealth(records, commits, table_dir, pairs).run(pace)


def stream_consumer_delay(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    pairs: tuple[tuple[str, str], ...] = MONITORED_PAIRS,
) -> DataFrame:
    """Report the age of each consumer's oldest unread record and its estimated catch-up time.

    Returns one row per non-empty partition and consumer group, for groups that have committed an
    offset on that partition or are listed in ``pairs``.
    """
    records = stream_table(spark, data_dir, "topic_records", pace)
    commits = stream_table(spark, data_dir, "offset_commits", pace)
    table_dir = resolve_output_dir(spark, table_dir, "consumer_delay")
    return maintain_consumer_delays(records, commits, table_dir, pace, pairs).result()


def watch_consumer_health(
    spark: SparkSession,
    data_dir: str,
    table_dir: str,
    interval_seconds: float = CHECK_SECONDS,
    pairs: tuple[tuple[str, str], ...] = MONITORED_PAIRS,
) -> DataFrame:
    """Check consumer health at a fixed interval until the stream is stopped."""
    return stream_consumer_health(
        spark, data_dir, table_dir, TriggerConfig(interval_seconds), pairs
    )
