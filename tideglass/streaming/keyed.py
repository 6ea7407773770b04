"""Streaming tables backed by keyed state: silence alerts, area presence, loitering and flights.

A batch updates state only for the keys it has pings for, no matter how late they are, and writes
only changed rows. ``keep_days`` limits state retention; see :class:`SessionTrackingConfig`.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bround,
    col,
    count_if,
    get,
    isnull,
    lit,
    sequence,
    size,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tideglass.functions.geo import distance_km
from tideglass.functions.times import HOUR, MINUTE, micros, slot_start, utc_date
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.spatial import HALF_CIRCUMFERENCE_KM, polygon_join
from tideglass.operators.core.staging import materialize_with_totals
from tideglass.operators.tracks.episodes import (
    EPISODE_COLUMNS,
    with_loitering_flag,
    slow_pings,
)
from tideglass.operators.tracks.flights import FLIGHT_GAP, Flight, build_partial_flights
from tideglass.operators.tracks.movement import select_valid_positions
from tideglass.operators.tracks.occupancy import (
    ABSENCE_TIMEOUT,
    AREA_VESSEL_KEYS,
    max_stay_gap,
)
from tideglass.operators.tracks.spells import (
    UNITS_PER_DEGREE,
    LastPingSession,
    StaySession,
    build_partial_sessions,
    select_stay_inputs,
)
from tideglass.settings import EpisodeRule, LoiterRule
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.far_pings import FarPingStore
from tideglass.streaming.running import Job, start_with_state
from tideglass.streaming.sinks import AppendTable, ChangelogTable
from tideglass.streaming.tracker import (
    CURRENT,
    TOO_LATE,
    WITHDRAWN,
    SessionTrackingConfig,
    track_sessions,
    with_watermark,
)
from tideglass.streaming.windows import SlidingWindowConfig, track_windows

log = logging.getLogger(__name__)

SILENCE_TIMEOUT = timedelta(hours=2)

# Windows are not prefiltered by the number of slow pings.
WINDOW_RULE = LoiterRule(min_slow_pings=0)

_ALERTS_SCHEMA = """
    id bigint, mmsi bigint, latitude double, longitude double, alert_at timestamp, status string,
    resumed_at timestamp
"""
_PRESENCES_SCHEMA = """
    aoi_id bigint, mmsi bigint, start_at timestamp, end_at timestamp, pings bigint, latitude double,
    longitude double, status string, returned_at timestamp
"""
_EPISODES_SCHEMA = """
    mmsi bigint, start_at timestamp, end_at timestamp, pings bigint, avg_speed_knots double,
    center_lat double, center_lon double, radius_km double, loitering boolean
"""
_WINDOWS_SCHEMA = """
    mmsi bigint, window_start timestamp, pings bigint, duration_minutes double,
    avg_speed_knots double, center_lat double, center_lon double, radius_km double
"""
_FLIGHTS_SCHEMA = """
    icao24 string, start_at timestamp, end_at timestamp, pings bigint, min_altitude_m decimal(10,2),
    max_altitude_m decimal(10,2), callsign string
"""

# For radii up to a quarter of Earth's circumference, a circle that contains a convex hull also
# contains all of its pings.
_OUTLINE_REACH_KM = 0.499 * HALF_CIRCUMFERENCE_KM


def late_pings_table(table_dir: str) -> AppendTable:
    """Return the reject table for runs of pings that arrived after their day's state expired."""
    schema = "asset_id string, start_at timestamp, end_at timestamp, pings bigint"
    return AppendTable(f"{table_dir.rstrip('/')}_rejects", schema, "start_at")


def silence_alerts(
    pings: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    silence_timeout: timedelta = SILENCE_TIMEOUT,
    keep_days: int | None = None,
) -> Job:
    """Maintain an alert for each ping after which its vessel was silent for ``silence_timeout``.

    A timer opens the alert as soon as any vessel's ping advances event time to the timeout. The
    vessel's next ping closes it, and a late ping inside the gap retracts it or closes it earlier.
    """
    if silence_timeout <= timedelta(0):
        raise ValueError("The silence must have a length")
    config = SessionTrackingConfig(
        LastPingSession,
        micros(silence_timeout) - 1,
        "id",
        lambda _, is_closed: is_closed,
        True,
        keep_days,
    )
    table = ChangelogTable(
        table_dir, _ALERTS_SCHEMA, ["id", "alert_at"], "alert_at", "mmsi"
    )
    positions = pings.select("mmsi", "id", "received_at", "latitude", "longitude")
    alerts = _changes(
        build_partial_sessions(positions, LastPingSession, config.max_gap), config
    ).withColumns(
        {
            "alert_at": timestamp_micros(col("last_at") + micros(silence_timeout)),
            "status": when(isnull("resumed_at"), "open").otherwise("closed"),
            "resumed_at": timestamp_micros("resumed_at"),
        }
    )
    return _maintain_table(table, alerts, keep_days, trigger)


def area_presence(
    pings: DataFrame,
    areas: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    absence_timeout: timedelta = ABSENCE_TIMEOUT,
    keep_days: int | None = None,
) -> Job:
    """Maintain one row per vessel stay in an area's polygon, with the last position inside it.

    A stay is ``present`` from its first ping. A timer marks it ``gone`` once the vessel has not
    been seen inside for ``absence_timeout``, whether it left or stopped reporting. A valid ping
    from any vessel, anywhere, advances event time. A vessel that drifts back and forth across the
    boundary therefore has a single stay. A late ping can reopen a stay, move its start or merge
    two stays.
    """
    config = SessionTrackingConfig(
        LastPingSession,
        micros(max_stay_gap(absence_timeout)),
        "first_at",
        lambda *_: True,
        True,
        keep_days,
    )
    table = ChangelogTable(
        table_dir,
        _PRESENCES_SCHEMA,
        [*AREA_VESSEL_KEYS, "start_at"],
        "start_at",
        "mmsi",
    )
    all_positions = with_watermark(
        select_valid_positions(pings).withColumn("last_at", unix_micros("received_at"))
    )
    area_positions = polygon_join(all_positions.drop("last_at"), areas)
    partial_sessions = build_partial_sessions(
        area_positions, LastPingSession, config.max_gap, AREA_VESSEL_KEYS
    )
    status_columns = {
        "status": when(col("over"), "gone").otherwise("present"),
        "returned_at": timestamp_micros("resumed_at"),
    }
    stays = _with_timestamps(
        track_sessions(partial_sessions, config, clocked=True)
    ).withColumns(status_columns)
    return _maintain_table(table, stays, keep_days, trigger)


def flights(
    pings: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    max_gap: timedelta = FLIGHT_GAP,
    keep_days: int | None = None,
) -> Job:
    """Maintain a flights table. New pings extend stored flights, and a late ping can merge two."""
    config = SessionTrackingConfig(
        Flight, micros(max_gap), "first_at", lambda *_: True, keep_days=keep_days
    )
    table = ChangelogTable(
        table_dir, _FLIGHTS_SCHEMA, ["icao24", "start_at"], "start_at", "icao24"
    )
    min_altitude, max_altitude = (
        col(name).cast("decimal(10, 2)") for name in ("lowest", "highest")
    )
    changes = _changes(build_partial_flights(pings, max_gap), config)
    changes = changes.withColumns(
        {"min_altitude_m": min_altitude, "max_altitude_m": max_altitude}
    )
    return _maintain_table(table, changes, keep_days, trigger)


def maintain_loitering_windows(
    pings: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    rule: LoiterRule = WINDOW_RULE,
    window_hours: int = 3,
    keep_days: int | None = None,
) -> Job:
    """Maintain loitering alerts over windows that slide hourly, retracting invalidated alerts.

    Every new ping moves a window's centroid. The radius is recomputed from the convex hull alone.
    """
    meets_min_stay = _make_min_stay_predicate(rule)
    min_slow_pings = rule.min_slow_pings
    max_speed = rule.max_speed_knots

    def is_candidate(stay: StaySession) -> bool:
        is_slow = (
            stay.slow_pings >= min_slow_pings
            and stay.centiknots / (100 * stay.pings) <= max_speed
        )
        return is_slow and meets_min_stay(stay)

    hourly_sessions = build_partial_sessions(
        select_stay_inputs(pings, max_speed), StaySession, micros(HOUR), period=HOUR
    )
    candidates = _with_timestamps(
        track_windows(
            hourly_sessions, SlidingWindowConfig(window_hours, is_candidate, keep_days)
        )
    )
    radius = col("radius_km")
    exceeds_max_radius = _is_change_type(CURRENT) & (radius > rule.max_radius_km)
    alert_columns = {
        "change": when(exceeds_max_radius, WITHDRAWN).otherwise(col("change")),
        "window_start": slot_start("window", HOUR),
        "duration_minutes": (col("last_at") - col("first_at")) / micros(MINUTE),
        "radius_km": bround(radius, 6),
    }
    alerts = _with_stay_metrics(candidates).withColumns(alert_columns)
    table = ChangelogTable(
        table_dir, _WINDOWS_SCHEMA, ["mmsi", "window_start"], "window_start", "mmsi"
    )
    return _maintain_table(table, alerts, keep_days, trigger)


def loitering_episodes(
    pings: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    rule: EpisodeRule = EpisodeRule(),
    keep_days: int | None = None,
) -> Job:
    """Maintain a table of open and closed low-speed sessions that meet the minimum length.

    These are session windows merged in the state store. Spark's built-in session windows cannot be
    emitted before they close, and they drop late pings. An episode's radius is computed from the
    convex hull in its state, so its pings are not reread however long it lasts. Only an episode
    that spans the globe, as happens when vessels share an ID, needs :class:`FarPingStore`.
    """
    low_speed_pings = slow_pings(pings, rule)
    config = SessionTrackingConfig(
        StaySession,
        micros(rule.max_gap),
        "first_at",
        _make_min_stay_predicate(rule),
        keep_days=keep_days,
    )
    table = ChangelogTable(
        table_dir, _EPISODES_SCHEMA, ["mmsi", "start_at"], "start_at", "mmsi"
    )
    far_ping_store = FarPingStore(pings.sparkSession, f"{table_dir}/_state", rule)
    exceeds_hull_limit = _is_change_type(CURRENT) & (
        col("radius_km") > _OUTLINE_REACH_KM
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        df, totals = materialize_with_totals(
            batch, late=_sum_late_pings(), far=count_if(exceeds_hull_limit)
        )
        changes = df.filter(~_is_change_type(TOO_LATE))
        new_pings = df.filter(isnull("change"))
        _quarantine_late_pings(df, totals["late"], table, batch_id)
        if totals["late"]:
            new_pings = _exclude_late_days(
                new_pings, df.filter(_is_change_type(TOO_LATE))
            )
        if totals["far"]:
            recomputed = far_ping_store.measure(
                changes.filter(exceeds_hull_limit), new_pings, batch_id
            )
            changes = changes.filter(~exceeds_hull_limit).unionByName(
                recomputed, allowMissingColumns=True
            )
        else:
            far_ping_store.record(new_pings, batch_id)
        table.record(
            with_loitering_flag(changes, rule),
            col("change").eqNullSafe(WITHDRAWN),
            batch_id,
        )

    episodes = _with_stay_metrics(
        _changes(
            build_partial_sessions(low_speed_pings, StaySession, config.max_gap), config
        )
    )
    episodes_and_pings = episodes.select(
        "change", *EPISODE_COLUMNS, "radius_km"
    ).unionByName(
        low_speed_pings.select("mmsi", "received_at", "latitude", "longitude"),
        allowMissingColumns=True,
    )
    return start_with_state(episodes_and_pings, process_batch, table, trigger)


def _maintain_table(
    table: ChangelogTable,
    changes: DataFrame,
    keep_days: int | None,
    trigger: TriggerConfig,
) -> Job:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if keep_days is not None:
            batch, totals = materialize_with_totals(batch, late=_sum_late_pings())
            _quarantine_late_pings(batch, totals["late"], table, batch_id)
        table.record(
            batch.filter(~_is_change_type(TOO_LATE)),
            _is_change_type(WITHDRAWN),
            batch_id,
        )

    return start_with_state(changes, process_batch, table, trigger)


def _changes(partial_sessions: DataFrame, config: SessionTrackingConfig) -> DataFrame:
    return _with_timestamps(track_sessions(partial_sessions, config))


def _with_timestamps(sessions: DataFrame) -> DataFrame:
    timestamp_columns = {
        "start_at": timestamp_micros("first_at"),
        "end_at": timestamp_micros("last_at"),
    }
    return sessions.withColumns(timestamp_columns)


def _make_min_stay_predicate(rule: EpisodeRule | LoiterRule) -> Callable[..., bool]:
    min_pings = rule.min_pings
    min_duration = micros(MINUTE * rule.min_minutes)
    return (
        lambda stay, *_: stay.pings >= min_pings
        and stay.last_at - stay.first_at >= min_duration
    )


def _with_stay_metrics(stays: DataFrame) -> DataFrame:
    """Add the mean speed, the centroid and its distance to the farthest convex hull vertex."""
    ping_count = col("pings")
    metrics = {
        "avg_speed_knots": col("centiknots") / (ping_count * 100),
        "center_lat": col("lat_sum").cast("double") / UNITS_PER_DEGREE / ping_count,
        "center_lon": col("lon_sum").cast("double") / UNITS_PER_DEGREE / ping_count,
    }

    def distance_from_centroid(index: Column) -> Column:
        vertex = get("outline", index), get("outline", index + 1)
        return distance_km("center_lat", "center_lon", *vertex)

    vertex_indices = sequence(lit(0), size("outline") - 1, lit(2))
    radius = array_max(transform(vertex_indices, distance_from_centroid))
    return stays.withColumns(metrics).withColumn("radius_km", radius).drop("outline")


def _is_change_type(change_type: str) -> Column:
    return col("change") == change_type


def _sum_late_pings() -> Column:
    return F.sum(when(_is_change_type(TOO_LATE), col("pings")))


def _quarantine_late_pings(
    changes: DataFrame, late_count: int, table: ChangelogTable, batch_id: int
) -> None:
    if late_count:
        reject_table = late_pings_table(table.path)
        asset_id = col(table.sender).cast("string")
        reject_table.append(
            changes.filter(_is_change_type(TOO_LATE)).withColumn("asset_id", asset_id),
            batch_id,
        )
        log.warning(
            "Batch %d: %d pings came too late; see %s",
            batch_id,
            late_count,
            reject_table.path,
        )


def _exclude_late_days(new_pings: DataFrame, late_sessions: DataFrame) -> DataFrame:
    late_days = late_sessions.select("mmsi", utc_date("start_at").alias("day"))
    pings_with_day = new_pings.withColumn("day", utc_date("received_at"))
    return lookup_join(pings_with_day, late_days, ["mmsi", "day"], "left_anti")
