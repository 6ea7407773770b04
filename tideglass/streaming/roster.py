"""Track assets seen within a lookback window. Timers mark inactive ones overdue, then evict them.

The state and the table hold one row per current asset, however long the stream runs. No ping is
rejected as late: one older than the lookback window would not affect the current table even if it
had arrived on time.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, timestamp_micros, when
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tideglass.functions.times import DAY, micros
from tideglass.operators.tracks.positions import union_assets
from tideglass.operators.tracks.sightings import (
    ASSET_KEYS,
    ASSET_SCHEMA,
    NEVER_SEEN_TIMESTAMP,
    Sighting,
    build_sightings,
)
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.keyed import SILENCE_TIMEOUT
from tideglass.streaming.running import Job, start_with_state
from tideglass.streaming.sinks import UpsertTable, schema_of
from tideglass.streaming.tracker import with_watermark

_STATE_SCHEMA = f"timer bigint, overdue boolean, {Sighting.SCHEMA}"
_CHANGES_SCHEMA = f"{ASSET_SCHEMA}, gone boolean, overdue boolean, {Sighting.SCHEMA}"


def current_fleet(
    vessel_pings: DataFrame,
    aircraft_pings: DataFrame,
    table_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    look_back: timedelta = DAY,
    silence_timeout: timedelta = SILENCE_TIMEOUT,
) -> Job:
    """Maintain a table of the latest ping and status of each asset seen in the lookback window."""
    changes = track_fleet_changes(
        vessel_pings, aircraft_pings, look_back, silence_timeout
    )
    table = fleet_table(changes, table_dir)
    return start_with_state(changes, table.upsert, table, trigger_config)


def fleet_table(changes: DataFrame, path: str) -> UpsertTable:
    """Return the upsert table for the output of :func:`track_fleet_changes`."""
    return UpsertTable(path, schema_of(changes), ASSET_KEYS, removed="gone")


def track_fleet_changes(
    vessel_pings: DataFrame,
    aircraft_pings: DataFrame,
    look_back: timedelta = DAY,
    silence_timeout: timedelta = SILENCE_TIMEOUT,
) -> DataFrame:
    """Stream changes to each asset's latest ping and ``status``, ending with a ``gone`` tombstone.

    The watermark is the latest ping time in either stream, and the start of the lookback window is
    inclusive. An asset is ``overdue`` after ``silence_timeout`` without a ping. Until then, an
    aircraft is ``airborne`` and a vessel is ``moving`` or ``docked`` based on its latest valid speed
    in the window: ``moving`` if simultaneous readings conflict, and ``unknown`` if there is none.
    """
    if min(look_back, silence_timeout) <= timedelta(0):
        raise ValueError("The look-back and the silence must have a length")
    by_asset = with_watermark(
        build_sightings(union_assets(vessel_pings, aircraft_pings))
    ).groupBy(*ASSET_KEYS)
    processor = _FleetStateProcessor(micros(look_back), micros(silence_timeout))
    return _select_output_columns(
        by_asset.transformWithState(processor, _CHANGES_SCHEMA, "Update", "EventTime")
    )


def _select_output_columns(changes: DataFrame) -> DataFrame:
    moving_at = col("moving_at")
    docked_at = col("docked_at")
    status = (
        when(col("overdue"), "overdue")
        .when(col("kind") == "aircraft", "airborne")
        .when(docked_at > moving_at, "docked")
        .when(moving_at > NEVER_SEEN_TIMESTAMP, "moving")
        .otherwise("unknown")
    )
    return changes.select(
        *ASSET_KEYS,
        *("asset_name", "latitude", "longitude", "speed_knots", "altitude_m"),
        timestamp_micros("last_at").alias("received_at"),
        status.alias("status"),
        timestamp_micros(when(moving_at > NEVER_SEEN_TIMESTAMP, moving_at)).alias(
            "last_moving_at"
        ),
        timestamp_micros(when(docked_at > NEVER_SEEN_TIMESTAMP, docked_at)).alias(
            "last_docked_at"
        ),
        "gone",
    )


class _FleetStateProcessor(StatefulProcessor):
    """Tracks each asset with a single timer, which is only ever rescheduled to an earlier time.

    A timer that fires early just registers the next one, so an asset that keeps reporting needs no
    timer updates in most batches.
    """

    def __init__(self, look_back: int, silence_timeout: int):
        self._look_back = look_back
        self._silence = silence_timeout
        self._row = Row(*ASSET_KEYS, "gone", "overdue", *Sighting._fields)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._craft = handle.getValueState("craft", _STATE_SCHEMA)

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        new_sightings = (Sighting(*row[len(key) :]) for row in rows)
        yield from self._advance(
            key, new_sightings, timerValues.getCurrentWatermarkInMs()
        )

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        if self._craft.exists():
            yield from self._advance(key, [], timerValues.getCurrentWatermarkInMs())

    def _advance(
        self, key: tuple, new_sightings: Iterable[Sighting], watermark: int
    ) -> list[Row]:
        """Merge new sightings, apply timeout and expiry, and return the asset's row if it changed."""
        timer, was_overdue, *fields = self._craft.get() or (0, False)
        previous = [Sighting(*fields)] if fields else []
        # The watermark is 0 until a batch has advanced it.
        now = watermark if watermark > 0 else NEVER_SEEN_TIMESTAMP
        updated = reduce(Sighting.joined, chain(previous, new_sightings)).since(
            now - self._look_back
        )
        if updated is None:
            self._craft.clear()
            return [
                self._row(*key, True, was_overdue, *sighting) for sighting in previous
            ]

        is_overdue = now - updated.last_at >= self._silence
        expires_at = updated.oldest() + self._look_back + 1
        next_timer = max(
            (
                expires_at
                if is_overdue
                else min(expires_at, updated.last_at + self._silence)
            ),
            1,
        )
        timer_pending = timer > max(watermark, 0)
        if timer_pending and next_timer < timer:
            self._timers.deleteTimer(timer)
        if not timer_pending or next_timer < timer:
            self._timers.registerTimer(timer := next_timer)
        self._craft.update((timer, is_overdue, *updated))
        unchanged = previous == [updated] and was_overdue == is_overdue
        return [] if unchanged else [self._row(*key, False, is_overdue, *updated)]
