"""Per-asset sliding windows, stored as hourly aggregates in Spark's state store.

Overlapping windows share hourly aggregates, so a ping is aggregated once, not once per window. A
state key covers one asset's windows that start on one UTC day. This bounds the state per key however
long the stream runs, and a batch reads and writes it once however many of those windows it updates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, explode, sequence, timestamp_micros
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tideglass.functions.times import DAY, HOUR, micros, slot
from tideglass.operators.tracks.spells import StaySession
from tideglass.streaming.tracker import CURRENT, TOO_LATE, WITHDRAWN, with_watermark

_HOUR, _DAY = micros(HOUR), micros(DAY)
_HOURS_PER_DAY = DAY // HOUR


@dataclass(frozen=True)
class SlidingWindowConfig:
    """Configures the window length in ``hours`` and which windows to emit. Windows slide hourly.

    With ``keep_days``, a day's windows are evicted once all their hours are that many whole UTC
    days behind the latest ping, and pings from those days are too late.
    """

    hours: int
    reported: Callable[[StaySession], bool]
    keep_days: int | None = None

    def __post_init__(self) -> None:
        if self.hours < 1:
            raise ValueError("A window must last an hour or more")


def track_windows(fragments: DataFrame, config: SlidingWindowConfig) -> DataFrame:
    """Return a stream of ``mmsi``, ``change``, ``window`` and the :class:`StaySession` fields.

    Input fragments must not cross an hour boundary. ``window`` is the window start in hours since
    the Unix epoch, or null for a fragment that arrived too late.
    """
    earliest_start = timestamp_micros(col("first_at") - (config.hours - 1) * _HOUR)
    days = sequence(slot(earliest_start, DAY), slot(timestamp_micros("first_at"), DAY))
    keyed = fragments.select("mmsi", explode(days).alias("day"), *StaySession._fields)
    time_mode = "None"
    if config.keep_days is not None:
        keyed = with_watermark(keyed)
        time_mode = "EventTime"
    output_schema = f"mmsi bigint, change string, window bigint, {StaySession.SCHEMA}"
    by_day = keyed.groupBy("mmsi", "day")
    return by_day.transformWithState(
        _DailyWindowProcessor(config), output_schema, "Update", time_mode
    )


class _DailyWindowProcessor(StatefulProcessor):
    """Tracks one day's windows, storing an aggregate for each hour in which the asset has pings."""

    def __init__(self, config: SlidingWindowConfig):
        self._windows = config
        self._row = Row("mmsi", "change", "window", *StaySession._fields)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._hours = handle.getValueState(
            "hours", f"stays array<struct<{StaySession.SCHEMA}>>"
        )

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        mmsi, day = key
        watermark = timerValues.getCurrentWatermarkInMs()
        accepted = []
        for fragment in (StaySession(*row[len(key) :]) for row in rows):
            event_day = fragment.first_at // _DAY
            if not self._is_forgotten(event_day, watermark):
                accepted.append(fragment)
            elif event_day == day:
                yield self._row(mmsi, TOO_LATE, None, *fragment)
        if accepted:
            yield from self._add(mmsi, day, accepted)

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        # The timer may have been set before a restart, under a shorter ``keep_days``.
        last_day = self._last_day(key[1])
        if self._is_forgotten(last_day, timerValues.getCurrentWatermarkInMs()):
            self._hours.clear()
        else:
            self._timers.registerTimer(self._forgotten_at(last_day))
        return iter(())

    def _add(self, mmsi: int, day: int, fragments: list[StaySession]) -> Iterator[Row]:
        """Merge fragments into the hourly aggregates and emit the day's affected windows."""
        (stored,) = self._hours.get() or ([],)
        previous = {
            stay.first_at // _HOUR: stay for stay in map(StaySession._make, stored)
        }
        updated = dict(previous)
        for fragment in fragments:
            hour = fragment.first_at // _HOUR
            updated[hour] = (
                StaySession.joined(*sorted([updated[hour], fragment]))
                if hour in updated
                else fragment
            )
        self._hours.update(([tuple(stay) for stay in updated.values()],))
        if not previous and self._windows.keep_days is not None:
            self._timers.registerTimer(self._forgotten_at(self._last_day(day)))

        affected_hours = {fragment.first_at // _HOUR for fragment in fragments}
        window_starts = {
            hour - offset
            for hour in affected_hours
            for offset in range(self._windows.hours)
        }
        for start in window_starts:
            if start // _HOURS_PER_DAY != day:
                continue
            if report := self._report(updated, start):
                yield self._row(mmsi, CURRENT, start, *report)
            elif report := self._report(previous, start):
                yield self._row(mmsi, WITHDRAWN, start, *report)

    def _report(
        self, stays_by_hour: dict[int, StaySession], start: int
    ) -> StaySession | None:
        window_stays = [
            stays_by_hour[hour]
            for hour in range(start, start + self._windows.hours)
            if hour in stays_by_hour
        ]
        return (
            combined
            if window_stays and self._windows.reported(combined := _total(window_stays))
            else None
        )

    def _last_day(self, day: int) -> int:
        """Return the end day of the last window that starts on ``day``."""
        last_start = (day + 1) * _HOURS_PER_DAY - 1
        return (last_start + self._windows.hours - 1) // _HOURS_PER_DAY

    def _forgotten_at(self, day: int) -> int:
        return max((day + 1 + self._windows.keep_days) * _DAY, 1)

    def _is_forgotten(self, day: int, watermark: int) -> bool:
        return self._windows.keep_days is not None and watermark >= self._forgotten_at(
            day
        )


def _total(hourly_stays: Sequence[StaySession]) -> StaySession:
    """Merge time-ordered hourly stays. The result isn't stored, so its outline isn't simplified."""
    starts, ends, *metrics, outlines = zip(*hourly_stays)
    coordinates = [coordinate for outline in outlines for coordinate in outline]
    return StaySession(starts[0], ends[-1], *map(sum, metrics), coordinates)
