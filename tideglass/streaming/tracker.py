"""Per-asset sessionization using Spark's state store and event-time timers.

The watermark is the latest ping time read so far. It drives the timers but never drops rows here:
a late ping extends, merges or creates sessions, and the affected rows are re-emitted or retracted.
The state holds one summary per session and no raw pings.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tideglass.functions.columns import clamp
from tideglass.functions.times import DAY, micros
from tideglass.operators.tracks.spells import PingSession, merged

CURRENT = "current"
WITHDRAWN = "withdrawn"
TOO_LATE = "too_late"

_DAY_MICROS = micros(DAY)
_NEVER = 1 << 62
_MAX_WATERMARK = (1 << 63) // 1000 - 1


@dataclass(frozen=True)
class SessionTrackingConfig:
    """Configures which sessions to track and which to emit.

    The ``reported`` predicate receives a session and whether it is closed. A session closes when
    another follows it or, with ``times_out``, when the watermark passes its end by more than
    ``max_gap`` microseconds. An output row replaces any with the same key and ``identity`` field.

    With ``keep_days``, sessions are evicted once they are that many whole UTC days behind the
    watermark, and pings from those days are too late. Only a key's last session is retained if it
    has timed out, so that resumed activity can still be recorded. Without ``keep_days``, every ping
    is processed however late it arrives.
    """

    kind: type[PingSession]
    max_gap: int
    identity: str
    reported: Callable[[PingSession, bool], bool]
    times_out: bool = False
    keep_days: int | None = None


def track_sessions(
    fragments: DataFrame, config: SessionTrackingConfig, clocked: bool = False
) -> DataFrame:
    """Merge session fragments into a stream of session changes.

    Rows hold the key, ``change``, ``over``, ``resumed_at`` (the next session's start) and the session
    fields. The key is every input column that is not a session field. ``over`` and ``resumed_at``
    are set only with ``times_out``. Set ``clocked`` if the input derives from a broader stream that
    already has :func:`with_watermark` applied, so that pings with no key also advance the timers.
    """
    key_schema = fragments.drop(*config.kind._fields).schema.toNullable()
    fragments = fragments.select(*key_schema.names, *config.kind._fields)
    time_mode = "None"
    if config.times_out or config.keep_days is not None:
        fragments = fragments if clocked else with_watermark(fragments)
        time_mode = "EventTime"
    output_schema = f"{key_schema.toDDL()}, change string, over boolean, resumed_at bigint, {config.kind.SCHEMA}"
    processor = _SessionProcessor(config, key_schema.names)
    return fragments.groupBy(*key_schema.names).transformWithState(
        processor, output_schema, "Update", time_mode
    )


def with_watermark(stream: DataFrame) -> DataFrame:
    """Add a watermark that tracks the latest ``last_at`` seen so far.

    Timers have millisecond resolution, so microseconds are treated as milliseconds to keep full
    precision. The event-time column is dropped so the watermark drives timers but filters no rows.
    """
    timestamped = stream.withColumn(
        "clock", timestamp_millis(clamp("last_at", 0, _MAX_WATERMARK))
    )
    return timestamped.withWatermark("clock", "0 seconds").drop("clock")


class _SessionProcessor(StatefulProcessor):
    """Tracks sessions per key. In-order pings read only the ``latest`` state, not ``earlier``."""

    def __init__(self, config: SessionTrackingConfig, key_cols: list[str]):
        self._watch = config
        self._row = Row(*key_cols, "change", "over", "resumed_at", *config.kind._fields)

    def init(self, handle: StatefulProcessorHandle) -> None:
        session_schema = self._watch.kind.SCHEMA
        self._timers = handle
        self._latest = handle.getValueState(
            "latest", f"quiet boolean, expiry bigint, {session_schema}"
        )
        self._earlier = handle.getListState("earlier", session_schema)

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        watermark = watermark if watermark > 0 else -_NEVER
        accepted = []
        for fragment in (self._watch.kind(*row[len(key) :]) for row in rows):
            if fragment.first_at < self._horizon(watermark):
                yield self._row(*key, TOO_LATE, None, None, *fragment)
            else:
                accepted.append(fragment)
        if accepted:
            yield from self._advance(key, accepted, watermark)

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        # A timer registered under a different ``keep_days`` can outlive its key's state.
        if self._latest.exists():
            yield from self._advance(key, [], timerValues.getCurrentWatermarkInMs())

    def _advance(
        self, key: tuple, fragments: list[PingSession], watermark: int
    ) -> list[Row]:
        """Merge fragments into a key's sessions, apply timeout and expiry, and return the changes."""
        config = self._watch
        was_timed_out, expiry, *latest_fields = self._latest.get() or (False, _NEVER)
        previous = [config.kind(*latest_fields)] if latest_fields else []
        old_timer = (
            self._timer(previous[-1], was_timed_out, expiry) if previous else _NEVER
        )
        out_of_order = any(
            fragment.first_at < session.first_at
            for fragment in fragments
            for session in previous
        )
        if out_of_order or expiry <= watermark:
            previous[:0] = map(config.kind._make, self._earlier.get())
            self._earlier.clear()
            expiry = _NEVER

        updated = merged(previous + fragments, config.max_gap)
        is_timed_out = (
            config.times_out and watermark > updated[-1].last_at + config.max_gap
        )
        # No accepted ping can affect a session whose successor started by the retention cutoff.
        retained_pairs = [
            pair
            for pair in pairwise(updated)
            if pair[1].first_at > self._horizon(watermark)
        ]
        if retained_pairs:
            self._earlier.appendList([tuple(session) for session, _ in retained_pairs])
            expiry = min(expiry, self._expiry(retained_pairs[0][1].first_at))
        if config.times_out or updated[-1].last_at + config.max_gap >= self._horizon(
            watermark
        ):
            self._latest.update((is_timed_out, expiry, *updated[-1]))
            self._move_timer(old_timer, self._timer(updated[-1], is_timed_out, expiry))
        else:
            self._latest.clear()

        old_reports = self._reports(previous, was_timed_out)
        new_reports = self._reports(updated, is_timed_out)
        changes = [
            (WITHDRAWN, report)
            for session_id, report in old_reports.items()
            if session_id not in new_reports
        ]
        changes += [
            (CURRENT, report)
            for session_id, report in new_reports.items()
            if old_reports.get(session_id) != report
        ]
        return [self._row(*key, change, *report) for change, report in changes]

    def _reports(
        self, sessions: list[PingSession], is_timed_out: bool
    ) -> dict[int, tuple]:
        config, reports = self._watch, {}
        next_starts = [*(session.first_at for session in sessions[1:]), None]
        for session, resumed_at in zip(sessions, next_starts):
            is_closed = is_timed_out or resumed_at is not None
            if config.reported(session, is_closed):
                timeout_fields = (
                    (is_closed, resumed_at) if config.times_out else (None, None)
                )
                reports[getattr(session, config.identity)] = *timeout_fields, *session
        return reports

    def _horizon(self, watermark: int) -> int:
        """Return the retention cutoff: the earliest ping time that is still accepted."""
        retention_days = self._watch.keep_days
        return (
            -_NEVER
            if retention_days is None
            else (watermark // _DAY_MICROS - retention_days) * _DAY_MICROS
        )

    def _expiry(self, event_time: int) -> int:
        """Return the watermark at which the retention cutoff reaches ``event_time``."""
        retention_days = self._watch.keep_days
        return (
            _NEVER
            if retention_days is None
            else ((event_time + _DAY_MICROS - 1) // _DAY_MICROS + retention_days)
            * _DAY_MICROS
        )

    def _timer(
        self, latest_session: PingSession, is_timed_out: bool, expiry: int
    ) -> int:
        """Return the time of the key's next timeout or expiry if no more pings arrive."""
        closes_at = latest_session.last_at + self._watch.max_gap + 1
        due_at = closes_at if self._watch.times_out else self._expiry(closes_at)
        return max(expiry if is_timed_out else min(expiry, due_at), 1)

    def _move_timer(self, old_timer: int, new_timer: int) -> None:
        if old_timer not in (new_timer, _NEVER):
            self._timers.deleteTimer(old_timer)
        if new_timer not in (old_timer, _NEVER):
            self._timers.registerTimer(new_timer)
