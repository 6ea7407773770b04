"""Tests for the sliding window processor, using in-memory state and random arrivals."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.streaming.stateful_processor import TimerValues

from tests.test_tracker import SingleKeyHarness
from tideglass.functions.times import HOUR, micros
from tideglass.operators.tracks.spells import StaySession
from tideglass.streaming.tracker import CURRENT, TOO_LATE
from tideglass.streaming.windows import SlidingWindowConfig, _DailyWindowProcessor

BATCHES = st.lists(st.lists(st.integers(-30, 120), max_size=6), max_size=8)


def ping(hour: int) -> StaySession:
    event_time = micros(hour * HOUR)
    return StaySession(
        event_time, event_time, 1, 1, 0, Decimal(0), Decimal(0), [0.0, 0.0]
    )


def init_processor(
    config: SlidingWindowConfig, state: SingleKeyHarness
) -> _DailyWindowProcessor:
    processor = _DailyWindowProcessor(config)
    processor.init(state)
    return processor


def ring(
    processor: _DailyWindowProcessor, state: SingleKeyHarness, day: int, watermark: int
) -> None:
    for expiry in [expiry for expiry in state.timers if expiry <= watermark]:
        state.timers.discard(expiry)
        assert not list(
            processor.handleExpiredTimer((1, day), TimerValues(0, watermark), None)
        )


@settings(max_examples=600, deadline=None)
@given(BATCHES, st.sampled_from([1, 3, 30]), st.sampled_from([None, 0, 1]))
def test_output_matches_batch_window_counts_excluding_late_pings(
    batches, window_hours, retention_days
):
    """Only windows with an odd ping count are emitted, so every accepted ping changes the output."""
    config = SlidingWindowConfig(
        window_hours, lambda session: session.pings % 2 == 1, retention_days
    )
    state_by_day = {day: SingleKeyHarness() for day in range(-3, 6)}
    latest_by_window, expected_counts, watermark = {}, Counter(), 0
    for batch in [*batches, []]:
        watermark_day, changes = watermark // micros(24 * HOUR), []
        for day, state in state_by_day.items():
            processor = init_processor(config, state)
            hours_for_day = [
                hour
                for hour in batch
                if (hour - window_hours + 1) // 24 <= day <= hour // 24
            ]
            rows = iter([(1, day, *ping(hour)) for hour in hours_for_day])
            changes += processor.handleInputRows(
                (1, day), rows, TimerValues(0, watermark)
            )
            ring(processor, state, day, watermark)

        eviction_active = retention_days is not None and watermark > 0
        late_hours = [
            hour
            for hour in batch
            if eviction_active and hour // 24 < watermark_day - retention_days
        ]
        rejected_hours = [
            row.first_at // micros(HOUR) for row in changes if row.change == TOO_LATE
        ]
        assert sorted(rejected_hours) == sorted(late_hours)
        updates = [row for row in changes if row.change != TOO_LATE]
        assert len({row.window for row in updates}) == len(updates)
        latest_by_window |= {row.window: row for row in updates}
        expected_counts.update(
            hour - offset
            for hour in batch
            if hour not in late_hours
            for offset in range(window_hours)
        )
        watermark = max([watermark, *(micros(hour * HOUR) for hour in batch)])

    actual_counts = {
        start: row.pings
        for start, row in latest_by_window.items()
        if row.change == CURRENT
    }
    assert actual_counts == {
        start: count for start, count in expected_counts.items() if count % 2
    }
    retained_days = [day for day, state in state_by_day.items() if state.value]
    window_end_days = [(24 * day + 22 + window_hours) // 24 for day in retained_days]
    assert not eviction_active or all(
        day >= watermark_day - retention_days for day in window_end_days
    )


def test_restart_with_longer_retention_delays_state_eviction():
    state = SingleKeyHarness()
    original_processor, restarted_processor = (
        init_processor(SlidingWindowConfig(1, bool, retention_days), state)
        for retention_days in (0, 2)
    )
    list(
        original_processor.handleInputRows(
            (1, 0), iter([(1, 0, *ping(5))]), TimerValues(0, 0)
        )
    )
    ring(restarted_processor, state, 0, micros(30 * HOUR))
    assert state.value
    ring(restarted_processor, state, 0, micros(72 * HOUR))
    assert not state.value and not state.timers


def test_rejects_zero_window_length():
    with pytest.raises(ValueError):
        SlidingWindowConfig(0, bool)
