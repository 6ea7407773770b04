"""Tests for the current fleet stream: overdue and expiry timers, and lossless state eviction."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import TimerValues

from tests.rows import NOW, add_rows, aircraft_ping, area, event, vessel_ping
from tests.support import assert_matches_sql_spec, to_sorted_tuples
from tests.test_keyed_streams import ONE_FILE_PER_TRIGGER, TICK, write_ping_batches
from tests.test_tracker import SingleKeyHarness
from tideglass.functions.times import DAY, HOUR
from tideglass.operators.tracks.positions import union_assets
from tideglass.operators.tracks.sightings import (
    NEVER_SEEN_TIMESTAMP,
    _preaggregate_batches,
    build_sightings,
)
from tideglass.plans.live.jobs import stream_current_fleet, stream_event_priorities
from tideglass.sources.schemas import AIRCRAFT_TRACKS, VESSEL_TRACKS, conform_to_schema
from tideglass.sources.tables import stream_table
from tideglass.streaming import roster

KEY = ("vessel", "1")
PINGS = st.tuples(
    st.sampled_from(["moving", "docked", "no speed", "other"]), st.integers(1, 40)
)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.lists(PINGS, max_size=4), max_size=9),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_output_row_aggregates_all_pings_in_lookback(batches, lookback, overdue_after):
    """Pings from other assets only advance the watermark, which takes effect in the next batch."""

    def aggregate_pings(pings: list[tuple]) -> tuple:
        last_at, ping_id, _ = max(pings)
        moving_at, docked_at = (
            max(
                (ts for ts, _, status in pings if status == target),
                default=NEVER_SEEN_TIMESTAMP,
            )
            for target in ("moving", "docked")
        )
        return last_at, ping_id, None, 0.0, 0.0, None, None, moving_at, docked_at

    processor = roster._FleetStateProcessor(lookback, overdue_after)
    state = SingleKeyHarness()
    processor.init(state)
    output_row, history, watermark = None, [], 0
    for batch_id, batch in enumerate([*batches, []]):
        key_pings = [
            (ts, 10 * batch_id + n, status)
            for n, (status, ts) in enumerate(batch)
            if status != "other"
        ]
        rows = [(*KEY, *aggregate_pings([ping])) for ping in key_pings]
        timer_values = TimerValues(0, watermark)
        changes = (
            list(processor.handleInputRows(KEY, iter(rows), timer_values))
            if rows
            else []
        )
        for expiry in [expiry for expiry in state.timers if expiry <= watermark]:
            changes += processor.handleExpiredTimer(KEY, timer_values, None)
            state.timers.discard(expiry)
        for change in changes:
            output_row = None if change.gone else tuple(change[3:])

        history += key_pings
        recent = [ping for ping in history if ping[0] >= watermark - lookback]
        assert output_row == (
            (watermark - max(recent)[0] >= overdue_after, *aggregate_pings(recent))
            if recent
            else None
        )
        assert len(changes) <= 1 and len(state.timers) == len(state.value) == bool(
            recent
        )
        watermark = max([watermark, *(ts for _, ts in batch)])


def test_timers_flag_and_evict_vessel_and_late_pings_restore_it(spark, tmp_path):
    def ingest_and_get_status(
        watermark_offset: timedelta, *pings: tuple[timedelta, float]
    ) -> list[tuple]:
        watermark_ping = aircraft_ping(
            "abc", NOW + watermark_offset, 1, 1, id=watermark_offset // TICK
        )
        add_rows(tmp_path, aircraft_tracks=[watermark_ping])
        data_dir = write_ping_batches(
            tmp_path,
            [vessel_ping(1, NOW + offset, 1, 1, knots) for offset, knots in pings],
        )
        fleet_df = stream_current_fleet(spark, data_dir, f"{data_dir}/fleet")
        assert_matches_sql_spec(fleet_df, "stream_current_fleet", data_dir)
        return to_sorted_tuples(
            fleet_df.filter("kind = 'vessel'"),
            "status",
            "last_moving_at",
            "last_docked_at",
        )

    initial_pings = (-HOUR, 0.5), (-TICK, 0.49), (0 * HOUR, 102.3)
    assert ingest_and_get_status(2 * HOUR - TICK, *initial_pings) == [
        ("docked", NOW - HOUR, NOW - TICK)
    ]
    assert ingest_and_get_status(DAY) == [("overdue", None, None)]
    assert ingest_and_get_status(DAY + TICK) == []
    assert ingest_and_get_status(DAY - TICK, (0 * HOUR, 9), (DAY, None)) == [
        ("unknown", None, None)
    ]


def test_state_size_is_bounded_by_current_fleet(spark, tmp_path):
    days = range(0, 10, 2)
    fleets = [
        [vessel_ping(10 * day + n, NOW + day * DAY, 1, 1) for n in range(5)]
        for day in days
    ]
    data_dir = add_rows(write_ping_batches(tmp_path, *fleets), aircraft_tracks=[])
    tables = ("vessel_tracks", "aircraft_tracks")
    streams = [
        stream_table(spark, data_dir, name, ONE_FILE_PER_TRIGGER) for name in tables
    ]
    job = roster.current_fleet(*streams, f"{data_dir}/fleet", ONE_FILE_PER_TRIGGER)
    assert assert_matches_sql_spec(job.result(), "stream_current_fleet", data_dir) == 5
    assert [batch.state_rows for batch in job.reporter.batches] == [
        5,
        10,
        10,
        10,
        10,
        5,
    ]
    with pytest.raises(ValueError, match="must have a length"):
        roster.current_fleet(*streams, f"{data_dir}/other", look_back=0 * HOUR)


def test_priority_rises_with_traffic_and_falls_as_vessels_expire(spark, tmp_path):
    def ingest_and_get_priorities(*pings: tuple[int, timedelta, float]) -> list[tuple]:
        data_dir = write_ping_batches(
            tmp_path,
            [vessel_ping(mmsi, NOW + offset, lat, 0) for mmsi, offset, lat in pings],
        )
        priorities_df = stream_event_priorities(spark, data_dir, f"{data_dir}/events")
        assert_matches_sql_spec(priorities_df, "stream_event_priorities", data_dir)
        return to_sorted_tuples(
            priorities_df, "id", "priority", "nearby_vessels", "overdue_vessels"
        )

    shore = area(1, [(0, 0), (0.1, 0), (0.1, 0.1), (0, 0.1)])
    near_lat = 0.1
    far_lat = 50
    add_rows(tmp_path, aoi=[shore], aircraft_tracks=[])
    add_rows(tmp_path, anomaly_events=[event(id=1, confidence=0.7)])
    assert ingest_and_get_priorities(
        (1, 0 * HOUR, near_lat), (2, 2 * HOUR, near_lat)
    ) == [(1, "URGENT", 2, 1)]
    add_rows(tmp_path, anomaly_events=[event(id=2, confidence=0.45)])
    assert ingest_and_get_priorities((3, DAY + TICK, far_lat)) == [
        (1, "HIGH", 1, 1),
        (2, "MEDIUM", 1, 1),
    ]
    changes_df = spark.read.parquet(f"{tmp_path}/events_shifts")
    changes = to_sorted_tuples(
        changes_df, "id", "previous_priority", "priority", "changed_at"
    )
    assert changes == [(1, "URGENT", "HIGH", NOW + DAY + TICK)]


def test_hot_key_is_preaggregated_to_one_row_per_partition(spark):
    ids_df = spark.range(60_000, numPartitions=3)
    exprs = (
        "id",
        "7 AS mmsi",
        "timestamp_micros(id) AS received_at",
        "id % 2 AS speed_knots",
    )
    vessels_df = conform_to_schema(ids_df.selectExpr(*exprs), VESSEL_TRACKS)
    result_df = build_sightings(
        union_assets(vessels_df, conform_to_schema(ids_df.limit(0), AIRCRAFT_TRACKS))
    )
    max_ids = (19_999, 39_999, 59_999)
    assert to_sorted_tuples(result_df, "id", "moving_at", "docked_at") == [
        (n, n, n - 1) for n in max_ids
    ]


@pytest.mark.parametrize("craft", [1000, 150_000])
def test_preaggregation_memory_is_bounded_regardless_of_ping_and_asset_count(craft):
    num_pings = 600_000
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for ids in np.arange(num_pings).reshape(-1, 10_000):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            names = {
                "kind": ["vessel"] * len(ids),
                "asset_name": ["x" * 100] * len(ids),
            }
            times = {"last_at": ids, "id": ids, "moving_at": ids, "docked_at": -ids}
            batch = pa.record_batch(
                {**names, "asset_id": (ids % craft).astype(str), **times}
            )
            yield batch.cast(
                pa.schema(field.with_nullable(False) for field in batch.schema)
            )

    maxima = {
        name: np.full(craft, NEVER_SEEN_TIMESTAMP)
        for name in ("id", "moving_at", "docked_at")
    }
    for output_batch in _preaggregate_batches(generate_batches()):
        asset_ids = np.asarray(output_batch["asset_id"].cast("int64"))
        for name, max_by_asset in maxima.items():
            np.maximum.at(max_by_asset, asset_ids, np.asarray(output_batch[name]))
    latest_ids = list(range(num_pings - craft, num_pings))
    assert maxima["id"].tolist() == maxima["moving_at"].tolist() == latest_ids
    assert (-maxima["docked_at"]).tolist() == list(range(craft))
    assert max(allocated_bytes) < 25 << 20
