"""Test streams backed by Spark's state store: timers, session merging, expiry, incremental reads."""

import logging
import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sin, timestamp_seconds

from tests import brute_force
from tests.rows import NOW, add_rows, area, topic_record, vessel_ping
from tests.support import (
    assert_matches_sql_spec,
    fail_on_call,
    records,
    to_sorted_tuples,
)
from tideglass.functions.times import DAY, HOUR, MINUTE, micros
from tideglass.operators.core.hulls import outline
from tideglass.operators.tracks.episodes import slow_pings
from tideglass.operators.tracks.spells import StaySession, build_partial_sessions
from tideglass.plans.feeds.monitor import watch_topic_stores
from tideglass.plans.feeds.queries import consumer_lag_report
from tideglass.plans.live import jobs as live
from tideglass.plans.tracks import queries
from tideglass.sources.tables import TriggerConfig, stream_table
from tideglass.streaming import far_pings, keyed
from tideglass.streaming.offsets import ConsumerHealth
from tideglass.streaming.reach import ScanScope
from tideglass.streaming.reporting import compute_source_backlog
from tideglass.streaming.retries import RetryDeduplicator

TICK = timedelta(microseconds=1)
ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)
HARBOUR = area(7, [(0, 0), (2, 0), (2, 2), (0, 2)])


def write_ping_batches(data_dir, *batches: list[dict]) -> str:
    """Write each batch of pings to a separate file, with ids that are unique across files."""
    for batch in batches:
        start_id = 10_000 * len(list(data_dir.glob("vessel_tracks.parquet/*")))
        add_rows(
            data_dir,
            vessel_tracks=[row | {"id": n} for n, row in enumerate(batch, start_id)],
        )
    return str(data_dir)


def test_timer_opens_alert_and_later_pings_close_update_and_retract_it(spark, tmp_path):
    def process_pings(*pings: tuple[int, timedelta]) -> list[tuple]:
        data_dir = write_ping_batches(
            tmp_path,
            [vessel_ping(mmsi, NOW + offset, 91, 181) for mmsi, offset in pings],
        )
        alerts_df = live.stream_silence_alerts(spark, data_dir, f"{data_dir}/alerts")
        alerts = to_sorted_tuples(
            alerts_df.filter("mmsi = 1"), "alert_at", "status", "resumed_at"
        )
        return [
            (ts - NOW, status, resumed_at and resumed_at - NOW)
            for ts, status, resumed_at in alerts
        ]

    deadline = 2 * HOUR + 2 * TICK
    assert process_pings((1, 2 * TICK), (2, deadline - TICK)) == []
    assert process_pings((2, deadline)) == [(deadline, "open", None)]
    assert process_pings((1, 9 * HOUR)) == [(deadline, "closed", 9 * HOUR)]
    assert process_pings((1, HOUR), (1, 3 * HOUR)) == [
        (3 * HOUR, "closed", 3 * HOUR),
        (5 * HOUR, "closed", 9 * HOUR),
    ]


def test_expiry_bounds_state_and_counts_late_pings(spark, tmp_path):
    def run_stream(*batches: list[dict]):
        pings_df = stream_table(
            spark,
            write_ping_batches(tmp_path, *batches),
            "vessel_tracks",
            ONE_FILE_PER_TRIGGER,
        )
        return keyed.silence_alerts(
            pings_df, f"{tmp_path}/alerts", ONE_FILE_PER_TRIGGER, keep_days=0
        )

    def make_daily_pings(day: int, mmsis: tuple[int, ...]) -> list[dict]:
        timestamps = [NOW + day * DAY + hour * HOUR for hour in range(1, 24, 3)]
        return [vessel_ping(mmsi, ts, 1, 1) for mmsi in mmsis for ts in timestamps]

    # Only a timer can clear the second vessel's state, because it never reports again.
    job = run_stream(
        make_daily_pings(0, (1, 2)),
        *(make_daily_pings(day, (1,)) for day in range(1, 5)),
    )
    assert (
        assert_matches_sql_spec(job.result(), "stream_silence_alerts", str(tmp_path))
        == 47
    )
    assert [batch.state_rows for batch in job.reporter.batches] == [4, 4, 3, 3, 3, 3]
    state_reader = spark.read.format("statestore").option("stateVarName", "earlier")
    assert state_reader.load(f"{tmp_path}/alerts/_checkpoint").count() == 8

    late_pings = [vessel_ping(1, NOW + 2 * HOUR + n * MINUTE, 1, 1) for n in range(3)]
    assert records(run_stream(late_pings).result(), "id") == records(job.read(), "id")
    late_df = keyed.late_pings_table(f"{tmp_path}/alerts").read(spark)
    assert to_sorted_tuples(late_df, "asset_id", "start_at", "pings") == [
        ("1", NOW + 2 * HOUR, 3)
    ]


def test_out_of_area_ping_closes_stay_and_late_pings_reopen_and_merge_stays(
    spark, tmp_path
):
    def process_pings(*pings: tuple[int, timedelta, float]) -> list[tuple]:
        data_dir = write_ping_batches(
            tmp_path,
            [vessel_ping(mmsi, NOW + offset, lat, 1) for mmsi, offset, lat in pings],
        )
        stays_df = live.stream_area_presence(spark, data_dir, f"{data_dir}/stays")
        assert_matches_sql_spec(stays_df, "stream_area_presence", data_dir)
        return [
            (ts - NOW, *rest)
            for ts, *rest in to_sorted_tuples(stays_df, "start_at", "pings", "status")
        ]

    add_rows(tmp_path, aoi=[HARBOUR], aircraft_tracks=[])
    inside_lat, boundary_lat, outside_lat = 1, 2, 50
    initial_pings = (
        (1, TICK, inside_lat),
        (1, MINUTE, boundary_lat),
        (2, HOUR, outside_lat),
    )
    assert process_pings(*initial_pings) == [(TICK, 1, "present")]
    assert process_pings((2, HOUR + TICK, outside_lat)) == [(TICK, 1, "gone")]
    assert process_pings((1, 20 * MINUTE, inside_lat)) == [(TICK, 2, "present")]
    assert process_pings((1, 80 * MINUTE, inside_lat)) == [
        (TICK, 2, "gone"),
        (80 * MINUTE, 1, "present"),
    ]
    assert process_pings((1, HOUR, inside_lat), (1, -MINUTE, inside_lat)) == [
        (-MINUTE, 5, "present")
    ]


def test_expired_stays_are_evicted_from_state_and_late_pings_are_counted(
    spark, tmp_path
):
    pings = [vessel_ping(1, NOW + (1 + 6 * n) * HOUR, 1, 1) for n in range(20)]
    data_dir = add_rows(tmp_path, aoi=[HARBOUR])
    table_dir = f"{tmp_path}/stays"
    write_ping_batches(tmp_path, pings, pings[:1])
    stays_df = live.stream_area_presence(
        spark, data_dir, table_dir, ONE_FILE_PER_TRIGGER, keep_days=0
    )
    assert to_sorted_tuples(stays_df, "pings", "status") == [(1, "gone")] * 19 + [
        (1, "present")
    ]
    state_reader = spark.read.format("statestore").option("stateVarName", "earlier")
    assert state_reader.load(f"{table_dir}/_checkpoint").count() == 4
    assert to_sorted_tuples(
        keyed.late_pings_table(table_dir).read(spark), "asset_id", "pings"
    ) == [("1", 1)]


def test_late_ping_merges_episodes_and_gap_at_limit_does_not_split_them(
    spark, tmp_path
):
    def make_episode_pings(start_minute: int, lat: float) -> list[dict]:
        return [
            vessel_ping(1, NOW + (start_minute + 30 * n) * MINUTE, lat, 5, None)
            for n in range(8)
        ]

    def process_batches(*batches: list[dict]) -> list[tuple]:
        data_dir = write_ping_batches(tmp_path, *batches)
        episodes_df = live.stream_loitering_episodes(
            spark, data_dir, f"{data_dir}/episodes"
        )
        for actual_df in (episodes_df, queries.loitering_episodes(spark, data_dir)):
            assert_matches_sql_spec(actual_df, "loitering_episodes", data_dir)
        return to_sorted_tuples(episodes_df, "pings", "loitering")

    ignored = [vessel_ping(1, NOW, 1, 5, 5.01), vessel_ping(1, NOW, 91, 181)]
    assert (
        process_batches(
            make_episode_pings(-240, 1) + make_episode_pings(30, 1.1) + ignored
        )
        == [(8, True)] * 2
    )
    assert process_batches([vessel_ping(1, NOW, 1, 5, 5)]) == [(17, False)]


@pytest.mark.parametrize("remembered, rereads", [(256, False), (1, True)])
def test_shared_mmsi_episode_is_exact_and_rescans_only_when_needed(
    spark, tmp_path, monkeypatch, remembered, rereads
):
    rng = random.Random(5)

    def make_random_pings(minutes: range) -> list[dict]:
        positions = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in minutes]
        return [
            vessel_ping(9, NOW + n * MINUTE, *pos) for n, pos in zip(minutes, positions)
        ]

    monkeypatch.setattr(far_pings, "REMEMBERED", remembered)
    scan_calls = fail_on_call(monkeypatch, ScanScope, "during", set())
    northern_pings = [
        vessel_ping(9, NOW + n * MINUTE, 60, 100) for n in range(2900, 3300)
    ]
    data_dir = write_ping_batches(
        tmp_path,
        make_random_pings(range(2000)),
        make_random_pings(range(2000, 2900)),
        northern_pings,
    )
    episodes_df = live.stream_loitering_episodes(
        spark, data_dir, pace=ONE_FILE_PER_TRIGGER
    )
    assert assert_matches_sql_spec(episodes_df, "loitering_episodes", data_dir) == 1
    assert bool(scan_calls) == rereads


def test_pings_for_expired_day_are_excluded_from_episodes_and_counted(spark, tmp_path):
    def make_alternating_pings(count: int) -> list[dict]:
        return [
            vessel_ping(9, NOW + n * 20 * MINUTE, 0, 150 * (-1) ** n)
            for n in range(count)
        ]

    data_dir = write_ping_batches(tmp_path, make_alternating_pings(100))
    expected = records(queries.loitering_episodes(spark, data_dir))
    write_ping_batches(tmp_path, [vessel_ping(9, NOW + MINUTE, 0, 180)])
    table_dir = f"{data_dir}/episodes"
    episodes_df = live.stream_loitering_episodes(
        spark, data_dir, table_dir, ONE_FILE_PER_TRIGGER, keep_days=0
    )
    assert records(episodes_df) == expected
    assert to_sorted_tuples(keyed.late_pings_table(table_dir).read(spark), "pings") == [
        (1,)
    ]


def test_expired_windows_are_evicted_from_state_but_remain_in_table(spark, tmp_path):
    def make_stationary_pings(day: int) -> list[dict]:
        return [
            vessel_ping(1, NOW + day * DAY + (600 + 7 * n) * MINUTE, 1, 1)
            for n in range(8)
        ]

    data_dir = write_ping_batches(
        tmp_path,
        make_stationary_pings(0) + make_stationary_pings(1) + make_stationary_pings(2),
        make_stationary_pings(0),
    )
    pings_df = stream_table(spark, data_dir, "vessel_tracks", ONE_FILE_PER_TRIGGER)
    job = keyed.maintain_loitering_windows(
        pings_df, f"{data_dir}/alerts", ONE_FILE_PER_TRIGGER, keep_days=0
    )
    assert to_sorted_tuples(job.result(), "pings") == [(8,)] * 9
    # State holds one row per day. Yesterday's is retained, as its last windows extend into today.
    assert [batch.state_rows for batch in job.reporter.batches] == [3, 2]
    assert to_sorted_tuples(
        keyed.late_pings_table(f"{data_dir}/alerts").read(spark), "pings"
    ) == [(8,)]


def test_hot_key_is_preaggregated_to_one_small_row_per_partition(spark):
    pings_df = spark.range(60_000, numPartitions=3).withColumns(
        {
            "mmsi": lit(7).cast("bigint"),
            "received_at": timestamp_seconds("id"),
            "latitude": sin("id") * 0.01,
            "longitude": sin(col("id") * col("id")) * 0.01,
            "speed_knots": lit(1),
        }
    )
    partial_sessions = build_partial_sessions(
        slow_pings(pings_df), StaySession, micros(MINUTE)
    ).collect()
    assert [session.pings for session in partial_sessions] == [20_000] * 3
    assert max(len(session.outline) for session in partial_sessions) < 200


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 2**32),
    st.floats(-90, 90),
    st.floats(-180, 180),
    st.sampled_from([0.01, 9]),
)
def test_farthest_position_is_hull_vertex(seed, lat, lon, stddev_deg):
    dlat, dlon = np.random.default_rng(seed).normal(0, stddev_deg, (2, 201)).round(3)
    centre, *positions = zip(
        np.clip(lat + dlat, -90, 90), (lon + dlon + 180) % 360 - 180
    )
    hull = outline(np.array([complex(*pos) for pos in positions]))
    assert max(
        brute_force.distance_km(centre, (z.real, z.imag)) for z in hull
    ) == pytest.approx(
        max(brute_force.distance_km(centre, pos) for pos in positions), abs=1e-9
    )


def retried_records() -> list[dict]:
    """Build two days of records in arrival order, with duplicates at and just past both time limits."""
    rng, rows = random.Random(3), []
    delays = [0 * HOUR] * 6 + [MINUTE, HOUR, -HOUR, HOUR + TICK, -HOUR - TICK, DAY]
    for i in range(288):
        sent_at = NOW + i * 10 * MINUTE + TICK
        timestamp = (
            sent_at.isoformat()
            if i % 2
            else f"{sent_at:%Y-%m-%d %H:%M:%S.%f}999 +0000 UTC"
        )
        for delay in rng.sample(delays, 3):
            rows.append(
                topic_record(0, sent_at + delay, rng.randrange(3), timestamp=timestamp)
            )
    invalid_payloads = [
        None,
        "[]",
        '{"timestamp": "soon"}',
        '{"timestamp": "2026-03-31T00:00Z"',
    ]
    rows += [rows[0] | {"payload": payload} for payload in invalid_payloads]
    rows += [
        row | {"topic": topic}
        for row in rows[:9]
        for topic in ("adsb.aircraft", "other")
    ]
    rows.sort(key=lambda row: row["received_at"])
    return [row | {"record_offset": offset} for offset, row in enumerate(rows)]


@pytest.mark.parametrize("in_order", [True, False])
def test_deduplicates_retries_with_bounded_state_in_any_order(
    spark, tmp_path, monkeypatch, in_order
):
    rows = retried_records()
    size = len(rows) // 5 + 1
    files = (
        [rows[n * size :][:size] for n in range(5)]
        if in_order
        else [rows[::2], rows[1::2]]
    )
    for file_rows in files:
        data_dir = add_rows(tmp_path, topic_records=file_rows)
    scan_calls = fail_on_call(monkeypatch, ScanScope, "around", set())
    deduplicator = RetryDeduplicator(f"{tmp_path}/passed", f"{tmp_path}/rejects")
    stream_df = stream_table(
        spark, data_dir, "topic_records", ONE_FILE_PER_TRIGGER
    ).filter("topic <> 'other'")
    job = deduplicator.start(stream_df, ONE_FILE_PER_TRIGGER)
    assert_matches_sql_spec(job.result(), "stream_topic_retry_filter", data_dir)
    assert bool(scan_calls) != in_order

    passed = records(deduplicator.passed.read(spark).drop("batch_id"))
    hourly_counts = records(job.read())
    assert all(row in rows for row in passed)
    assert len({(row["topic"], row["payload"]) for row in passed}) == len(passed) > 280
    assert len(passed) == sum(counts["passed"] for counts in hourly_counts)
    assert dict(
        deduplicator.rejects.read(spark).groupBy("reject_reason").count().collect()
    ) == {
        reason: sum(counts[reason] for counts in hourly_counts)
        for reason in ("too_late", "too_early", "untimed")
    }
    state_sizes = [batch.state_rows for batch in job.reporter.batches]
    assert state_sizes[-1] <= 13 and (max(state_sizes) < 85 or not in_order)


def test_health_check_reads_incrementally_and_matches_lag_report(
    spark, tmp_path, caplog
):
    def make_commit(
        partition_no: int, offset: int | None, age: timedelta, group="vessel"
    ) -> dict:
        subscription = {"group_id": f"{group}-consumer-group", "topic": "ais.vessels"}
        progress = {"committed_offset": offset, "committed_at": NOW - age}
        return {**subscription, "partition_no": partition_no, **progress}

    def run_health_check(**tables: list[dict]) -> tuple[int, list[str]]:
        data_dir = add_rows(tmp_path, **tables)
        streams = (
            stream_table(spark, data_dir, n)
            for n in ("topic_records", "offset_commits")
        )
        job = ConsumerHealth(*streams, f"{data_dir}/health").start()
        assert_matches_sql_spec(
            health_df := job.result(), "stream_consumer_health", data_dir
        )
        vessel_df = health_df.filter("group_id LIKE 'vessel%'")
        lag_cols = ("partition_no", "lag_records")
        assert to_sorted_tuples(vessel_df, *lag_cols) == to_sorted_tuples(
            consumer_lag_report(spark, data_dir), *lag_cols
        )
        rows_read = sum(batch.rows_read for batch in job.reporter.batches)
        return rows_read, [
            health
            for _, health in to_sorted_tuples(vessel_df, "partition_no", "health")
        ]

    commits = [
        make_commit(0, None, MINUTE),
        make_commit(1, 11, DAY),
        make_commit(2, 8, DAY),
        make_commit(2, 3, HOUR),
    ]
    commits += [make_commit(3, 5, HOUR + TICK), make_commit(4, 5, HOUR)]
    first_result = run_health_check(
        topic_records=[topic_record(9, NOW, n) for n in range(5)],
        offset_commits=commits,
    )
    assert first_result == (
        11,
        ["never_committed", "caught_up", "rewound", "stalled", "behind"],
    )
    late_commits = [
        make_commit(4, 7, DAY),
        make_commit(3, 10, MINUTE),
        make_commit(0, None, DAY, "new"),
    ]
    assert run_health_check(offset_commits=late_commits) == (
        3,
        [*first_result[1][:3], "caught_up", "rewound"],
    )
    assert (
        "adsb.aircraft has no partitions" in caplog.text
        and "ais.vessels" not in caplog.text
    )


def test_store_monitor_reads_each_record_once_across_restarts(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tideglass.streaming.reporting")
    for offsets in (range(7), range(7, 9)):
        data_dir = add_rows(
            tmp_path, topic_records=[topic_record(n, NOW) for n in offsets]
        )
        options = {
            "interval_seconds": 0,
            "checks": 2,
            "state_dir": f"{data_dir}/monitor",
        }
        lag_df = watch_topic_stores(spark, data_dir, **options)
    progress_logs = [
        entry for entry in caplog.records if entry.name.endswith("reporting")
    ]
    assert [entry.args[2] for entry in progress_logs] == [7, 2] and to_sorted_tuples(
        lag_df, "lag_records"
    ) == [(9,)]


def test_backlog_is_computed_only_from_kafka_offsets():
    # Synthetic offsets in the formats reported by Spark's Kafka and file sources.
    end_offsets = '{"ais.vessels":{"0":5,"1":9}}'
    latest_offsets = '{"ais.vessels":{"0":8,"1":9,"2":4}}'
    backlog = compute_source_backlog(end_offsets, latest_offsets)
    assert backlog == {
        ("ais.vessels", 0): 3,
        ("ais.vessels", 1): 0,
        ("ais.vessels", 2): 4,
    }
    file_offset = '{"logOffset":3}'
    assert (
        compute_source_backlog(file_offset, "None")
        == compute_source_backlog(None, file_offset)
        == {}
    )
