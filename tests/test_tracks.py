"""Tests for analyst filters and for track and fusion results that cannot be specified in SQL."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.rows import NOW, add_rows, vessel_ping, with_ids
from tests.support import records, run_sql, session_settings, to_sorted_tuples
from tideglass.operators.tracks import encounters, simplification
from tideglass.plans.fusion.queries import analyst_assessments, anomaly_nearby_assets
from tideglass.plans.specification import render_specification
from tideglass.plans.tracks import queries
from tideglass.plans.tracks.jobs import track_table_compaction
from tideglass.session import BROADCAST_BYTES, ROWS_PER_SLICE
from tideglass.settings import TrafficView


def _time_at_minute(minute: float):
    return NOW - timedelta(hours=20) + timedelta(minutes=minute)


def _split_into_tracks(pings: list[dict]) -> list[list[dict]]:
    tracks = [[pings[0]]]
    for prev_ping, ping in itertools.pairwise(pings):
        jump_degrees = max(
            abs(ping[axis] - prev_ping[axis]) for axis in ("latitude", "longitude")
        )
        has_time_gap = ping["received_at"] - prev_ping["received_at"] > timedelta(
            minutes=30
        )
        if ping["mmsi"] != prev_ping["mmsi"] or has_time_gap or jump_degrees > 1:
            tracks.append([])
        tracks[-1].append(ping)
    return tracks


def _assert_simplified(spark, data_dir: str, max_point_ratio: float) -> None:
    kept_by_id = dict(
        to_sorted_tuples(queries.track_simplification(spark, data_dir), "id", "kept")
    )
    pings = run_sql(
        f"{render_specification('valid_vessel_pings')} ORDER BY mmsi, received_at, id",
        data_dir,
    ).to_pylist()
    assert len(kept_by_id) == len(pings)
    reference_count = 0
    for track in _split_into_tracks(pings):
        points = np.array([[ping["longitude"], ping["latitude"]] for ping in track])
        kept_indices = [i for i, ping in enumerate(track) if kept_by_id[ping["id"]]]
        assert (kept_indices[0], kept_indices[-1]) == (0, len(track) - 1)
        for start, end in itertools.pairwise(kept_indices):
            for point in points[start + 1 : end]:
                assert (
                    brute_force.segment_distance(point, points[start], points[end])
                    <= 0.002 + 1e-9
                )
        reference_count += brute_force.douglas_peucker_count(points, 0.002)
    assert sum(kept_by_id.values()) <= max_point_ratio * reference_count


def test_simplification_of_realistic_tracks(spark, sample_dir):
    _assert_simplified(spark, sample_dir, 1.001)


def test_simplification_of_track_split_across_slices(spark, world_dir):
    with session_settings(
        spark,
        {ROWS_PER_SLICE: "50", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        _assert_simplified(spark, world_dir, 1.001)


def _dense_track(mmsi: int, latitudes) -> list[dict]:
    return [
        vessel_ping(mmsi, _time_at_minute(i / 60), float(latitude), i * 1e-4)
        for i, latitude in enumerate(latitudes)
    ]


@pytest.mark.parametrize("rows_per_slice", ["700", "5000"])
def test_straight_track_of_any_length_simplifies_to_endpoints(
    spark, tmp_path, rows_per_slice
):
    pings = with_ids(
        _dense_track(1, np.zeros(5001)) + _dense_track(2, np.linspace(0, 1, 40_000))
    )
    with session_settings(spark, {ROWS_PER_SLICE: rows_per_slice}):
        flagged_df = queries.track_simplification(
            spark, add_rows(tmp_path, vessel_tracks=pings)
        )
        actual = to_sorted_tuples(flagged_df, "id", "kept")
    assert len(actual) == 45_001 and [
        ping_id for ping_id, is_kept in actual if is_kept
    ] == [1, 5001, 5002, 45_001]


def test_simplification_is_independent_of_partitioning(spark, tmp_path):
    random_walk = np.random.default_rng(1).normal(0, 3e-4, 4000).cumsum()
    damped_zigzag = np.linspace(0.4, 0.01, 1300) * (-1) ** np.arange(1300)
    random_walk[3500:] += 2
    pings = with_ids(_dense_track(1, random_walk) + _dense_track(2, damped_zigzag))
    data_dir = add_rows(tmp_path, vessel_tracks=pings)
    baseline = to_sorted_tuples(
        queries.track_simplification(spark, data_dir), "id", "kept"
    )
    with session_settings(spark, {ROWS_PER_SLICE: "100"}):
        assert (
            to_sorted_tuples(
                queries.track_simplification(spark, data_dir), "id", "kept"
            )
            == baseline
        )
    assert 1300 < sum(is_kept for _, is_kept in baseline) < 1500


@pytest.mark.parametrize(
    "rows_per_slice, sketch_pings", [(5000, 9999), (100, 9999), (100, 0)]
)
def test_unbalanced_splits_do_not_retain_noise_points(
    spark, tmp_path, monkeypatch, rows_per_slice, sketch_pings
):
    offsets = 0.0015 * (-1.0) ** np.arange(1100)
    offsets[:68] = offsets[-1] = 0
    offsets[1:9] = 0.4 * (-0.9) ** np.arange(1, 9)
    pings = [
        vessel_ping(1, _time_at_minute(n / 60), lat, n / 1000)
        for n, lat in enumerate(offsets)
    ]
    monkeypatch.setattr(simplification, "_SKETCH_PINGS", sketch_pings)
    with session_settings(spark, {ROWS_PER_SLICE: str(rows_per_slice)}):
        _assert_simplified(
            spark, add_rows(tmp_path, vessel_tracks=with_ids(pings)), 1.0
        )


@pytest.mark.parametrize("rows_per_slice", ["5000", "20"])
def test_shared_mmsi_separation_matches_brute_force(spark, tmp_path, rows_per_slice):
    rng = random.Random(4)

    def make_nearby_ping(
        mmsi: int, lat: float, lon: float, spread_degrees: float
    ) -> dict:
        wrapped_lon = (
            lon + rng.uniform(-spread_degrees, spread_degrees) + 180
        ) % 360 - 180
        return vessel_ping(
            mmsi,
            _time_at_minute(rng.randrange(0, 400, 5)),
            lat - rng.random() * spread_degrees,
            wrapped_lon,
        )

    clusters = [
        (1, 0.3, 180, 0.9),
        (1, 90, 0, 0.2),
        (1, 40, 10, 0.01),
        (1, 40.4, 10, 1.5),
        (2, 0.3, 180, 2),
    ]
    pings = [make_nearby_ping(*cluster) for cluster in clusters for _ in range(50)]
    pings += [
        vessel_ping(3, _time_at_minute(minute), 5.0, 5.0) for minute in (0, 30, 60.01)
    ] + pings[:3] * 30
    valid_pings = with_ids(pings)
    tracks = [[ping] for ping in valid_pings]
    for a, b in itertools.combinations(valid_pings, 2):
        gap_hours = abs(a["received_at"] - b["received_at"]) / timedelta(hours=1)
        track_a = tracks[a["id"] - 1]
        track_b = tracks[b["id"] - 1]
        if a["mmsi"] == b["mmsi"] and gap_hours <= 0.5 and track_a is not track_b:
            distance_km = brute_force.distance_km(
                *((ping["latitude"], ping["longitude"]) for ping in (a, b))
            )
            for ping in track_b if distance_km <= max(1.5, 111.12 * gap_hours) else []:
                track_a.append(ping)
                tracks[ping["id"] - 1] = track_a

    data_dir = add_rows(
        tmp_path, vessel_tracks=with_ids([*pings, vessel_ping(1, NOW, 91.0, 181.0)])
    )
    with session_settings(spark, {ROWS_PER_SLICE: rows_per_slice}):
        actual = records(queries.shared_mmsi_separation(spark, data_dir), "id")
    for row, ping, track in zip(actual, valid_pings, tracks, strict=True):
        ids, times = (
            [member[name] for member in track] for name in ("id", "received_at")
        )
        assert list(row.values()) == [
            ping["id"],
            ping["mmsi"],
            min(ids),
            len(ids),
            min(times),
            max(times),
        ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000000"])
def test_skewed_encounter_join_is_balanced_across_partitions(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def make_track(mmsi: int, num_slots: int) -> list[dict]:
        dispersed_pings = [
            vessel_ping(mmsi, _time_at_minute(10 * slot), mmsi / 100, 9.0)
            for slot in range(1, num_slots)
        ]
        return [vessel_ping(mmsi, _time_at_minute(0), 1.0, 2.0), *dispersed_pings]

    pings = [
        ping
        for mmsi in range(6000)
        for ping in make_track(mmsi, 3 if mmsi < 4000 else 1)
    ]
    original_join = encounters.radius_join
    join_results = []
    monkeypatch.setattr(
        encounters,
        "radius_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    with session_settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        queries.vessel_encounters(
            spark, add_rows(tmp_path, vessel_tracks=with_ids(pings))
        )
        partition_sizes = [
            count
            for (count,) in to_sorted_tuples(
                join_results[0].groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert (
        sum(partition_sizes) == 4000**2 + 2 * 4000
        and len(partition_sizes) == 3
        and max(partition_sizes) < 0.6 * sum(partition_sizes)
    )


def test_point_in_time_view_excludes_later_pings(spark, tmp_path):
    pings = with_ids(
        [vessel_ping(1, _time_at_minute(minute), 1.0, 2.0) for minute in (-5, 0, 5)]
    )
    view = TrafficView(_time_at_minute(0), until=_time_at_minute(0))
    latest_df = queries.latest_vessel_positions(
        spark, add_rows(tmp_path, vessel_tracks=pings), view
    )
    assert to_sorted_tuples(latest_df, "received_at") == [(_time_at_minute(0),)]


def test_distinct_vessel_estimates(spark, tmp_path, world_rows):
    rng = random.Random(9)
    random_pings = [
        vessel_ping(
            rng.randrange(30_000),
            _time_at_minute(rng.choice([-600, 0])),
            rng.uniform(-1, 1),
            -0.5,
        )
        for _ in range(40_000)
    ]
    data_dir = add_rows(
        tmp_path, vessel_tracks=with_ids(random_pings + world_rows["vessel_tracks"])
    )
    exact_counts_sql = f"""
        SELECT coalesce(cell, 'all'), coalesce(day, 'all'), count(*), count(DISTINCT mmsi)
        FROM (
            SELECT
                mmsi,
                floor(latitude)::INT || ':' || floor(longitude)::INT AS cell,
                received_at::DATE::TEXT AS day
            FROM ({render_specification("valid_vessel_pings")})
        )
        GROUP BY CUBE (cell, day)
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_counts_sql, data_dir).to_pylist()
    )
    actual = to_sorted_tuples(
        queries.approx_distinct_vessels(spark, data_dir),
        "cell",
        "ping_date",
        "pings",
        "vessels",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_status_is_predicted_on_held_out_pings(spark, sample_dir, caplog):
    caplog.set_level("INFO", "tideglass")
    predictions = to_sorted_tuples(
        queries.nav_status_classifier(spark, sample_dir),
        "nav_status",
        "predicted_status",
    )
    assert {predicted for _, predicted in predictions} <= {0, 1, 5, 7}
    assert (
        np.mean(
            [
                label == predicted
                for label, predicted in predictions
                if label in (0, 1, 5, 7)
            ]
        )
        >= 0.85
    )
    assert "Accuracy" in caplog.text


@pytest.mark.parametrize("taught, expected", [([], 0), ([0], 0), ([7, 15], 7)])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, taught, expected):
    training_pings = [
        vessel_ping(1, _time_at_minute(-600), 1.0, 2.0, nav_status=status)
        for status in taught
    ]
    pings = with_ids(
        training_pings
        + [
            vessel_ping(1, _time_at_minute(n), 91.0, 181.0, None, nav_status=5)
            for n in range(5)
        ]
    )
    predictions_df = queries.nav_status_classifier(
        spark, add_rows(tmp_path, vessel_tracks=pings)
    )
    assert (
        to_sorted_tuples(predictions_df, "nav_status", "predicted_status")
        == [(5, expected)] * 5
    )


def test_speed_and_route_outliers_rank_most_unusual(spark, tmp_path):
    def make_track(mmsi: int, lat: float, speed: float | None) -> list[dict]:
        return [
            vessel_ping(mmsi, _time_at_minute(n), lat, 0.01 * n, speed)
            for n in range(30)
        ]

    normal_pings = [
        ping for mmsi in range(20) for ping in make_track(mmsi, 1.0, 10 + mmsi % 3)
    ]
    pings = (
        normal_pings
        + make_track(50, 1.0, None)
        + make_track(51, 3.0, 11)
        + make_track(52, 1.0, 35) * 40
    )
    ranked_df = queries.unusual_vessel_behaviour(
        spark, add_rows(tmp_path, vessel_tracks=with_ids(pings))
    )
    actual = to_sorted_tuples(ranked_df, "unusual_rank", "mmsi")
    assert actual[:2] == [(1, 52), (2, 51)] and [rank for rank, _ in actual] == list(
        range(1, 24)
    )


@pytest.fixture(scope="module")
def harbour_dir(spark, tmp_path_factory) -> str:
    """Write loitering boundary cases: vessels 1 and 2 qualify; the rest each miss one threshold."""

    def make_track(
        mmsi: int, speeds: list, minutes: float = 45, radius_km: float = 1.499
    ) -> list[dict]:
        offsets = [math.degrees(radius_km / 6371) * sign for sign in (1, -1)] + [0] * 6
        times = np.linspace(0, minutes, len(speeds))
        return [
            vessel_ping(mmsi, _time_at_minute(minute), lat, 5.0, speed)
            for minute, lat, speed in zip(times, offsets, speeds)
        ]

    pings = [
        *make_track(1, [5] * 8),
        *make_track(2, [None] * 5 + [0] * 3),
        *make_track(3, [None] * 6 + [0] * 2),
        *make_track(4, [0] * 7),
        *make_track(5, [5] * 7 + [5.01]),
        *make_track(6, [0.5] * 8, minutes=44.99),
        *make_track(7, [0] * 7 + [None], radius_km=1.501),
    ]
    return add_rows(tmp_path_factory.mktemp("harbour"), vessel_tracks=with_ids(pings))


def test_loitering_thresholds_are_inclusive(spark, harbour_dir):
    assert to_sorted_tuples(
        queries.loitering_vessels(spark, harbour_dir), "mmsi", "radius_km"
    ) == [
        (1, 1.499),
        (2, 1.499),
    ]


@pytest.mark.parametrize(
    "view, expected",
    [
        (TrafficView(), [1, 2, 3, 4, 5, 6]),
        (TrafficView(states=("Docked",)), [2, 3, 4]),
        (TrafficView(states=("Moving", "Loitering")), [1, 2, 5, 6]),
        (TrafficView(states=("Loitering",), speed_range=(1, 5)), [1]),
    ],
)
def test_state_filter(spark, harbour_dir, view, expected):
    statuses = {
        1: "Loitering",
        2: "Loitering",
        3: "Docked",
        4: "Docked",
        5: "Moving",
        6: "Moving",
    }
    actual = to_sorted_tuples(
        queries.vessel_state_filter(spark, harbour_dir, view), "mmsi", "status"
    )
    assert actual == [(mmsi, statuses[mmsi]) for mmsi in expected]


def test_radius_search_returns_latest_ping_within_radius(spark, harbour_dir):
    result_df = queries.vessels_in_radius(
        spark, harbour_dir, TrafficView(radius_km=0.5), centre=(0.0135, 5)
    )
    assert to_sorted_tuples(result_df, "mmsi", "received_at") == [
        (mmsi, _time_at_minute(0)) for mmsi in range(1, 8)
    ]


def test_nearby_assets_include_motion_columns_when_requested(spark, world_dir):
    nearby_assets = records(anomaly_nearby_assets(spark, world_dir, with_motion=True))
    null_patterns = {
        (row["kind"], row["speed_knots"] is None, row["altitude_m"] is None)
        for row in nearby_assets
    }
    assert null_patterns == {("vessel", False, True), ("aircraft", True, False)}


def test_track_history_uses_predicate_pushdown_and_pruning(
    spark, harbour_dir, tmp_path
):
    track_table_compaction(spark, harbour_dir, f"{tmp_path}/vessel_tracks.parquet")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        history_df = queries.vessel_track_history(
            spark, str(tmp_path), TrafficView(hours=19.5), mmsi=4
        )
        plan = history_df._jdf.queryExecution().sparkPlan().toString()
    assert to_sorted_tuples(history_df, "mmsi", "ping_no") == [(4, 1), (4, 2), (4, 3)]
    for scan in [line for line in plan.splitlines() if "FileScan" in line]:
        assert "EqualTo(mmsi,4)" in scan and "GreaterThanOrEqual(received_at" in scan
        assert "PartitionFilters: []" not in scan and "nav_status" not in scan
