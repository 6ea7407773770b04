"""Tests for Hilbert keys, geodesic distances and the track store searches that use them."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand, shiftleft, shiftright

from tests.rows import NOW, add_rows, aircraft_ping, vessel_ping, with_ids
from tests.support import fail_on_call, records, to_sorted_tuples
from tideglass.functions.geo import BBOX_COLUMNS
from tideglass.functions.geodesic import EQUATOR_RADIUS_KM, POLAR_RADIUS_KM, geodesic_km
from tideglass.functions.hilbert import LEVELS, hilbert_key
from tideglass.operators.core.places import key_ranges, with_hilbert_key
from tideglass.operators.core.ranges import in_ranges
from tideglass.operators.core.staging import materialize
from tideglass.plans.tracks.places import search_track_store, spatial_track_search
from tideglass.plans.tracks.queries import vessels_in_radius
from tideglass.sources import track_store
from tideglass.sources.folders import Folder, read_folders
from tideglass.sources.regions import Region
from tideglass.sources.schemas import VESSEL_TRACKS, conform_to_schema
from tideglass.sources.tables import read_table
from tideglass.sources.track_store import TrackStore

ENDPOINT_COLUMNS = ("lat1", "lon1", "lat2", "lon2")

# Published distances in metres: Geoscience Australia's Flinders Peak to Buninyong; examples from
# Karney's GeographicLib and "Algorithms for geodesics"; and the WGS84 quadrants.
REFERENCE_DISTANCES_M = {
    (-37.95103341667, 144.42486788889, -37.65282113889, 143.92649552778): 54_972.271,
    (40.6, -73.8, 51.6, -0.5): 5_551_759.400,
    (-41.32, 174.81, 40.96, -5.5): 19_959_679.267,
    (-30.0, 0.0, 29.9, 179.8): 19_989_832.828,
    (-30.12345, 0.0, -30.12344, 0.00005): 4.944208,
    (0.0, 12.0, 90.0, -77.0): 10_001_965.729,
    (0.0, 135.0, 0.0, -135.0): 10_018_754.171,
    (7.0, 180.0, 7.0, -180.0): 0.0,
}
HALF_MERIDIAN_M = 20_003_931.459


def geodesic_destination(
    lat: float, lon: float, bearing: float, km: float
) -> tuple[float, float]:
    """Return the destination (lat, lon) by integrating the ellipsoid's geodesic equation with RK4."""
    axes_sq = np.array([EQUATOR_RADIUS_KM, EQUATOR_RADIUS_KM, POLAR_RADIUS_KM]) ** 2
    lat, lon, bearing = np.radians([lat, lon, bearing])
    up = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    east = np.array([-np.sin(lon), np.cos(lon), 0])
    heading = np.cos(bearing) * np.cross(up, east) + np.sin(bearing) * east
    state, steps = (
        np.array([axes_sq * up / np.sqrt(axes_sq @ up**2), heading]),
        int(km / 25) + 1,
    )

    def derivative(state: np.ndarray) -> np.ndarray:
        normal, velocity = state[0] / axes_sq, state[1]
        return np.array(
            [velocity, -normal * (velocity @ (velocity / axes_sq)) / (normal @ normal)]
        )

    for _ in range(steps):
        slopes = [derivative(state)]
        for step_fraction in (0.5, 0.5, 1):
            slopes.append(derivative(state + step_fraction * km / steps * slopes[-1]))
        state += km / steps * np.average(slopes, axis=0, weights=[1, 2, 2, 1])
    x, y, z = state[0] / axes_sq
    return float(np.degrees(np.arctan2(z, np.hypot(x, y)))), float(
        np.degrees(np.arctan2(y, x))
    )


def compute_distances_m(spark, endpoints: list[tuple]) -> list[float]:
    df = spark.createDataFrame(endpoints, ENDPOINT_COLUMNS)
    return [1000 * km for (km,) in df.select(geodesic_km(*ENDPOINT_COLUMNS)).collect()]


def test_distances_match_reference_values_within_one_millimetre(spark):
    assert compute_distances_m(spark, [*REFERENCE_DISTANCES_M]) == pytest.approx(
        [*REFERENCE_DISTANCES_M.values()], abs=1e-3, rel=0
    )


def test_antipodal_points_are_half_a_meridian_apart(spark):
    endpoints = [(lat, 10.0, -lat, -170.0) for lat in (0.0, 33.0, -90.0)]
    assert compute_distances_m(spark, endpoints) == pytest.approx(
        [HALF_MERIDIAN_M] * 3, abs=0.02, rel=0
    )


def test_distances_match_numerically_integrated_geodesics(spark):
    rng = random.Random(8)
    lengths = [0.001, 20, 700, 9_000, 18_900, 19_900] * 5
    starts = [
        (rng.choice([89.99, -90.0, 0.0, rng.uniform(-90, 90)]), 179.9) for _ in lengths
    ]
    endpoints = [
        (*start, *geodesic_destination(*start, rng.uniform(0, 360), km))
        for start, km in zip(starts, lengths)
    ]
    assert compute_distances_m(spark, endpoints) == pytest.approx(
        [1000 * km for km in lengths], abs=1e-3, rel=0
    )


@pytest.mark.parametrize("shift, corner", [(0, 5 << 9), (LEVELS - 5, 0)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(spark, shift, corner):
    cells_df = spark.range(1024).selectExpr("id % 32 AS x", "id div 32 AS y")
    key = hilbert_key(*(shiftleft(axis, shift) + corner for axis in "xy"))
    sorted_cells = to_sorted_tuples(
        cells_df.withColumn("key", shiftright(key, 2 * shift)), "key", "x", "y"
    )
    for (key, x, y), (next_key, next_x, next_y) in pairwise(sorted_cells):
        assert next_key - key == abs(next_x - x) + abs(next_y - y) == 1


@pytest.mark.parametrize("count", [1, 30, 600])
def test_key_ranges_cover_all_points_in_bounding_boxes(spark, count):
    rng, boxes, points = random.Random(count), [], []
    for _ in range(count):
        random_centre = rng.uniform(-90, 90), rng.uniform(0, 180)
        lat, lon = rng.choice([(0, 0), (89, 180), random_centre])
        half_width = 10 ** rng.uniform(-5, 0.5)
        boxes.append(
            (lat - half_width, lat + half_width, lon - half_width, lon + half_width)
        )
        offsets = [(rng.uniform(-1, 1), n / 5) for n in range(-5, 6)]
        for north, east in [(1, 1), (-1, -1), *offsets]:
            wrapped_lon = (
                lon + east * half_width - 360 * (lon + east * half_width > 180)
            )
            points.append(
                (min(max(lat + north * half_width, -90.0), 90.0), wrapped_lon)
            )
    ranges = key_ranges(spark.createDataFrame(boxes, BBOX_COLUMNS))
    keyed_df = with_hilbert_key(
        spark.createDataFrame(points, ["latitude", "longitude"])
    )
    assert (
        len(ranges) <= 48
        and keyed_df.filter(~in_ranges(col("place"), ranges)).isEmpty()
    )


def test_small_bbox_prunes_scan_without_missing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(track_store, "PINGS_PER_REGION", 20_000)
    random_coords = {"latitude": rand(1) * 180 - 90, "longitude": rand(2) * 360 - 180}
    pings_df = materialize(
        conform_to_schema(
            spark.range(300_000).withColumns(random_coords), VESSEL_TRACKS
        )
    )
    store = TrackStore(spark, str(tmp_path))
    store.vessels.add(pings_df)

    ranges = key_ranges(spark.createDataFrame([(-2.0, 2.0, 10.0, 14.0)], BBOX_COLUMNS))
    in_bbox = "latitude BETWEEN -2 AND 2 AND longitude BETWEEN 10 AND 14"
    result_df = store.vessels.read(ranges)
    assert (
        to_sorted_tuples(result_df.filter(in_bbox), "id")
        == to_sorted_tuples(pings_df.filter(in_bbox), "id")
        != []
    )
    assert len({path.split("/")[-2] for path in result_df.inputFiles()}) == 2
    assert 0 < store.share_read(ranges) < 0.01


def test_store_writes_each_ping_once_across_failure_rerun_and_append(
    spark, world_dir, tmp_path, monkeypatch
):
    pings_df = read_table(spark, world_dir, "vessel_tracks")
    table = TrackStore(spark, str(tmp_path)).vessels
    fail_on_call(monkeypatch, Folder, "mark", {1})
    with pytest.raises(InterruptedError):
        table.add(pings_df)
    added_counts = [
        table.add(pings_df.filter(col("id") <= max_id))
        for max_id in (100, 100, 10**6, 10**6)
    ]
    assert (
        added_counts == [100, 0, pings_df.count() - 100, 0]
        and len(table.published()) == 2
    )
    assert records(table.read(), "id") == records(
        pings_df, "id"
    ) and table.count() == sum(added_counts)


def test_appends_and_short_lookbacks_skip_older_segments(spark, tmp_path, monkeypatch):
    def make_pings(ids: range, days_ago: int):
        received_at = lit(NOW - timedelta(days=days_ago)).alias("received_at")
        coords = (lit(1.0).alias(axis) for axis in ("latitude", "longitude"))
        return conform_to_schema(
            spark.range(ids.start, ids.stop).select("id", received_at, *coords),
            VESSEL_TRACKS,
        )

    def spy_read_folders(session, folders, schema):
        segments_read.extend(int(folder.split("/")[-3][1:]) for folder in folders)
        return read_folders(session, folders, schema)

    table = TrackStore(spark, str(tmp_path)).vessels
    segments_read = []
    monkeypatch.setattr(track_store, "read_folders", spy_read_folders)
    assert [
        table.add(make_pings(range(-5, 10), 3)),
        table.add(make_pings(range(10, 20), 1)),
    ] == [15, 10]
    assert segments_read == []
    assert table.add(make_pings(range(19, 25), 2)) == 5 and segments_read == [2]
    assert table.add(make_pings(range(0), 0)) == 0 and table.count() == 30

    segments_read.clear()
    recent_df = table.read(since=NOW - timedelta(days=1))
    assert to_sorted_tuples(recent_df, "id") == [
        (n,) for n in range(10, 20)
    ] and segments_read == [2]
    assert table.read(since=NOW).isEmpty()


@pytest.fixture(scope="module")
def rims(spark, tmp_path_factory) -> str:
    """Build a store with vessels 1 mm inside (MMSI 1) and outside (MMSI 2) each 20 km radius."""
    centres = [(0.0, 0.0), (55.0, 179.99), (-89.9, 30.0)]
    pings = [
        vessel_ping(
            mmsi,
            NOW - timedelta(hours=bearing / 30),
            *geodesic_destination(*centre, bearing, km),
        )
        for centre in centres
        for bearing in range(0, 360, 30)
        for mmsi, km in ((1, 19.999_999), (2, 20.000_001))
    ]
    aircraft_pings = [
        aircraft_ping("", NOW, lat, lon)
        for lat, lon in ((55, 180), (55, -180), (55, 181))
    ]
    tables = {
        "vessel_tracks": with_ids(pings),
        "aircraft_tracks": with_ids(aircraft_pings),
        "aoi": [],
    }
    data_dir = add_rows(tmp_path_factory.mktemp("rims"), **tables)
    spatial_track_search(spark, data_dir, f"{data_dir}/track_store")
    return data_dir


@pytest.mark.parametrize("centre", [(0, 0), (55, 179.99), (-89.9, 30)])
def test_radius_boundary_is_accurate_to_one_millimetre(spark, rims, centre):
    (row,) = records(
        search_track_store(spark, rims, centre=centre).filter("kind = 'vessel'")
    )
    assert (row["asset_id"], row["pings"], row["received_at"]) == ("1", 12, NOW)
    assert row["distance_km"] == pytest.approx(19.999_999, abs=1e-8, rel=0)


@pytest.mark.parametrize("centre", [(55, 179.99), (-89.9, 30)])
def test_only_ellipsoidal_distance_separates_vessels_at_radius_boundary(
    spark, rims, centre
):
    query_args = {"centre": centre, "region": Region(store_dir=f"{rims}/track_store")}
    assert vessels_in_radius(spark, rims, **query_args).count() == 2
    (row,) = records(vessels_in_radius(spark, rims, **query_args, on_ellipsoid=True))
    assert (row["mmsi"], row["received_at"]) == (1, NOW)
    assert row["distance_km"] == pytest.approx(19.999_999, abs=1e-8, rel=0)


def test_bbox_search_across_antimeridian_with_lookback(spark, rims):
    result_df = search_track_store(spark, rims, box=(54, 56, 179, -179), hours=2)
    assert to_sorted_tuples(result_df, "asset_id", "pings", "distance_km") == [
        ("", 2, None),
        ("1", 3, None),
        ("2", 3, None),
    ]
    with pytest.raises(ValueError, match="box or a centre"):
        search_track_store(spark, rims)
