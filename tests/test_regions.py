"""Tests for area queries backed by the track store, and its streaming ingestion and compaction."""

import math
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import rand

from tests.rows import NOW, add_rows, aircraft_ping, area, vessel_ping, with_ids
from tests.support import (
    assert_matches_sql_spec,
    assert_same_table,
    fail_on_call,
    records,
    run_sql,
    side_by_side,
    to_sorted_tuples,
)
from tideglass.plans.index import get_all_plans
from tideglass.plans.live.jobs import stream_track_store
from tideglass.plans.specification import render_specification
from tideglass.sources import track_store
from tideglass.sources.folders import Folder
from tideglass.sources.regions import Region
from tideglass.sources.schemas import VESSEL_TRACKS, conform_to_schema
from tideglass.sources.tables import TriggerConfig, read_table
from tideglass.sources.track_store import TrackStore, count_scanned_rows

AREA_QUERIES = (
    "vessels_in_radius",
    "aircraft_in_radius",
    "aoi_traffic_summary",
    "approx_speed_quantiles",
    "area_occupancy",
    "anomaly_activity_window",
)


@pytest.fixture(scope="module")
def regional_runs(request, spark, world_dir, world_rows, tmp_path_factory):
    """Run queries on a data directory without track tables, so pings must come from the store."""
    non_track_tables = {name: world_rows[name] for name in ("aoi", "anomaly_events")}
    data_dir = add_rows(tmp_path_factory.mktemp("regions"), **non_track_tables)
    stream_track_store(spark, world_dir, f"{data_dir}/store")

    def check_area_query(name: str) -> int:
        all_areas = run_sql(render_specification(name), world_dir)
        max_aoi_id = max(all_areas["aoi_id"].to_pylist())
        single_area = run_sql(
            f"FROM ({render_specification(name)}) WHERE aoi_id = {max_aoi_id}",
            world_dir,
        )
        for aoi_ids, expected in (((), all_areas), ((max_aoi_id, -1), single_area)):
            result_df = get_all_plans()[name](
                spark, data_dir, region=Region(aoi_ids, f"{data_dir}/store")
            )
            assert_same_table(result_df.toArrow(), expected)
        return single_area.num_rows

    def check_event_query(name: str) -> int:
        result_df = get_all_plans()[name](
            spark, data_dir, region=Region(store_dir=f"{data_dir}/store")
        )
        return assert_matches_sql_spec(result_df, name, world_dir)

    with side_by_side(
        request,
        lambda n: (check_event_query if "anomaly" in n else check_area_query)(n),
    ) as runs:
        yield runs


def test_single_area_query_scans_small_fraction_of_store(spark, tmp_path, monkeypatch):
    harbour = area(1, [(10, -2), (14, -2), (14, 2), (10, 2)])
    ocean = area(2, [(-170, -80), (170, -80), (170, 80), (-170, 80)])
    data_dir = add_rows(tmp_path, aoi=[harbour, ocean])
    region = Region((1,), f"{tmp_path}/store")
    summary_query = get_all_plans()["aoi_traffic_summary"]
    with pytest.raises(FileNotFoundError, match="No pings"):
        summary_query(spark, data_dir, region=region)

    random_coords = {"latitude": rand(1) * 180 - 90, "longitude": rand(2) * 360 - 180}
    store = TrackStore(spark, region.store_dir)
    store.vessels.add(
        conform_to_schema(
            spark.range(200_000).withColumns(random_coords), VESSEL_TRACKS
        )
    )
    expected_count = (
        store.vessels.read()
        .filter("abs(latitude) < 2 AND abs(longitude - 12) < 2")
        .count()
    )
    read_calls = fail_on_call(monkeypatch, TrackStore, "read", set())
    assert to_sorted_tuples(
        summary_query(spark, data_dir, region=region), "aoi_id", "pings"
    ) == [(1, expected_count)]
    ((_, ranges, _),) = read_calls
    assert (
        0
        < expected_count
        <= count_scanned_rows(store.vessels.read(ranges))
        < 0.01 * 200_000
    )


def test_interrupted_or_repeated_compaction_does_not_duplicate_pings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(track_store, "_WORTH_MERGING", 2)
    positions = [(0, 180), (91, 181), (-90, -180), (90, 0), (1, 1)]
    days_ago = [1, 0, 0, 0, 0]
    pings = [
        vessel_ping(1, NOW - timedelta(days), *pos)
        for days, pos in zip(days_ago, positions)
    ]
    data_dir = add_rows(
        tmp_path, aircraft_tracks=with_ids([aircraft_ping("abc", NOW, 5, 5)])
    )
    for ping in with_ids(pings):
        add_rows(tmp_path, vessel_tracks=[ping])

    # Fail the first compaction's commit, which follows three vessel appends and one aircraft append.
    fail_on_call(monkeypatch, Folder, "mark", {5})
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        stream_track_store(
            spark, data_dir, f"{data_dir}/store", TriggerConfig(max_files=1)
        )
    vessels = TrackStore(spark, f"{data_dir}/store").vessels
    assert (vessels.read().count(), vessels.superseded()) == (3, [])

    coverage_df = stream_track_store(
        spark, data_dir, f"{data_dir}/store", TriggerConfig(max_files=1)
    )
    assert assert_matches_sql_spec(coverage_df, "stream_track_store", data_dir) == 6
    source_df = read_table(spark, data_dir, "vessel_tracks")
    assert records(vessels.read(), "id") == records(source_df, "id")
    assert [extent.pings for extent in vessels.extents().values()] == [1, 4]
    assert len(vessels.superseded()) == 5 and vessels.read(since=NOW).count() == 4


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=300))
def test_compaction_bounds_segment_count_and_write_amplification(append_sizes):
    sizes, rows_rewritten = {}, 0
    for i, size in enumerate(append_sizes):
        sizes[f"added {i}"] = size
        if (
            len(candidates := track_store._select_compaction_candidates(sizes))
            >= track_store._WORTH_MERGING
        ):
            sizes[f"merged {i}"] = sum(map(sizes.pop, candidates))
            rows_rewritten += sizes[f"merged {i}"]
        assert len(sizes) <= track_store._WORTH_MERGING + math.log2(
            sum(append_sizes) / min(append_sizes)
        )
    assert rows_rewritten <= sum(
        size * math.log2(sum(append_sizes) / size) for size in append_sizes
    )
