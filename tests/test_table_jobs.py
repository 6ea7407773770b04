"""Recovery and idempotency tests for jobs that load, merge or rewrite tables."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.rows import NOW, add_rows, topic_record
from tests.support import (
    assert_matches_sql_spec,
    fail_on_call,
    physical_plan,
    records,
    to_sorted_tuples,
)
from tideglass.operators.core.staging import materialize
from tideglass.operators.events.loading import find_new_events
from tideglass.plans.events import jobs as events
from tideglass.plans.events.queries import event_summary
from tideglass.plans.feeds.jobs import vessel_topic_store
from tideglass.plans.feeds.queries import (
    ais_message_outcomes,
    consumer_lag_history,
    consumer_lag_report,
)
from tideglass.plans.fusion.jobs import dashboard_refresh
from tideglass.plans.imagery.jobs import anomaly_scoring
from tideglass.plans.index import get_all_plans
from tideglass.plans.tracks.jobs import latest_position_upsert, track_table_compaction
from tideglass.plans.tracks.queries import latest_vessel_positions
from tideglass.settings import ChangeRule, EventFilter, TrafficView
from tideglass.sources.event_files import read_event_files
from tideglass.sources.folders import Folder, Versions
from tideglass.sources.schemas import ANOMALY_EVENTS, conform_to_schema
from tideglass.sources.tables import read_table
from tideglass.sources.warehouse import EventWarehouse


def test_event_load_is_atomic_and_idempotent(
    spark, world_dir, world_rows, tmp_path, monkeypatch
):
    warehouse = EventWarehouse(spark, str(tmp_path))
    initial_count = len(world_rows["anomaly_events"])
    fail_on_call(monkeypatch, Folder, "mark", {2})
    with pytest.raises(InterruptedError):
        events.anomaly_event_load(spark, world_dir, str(tmp_path))
    assert warehouse.read().count() == initial_count

    loaded_count = assert_matches_sql_spec(
        events.anomaly_event_load(spark, world_dir, str(tmp_path)),
        "anomaly_event_load",
        world_dir,
    )
    first_run_counts = records(warehouse.read_latest("counts"), "file_path")
    assert sum(row["loaded"] for row in first_run_counts) == loaded_count
    assert (
        sum(row["rejected"] for row in first_run_counts)
        == warehouse.read_latest("rejects").count()
        > 0
    )

    assert events.anomaly_event_load(spark, world_dir, str(tmp_path)).isEmpty()
    second_run_counts = records(warehouse.read_latest("counts"), "file_path")
    assert [row["skipped"] for row in second_run_counts] == [
        row["loaded"] + row["skipped"] for row in first_run_counts
    ]
    totals = (
        warehouse.read()
        .agg(count("*"), count_distinct("id"), count("loaded_at"))
        .first()
    )
    assert tuple(totals) == (
        initial_count + loaded_count,
        initial_count + loaded_count,
        loaded_count,
    )


def test_daily_append_is_idempotent_per_day(
    spark, world_dir, world_rows, tmp_path, monkeypatch
):
    def run_append(days_later: int = 0):
        return events.anomaly_event_daily_append(
            spark, world_dir, str(tmp_path), as_of=NOW + timedelta(days_later)
        )

    fail_on_call(monkeypatch, Folder, "mark", {2})
    with pytest.raises(InterruptedError):
        run_append()
    run_append()
    appended_count = assert_matches_sql_spec(
        run_append(), "anomaly_event_daily_append", world_dir
    )
    run_append(days_later=1)
    ids = to_sorted_tuples(EventWarehouse(spark, str(tmp_path)).read(), "id")
    assert (
        len(ids)
        == len(set(ids))
        == len(world_rows["anomaly_events"]) + 2 * appended_count
    )


def test_loads_scored_event_files_into_new_table(
    spark, world_dir, world_rows, tmp_path
):
    event_dir = tmp_path / "event files"
    scored_events = records(
        anomaly_scoring(spark, world_dir, str(event_dir)), "aoi_id", "row_px", "col_px"
    )
    content_by_folder = dict.fromkeys(
        ["deserted", "stray", "."], json.dumps([{"row": 1, "col": 2}])
    ) | {"5": ""}
    for folder, content in content_by_folder.items():
        (event_dir / folder / "events").mkdir(parents=True)
        (event_dir / folder / "events/anomalies_20260101_vs_20260102.json").write_text(
            content
        )

    data_dir = add_rows(tmp_path / "data", aoi=world_rows["aoi"])
    loaded_df = events.anomaly_event_load(
        spark, data_dir, f"{data_dir}/anomaly_events.parquet", str(event_dir)
    )
    is_handwritten = col("date_new") == "20260102"
    assert (
        records(loaded_df.filter(~is_handwritten), "aoi_id", "row_px", "col_px")
        == scored_events
    )
    assert scored_events[-1]["aoi_id"] == 99
    assert to_sorted_tuples(loaded_df.filter(is_handwritten), "aoi_id", "col_px") == [
        (7, 2)
    ]
    assert event_summary(spark, data_dir).first().total_events == len(scored_events) + 1

    warehouse = EventWarehouse(spark, f"{data_dir}/anomaly_events.parquet")
    reject_reasons = to_sorted_tuples(warehouse.read_latest("rejects"), "reject_reason")
    assert reject_reasons == [("bad_file",), ("unknown_area",), ("unknown_area",)]
    processed_files = {
        event_dir / path
        for (path,) in to_sorted_tuples(warehouse.read_latest("counts"), "file_path")
    }
    assert processed_files == set(event_dir.rglob("*.json"))


@pytest.mark.parametrize("address", ["{}", "{}/", "file:{}", "file://{}"])
def test_read_event_files_resolves_aoi_for_any_path_format(
    spark, world_dir, tmp_path, address
):
    path = "10/events/anomalies_20260101_vs_20260102.json"
    (tmp_path / path).parent.mkdir(parents=True)
    (tmp_path / path).write_text("[]")
    aoi_df = read_table(spark, world_dir, "aoi")
    files_df = read_event_files(spark, address.format(tmp_path), aoi_df)
    assert to_sorted_tuples(files_df, "file_path", "aoi_id") == [(path, 10)]


def test_scoring_rerun_without_anomalies_empties_event_files(
    spark, world_dir, world_rows, tmp_path
):
    event_dir = tmp_path / "events"
    strict_rule = ChangeRule(threshold=9)
    anomaly_scoring(spark, world_dir, str(event_dir), rule=strict_rule)
    assert not list(event_dir.iterdir())
    anomaly_scoring(spark, world_dir, str(event_dir))
    anomaly_scoring(spark, world_dir, str(event_dir), rule=strict_rule)
    assert {
        json.dumps(json.loads(path.read_text())) for path in event_dir.rglob("*.json")
    } == {"[]"}
    data_dir = add_rows(tmp_path / "data", aoi=world_rows["aoi"])
    assert events.anomaly_event_load(
        spark, data_dir, event_dir=str(event_dir)
    ).isEmpty()


def test_event_load_pushes_down_date_filter(spark, world_dir):
    existing_df = read_table(spark, world_dir, "anomaly_events")
    incoming_df = existing_df.filter("date_new = '20260320'").withColumns(
        {"file_path": lit("a"), "event_no": lit(0)}
    )
    plan = physical_plan(find_new_events(materialize(incoming_df), existing_df))
    assert "EqualTo(date_new,20260320)" in plan, plan


def test_daily_append_to_persistent_table_requires_as_of(spark, world_dir, tmp_path):
    with pytest.raises(ValueError, match="as_of"):
        events.anomaly_event_daily_append(spark, world_dir, str(tmp_path))


def test_upsert_marks_unmatched_target_rows_as_kept(spark, tmp_path):
    def run_upsert(*mmsis: int) -> list[tuple]:
        topic_records = [
            topic_record(mmsi, NOW, mmsi=mmsi, latitude=1, longitude=1)
            for mmsi in mmsis
        ]
        data_dir = add_rows(tmp_path, vessel_tracks=[], topic_records=topic_records)
        return to_sorted_tuples(
            latest_position_upsert(spark, data_dir, f"{tmp_path}/table"),
            "mmsi",
            "last_action",
        )

    assert run_upsert(1) == [(1, "inserted")]
    assert run_upsert(2) == run_upsert() == [(1, "kept"), (2, "inserted")]
    assert len(Versions(spark, f"{tmp_path}/table").published()) == 3


def test_compaction_leaves_an_ingested_table_intact(spark, world_dir, tmp_path):
    table_dir = f"{tmp_path}/vessel_tracks.parquet"
    vessel_topic_store(spark, world_dir, table_dir)
    positions_before = records(latest_vessel_positions(spark, str(tmp_path)), "mmsi")
    with pytest.raises(ValueError, match="another layout"):
        track_table_compaction(spark, str(tmp_path), table_dir, (date(2026, 3, 30),))
    assert (
        records(latest_vessel_positions(spark, str(tmp_path)), "mmsi")
        == positions_before
        != []
    )


@pytest.mark.parametrize("name", ["rescored_event_merge", "latest_position_upsert"])
def test_merge_is_atomic_and_idempotent(spark, world_dir, tmp_path, monkeypatch, name):
    fail_on_call(monkeypatch, Folder, "mark", {2})
    with pytest.raises(InterruptedError):
        get_all_plans()[name](spark, world_dir, str(tmp_path))
    assert set(
        to_sorted_tuples(Versions(spark, str(tmp_path)).read_latest(), "last_action")
    ) == {("kept",)}
    for _ in range(2):
        merged_df = get_all_plans()[name](spark, world_dir, str(tmp_path))
        assert_matches_sql_spec(merged_df, name, world_dir)
    assert set(to_sorted_tuples(merged_df, "last_action")) == {
        ("kept",),
        ("updated",),
        ("inserted",),
    }


def test_compaction_overwrites_only_selected_date_partitions(
    spark, world_dir, tmp_path
):
    def list_partition_files(day: str) -> set:
        return set((table_dir / f"received_date={day}").glob("*.parquet"))

    table_dir = tmp_path / "vessel_tracks.parquet"
    daily_stats = records(
        track_table_compaction(spark, world_dir, str(table_dir)), "received_date"
    )
    untouched_files = list_partition_files("2026-03-29")
    replaced_files = list_partition_files("2026-03-30")
    rerun_stats = records(
        track_table_compaction(spark, world_dir, str(table_dir), (date(2026, 3, 30),))
    )
    assert rerun_stats == [daily_stats[1]]
    assert (
        list_partition_files("2026-03-29") == untouched_files
        and not list_partition_files("2026-03-30") & replaced_files
    )

    recompacted_stats = records(
        track_table_compaction(spark, str(tmp_path)), "received_date"
    )
    assert recompacted_stats == [
        {**row, "rows_before": row["rows_after"]} for row in daily_stats
    ]


def test_dashboard_refresh_replaces_tables_with_consistent_snapshot(
    spark, world_dir, tmp_path
):
    dashboard_refresh(spark, world_dir, str(tmp_path))
    view = TrafficView(
        NOW - timedelta(hours=1), hours=30, radius_km=5, states=("Docked",)
    )
    headlines = records(
        dashboard_refresh(
            spark, world_dir, str(tmp_path), view, EventFilter(0.6, ("HIGH",))
        )
    )
    table_names = (
        "areas",
        "vessels",
        "aircraft",
        "loitering_vessels",
        "correlated_events",
        "headlines",
    )
    tables = {
        name: records(Versions(spark, str(tmp_path)).read_latest(name))
        for name in table_names
    }

    assert all(
        {row["as_of"] for row in rows} == {view.as_of} for rows in tables.values()
    )
    assert all(vessel["speed_knots"] < 0.5 for vessel in tables["vessels"])
    assert {event["priority"] for event in tables["correlated_events"]} == {"HIGH"}
    for area in headlines:
        area_events = [
            event
            for event in tables["correlated_events"]
            if event["aoi_id"] == area["aoi_id"]
        ]
        assert area["anomalies"] == area["high_priority"] == len(area_events)


def test_dropped_messages_are_written_to_reject_table(spark, world_dir, tmp_path):
    hourly_outcomes = records(ais_message_outcomes(spark, world_dir, str(tmp_path)))
    rejects_df = Versions(spark, str(tmp_path)).read_latest()
    assert rejects_df.count() == sum(
        row["messages"] for row in hourly_outcomes if row["outcome"] != "ok"
    )
    assert rejects_df.columns == ["message_id", "received_at", "outcome", "payload"]


def test_lag_report_warns_about_a_topic_without_partitions(spark, world_dir, caplog):
    report_df = consumer_lag_report(
        spark, world_dir, (("unwatched", "ais.vessels"), ("idle", "no.such.topic"))
    )
    assert to_sorted_tuples(report_df, "group_id", "partition_no") == [
        ("unwatched", partition_no) for partition_no in range(3)
    ]
    assert "no.such.topic" in caplog.text and "ais.vessels" not in caplog.text


def test_lag_history_pushes_down_topic_and_group_filters(spark, world_dir):
    plan = physical_plan(
        consumer_lag_history(spark, world_dir, (("watched", "ais.vessels"),))
    )
    assert plan.count("EqualTo(topic,ais.vessels)") == plan.count("FileScan") == 3
    assert "EqualTo(group_id,watched)" in plan


def test_exported_rows_are_conformed_to_a_schema(spark):
    exported_df = spark.createDataFrame(
        [("7", "0.5", "soon", "x")], ["ID", "Confidence", "DETECTED_AT", "EXTRA"]
    )
    assert records(conform_to_schema(exported_df, ANOMALY_EVENTS)) == [
        dict.fromkeys(ANOMALY_EVENTS) | {"id": 7, "confidence": 0.5}
    ]
