"""Tests that streaming output is independent of arrival order, batch size and crashes."""

import json
import os
import random
import shutil
import time
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.rows import (
    NOW,
    add_rows,
    aircraft_ping,
    frame,
    topic_record,
    vessel_ping,
    with_ids,
)
from tests.support import (
    assert_matches_sql_spec,
    fail_on_call,
    records,
    rows_scanned,
    side_by_side,
    to_sorted_tuples,
)
from tideglass.operators.feeds import adsb
from tideglass.plans.feeds import jobs as feeds
from tideglass.plans.feeds.monitor import watch_topic_stores
from tideglass.plans.index import get_all_plans
from tideglass.plans.live import jobs as live
from tideglass.plans.tracks.queries import latest_vessel_positions
from tideglass.sources.tables import TriggerConfig, stream_table
from tideglass.sources.topics import TopicSource, from_kafka
from tideglass.streaming import incremental, ingest, sinks
from tideglass.streaming.reach import ScanScope

STREAMED_TABLES = {
    "ais_feed_publish": ["feed_messages"],
    "adsb_feed_publish": ["feed_messages"],
    "vessel_topic_store": ["topic_records"],
    "aircraft_topic_store": ["topic_records"],
    "vessel_feed_to_tracks": ["feed_messages"],
    "aircraft_feed_to_tracks": ["feed_messages"],
    "stream_ais_dedup": ["feed_messages"],
    "stream_latest_positions": ["vessel_tracks", "aircraft_tracks"],
    "stream_current_fleet": ["vessel_tracks", "aircraft_tracks"],
    "stream_event_priorities": ["vessel_tracks", "aircraft_tracks"],
    "stream_anomaly_proximity_alerts": ["vessel_tracks"],
    "stream_aircraft_flights": ["aircraft_tracks"],
    "stream_loitering_windows": ["vessel_tracks"],
    "stream_vessel_state_changes": ["vessel_tracks"],
    "stream_low_overflights": ["vessel_tracks", "aircraft_tracks"],
    "stream_silence_alerts": ["vessel_tracks"],
    "stream_loitering_episodes": ["vessel_tracks"],
    "stream_topic_retry_filter": ["topic_records"],
    "stream_consumer_health": ["topic_records", "offset_commits"],
    "stream_consumer_delay": ["topic_records", "offset_commits"],
    # Only the SQL spec reads aircraft_tracks, via a point-in-polygon test shared with other queries.
    "stream_area_presence": ["vessel_tracks", "aircraft_tracks"],
}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, world_rows, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    original_write = sinks.replace_partitions
    paths_to_fail = set()
    month_ago = time.time() - timedelta(days=30).total_seconds()

    def write_then_crash(rows, path, *folders, **options):
        original_write(rows, path, *folders, **options)
        if path in paths_to_fail:
            paths_to_fail.remove(path)
            raise InterruptedError(path)

    def check_recovery(name: str) -> int:
        data_dir = add_rows(
            root / name,
            aoi=world_rows["aoi"],
            anomaly_events=world_rows["anomaly_events"],
        )
        tables = {table: world_rows[table] for table in STREAMED_TABLES[name]}
        shuffled = {
            table: random.Random(8).sample(rows, len(rows))
            for table, rows in tables.items()
        }

        def run_stream(*splits: int):
            for split in splits:
                add_rows(
                    data_dir,
                    **{table: rows[split::3] for table, rows in shuffled.items()},
                )
            # The last split simulates a backfill whose files retain their old modification times.
            for path in Path(data_dir).glob("*.parquet/2.parquet"):
                os.utime(path, (month_ago, month_ago))
            return get_all_plans()[name](
                spark, data_dir, f"{data_dir}/output", pace=TriggerConfig(max_files=1)
            )

        run_stream(0)
        # Fail the second batch after it writes its output but before it commits.
        paths_to_fail.add(f"{data_dir}/output")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream(1, 2)
        return assert_matches_sql_spec(run_stream(), name, data_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "replace_partitions", write_then_crash)
        patch.setattr(sinks, "_BATCHES_PER_EPOCH", 2)
        with side_by_side(request, check_recovery) as runs:
            yield runs


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_out_of_order_data_restart_crash_and_backfill(
    interrupted_runs, name
):
    assert interrupted_runs[name].result() > 0


def test_vessel_state_persists_across_multi_day_gaps(spark, tmp_path):
    speeds_by_day = {-30: 0, -20: 0, -10: 9, -5: 0, -15: 9, -40: 9}
    for ping in with_ids(
        [
            vessel_ping(1, NOW + timedelta(days=day), 1.0, 2.0, v)
            for day, v in speeds_by_day.items()
        ]
    ):
        data_dir = add_rows(tmp_path, vessel_tracks=[ping])
    changes_df = live.stream_vessel_state_changes(
        spark, data_dir, pace=TriggerConfig(max_files=2)
    )
    assert (
        assert_matches_sql_spec(changes_df, "stream_vessel_state_changes", data_dir)
        == 3
    )


def test_late_ping_retracts_loitering_alert(spark, tmp_path):
    def ingest_and_get_alert_hours(pings):
        alerts_df = live.stream_loitering_windows(
            spark, add_rows(tmp_path, vessel_tracks=pings), f"{tmp_path}/alerts"
        )
        return [
            (start - NOW) // timedelta(hours=1)
            for (start,) in to_sorted_tuples(alerts_df, "window_start")
        ]

    stationary = [
        vessel_ping(1, NOW + timedelta(minutes=7 * n), 1.0, 2.0, None) for n in range(8)
    ]
    *on_time, late = with_ids(
        [*stationary, vessel_ping(1, NOW - timedelta(minutes=1), 1.5, 2.0)]
    )
    assert ingest_and_get_alert_hours(on_time) == [-2, -1, 0]
    assert ingest_and_get_alert_hours([late]) == [0]


def test_late_ping_merges_two_flights_across_midnight(spark, tmp_path):
    def ingest_and_get_flights(pings):
        flights_df = live.stream_aircraft_flights(
            spark, add_rows(tmp_path, aircraft_tracks=pings), f"{tmp_path}/flights"
        )
        return to_sorted_tuples(flights_df, "callsign", "pings")

    callsigns = {-10: "A", 10: "B", 0: "C"}
    *on_time, late = with_ids(
        [
            aircraft_ping(
                "abc", NOW + timedelta(minutes=n), 1.0, 2.0, callsign=callsign
            )
            for n, callsign in callsigns.items()
        ]
    )
    assert ingest_and_get_flights(on_time) == [("A", 1), ("B", 1)]
    assert ingest_and_get_flights([late]) == [("B", 3)]


@pytest.mark.parametrize(
    "name", ["stream_vessel_state_changes", "stream_loitering_windows"]
)
def test_single_late_ping_does_not_trigger_full_scan(
    spark, tmp_path, monkeypatch, name
):
    timestamps = [NOW - timedelta(minutes=20 * n) for n in range(1, 240)]
    history = [
        vessel_ping(mmsi, ts, 1.0, 2.0) for ts in timestamps for mmsi in range(200)
    ]
    on_time = [
        vessel_ping(mmsi, NOW + timedelta(hours=3), 1.0, 2.0) for mmsi in range(200)
    ]
    pings = with_ids(
        [
            *history,
            *on_time,
            vessel_ping(77, NOW - timedelta(days=3, seconds=1), 1.1, 2.0, 9),
        ]
    )
    get_all_plans()[name](
        spark,
        add_rows(tmp_path, vessel_tracks=pings[: len(history)]),
        f"{tmp_path}/out",
    )

    original_read = sinks.FoldedTable.read
    lookups = []
    with monkeypatch.context() as patch:
        patch.setattr(
            sinks.FoldedTable,
            "read",
            lambda *a, **k: lookups.append(original_read(*a, **k)) or lookups[-1],
        )
        data_dir = add_rows(tmp_path, vessel_tracks=pings[len(history) :])
        result_df = get_all_plans()[name](spark, data_dir, f"{tmp_path}/out")
    assert sum(map(rows_scanned, lookups[:-1])) < len(history) / 10
    assert assert_matches_sql_spec(result_df, name, data_dir) >= 2


def test_overflight_join_does_not_reprocess_old_pairs(spark, tmp_path, monkeypatch):
    for ping_id in (1, 2):
        vessel = vessel_ping(7, NOW, 1.0, 2.0, id=ping_id)
        aircraft = aircraft_ping("abc", NOW, 1.0, 2.0, id=ping_id, altitude_m=5)
        data_dir = add_rows(
            tmp_path, vessel_tracks=[vessel], aircraft_tracks=[aircraft]
        )
    join_calls = fail_on_call(monkeypatch, incremental, "overflights", set())
    assert (
        live.stream_low_overflights(
            spark, data_dir, pace=TriggerConfig(max_files=1)
        ).count()
        == 4
    )
    assert (
        sum(
            aircraft_df.count() * vessels_df.count()
            for aircraft_df, vessels_df, _ in join_calls
        )
        == 4
    )


def test_compaction_merges_batches_and_leaves_one_file_per_closed_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "_BATCHES_PER_EPOCH", 2)
    monkeypatch.setattr(sinks, "_FOLDS_PER_CLOSED_DAY", 1)
    table = sinks.FoldedTable(str(tmp_path), "id bigint, received_at timestamp")
    for batch_id, day in [
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
        (6, 0),
    ]:
        ts = lit(NOW + timedelta(days=day))
        table.append(
            spark.range(batch_id, batch_id + 1).withColumn("received_at", ts), batch_id
        )
    for before in (1, 4, 5, 7):
        assert to_sorted_tuples(table.read(spark, before=before), "id", "batch_id") == [
            (n, n) for n in range(before)
        ]
    dir_names = sorted(
        Path(path).parent.name[:10] for path in table.read(spark).inputFiles()
    )
    assert [name[:3] for name in dir_names[:2]] == ["0-5", "4-5"] and dir_names[2:] == [
        "batch_id=6"
    ]


@pytest.mark.parametrize("kind, expired", [("FoldedTable", 8), ("UpsertTable", 3)])
def test_removing_superseded_dirs_does_not_affect_reads_or_replay(
    spark, tmp_path, monkeypatch, kind, expired
):
    def make_table(subdir: str):
        keys = [["id"]] if kind == "UpsertTable" else []
        return getattr(sinks, kind)(
            f"{tmp_path}/{subdir}", "id long, received_at timestamp", *keys
        )

    def write_batch(table, batch_id: int) -> None:
        ts = lit(NOW + timedelta(days=batch_id // 4))
        batch_df = spark.range(batch_id, batch_id + 1).withColumn("received_at", ts)
        (table.upsert if kind == "UpsertTable" else table.append)(batch_df, batch_id)

    monkeypatch.setattr(sinks, "_BATCHES_PER_EPOCH", 2)
    monkeypatch.setattr(sinks, "_FOLDS_PER_CLOSED_DAY", 1)
    original = make_table("whole")
    vacuumed = make_table("slim")
    for batch_id in range(10):
        write_batch(original, batch_id)
    superseded = set(map(Path, original.superseded(spark)))
    # Copy only files, since object stores have no empty directories.
    for file in Path(original.path).rglob("*"):
        if file.is_file() and superseded.isdisjoint(file.parents):
            destination = Path(vacuumed.path, file.relative_to(original.path))
            destination.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, destination)

    write_batch(vacuumed, 9)
    assert len(superseded) == expired and vacuumed.superseded(spark) == []
    for before in (9, None):
        assert to_sorted_tuples(vacuumed.read(spark, before=before), "id") == [
            (n,) for n in range(before or 10)
        ]


def test_scan_scope_covers_all_sparse_timestamps(spark):
    ts = timestamp_seconds(col("id") * col("id") * 3600)
    df = spark.range(100).withColumns({"at": ts, "sender": col("id") % 3})
    scope = ScanScope.around(
        df.filter("sender > 0"), "at", timedelta(minutes=1), "sender"
    )
    assert len(scope.few) == 32 and not scope.everyone
    assert to_sorted_tuples(df.filter(scope.condition("at", "sender")), "id") == [
        (n,) for n in range(100) if n % 3
    ]


def test_consumer_lag_falls_to_zero_as_store_catches_up(spark, tmp_path, caplog):
    def get_lag_after(*offsets: int) -> list[tuple]:
        topic_records = [
            topic_record(n, NOW, mmsi=1, latitude=n % 2, longitude=1) for n in offsets
        ]
        data_dir = add_rows(tmp_path, topic_records=topic_records)
        if not offsets:
            feeds.vessel_topic_store(
                spark, data_dir, f"{data_dir}/vessel_tracks.parquet"
            )
        lag_df = watch_topic_stores(spark, data_dir, interval_seconds=0, checks=2)
        return to_sorted_tuples(
            lag_df,
            "committed_offset",
            "lag_records",
            "stored_records",
            "rejected_records",
        )

    assert get_lag_after(5, 6, 9) == [(0, 10, 0, 0)]
    assert get_lag_after() == get_lag_after(3) == [(10, 0, 2, 1)]
    assert get_lag_after() == [(10, 0, 3, 1)]
    assert "adsb.aircraft" in caplog.text and "ais.vessels" not in caplog.text


def test_upsert_table_carries_all_rows_into_a_new_epoch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "_BATCHES_PER_EPOCH", 2)
    table = sinks.UpsertTable(str(tmp_path), "key int, value int", ["key"])
    for batch_id, rows in [
        (0, [(1, 0), (2, 0)]),
        (1, [(1, 1)]),
        (2, []),
        (2, []),
        (3, [(3, 3)]),
        (4, [(2, 4)]),
    ]:
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
    assert to_sorted_tuples(table.read(spark), "key", "value") == [
        (1, 1),
        (2, 4),
        (3, 3),
    ]
    assert all("epoch=2" in path for path in table.read(spark).inputFiles())


def test_upsert_table_applies_tombstones_even_if_no_keys_remain(
    spark, tmp_path, monkeypatch
):
    def upsert_and_read(batch_id: int, *rows: tuple[int, bool]) -> list[dict]:
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
        return records(table.read(spark), "key")

    monkeypatch.setattr(sinks, "_BATCHES_PER_EPOCH", 2)
    table = sinks.UpsertTable(
        str(tmp_path), "key int, gone boolean", ["key"], removed="gone"
    )
    assert upsert_and_read(0, (1, False), (2, False)) == [{"key": 1}, {"key": 2}]
    assert upsert_and_read(1, (1, True)) == [{"key": 2}]
    assert upsert_and_read(2, (2, True)) == []
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/epoch=1"), "key") == [(2,)]
    assert upsert_and_read(3, (2, False)) == [{"key": 2}]


def test_stored_and_rejected_records_reconcile_with_source(
    spark, world_dir, world_rows, tmp_path
):
    stored_df = feeds.vessel_topic_store(spark, world_dir, f"{tmp_path}/tracks")
    rejected_df = spark.read.parquet(f"{tmp_path}/tracks_rejects")
    key_cols = ("partition_no", "record_offset")
    source_keys = [
        tuple(row[name] for name in key_cols)
        for row in world_rows["topic_records"]
        if "ais" in row["topic"]
    ]
    assert sorted(
        to_sorted_tuples(stored_df, *key_cols)
        + to_sorted_tuples(rejected_df, *key_cols)
    ) == sorted(source_keys)
    reasons = {reason for (reason,) in to_sorted_tuples(rejected_df, "reject_reason")}
    assert reasons == {"bad_json", "no_sender", "no_position", "out_of_range"}


def test_ais_frame_end_to_end_through_topic_table_and_query(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tideglass")
    # The vessel data is synthetic.
    report = {
        "PositionReport": {
            "Sog": 9.305,
            "TrueHeading": 180,
            "Cog": 1.0,
            "NavigationalStatus": 0,
        }
    }
    payload = frame(report, MMSI=7, ShipName=" TEST ", latitude=1.25, longitude=103.75)
    messages = [
        {"message_id": n, "feed": "ais", "received_at": NOW, "payload": payload[n:]}
        for n in (0, 1)
    ]
    data_dir = add_rows(tmp_path, feed_messages=messages)
    topic_dir = tmp_path / "topic"

    feeds.ais_feed_publish(spark, data_dir, str(topic_dir))
    (line,) = [
        line
        for path in topic_dir.glob("*/*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert (
        json.loads(line)["vessel_name"] == "TEST"
        and "published 1 records" in caplog.text
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{topic_dir}_rejects"), "message_id", "reject_reason"
    ) == [(1, "bad_json")]

    source = TopicSource(topic_dir=str(topic_dir))
    feeds.vessel_topic_store(
        spark, data_dir, f"{data_dir}/vessel_tracks.parquet", source=source
    )
    (ping,) = records(latest_vessel_positions(spark, data_dir))
    assert (ping["mmsi"], ping["speed_knots"], ping["received_at"]) == (
        7,
        Decimal("9.31"),
        NOW,
    )
    lag_df = watch_topic_stores(
        spark, data_dir, topic_dirs=(str(topic_dir),) * 2, checks=1
    )
    assert to_sorted_tuples(lag_df, "topic", "lag_records") == [
        ("adsb.aircraft", 1),
        ("ais.vessels", 0),
    ]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    def make_poll_message(message_id: int) -> dict:
        payload = json.dumps({"states": [["abc", None, None, 0, 0, 1.0, 2.0]]})
        return {
            "message_id": message_id,
            "feed": "adsb",
            "received_at": NOW,
            "http_status": 200,
            "payload": payload,
        }

    trigger = TriggerConfig(interval_seconds=0.2)
    data_dir = add_rows(tmp_path / "data", feed_messages=[make_poll_message(1)])
    add_rows(tmp_path / "next", feed_messages=[make_poll_message(2)])
    records_df = adsb.aircraft_records(
        stream_table(spark, data_dir, "feed_messages", trigger)
    )
    job = ingest.publish(
        records_df, f"{tmp_path}/topic", f"{tmp_path}/rejects", trigger
    )
    try:
        job.query.processAllAvailable()
        (tmp_path / "next/feed_messages.parquet/0.parquet").rename(
            f"{data_dir}/feed_messages.parquet/1.parquet"
        )
        time.sleep(1)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert to_sorted_tuples(job.read(), "message_id") == [(1,), (2,)]


def test_from_kafka_converts_rows_to_topic_records(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    result_df = from_kafka(
        spark.createDataFrame([("ais.vessels", 2, 9, NOW, b"{}")], schema)
    )
    assert records(result_df) == [
        {
            "topic": "ais.vessels",
            "partition_no": 2,
            "record_offset": 9,
            "received_at": NOW,
            "payload": "{}",
        }
    ]
