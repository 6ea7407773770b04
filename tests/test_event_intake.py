"""Test incremental event loading, warehouse probes and importing exports with schema drift."""

import json
import os
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.rows import add_rows, area, event, with_ids
from tests.support import fail_on_call, to_sorted_tuples
from tideglass.operators.events.loading import lookup_stored_patches
from tideglass.plans.events.imports import import_event_exports
from tideglass.plans.events.jobs import load_changed_event_files
from tideglass.sources import warehouse as warehouses
from tideglass.sources.folders import ROWS, Folder, Versions
from tideglass.sources.ledger import LoadLedger
from tideglass.sources.schemas import ANOMALY_EVENTS, conform_to_schema
from tideglass.sources.track_store import count_scanned_rows
from tideglass.sources.warehouse import EventWarehouse

NOON = datetime(2026, 3, 8, 12, 0, 0, 250_001, tzinfo=timezone.utc)


def put(input_dir: Path, aoi_dir: str, content: list | bytes) -> Path:
    """Write an event file from a list of pixel rows (one event each) or from raw bytes."""
    path = input_dir / aoi_dir / "events/anomalies_20260310_vs_20260320.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, list):
        content = json.dumps([{"row": row, "col": 0} for row in content]).encode()
    path.write_bytes(content)
    return path


def test_load_reads_only_changed_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    aoi = area(2, [(0, 0), (1, 0), (0, 1)], "_odd bay [1]")
    data_dir = add_rows(tmp_path, anomaly_events=with_ids([event()]), aoi=[aoi])
    input_dir = tmp_path / "event files"
    table = EventWarehouse(spark, f"{tmp_path}/table")

    def run_load() -> list[tuple]:
        ledger_df = load_changed_event_files(
            spark, data_dir, str(input_dir), table.path
        )
        return to_sorted_tuples(
            ledger_df, "load_no", "aoi_id", "readable", "loaded", "skipped", "rejected"
        )

    assert run_load() == []
    first_file = put(input_dir, "1", [0, 16, 16, None])
    put(input_dir, aoi["aoi_name"], b"")
    put(input_dir, "3", b"\xff[]")
    put(input_dir, "4", [])
    (input_dir / "1/events/anomalies_latest.json").write_text("[]")
    assert run_load() == [
        (2, 1, True, 1, 2, 1),
        (2, 2, False, 0, 0, 0),
        (2, 3, False, 0, 0, 0),
        (2, 4, True, 0, 0, 0),
    ]

    # Change the first file's events but keep its mtime and size, to detect whether it is re-read.
    mtime_ns = first_file.stat().st_mtime_ns
    os.utime(put(input_dir, "1", [7, 77, 78, None]), ns=(mtime_ns, mtime_ns))
    os.utime(put(input_dir, aoi["aoi_name"], [32]), (1e9, 1e9))
    fail_on_call(monkeypatch, Folder, "mark", {1})
    with pytest.raises(InterruptedError):
        run_load()
    assert run_load() == [(3, 2, True, 1, 0, 0)]
    assert run_load() == []
    assert to_sorted_tuples(table.read(), "aoi_id", "row_px") == [
        (1, 0),
        (1, 16),
        (2, 32),
    ]
    assert table.read().select("id").distinct().count() == len(table.published()) == 3
    assert LoadLedger(table).read().count() == LoadLedger(table).next_load_no() == 5


def patches(spark, count: int, odd_rows: bool = False, odd_areas: bool = False):
    """Build patches with even ``row_px`` and ``aoi_id`` values, or interleaved odd ones."""
    key_columns = {
        "aoi_id": col("id") % 50 * 2 + int(odd_areas),
        "date_old": lit("20260310"),
        "date_new": lit("20260320"),
        "row_px": col("id") * 2 + int(odd_rows),
        "col_px": lit(0),
    }
    return conform_to_schema(
        spark.range(count, numPartitions=2).withColumns(key_columns), ANOMALY_EVENTS
    )


@pytest.fixture(scope="module")
def full_warehouse(spark, tmp_path_factory) -> EventWarehouse:
    table = EventWarehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    table.create_if_missing(patches(spark, 60_000))
    with table.publishing() as version:
        table.add(patches(spark, 10), version)
    return table


def test_probe_scans_no_rows_for_new_patches_and_finds_all_stored_patches(
    spark, full_warehouse
):
    assert (
        count_scanned_rows(full_warehouse.probe(patches(spark, 1000, odd_rows=True)))
        == 0
    )
    incoming_df = patches(spark, 20).union(patches(spark, 20, odd_rows=True))
    actual_df = lookup_stored_patches(incoming_df, full_warehouse.probe(incoming_df))
    assert to_sorted_tuples(actual_df, "row_px", "copies") == list(
        enumerate([2, 0] * 10 + [1, 0] * 10)
    )


@pytest.mark.parametrize("limit, decoded", [(100, 0), (10, 60_010)])
def test_large_probe_falls_back_to_pair_filter_or_full_scan(
    spark, full_warehouse, monkeypatch, limit, decoded
):
    monkeypatch.setattr(warehouses, "MAX_PROBES", limit)
    assert (
        count_scanned_rows(full_warehouse.probe(patches(spark, 500, odd_areas=True)))
        == decoded
    )
    incoming_df = patches(spark, 500).union(patches(spark, 500, odd_rows=True))
    assert (
        lookup_stored_patches(incoming_df, full_warehouse.probe(incoming_df))
        .filter("is_stored")
        .count()
        == 500
    )


def test_probe_searches_versions_written_without_filters(spark, tmp_path):
    table = EventWarehouse(spark, str(tmp_path))
    with table.publishing() as version:
        patches(spark, 5).write.parquet(f"{version}/{ROWS}")
    assert table.probe(patches(spark, 2)).filter("row_px = 2").count() == 1


@pytest.mark.parametrize(
    "kind, given, expected",
    [
        (
            "int",
            [" 7\t", "7.0", "1e2", "7.5", "3000000000", "0x7", ""],
            [7, 7, 100, *[None] * 4],
        ),
        ("int", [16.0, -0.0, 0.5, 1e10, float("nan")], [16, 0, None, None, None]),
        ("int", [True], [None]),
        ("bigint", ["9223372036854775807", "9223372036854775808"], [2**63 - 1, None]),
        (
            "double",
            ["1.0E-4", ".5", "1d", "NaN", "1e999", "0,5"],
            [1e-4, 0.5, *[None] * 4],
        ),
        ("double", [Decimal("0.25")], [0.25]),
        ("date", ["20240229", "20260229"], [date(2024, 2, 29), None]),
        ("date", ["2026-03-08", "2026038"], [None, None]),
        ("date", [20260308, 0], [date(2026, 3, 8), None]),
        ("timestamp", ["2026-03-08T20:00:00.250001+08:00"], [NOON]),
        ("timestamp", ["2026-03-08 12:00:00.250001"], [NOON]),
        ("timestamp", ["now", "2026", "12:00"], [None] * 3),
        ("timestamp", [NOON.replace(tzinfo=None)], [NOON]),
        ("timestamp", [1772971200], [None]),
    ],
)
def test_values_are_cast_losslessly_or_set_to_null(
    spark, as_if_huge, kind, given, expected
):
    df = spark.createDataFrame(pa.table({"VALUE": [*given, None]}))
    if isinstance(given[0], datetime):
        df = spark.createDataFrame(
            [(value,) for value in (*given, None)], "VALUE timestamp_ntz"
        )
    actual = (
        conform_to_schema(df, {"value": kind}, name_unreadable=True)
        .toArrow()
        .to_pydict()
    )
    assert actual["value"] == [*expected, None]
    assert actual["unreadable"] == [
        ["value"] * (value is None) for value in expected
    ] + [[]]


def test_imports_files_with_mixed_schemas_from_one_directory(
    spark, tmp_path, as_if_huge, caplog
):
    exports = {
        "a": {"id": [1], "row_px": pa.array([16], pa.int32()), "detected_at": [NOON]},
        "b [copy].pq": {
            "ID": [2],
            "Row_Px": [16.5],
            "DETECTED_AT": [NOON.replace(tzinfo=None)],
        },
        "day=1/c.parquet": {
            "id": ["3"],
            "row_px": ["16"],
            "detected_at": ["N/A"],
            "x.y": [[1]],
        },
        "day=1/more/d.parquet": {
            "id": ["4"],
            "row_px": ["N/A"],
            "detected_at": [""],
            "x.y": [[1]],
        },
        "day=2/e.parquet": {"id": [5]},
        "nanos.parquet": {
            "id": [9],
            "detected_at": pa.array([NOON], pa.timestamp("ns")),
        },
        "day=2/twice.parquet": {"id": [6], "ID": [7]},
        "day=2/_temporary/f.parquet": {"id": [8]},
    }
    for name, columns in exports.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "in" / name)
    (tmp_path / "in/notes.txt").write_text("not an export")
    (tmp_path / "in/empty.parquet").touch()

    events_df = import_event_exports(spark, f"{tmp_path}/in", f"{tmp_path}/table")
    assert to_sorted_tuples(events_df, "id", "row_px", "detected_at", "bad_values") == [
        (1, 16, NOON, 0),
        (2, None, NOON, 1),
        (3, 16, None, 1),
        (4, None, None, 2),
        (5, None, None, 0),
        (9, None, NOON, 0),
    ]
    table = Versions(spark, f"{tmp_path}/table")
    quality = {row.column: row[1:] for row in table.read_latest("quality").collect()}
    assert [quality[name] for name in ("id", "row_px", "confidence")] == [
        (0, 0),
        (2, 2),
        (0, 6),
    ]
    bad_files = [
        path
        for (path,) in to_sorted_tuples(table.read_latest("bad_files"), "file_path")
    ]
    assert bad_files == ["day=2/twice.parquet", "empty.parquet", "notes.txt"]
    assert "Column row_px: 2 values are unreadable" in caplog.text


def test_import_of_empty_directory_returns_empty_table(spark, tmp_path):
    events_df = import_event_exports(spark, str(tmp_path))
    assert events_df.count() == 0 and events_df.columns[-2:] == [
        "detected_at",
        "bad_values",
    ]
