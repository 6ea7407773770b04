"""Test that the CLI exposes every plan and setting."""

from datetime import datetime, timezone

import pytest

from tests.support import to_sorted_tuples
from tideglass import cli
from tideglass.settings import ChangeRule, EventFilter, TrafficView
from tideglass.sources.regions import Region


def _parse_plan_arguments(line: str) -> dict:
    args = cli.build_parser().parse_args([*line.split(), "--data-dir", "tables"])
    return cli.plan_arguments(args.plan, args)


def test_options_populate_settings_objects():
    plan_args = _parse_plan_arguments(
        "dashboard_refresh --as-of 2026-04-01T06:00Z --speed-range 1 9 --priorities HIGH LOW"
    )
    assert plan_args["view"] == TrafficView(
        datetime(2026, 4, 1, 6, tzinfo=timezone.utc), speed_range=(1.0, 9.0)
    )
    assert plan_args["wanted"] == EventFilter(priorities=("HIGH", "LOW"))
    rule = _parse_plan_arguments(
        "ndvi_change_detection --patch-size 512 --date-pair 20260301 20260311"
    )["rule"]
    assert rule == ChangeRule(512, 0.15, ("20260301", "20260311"))
    region = _parse_plan_arguments("area_occupancy --aoi-ids 3 5 --store-dir store")[
        "region"
    ]
    assert region == Region((3, 5), "store")


def test_options_use_plan_defaults():
    assert _parse_plan_arguments("vessel_state_filter")["view"].states == (
        "Moving",
        "Loitering",
    )
    assert _parse_plan_arguments("vessel_state_filter --states")["view"].states == ()
    assert (
        _parse_plan_arguments("poll_adsb_feed --topic-dir topic")["interval_seconds"]
        == 30
    )
    assert (
        _parse_plan_arguments("watch_consumer_health --table-dir health")[
            "interval_seconds"
        ]
        == 30
    )
    assert _parse_plan_arguments("search_track_store --box 1 2 179 -179")["box"] == (
        1,
        2,
        179,
        -179,
    )
    assert _parse_plan_arguments("consumer_lag_report --monitored a:b c:d")[
        "monitored"
    ] == (
        ("a", "b"),
        ("c", "d"),
    )


@pytest.mark.parametrize(
    "line",
    [
        "fleet_counts --states Sunk",
        "ndvi_change_detection --date-pair 20260311 20260301",
    ],
)
def test_rejects_invalid_settings(line):
    with pytest.raises(ValueError):
        _parse_plan_arguments(line)


def test_save_to_writes_result_as_parquet(spark, world_dir, tmp_path):
    options = [
        "--min-confidence",
        "0.9",
        "--limit",
        "3",
        "--save-to",
        f"{tmp_path}/feed",
    ]
    cli.main(["anomaly_feed", "--data-dir", world_dir, *options])
    saved_rows = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/feed"), "feed_rank", "confidence"
    )
    assert saved_rows == [(1, 0.9), (2, 0.9), (3, 0.9)]
