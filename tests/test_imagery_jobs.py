"""Tests for storage, resume and retry behaviour in the imagery jobs."""

import re
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.rows import NOW, add_rows, raster_rows
from tests.support import (
    assert_matches_sql_spec,
    assert_same_records,
    fail_on_call,
    records,
    session_settings,
    to_sorted_tuples,
)
from tideglass.operators.imagery.alignment import compute_latest_deltas
from tideglass.plans.fusion.system import fused_activity_run
from tideglass.plans.imagery import backfill, jobs
from tideglass.plans.imagery.review import weekly_event_review
from tideglass.plans.imagery.weekly import WeeklyRun, weekly_imagery_run
from tideglass.settings import ChangeRule
from tideglass.sources.archive import TileArchive
from tideglass.sources.folders import Folder, Versions
from tideglass.sources.tables import read_table


def _create_tiles_df(spark, data_dir, *rasters):
    return read_table(
        spark,
        add_rows(data_dir, band_tiles=[block for r in rasters for block in r]),
        "band_tiles",
    )


def _assemble_images(tiles_df) -> dict:
    return {
        key: raster["image"].tolist()
        for key, raster in brute_force.assemble(records(tiles_df)).items()
    }


def test_archive_overwrites_valid_raster_and_skips_incomplete_one(
    spark, tmp_path, monkeypatch
):
    large = np.arange(40 * 70).reshape(40, 70)
    small = np.ones((2, 3), dtype=int)
    archive = TileArchive(spark, str(tmp_path / "band_tiles.parquet"))
    keys = [
        (1, "20260301", "B04"),
        (2, "20260301", "B04"),
        (1, "20260301", "B08"),
        (1, "20260302", "B04"),
    ]
    archive.upload(
        _create_tiles_df(
            spark, tmp_path / "first", *[raster_rows(*key, large) for key in keys]
        )
    )
    expected = dict.fromkeys(keys, large.tolist())

    incomplete = raster_rows(*keys[1], large + 1)[:-1]
    updates_df = _create_tiles_df(
        spark,
        tmp_path / "second",
        raster_rows(*keys[0], small),
        incomplete,
        raster_rows(*keys[3], small),
    )
    fail_on_call(monkeypatch, Folder, "mark", {1})
    with pytest.raises(InterruptedError):
        archive.upload(updates_df)
    assert _assemble_images(archive.read()) == expected

    status_df = archive.upload(updates_df, scene_date="20260301")
    assert to_sorted_tuples(status_df, "aoi_id", "failure") == [
        (1, None),
        (2, "blocks_missing_or_repeated"),
    ]
    assert _assemble_images(archive.read()) == expected | {keys[0]: small.tolist()}
    assert read_table(spark, str(tmp_path), "band_tiles").count() == 3 * 6 + 1
    assert list(_assemble_images(archive.read("20260301", "B08"))) == [keys[2]]
    assert all(
        "scene_date=20260302" in path for path in archive.read("20260302").inputFiles()
    )


def test_scene_search_writes_selected_scenes_and_unmatched_areas(
    spark, world_dir, tmp_path
):
    scenes = records(
        jobs.scene_search(spark, world_dir, str(tmp_path), least_cloudy=True),
        "aoi_id",
        "scene_rank",
    )
    cloud_covers = [row["cloud_cover"] or 101 for row in scenes if row["aoi_id"] == 1]
    assert cloud_covers == sorted(cloud_covers)
    to_fetch_df, unmatched_df = (
        Versions(spark, f"{tmp_path}/{name}").read_latest()
        for name in ("to_fetch", "unmatched")
    )
    assert records(to_fetch_df, "aoi_id") == [row for row in scenes if row["selected"]]
    assert to_sorted_tuples(unmatched_df, "aoi_id") == [(4,), (5,), (7,), (8,)]


def test_backfill_resumes_after_interruption(spark, world_dir, tmp_path, monkeypatch):
    def run_backfill():
        return backfill.change_detection_backfill(
            spark, world_dir, str(tmp_path), pixels_per_wave=1
        )

    # Fail the second batch after it writes its patches but before it records its scene pairs.
    calls = fail_on_call(monkeypatch, backfill, "store", {2})
    with pytest.raises(InterruptedError):
        run_backfill()
    assert_matches_sql_spec(run_backfill(), "change_detection_backfill", world_dir)
    call_count = len(calls)
    assert_matches_sql_spec(run_backfill(), "change_detection_backfill", world_dir)
    assert len(calls) == call_count


def test_backfill_handles_out_of_order_scene(spark, tmp_path):
    def run_backfill(*days: int) -> list:
        baseline = np.full((4, 4), 1000)
        bands = {"B04": lambda _: baseline, "B08": lambda day: baseline * day}
        tiles = [
            raster_rows(1, f"2026030{day}", band, make_image(day))[0]
            for day in days
            for band, make_image in bands.items()
        ]
        patches_df = backfill.change_detection_backfill(
            spark, add_rows(tmp_path, band_tiles=tiles), f"{tmp_path}/patches"
        )
        return to_sorted_tuples(patches_df, "date_old", "date_new")

    assert run_backfill(1, 9) == [("20260301", "20260309")]
    assert run_backfill(3) == [("20260301", "20260303"), ("20260303", "20260309")]


def test_backfill_recomputes_when_rule_or_raster_changes(spark, tmp_path):
    archive = TileArchive(spark, f"{tmp_path}/band_tiles.parquet")
    baseline = np.full((4, 4), 1000)

    def run_backfill(threshold: float) -> list:
        patches_df = backfill.change_detection_backfill(
            spark, str(tmp_path), f"{tmp_path}/out", 16, threshold
        )
        return to_sorted_tuples(patches_df, "mean_delta")

    unchanged_keys = [
        (1, "20260301", "B04"),
        (1, "20260301", "B08"),
        (1, "20260302", "B04"),
    ]
    new_nir = raster_rows(1, "20260302", "B08", baseline * 3 // 2)
    archive.upload(
        _create_tiles_df(
            spark,
            tmp_path / "first",
            new_nir,
            *[raster_rows(*key, baseline) for key in unchanged_keys],
        )
    )
    assert [
        run_backfill(0.5),
        run_backfill(0.15),
        run_backfill(0.5),
        run_backfill(0.15),
    ] == [[], [(0.2,)]] * 2
    (block,) = raster_rows(1, "20260302", "B08", baseline * 3)
    archive.upload(
        _create_tiles_df(
            spark, tmp_path / "second", [{**block, "processed_at": NOW + timedelta(1)}]
        )
    )
    assert run_backfill(0.15) == [(0.5,)]


def test_latest_deltas_prunes_date_partitions(spark, world_dir, tmp_path):
    jobs.upload_tiles(spark, world_dir, str(tmp_path))
    deltas_df = compute_latest_deltas(TileArchive(spark, str(tmp_path)).read())
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = deltas_df._jdf.queryExecution().sparkPlan().toString()
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert set(re.findall(r"2026\d{4}", filters)) == {"20260310", "20260320"}


def test_weekly_run_retries_stops_and_resumes(
    spark, world_dir, world_rows, tmp_path, monkeypatch
):
    def run_pipeline():
        return records(
            weekly_imagery_run(
                spark, world_dir, work_dir=str(tmp_path), retry_seconds=0
            )
        )

    failures = {
        "search": {1, 2},
        "process": set(),
        "upload": set(),
        "detect": {1, 2, 3},
        "score": set(),
    }
    stage_calls = [
        fail_on_call(monkeypatch, WeeklyRun, stage, attempts)
        for stage, attempts in failures.items()
    ]
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert [len(calls) for calls in stage_calls] == [3, 1, 1, 3, 0]
    events = run_pipeline()
    assert run_pipeline() == events
    assert [len(calls) for calls in stage_calls] == [3, 1, 1, 4, 1]

    expected_rasters = brute_force.assemble(world_rows["band_tiles"])
    members = brute_force.assemble(
        world_rows["download_blocks"], ["download_id", "member_no"]
    )
    fetched_members = {
        (1, "20260329", "B04"): (3, 3),
        (1, "20260329", "B08"): (3, 5),
        (3, "20260320", "B04"): (4, 0),
        (3, "20260320", "B08"): (4, 1),
        (6, "20260329", "B08"): (5, 0),
    }
    for key, member in fetched_members.items():
        expected_rasters[key] = brute_force.reproject(
            members[member], world_rows["aoi"][key[0] - 1]
        )
    stored = _assemble_images(TileArchive(spark, f"{tmp_path}/archive").read())
    assert stored == {
        key: raster["image"].tolist() for key, raster in expected_rasters.items()
    }
    expected_events = brute_force.score_events(
        expected_rasters, world_rows["model_weights"]
    )
    assert_same_records(events, expected_events, ["aoi_id", "row_px", "col_px"])
    assert len(list(tmp_path.glob("event_files/*/events/*.json"))) == len(
        {row["aoi_id"] for row in events}
    )

    def read_skip_reasons(report_name: str) -> dict:
        return dict(
            to_sorted_tuples(
                Versions(
                    spark, f"{tmp_path}/runs/20260331T000000/{report_name}"
                ).read_latest(),
                "aoi_id",
                "reason",
            )
        )

    assert read_skip_reasons("not_updated") == {2: "no_download"} | dict.fromkeys(
        [4, 5, 7, 8], "no_product"
    )
    assert read_skip_reasons("not_compared") == {
        5: "incomplete",
        6: "incomplete",
        7: "too_few",
        8: "too_few",
    }


def test_review_matches_weekly_run_output_for_given_rule(
    spark, world_dir, world_rows, tmp_path
):
    assert weekly_event_review(
        spark, world_dir, str(tmp_path), rule=ChangeRule(threshold=9)
    ).isEmpty()
    views = records(weekly_event_review(spark, world_dir, str(tmp_path)))
    archived = brute_force.assemble(
        records(TileArchive(spark, f"{tmp_path}/archive").read())
    )
    expected = []
    for event in brute_force.score_events(archived, world_rows["model_weights"]):
        aoi_id = event["aoi_id"]
        row = event["row_px"]
        col = event["col_px"]
        for side, day in (("before", event["date_old"]), ("after", event["date_new"])):
            image = archived[aoi_id, day, "B08"]["image"]
            (height, width), preview_shape = (
                image.shape,
                brute_force.build_preview(image, 32)[2].shape,
            )
            crop = brute_force.build_preview(
                image[min(row, height - 1) :, min(col, width - 1) :][:16, :16], 320
            )[2]
            expected.append(
                {
                    name: event[name]
                    for name in ("aoi_id", "row_px", "col_px", "confidence")
                }
                | {
                    "side": side,
                    "scene_date": day,
                    "preview_height": preview_shape[0],
                    "preview_width": preview_shape[1],
                }
                | {"newly_stored": (aoi_id, day) in ((1, "20260329"), (3, "20260320"))}
                | {
                    "box_x": col * preview_shape[1] // width,
                    "box_w": max(2, 16 * preview_shape[1] // width),
                }
                | {
                    "box_y": row * preview_shape[0] // height,
                    "box_h": max(2, 16 * preview_shape[0] // height),
                }
                | {
                    "crop_h": len(crop),
                    "crop_w": len(crop[0]),
                    "mean_level": crop.mean(),
                }
                | {
                    "nodata_fraction": np.mean(crop <= 3),
                    "bright_fraction": np.mean(crop >= 230),
                }
                | {"near_edge": min(row, col, height - row - 16, width - col - 16) < 4}
            )
    assert_same_records(views, expected, ["aoi_id", "row_px", "col_px", "side"])
    review = Versions(spark, f"{tmp_path}/review")
    assert review.read_latest("crops").count() == len(views) > 0
    scene_keys = sorted({(view["aoi_id"], view["scene_date"]) for view in views})
    assert (
        to_sorted_tuples(review.read_latest("previews"), "aoi_id", "scene_date")
        == scene_keys
    )
