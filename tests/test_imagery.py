"""Test imagery results that SQL can't express, using brute-force references or exact round trips."""

import json
import struct
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.rows import NOW, add_rows, download_rows, event, raster_rows, with_ids
from tests.support import assert_same_records, fail_on_call, records
from tideglass.operators.imagery import change, reprojection
from tideglass.plans.imagery import exports, jobs, queries, training
from tideglass.settings import ChangeRule
from tideglass.sources.archive import TileArchive
from tideglass.sources.folders import Versions

PATCH = ["aoi_id", "row_px", "col_px"]


@pytest.fixture(scope="module")
def rasters(world_rows):
    return brute_force.assemble(world_rows["band_tiles"])


@pytest.fixture(scope="module")
def deltas(rasters):
    return brute_force.latest_ndvi_deltas(rasters)


def _area_under_roc(rows: list[dict], score_col: str) -> float:
    negative, positive = (
        np.array([row[score_col] for row in rows if row["label"] == label])
        for label in (0, 1)
    )
    return float(np.mean(np.sign(positive[:, None] - negative) + 1) / 2)


@pytest.mark.parametrize("size", [16, 22, 64])
def test_network_scores_at_any_patch_size(
    spark, world_dir, world_rows, deltas, as_if_huge, size
):
    weights = world_rows["model_weights"]
    expected = [
        key
        | {
            "mean_delta": patch.mean(),
            "cnn_score": brute_force.network_score(weights, patch, size),
        }
        for key, patch in brute_force.patches(deltas, size)
    ]
    actual_df = queries.patch_network_scores(
        spark, world_dir, ChangeRule(patch_size=size)
    )
    assert_same_records(records(actual_df), expected, PATCH)


def test_scoring_writes_ranked_files_and_overwrites_on_rerun(
    spark, world_dir, world_rows, rasters, tmp_path
):
    jobs.anomaly_scoring(
        spark, world_dir, str(tmp_path), rule=ChangeRule(threshold=0.3)
    )
    events = records(jobs.anomaly_scoring(spark, world_dir, str(tmp_path)))
    assert_same_records(
        events, brute_force.score_events(rasters, world_rows["model_weights"]), PATCH
    )

    expected_by_path = {}
    for event in sorted(
        events, key=lambda e: (-e["confidence"], e["row_px"], e["col_px"])
    ):
        rel_path = "{aoi_id}/events/anomalies_{date_old}_vs_{date_new}.json".format(
            **event
        )
        scores = {
            key: event[key]
            for key in (
                "mean_delta",
                "max_delta",
                "ndvi_score",
                "cnn_score",
                "confidence",
            )
        }
        location = {"row": event["row_px"], "col": event["col_px"], "patch_size": 16}
        timestamp = {"detected_at": NOW.isoformat(timespec="microseconds")}
        expected_by_path.setdefault(tmp_path / rel_path, []).append(
            location | scores | timestamp
        )
    assert {
        path: json.loads(path.read_text())
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == expected_by_path


def test_change_detection_accepts_date_pair_and_reports_skipped_areas(
    spark, world_dir, rasters, tmp_path
):
    date_pair = ("20260301", "20260310")
    rule = ChangeRule(patch_size=40, threshold=0.05, date_pair=date_pair)
    pair_deltas = brute_force.latest_ndvi_deltas(
        {key: raster for key, raster in rasters.items() if key[1] in date_pair}
    )
    expected = [
        key | {"mean_delta": round(p.mean(), 4)}
        for key, p in brute_force.patches(pair_deltas, 40)
    ]
    assert_same_records(
        records(
            jobs.ndvi_change_detection(spark, world_dir, rule, None, str(tmp_path))
        ),
        expected,
        PATCH,
    )
    skip_reasons = {
        row["aoi_id"]: row["reason"]
        for row in records(Versions(spark, str(tmp_path)).read_latest())
    }
    assert skip_reasons == {5: "incomplete"} | dict.fromkeys(
        [2, 3, 4, 6, 7, 99], "too_few"
    )


def test_regions_match_a_flood_fill(spark, world_dir, deltas, as_if_huge):
    expected = []
    for (aoi_id, _, _), image in deltas.items():
        for pixels in brute_force.regions(image >= 0.15):
            rows, cols = zip(*pixels)
            first_pixel = dict(zip(("first_row", "first_col"), min(pixels)))
            bounds = {"max_row": max(rows), "min_col": min(cols), "max_col": max(cols)}
            stats = {"pixel_count": len(pixels), "mean_delta": image[rows, cols].mean()}
            expected.append({"aoi_id": aoi_id} | first_pixel | bounds | stats)
    actual = records(queries.change_regions(spark, world_dir))
    assert_same_records(actual, expected, ["aoi_id", "first_row", "first_col"])


def test_diagonal_region_stays_connected_across_block_corners(spark, tmp_path):
    baseline = np.full((96, 96), 1000)
    changed = baseline + 2000 * np.fliplr(np.eye(96, dtype=int))
    tiles = [
        block
        for aoi_id, new_nir in ((1, changed), (2, baseline))
        for day, nir in (("20260301", baseline), ("20260302", new_nir))
        for block in raster_rows(aoi_id, day, "B04", baseline)
        + raster_rows(aoi_id, day, "B08", nir)
    ]
    (region,) = records(
        queries.change_regions(spark, add_rows(tmp_path, band_tiles=tiles))
    )
    assert (region["first_col"], region["pixel_count"], region["mean_delta"]) == (
        95,
        96,
        0.5,
    )


@pytest.mark.parametrize(
    "place",
    [
        (1.3, 103.8, 32648),
        (-45.7, 23.1, 32734),
        (75.9, -159.2, 32604),
        (0.0, 3.0, 32631),
    ],
)
def test_utm_matches_independent_series_expansion(place):
    assert reprojection.utm(*map(np.array, place)) == pytest.approx(
        brute_force.project_to_utm(*place), abs=0.002
    )


def test_processed_bands_match_pixel_by_pixel(
    spark, world_dir, world_rows, as_if_huge, tmp_path
):
    members = brute_force.assemble(
        world_rows["download_blocks"], ["download_id", "member_no"]
    )
    aoi_by_id = {aoi["aoi_id"]: aoi for aoi in world_rows["aoi"]}
    for _ in range(2):
        written = records(
            jobs.scene_band_processing(spark, world_dir, str(tmp_path)),
            "aoi_id",
            "band",
        )
    stored = brute_force.assemble(
        records(TileArchive(spark, f"{tmp_path}/rasters").read())
    )

    member_keys = [(row["download_id"], row["member_no"]) for row in written]
    assert member_keys == [
        (3, 3),
        (3, 5),
        (4, 0),
        (4, 1),
        (5, 0),
        (6, 0),
        (6, 1),
    ] and len(stored) == len(member_keys)
    for row, member_key in zip(written, member_keys):
        image = brute_force.reproject(members[member_key], aoi_by_id[row["aoi_id"]])[
            "image"
        ]
        np.testing.assert_array_equal(
            stored[row["aoi_id"], row["scene_date"], row["band"]]["image"], image
        )
        centroid = [
            (axis * image).sum() / image.sum() for axis in np.indices(image.shape)
        ]
        assert [row["mean_value"], row["mean_row"], row["mean_col"]] == pytest.approx(
            [image.mean(), *centroid]
        )
    without_download = records(
        Versions(spark, f"{tmp_path}/without_download").read_latest(), "aoi_id"
    )
    assert [row["aoi_id"] for row in without_download] == [2, 4, 5, 8]


@pytest.mark.parametrize("longest_side", [5, 32])
def test_previews(spark, world_dir, rasters, as_if_huge, tmp_path, longest_side):
    exports.raster_previews(spark, world_dir, str(tmp_path), longest_side)
    expected = []
    for key, raster in rasters.items():
        lo, hi, levels = brute_force.build_preview(raster["image"], longest_side)
        size = dict(zip(("preview_height", "preview_width"), levels.shape))
        image = {
            "lo": lo,
            "hi": hi,
            "mean_level": levels.mean(),
            "levels": levels.ravel().tolist(),
        }
        expected.append(dict(zip(brute_force.RASTER_KEY, key)) | size | image)
    assert_same_records(
        records(Versions(spark, str(tmp_path)).read_latest()),
        expected,
        brute_force.RASTER_KEY,
    )


def test_false_colour_blocks_contain_stretched_channels(
    spark, world_dir, rasters, tmp_path
):
    exports.false_colour_composites(spark, world_dir, str(tmp_path))
    for block in records(Versions(spark, str(tmp_path)).read_latest()):
        for channel, band in (("red", "B08"), ("green", "B04"), ("blue", "B04")):
            image = rasters[block["aoi_id"], block["scene_date"], band]["image"]
            pixels = image[block["row_off"] :, block["col_off"] :][:32, :32]
            levels = (
                np.clip((pixels - block["lo"]) / (block["hi"] - block["lo"]), 0, 1)
                * 255
            )
            assert block[channel] == levels.astype(np.uint8).tobytes()


def test_large_patches_are_assembled_only_when_flagged(
    spark, world_rows, tmp_path, monkeypatch
):
    baseline = np.full((600, 530), 1000)
    new_nir = baseline.copy()
    new_nir[512:, :512] = np.random.default_rng(2).integers(1000, 5000, (88, 512))
    images = {("20260301", "B08"): baseline, ("20260302", "B08"): new_nir}
    images |= {(day, "B04"): baseline for day, _ in images}
    tiles = [
        block for key, image in images.items() for block in raster_rows(1, *key, image)
    ]
    data_dir = add_rows(
        tmp_path, band_tiles=tiles, model_weights=world_rows["model_weights"]
    )
    patch_deltas_calls = fail_on_call(monkeypatch, change, "patch_deltas", set())

    (anomaly,) = records(
        jobs.anomaly_scoring(spark, data_dir, rule=ChangeRule(patch_size=512))
    )
    deltas = ((new_nir - baseline) / (new_nir + baseline))[512:, :512]
    assert (anomaly["row_px"], anomaly["col_px"], anomaly["mean_delta"]) == (
        512,
        0,
        round(deltas.mean(), 4),
    )
    assert [blocks_df.count() for blocks_df, _ in patch_deltas_calls] == [3 * 16]


def test_large_crop_is_downsampled(spark, tmp_path):
    image = np.random.default_rng(3).integers(0, 9000, (400, 560))
    events = with_ids([event(row_px=16, col_px=40, patch_size=512)])
    data_dir = add_rows(
        tmp_path,
        band_tiles=raster_rows(1, "20260320", "B08", image),
        anomaly_events=events,
    )
    levels = [
        row["levels"]
        for row in records(queries.event_patch_crops(spark, data_dir), "crop_row")
    ]
    assert np.shape(levels) == (240, 320)
    np.testing.assert_array_equal(
        levels, brute_force.build_preview(image[16:, 40:552], 320)[2]
    )


def test_mosaics_equal_median_of_cloud_free_observations(
    spark, world_dir, rasters, as_if_huge, tmp_path
):
    blocks = records(exports.cloud_free_mosaics(spark, world_dir, str(tmp_path)))
    stored = brute_force.assemble(records(Versions(spark, str(tmp_path)).read_latest()))
    scenes = {}
    for (aoi_id, day, band), red in sorted(rasters.items()):
        nir = rasters.get((aoi_id, day, "B08"))
        if band == "B04" and nir and nir["image"].shape == red["image"].shape:
            scenes.setdefault(aoi_id, []).append((red, {**red, "image": nir["image"]}))
    assert {block["aoi_id"] for block in blocks} == set(scenes) and len(
        stored
    ) == 2 * len(scenes)

    for aoi_id, aoi_scenes in scenes.items():
        latest = aoi_scenes[-1][0]
        stack = np.array(
            [
                [brute_force.resample_nearest(band, latest) for band in scene]
                for scene in aoi_scenes
            ]
        )
        is_clear = ((stack >= 1) & (stack <= 5000)).all(axis=1)
        for i, band in enumerate(("B04", "B08")):
            median = (
                np.ma.median(np.ma.array(stack[:, i], mask=~is_clear), axis=0).filled(0)
                // 1
            )
            np.testing.assert_array_equal(
                stored[aoi_id, latest["scene_date"], band]["image"], median
            )
        for block in (block for block in blocks if block["aoi_id"] == aoi_id):
            counts = is_clear.sum(axis=0)[block["row_off"] :, block["col_off"] :][
                :32, :32
            ]
            assert block["clear_counts"] == counts.ravel().tolist()


def test_composites_of_one_two_and_more_bands(spark, as_if_huge, tmp_path):
    rng, blocks = np.random.default_rng(5), []
    members = {
        1: [
            ("B8A_20m", 5),
            ("B04_60m", 60),
            ("B04_20m", 20),
            ("B02_10m", 10),
            ("B08_10m", 30),
        ],
        2: [("B08_10m", 20), ("B04_10m", 20), ("B04_20m", 20), ("b02_10m", 10)],
        3: [("B12_60m", 60)],
        4: [("TCI_10m", 10)],
    }
    for download_id, download_members in members.items():
        for i, (name, pixel_size) in enumerate(download_members):
            image = {
                f"x_{name}.jp2": rng.integers(
                    0, 9000, (700 // pixel_size, 500 // pixel_size)
                )
            }
            member_blocks = download_rows(
                download_id,
                1,
                "a.zip",
                NOW,
                image,
                32631,
                5.0 * i,
                35.0 * i,
                pixel_size,
            )
            blocks += [
                {**block, "member_no": i, "dx": pixel_size, "dy": pixel_size}
                for block in member_blocks
            ]
    member_rasters = brute_force.assemble(blocks, ["download_id", "member_no"])
    data_dir = add_rows(tmp_path, download_blocks=blocks)
    composites = records(
        exports.three_band_composites(spark, data_dir, f"{tmp_path}/out"), "download_id"
    )
    stored = records(Versions(spark, f"{tmp_path}/out").read_latest())

    for row, (rgb_members, highest_res_member) in zip(
        composites, [((3, 2, 4), 3), ((0, 1, 1), 0), ((0, 0, 0), 0)], strict=True
    ):
        download_id = row["download_id"]
        target = member_rasters[download_id, highest_res_member]
        channels = np.array(
            [
                brute_force.resample_nearest(member_rasters[download_id, n], target)
                for n in rgb_members
            ]
        )
        lo, hi = np.percentile(channels, [2, 98])
        levels = (255 * np.clip((channels - lo) / (hi - lo), 0, 1) + 1e-6).astype(
            np.uint8
        )
        _, *summary = row.values()
        assert summary[:3] == [members[download_id][n][0][:3] for n in rgb_members]
        assert summary[3:] == pytest.approx(
            [*levels.shape[1:], lo, hi, *levels.mean(axis=(1, 2))]
        )
        for block in (block for block in stored if block["download_id"] == download_id):
            block_levels = levels[:, block["row_off"] :, block["col_off"] :][
                :, :32, :32
            ]
            assert (
                block["red"] + block["green"] + block["blue"] == block_levels.tobytes()
            )


def _read_tiff(path: Path) -> tuple[dict[int, tuple], np.ndarray]:
    data, tags = path.read_bytes(), {}
    byte_order, magic, ifd_offset = struct.unpack_from("<2sHI", data)
    assert (byte_order, magic) == (b"II", 42)
    for entry in range(
        ifd_offset + 2,
        ifd_offset + 2 + 12 * struct.unpack_from("<H", data, ifd_offset)[0],
        12,
    ):
        tag, field_type, count, offset = struct.unpack_from("<HHII", data, entry)
        fmt = f"<{count}" + {2: "B", 3: "H", 4: "I", 12: "d"}[field_type]
        tags[tag] = struct.unpack_from(
            fmt, data, offset if struct.calcsize(fmt) > 4 else entry + 8
        )
    (width,), (height,) = tags[256], tags[257]
    tiles = np.array([np.frombuffer(data, "<u2", 1024, offset) for offset in tags[324]])
    tile_rows = tiles.reshape(-(-height // 32), -1, 32, 32)
    return tags, np.block([list(row) for row in tile_rows])[:height, :width]


def test_geotiff_sheets_round_trip(spark, world_dir, rasters, tmp_path):
    files = records(
        exports.geotiff_export(spark, world_dir, str(tmp_path), sheet_side=96)
    )
    for file in files:
        raster = rasters[file["aoi_id"], file["scene_date"], file["band"]]
        tags, image = _read_tiff(tmp_path / file["file_path"])
        (dx, dy, _), (*_, x0, y0, _) = tags[33550], tags[33922]
        top = round((raster["y0"] - y0) / dy)
        left = round((x0 - raster["x0"]) / dx)
        np.testing.assert_array_equal(
            image, raster["image"][top : top + 96, left : left + 96]
        )
    expected_sizes = [
        raster["image"].size for key, raster in rasters.items() if key[0] != 99
    ]
    assert sum(file["height"] * file["width"] for file in files) == sum(expected_sizes)
    assert (tmp_path / "1/20260310/notched_bay_20260310_B04.tif").exists()


@pytest.mark.parametrize("spread", [4, 300])
def test_land_cover_recovers_centroids_regardless_of_scale(spark, tmp_path, spread):
    rng = np.random.default_rng(6)
    true_centroids = 1000 + spread * np.array([[0, 0], [8, 7], [1, 12], [20, 22]])
    true_labels = rng.choice(4, (60, 70), p=[0.6, 0.25, 0.13, 0.02])
    pixels = np.clip(
        rng.normal(true_centroids[true_labels], spread / 2), 1, None
    ).astype(int)
    pixels[0] = [[0, 500], [500, 10_001]] * 35
    tiles = raster_rows(1, "20260301", "B04", pixels[..., 0]) + raster_rows(
        1, "20260301", "B08", pixels[..., 1]
    )
    clusters = records(
        queries.land_cover_clusters(spark, add_rows(tmp_path, band_tiles=tiles)),
        "cluster_no",
    )

    centroids = np.array([[row["centre_b04"], row["centre_b08"]] for row in clusters])
    np.testing.assert_allclose(centroids, true_centroids, atol=spread / 3)
    labels = ((pixels[1:, :, None] - centroids) ** 2).sum(axis=3).argmin(axis=2)
    assert [row["cluster_points"] for row in clusters] == np.bincount(
        labels.ravel()
    ).tolist()
    assert {row["scene_points"] for row in clusters} == {59 * 70}


def test_land_cover_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    sample_rasters = brute_force.assemble(
        records(spark.read.parquet(f"{sample_dir}/band_tiles.parquet"))
    )
    clusters = records(queries.land_cover_clusters(spark, sample_dir))
    scenes = {(row["aoi_id"], row["scene_date"]) for row in clusters}
    points = np.hstack(
        [
            [sample_rasters[*s, band]["image"].ravel() for band in ("B04", "B08")]
            for s in scenes
        ]
    ).T
    points = points[((points >= 1) & (points <= 10_000)).all(axis=1)][::17].astype(
        float
    )

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def kmeans_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 4)
        for _ in range(30):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        return squared_distances(centroids).min(axis=1).sum()

    fitted_centroids = list(
        {(row["centre_b04"], row["centre_b08"]) for row in clusters}
    )
    assert squared_distances(fitted_centroids).min(axis=1).sum() <= 1.05 * min(
        map(kmeans_cost, range(10))
    )


def test_classifier_separates_classes_and_logs_metrics(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "tideglass")
    scored = records(
        training.patch_classifier_training(spark, sample_dir, str(tmp_path))
    )
    assert _area_under_roc(scored, "score") >= 0.98 and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert f"{sum(row['label'] for row in scored)} positive" in caplog.text
    (loss_line,) = [
        line for line in caplog.messages if line.startswith("Training loss: ")
    ]
    losses = [
        float(loss) for loss in loss_line.removeprefix("Training loss: ").split(", ")
    ]
    assert losses == sorted(losses, reverse=True) and losses[-1] < losses[0] / 2


@pytest.mark.parametrize("threshold, only_label", [(0.0, 1), (9.0, 0)])
def test_classifier_handles_single_class(spark, world_dir, threshold, only_label):
    scored = records(
        training.patch_classifier_training(
            spark, world_dir, rule=ChangeRule(threshold=threshold)
        )
    )
    assert {(row["label"], round(row["score"])) for row in scored} == {
        (only_label, only_label)
    }
