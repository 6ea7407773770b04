"""Tests for the pooled patch model: features, folds, held-out accuracy, persistence and export."""

import json
from collections import Counter
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import records, to_sorted_tuples
from tideglass.operators.imagery import perceptron
from tideglass.plans.imagery.queries import patch_training_set
from tideglass.plans.imagery.training import model_refresh_run
from tideglass.settings import ChangeRule
from tideglass.sources.folders import Versions

KEY = ("aoi_id", "row_px", "col_px")
EXAMPLES_SCHEMA = "pooled array<double>, label int, fold int"


@pytest.fixture(scope="module")
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("refresh")


@pytest.fixture(scope="module")
def patches(spark, large_dir, output) -> list[dict]:
    return records(
        model_refresh_run(spark, large_dir, f"{output}/model", f"{output}/events"), *KEY
    )


def test_features_are_mean_pooled_training_set_deltas(spark, large_dir, patches):
    training_set = records(patch_training_set(spark, large_dir), *KEY)
    for patch, example in zip(patches, training_set, strict=True):
        block_means = np.reshape(example["deltas"], (4, 4, 4, 4)).mean(axis=(1, 3))
        assert patch["pooled"] == pytest.approx(block_means.ravel())
        assert all(
            patch[name] == example[name] for name in patch.keys() & example.keys()
        )


def test_folds_are_grouped_by_area_and_accuracy_is_high(spark, patches, output):
    folds = {(patch["aoi_id"], patch["fold"]) for patch in patches}
    fold_sizes = Counter(fold for _, fold in folds)
    assert len(folds) == len(dict(folds)) and set(fold_sizes) == {0, 1, 2}
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1

    def compute_accuracy(rows: list[dict], score_col: str) -> float:
        return mean((patch[score_col] >= 0.5) == patch["label"] for patch in rows)

    assert (
        min(compute_accuracy(patches, column) for column in ("held_out_score", "score"))
        > 0.97
    )
    report_df = Versions(spark, f"{output}/model").read_latest("accuracy")
    for aoi_id, reported in to_sorted_tuples(report_df, "aoi_id", "area_accuracy"):
        area_patches = [patch for patch in patches if patch["aoi_id"] == aoi_id]
        assert (
            area_patches[0]["area_accuracy"]
            == reported
            == pytest.approx(compute_accuracy(area_patches, "held_out_score"))
        )


def test_saved_model_reproduces_scores_in_ranked_event_files(spark, patches, output):
    model = PipelineModel.load(f"{Versions(spark, f'{output}/model').latest()}/model")
    sample_rows = [(patch["pooled"], patch["score"]) for patch in patches[::40]]
    sample_df = spark.createDataFrame(sample_rows, ["pooled", "was"])
    assert all(
        row.now == row.was
        for row in perceptron.with_score(sample_df, model, "now").collect()
    )

    exported = {}
    for path in output.glob("events/*/events/anomalies_*_vs_*.json"):
        events = json.loads(path.read_text())
        assert events == sorted(events, key=lambda event: -event["confidence"])
        exported |= {
            (int(path.parts[-3]), event["row"], event["col"]): event for event in events
        }
    for patch in patches:
        event = exported.pop(tuple(patch[name] for name in KEY), {})
        assert (
            bool(event) == patch["label"]
            and event.get("confidence") == patch["confidence"]
        )
        if event:
            score_sum = min(round(patch["mean_delta"], 4), 1) + patch["score"]
            assert event["confidence"] == pytest.approx(score_sum / 2, abs=5.01e-5)
            assert event["cnn_score"] == pytest.approx(patch["score"], abs=5.01e-5)
    assert not exported


def test_held_out_fold_does_not_leak_into_training(spark):
    rows = [([float(fold == 2)] * 16, int(fold == 2), fold) for fold in (0, 1, 2) * 3]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1).cache()
    _, models = perceptron.train_with_held_out_folds(examples_df)
    scored_df = perceptron.with_held_out_score(examples_df, models)
    scores = dict(to_sorted_tuples(scored_df, "fold", "held_out_score"))
    assert scores[2] == 0 and max(scores.values()) < 0.1


def test_model_distinguishes_equal_changes_by_position(spark):
    rows = [(np.eye(16)[block].tolist(), int(block < 8), 0) for block in range(16)]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1).cache()
    scored_df = perceptron.with_score(
        examples_df, perceptron.train(examples_df), "score"
    )
    assert all(
        round(score) == label
        for score, label in to_sorted_tuples(scored_df, "score", "label")
    )


def test_single_class_training_predicts_that_class_and_replaces_model(
    spark, world_dir, tmp_path
):
    for threshold, label in ((0, 1), (9, 0)):
        result_df = model_refresh_run(
            spark, world_dir, str(tmp_path), rule=ChangeRule(16, threshold)
        )
        assert set(to_sorted_tuples(result_df, "label", "score", "held_out_score")) == {
            (label,) * 3
        }
