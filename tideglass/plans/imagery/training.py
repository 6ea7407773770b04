"""Training jobs for the patch models. Each saved model replaces the previous version."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery import (
    alignment,
    change,
    classifier,
    network,
    perceptron,
    scenes,
)
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF, ChangeRule
from tideglass.sources.event_files import write_event_files
from tideglass.sources.folders import Versions, store_with_totals
from tideglass.sources.tables import read_tiles

log = logging.getLogger(__name__)


def patch_classifier_training(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Train and save a logistic regression on patch statistics, then score every patch with it."""
    blocks = alignment.compute_latest_deltas(
        read_tiles(spark, data_dir, archive_dir), rule.date_pair
    )
    examples, class_counts = change.materialize_labelled_patches(
        classifier.build_labelled_examples(blocks, rule)
    )
    log.info(
        "Training on %(positive)d positive and %(negative)d negative patches",
        class_counts,
    )
    if not any(class_counts.values()):
        return examples.select(*change.PATCH_KEYS, "label", lit(0.0).alias("score"))

    model = classifier.train(examples)
    losses = model.summary.objectiveHistory
    log.info("Training loss: %s", ", ".join(f"{loss:.4f}" for loss in losses))
    models = Versions(spark, resolve_output_dir(spark, model_dir, "patch_classifier"))
    with models.publishing() as version_dir:
        model.save(f"{version_dir}/model")
    return classifier.score_examples(
        examples, LogisticRegressionModel.load(f"{models.latest()}/model")
    )


def model_refresh_run(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    event_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Train a patch change model, cross-validate it by area and write scored event files.

    The saved version contains the ``model`` and its held-out ``accuracy`` by area. Returns every
    patch with its held-out score and the ``score`` from the reloaded model.
    """
    tiles = read_tiles(spark, data_dir, archive_dir)
    pairs = materialize(
        scenes.filter_comparable_pairs(scenes.get_latest_pairs(tiles, rule.date_pair))
    )
    patches = change.patch_deltas(
        alignment.compare_scenes(tiles, pairs), rule.patch_size
    )
    features = patches.withColumn("pooled", perceptron.pooled(rule.patch_size)).drop(
        "deltas"
    )
    labelled, class_counts = change.materialize_labelled_patches(
        features.select("*", change.label(rule))
    )
    log.info(
        "Training on %(positive)d positive and %(negative)d negative patches",
        class_counts,
    )

    examples = materialize(perceptron.with_folds(labelled))
    model, fold_models = perceptron.train_with_held_out_folds(examples)
    losses = perceptron.get_training_losses(model) or [0.0]
    log.info("Training loss: %s", ", ".join(f"{loss:.4f}" for loss in losses))
    held_out_scores = materialize(perceptron.with_held_out_score(examples, fold_models))

    models = Versions(spark, resolve_output_dir(spark, model_dir, "patch_perceptron"))
    with models.publishing() as version_dir:
        model.save(f"{version_dir}/model")
        sum_exprs = {name: F.sum(name) for name in ("right", "patches")}
        accuracy, totals = store_with_totals(
            perceptron.compute_accuracy_by_area(held_out_scores),
            f"{version_dir}/accuracy",
            **sum_exprs,
        )
    overall_accuracy = totals["right"] / max(totals["patches"], 1)
    log.info(
        "Held-out accuracy: %.4f overall; by area, see %s/accuracy",
        overall_accuracy,
        version_dir,
    )

    scored = perceptron.with_score(
        held_out_scores, PipelineModel.load(f"{models.latest()}/model"), "score"
    )
    is_changed = col("label") == 1
    events = network.patches_to_events(
        scored.filter(is_changed), rule.patch_size, as_of, "score"
    )
    write_event_files(
        events, pairs, resolve_output_dir(spark, event_dir, "event_files")
    )
    return lookup_join(scored, accuracy, ["aoi_id"]).select(
        *change.PATCH_KEYS,
        *(
            "mean_delta",
            "label",
            "pooled",
            "fold",
            "held_out_score",
            "area_accuracy",
            "score",
        ),
        when(is_changed, network.event_score_columns("score")["confidence"]).alias(
            "confidence"
        ),
    )
