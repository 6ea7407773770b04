"""A multilayer perceptron on average-pooled deltas, which preserve where in a patch change occurs."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    count_if,
    get,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import with_row_number

SQUARES_PER_SIDE = 4
NUM_FOLDS = 3

_LAYER_SIZES = [SQUARES_PER_SIDE**2, 8, 2]


def pooled(patch_size: int) -> Column:
    """Average-pool ``deltas`` to a row-major 4 x 4 grid, padding border patches by repetition."""
    if patch_size % SQUARES_PER_SIDE:
        raise ValueError(f"patch_size must be a multiple of {SQUARES_PER_SIDE}")
    cell_size = patch_size // SQUARES_PER_SIDE
    edges = range(0, patch_size, cell_size)
    cell_offsets = lit([row * patch_size + col for row in edges for col in edges])

    def average_cell(cell_offset: Column) -> Column:
        def add_delta(acc: Column, pixel: Column) -> Column:
            index = (
                cell_offset
                + (pixel - pixel % cell_size) * SQUARES_PER_SIDE
                + pixel % cell_size
            )
            return acc + get("deltas", index % size("deltas"))

        return (
            aggregate(sequence(lit(0), lit(cell_size**2 - 1)), lit(0.0), add_delta)
            / cell_size**2
        )

    return transform(cell_offsets, average_cell)


def with_folds(patches: DataFrame) -> DataFrame:
    """Add a cross-validation ``fold``, assigning whole areas round-robin in hash order."""
    areas = with_row_number(
        patches.select("aoi_id").distinct(), [], [xxhash64("aoi_id")], "place"
    )
    folds = areas.select(
        "aoi_id", ((F.col("place") - 1) % NUM_FOLDS).cast("int").alias("fold")
    )
    return lookup_join(patches, folds, ["aoi_id"])


def train(examples: DataFrame, iterations: int = 30) -> PipelineModel:
    """Train a classifier to predict ``label`` from ``pooled``.

    With only one distinct label, the model always predicts it. With no labels, it predicts 0.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        constant_label = min_label or 0
        query = f"SELECT *, {1 - constant_label}D AS _no, {constant_label}D AS _yes FROM __THIS__"
        assembler = VectorAssembler(inputCols=["_no", "_yes"], outputCol="probability")
        return PipelineModel([SQLTransformer(statement=query), assembler])
    scaler = StandardScaler(withMean=True, inputCol="_pooled", outputCol="features")
    classifier = MultilayerPerceptronClassifier(
        layers=_LAYER_SIZES, maxIter=iterations, seed=0
    )
    return Pipeline(stages=[scaler, classifier]).fit(
        _with_vector(examples.select("pooled", "label"))
    )


def train_with_held_out_folds(
    examples: DataFrame,
) -> tuple[PipelineModel, list[PipelineModel]]:
    """Train one model on all examples and one per held-out fold, all in parallel."""
    subsets = [
        examples,
        *(examples.filter(F.col("fold") != fold) for fold in range(NUM_FOLDS)),
    ]
    with ThreadPoolExecutor(len(subsets)) as pool:
        inherit_session = inheritable_thread_target(examples.sparkSession)
        futures = [pool.submit(inherit_session(train), subset) for subset in subsets]
    model, *fold_models = (future.result() for future in futures)
    return model, fold_models


def get_training_losses(model: PipelineModel) -> list[float]:
    """Return the cross-entropy per iteration, or an empty list for a loaded or constant model."""
    last_stage = model.stages[-1]
    return (
        last_stage.summary().objectiveHistory
        if getattr(last_stage, "hasSummary", False)
        else []
    )


def with_score(patches: DataFrame, model: PipelineModel, score_col: str) -> DataFrame:
    """Add the predicted probability that each patch has changed as ``score_col``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_vector(patches)).select(
        *patches.columns, probability.alias(score_col)
    )


def with_held_out_score(
    examples: DataFrame, models: Sequence[PipelineModel]
) -> DataFrame:
    """Add ``held_out_score``, predicted by the model trained without the example's fold."""
    scored_folds = (
        with_score(examples.filter(F.col("fold") == fold), model, "held_out_score")
        for fold, model in enumerate(models)
    )
    return reduce(lambda acc, df: acc.union(df), scored_folds)


def compute_accuracy_by_area(predictions: DataFrame) -> DataFrame:
    """Compute each area's patch count, number of correct held-out predictions and accuracy."""
    num_correct = count_if((F.col("held_out_score") >= 0.5) == (F.col("label") == 1))
    metrics = {
        "patches": count("*"),
        "right": num_correct,
        "area_accuracy": num_correct / count("*"),
    }
    return predictions.groupBy("aoi_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def _with_vector(patches: DataFrame) -> DataFrame:
    return patches.withColumn("_pooled", array_to_vector(F.col("pooled")))
