"""Binary classifier for changed and unchanged patches, trained on all patches across all areas."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, sqrt

from tideglass.operators.imagery.change import (
    PATCH_KEYS,
    label,
    compute_patch_statistics,
)
from tideglass.settings import ChangeRule

FEATURES = ("mean_delta", "max_delta", "rms_delta", "changed_share")


def build_labelled_examples(
    blocks: DataFrame, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Build each patch's ``label`` and ``features``; the feature count is the same at any size."""
    delta = col("delta")
    patches = compute_patch_statistics(
        blocks,
        rule.patch_size,
        rms_delta=sqrt(avg(delta * delta)),
        changed_share=avg((delta >= rule.threshold).cast("int")),
    )
    # Round off floating-point noise from summation order so identical patches get equal scores.
    features = array_to_vector(array(*[F.round(name, 9) for name in FEATURES]))
    return patches.select(*PATCH_KEYS, label(rule), features.alias("features"))


def train(examples: DataFrame, max_iterations: int = 10) -> LogisticRegressionModel:
    """Fit a logistic regression; each iteration is one distributed pass over the examples."""
    return LogisticRegression(
        family="binomial", maxIter=max_iterations, regParam=1e-4
    ).fit(examples)


def score_examples(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each example with its predicted probability of change as ``score``."""
    score = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(*PATCH_KEYS, "label", score.alias("score"))
