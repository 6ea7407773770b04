"""Patch scoring with the stored convolutional neural network (CNN)."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bround, col, least, lit

from tideglass.functions.times import timestamp_literal
from tideglass.operators.core.arrow import unpack_lists
from tideglass.operators.imagery.change import PATCH_KEYS, SCORE_DECIMALS
from tideglass.operators.imagery.layers import (
    FEATURE_SIDE,
    LAYERS,
    Network,
    predict_probabilities,
)

TENSOR_NAMES = tuple(
    f"{layer}.{part}" for layer in LAYERS for part in ("weight", "bias")
)

_PIXELS_PER_BATCH = 1 << 13


def load_network(model_weights: DataFrame) -> Network:
    """Collect the ten tensors to the driver. The architecture fixes their size at about 0.6 MB."""
    tensors = model_weights.filter(col("tensor_name").isin(*TENSOR_NAMES)).toArrow()
    names = tensors["tensor_name"].to_pylist()
    if sorted(names) != sorted(TENSOR_NAMES):
        raise ValueError(
            f"The network needs exactly the tensors {TENSOR_NAMES}, not {names}"
        )
    return {
        name: np.asarray(weights.values, dtype=np.float64).reshape(shape.as_py())
        for name, shape, weights in zip(names, tensors["shape"], tensors["weights"])
    }


def to_square_patches(deltas: pa.ListArray, patch_size: int) -> np.ndarray:
    """Reshape patches into square images, padding border patches by repeating their deltas."""
    flat_deltas, offsets = unpack_lists(deltas)
    indices = offsets[:-1, None] + np.arange(patch_size**2) % np.diff(offsets)[:, None]
    return flat_deltas[indices].reshape(-1, patch_size, patch_size)


def with_network_score(
    patches: DataFrame, network: Network, patch_size: int
) -> DataFrame:
    """Add ``cnn_score``, the predicted probability that a patch's ``deltas`` are a real change."""
    if patch_size < FEATURE_SIDE:
        raise ValueError(
            f"The network needs patches of at least {FEATURE_SIDE} pixels a side"
        )
    broadcast_network = patches.sparkSession.sparkContext.broadcast(network)
    batch_size = max(1, _PIXELS_PER_BATCH // patch_size**2)

    @arrow_udf("double")
    def score(deltas: pa.Array) -> pa.Array:
        scores = np.empty(len(deltas))
        for start in range(0, len(deltas), batch_size):
            batch_slice = slice(start, start + batch_size)
            scores[batch_slice] = predict_probabilities(
                broadcast_network.value,
                to_square_patches(deltas[batch_slice], patch_size),
            )
        return pa.array(scores)

    return patches.withColumn("cnn_score", score("deltas"))


def score_events(
    patches: DataFrame, network: Network, patch_size: int, detected_at: datetime
) -> DataFrame:
    """Score patches with the network and convert them with :func:`patches_to_events`."""
    return patches_to_events(
        with_network_score(patches, network, patch_size), patch_size, detected_at
    )


def event_score_columns(score_col: str = "cnn_score") -> dict[str, Column]:
    """Return the rounded event score columns. ``confidence`` averages the NDVI and model scores."""
    ndvi_score = least(bround("mean_delta", SCORE_DECIMALS), lit(1.0))
    scores = {
        "mean_delta": col("mean_delta"),
        "max_delta": col("max_delta"),
        "ndvi_score": ndvi_score,
        "cnn_score": col(score_col),
        "confidence": (ndvi_score + col(score_col)) / 2,
    }
    return {name: bround(score, SCORE_DECIMALS) for name, score in scores.items()}


def patches_to_events(
    patches: DataFrame,
    patch_size: int,
    detected_at: datetime,
    score_col: str = "cnn_score",
) -> DataFrame:
    """Convert scored patches to the event schema."""
    return patches.select(
        *PATCH_KEYS,
        lit(patch_size).alias("patch_size"),
        *[score.alias(name) for name, score in event_score_columns(score_col).items()],
        timestamp_literal(detected_at).alias("detected_at"),
    )
