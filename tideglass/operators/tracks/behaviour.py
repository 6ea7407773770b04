"""Vessel behaviour models for navigational status prediction and anomaly scoring."""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    cos,
    count,
    desc,
    hypot,
    lit,
    log1p,
    radians,
    rint,
    sin,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from tideglass.functions.geo import KM_PER_DEGREE, is_valid_position
from tideglass.functions.labels import COURSE_NOT_AVAILABLE, SPEED_NOT_AVAILABLE
from tideglass.functions.times import timestamp_literal, slot
from tideglass.operators.core.grids import sphere_cell
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import with_row_number
from tideglass.operators.core.staging import materialize, materialize_with_count

# Navigational statuses that can be inferred from movement: under way, at anchor, moored, fishing.
LEARNED_STATUSES = (0, 1, 5, 7)

_CONTEXT_WINDOW = timedelta(hours=6)


def _valid_reading(col_name: str, sentinel: float) -> Column:
    value = col(col_name).cast("double")
    return when((value >= 0) & (value < sentinel), value)


def _circular_variance(col_name: str) -> Column:
    """Aggregate angles to their circular variance, scaled from 0 (constant) to 1000 (uniform)."""
    angle = radians(_valid_reading(col_name, COURSE_NOT_AVAILABLE))
    return (1 - hypot(avg(sin(angle)), avg(cos(angle)))) * 1000


def _build_movement_features(pings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return pings with speed and per-vessel time window features, plus the feature names.

    Features are bucketed on a log scale, so identical examples can collapse into one weighted row.
    """
    speed = _valid_reading("speed_knots", SPEED_NOT_AVAILABLE)
    latitude = when(is_valid_position(), col("latitude"))
    aggregations = {
        "mean_speed": avg(speed) * 10,
        "speed_spread": stddev_pop(speed) * 10,
        "drift_m": stddev_pop(latitude) * (KM_PER_DEGREE * 1000),
        "heading_swing": _circular_variance("heading"),
        "course_swing": _circular_variance("course"),
    }
    pings = pings.withColumn("period", slot("received_at", _CONTEXT_WINDOW))
    period_features = pings.groupBy("mmsi", "period").agg(
        *[_log_bucket(expr).alias(name) for name, expr in aggregations.items()]
    )
    ping_features = pings.select(
        "id",
        "mmsi",
        "period",
        "received_at",
        "nav_status",
        _log_bucket(speed * 10).alias("speed"),
    )
    return lookup_join(ping_features, period_features, ["mmsi", "period"]), [
        "speed",
        *aggregations,
    ]


def _log_bucket(value: Column) -> Column:
    return coalesce(rint(log1p(value) * 3), lit(-1.0))


def predict_nav_status(pings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on pings before ``cutoff`` and return a ``predicted_status`` for each remaining ping."""
    features, feature_cols = _build_movement_features(pings)
    before_cutoff = col("received_at") < timestamp_literal(cutoff)
    training_data, training_count = materialize_with_count(
        features.filter(before_cutoff & col("nav_status").isin(*LEARNED_STATUSES))
        .groupBy(*feature_cols, col("nav_status").alias("label"))
        .count()
    )
    inference_data = features.filter(~before_cutoff)
    if training_count:
        classifier = DecisionTreeClassifier(
            weightCol="count", maxDepth=7, minWeightFractionPerNode=0.001, seed=0
        )
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            classifier,
        ]
        predictions = (
            Pipeline(stages=stages).fit(training_data).transform(inference_data)
        )
    else:
        predictions = inference_data.withColumn("prediction", lit(LEARNED_STATUSES[0]))
    status = col("prediction").cast("int").alias("predicted_status")
    return predictions.select("id", "mmsi", "nav_status", status)


def rank_unusual_vessels(pings: DataFrame, cell_km: float = 5.0) -> DataFrame:
    """Rank all vessels by how much they deviate from other vessels in the same grid cells.

    ``route_rarity`` is 1 if no other vessel visits the same cells and approaches 0 in busy lanes.
    ``speed_departure`` is the absolute z-score of a vessel's speed in a cell relative to the other
    vessels there. Both are averaged over its pings. Each vessel counts once per cell and is
    excluded from its own baseline, so one that reports frequently can't mask its own anomalies.
    """
    speed, weight = col("speed"), col("pings")
    visits = materialize(
        pings.filter(is_valid_position())
        .groupBy(
            "mmsi",
            sphere_cell("latitude", "longitude", cell_km / KM_PER_DEGREE).alias("cell"),
        )
        .agg(
            count("*").alias("pings"),
            avg(_valid_reading("speed_knots", SPEED_NOT_AVAILABLE)).alias("speed"),
        )
    )
    cell_stats = visits.groupBy("cell").agg(
        count("*").alias("vessels"),
        count(speed).alias("speeds"),
        F.sum(speed).alias("speed_sum"),
        F.sum(speed * speed).alias("square_sum"),
    )

    peer_count = col("speeds") - 1
    peer_mean = try_divide(col("speed_sum") - speed, peer_count)
    variance = (
        try_divide(col("square_sum") - speed * speed, peer_count)
        - peer_mean * peer_mean
    )
    # Smooth by one knot so that a cell with only one other vessel doesn't have zero variance.
    z_score = F.abs(speed - peer_mean) / sqrt(variance + 1)
    scored_weight = F.sum(when(z_score.isNotNull(), weight))
    scores = (
        lookup_join(visits, cell_stats, ["cell"])
        .groupBy("mmsi")
        .agg(
            F.sum(weight).alias("pings"),
            (F.sum(weight / col("vessels")) / F.sum(weight)).alias("route_rarity"),
            zeroifnull(F.sum(z_score * weight) / scored_weight).alias(
                "speed_departure"
            ),
        )
        .withColumn(
            "score", bround(col("route_rarity") + col("speed_departure") / 3, 6)
        )
    )
    return with_row_number(scores, [], [desc("score"), "mmsi"], "unusual_rank")
