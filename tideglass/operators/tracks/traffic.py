"""Traffic aggregations by area and by grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tideglass.functions.geo import is_valid_position
from tideglass.functions.labels import SPEED_NOT_AVAILABLE
from tideglass.functions.times import utc_date
from tideglass.operators.core.quantiles import histogram_quantiles
from tideglass.operators.core.spatial import box_join, polygon_join

ZOOM_LEVELS = (1, 8, 64)

# 2^14 HyperLogLog buckets give a standard error of about 0.8%; small counts are exact.
_SKETCH_BITS = 14


def compute_daily_area_traffic(asset_pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Count pings and distinct assets strictly inside each area's polygon, per kind and day."""
    pings = asset_pings.select(
        "kind", "asset_id", "latitude", "longitude", "received_at"
    )
    return (
        polygon_join(pings, areas)
        .groupBy("aoi_id", "kind", utc_date("received_at").alias("ping_date"))
        .agg(
            count("*").alias("pings"),
            count_distinct("asset_id").alias("craft"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def build_density_grid(
    asset_pings: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate pings into heat-map cells at several zoom levels.

    ``levels`` are in cells per degree, and each must divide the largest evenly. Pings are counted
    once at the finest level, and those counts are rolled up to the coarser levels.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"every level must divide the finest, {finest_level}")
    asset_cell_counts = (
        asset_pings.filter(is_valid_position())
        .groupBy(
            "kind",
            "asset_id",
            floor(col("latitude") * finest_level).alias("cell_y"),
            floor(col("longitude") * finest_level).alias("cell_x"),
        )
        .agg(count("*").alias("pings"), F.max("received_at").alias("last_at"))
    )
    cell_columns = [
        floor(col(axis) * col("cells_per_degree") / finest_level)
        .cast("int")
        .alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return (
        asset_cell_counts.withColumn(
            "cells_per_degree", explode(lit(sorted(set(levels))))
        )
        .groupBy("kind", "cells_per_degree", *cell_columns)
        .agg(
            F.sum("pings").alias("pings"),
            count_distinct("asset_id").alias("craft"),
            F.max("last_at").alias("last_at"),
        )
    )


def build_distinct_vessel_cube(pings: DataFrame) -> DataFrame:
    """Estimate distinct vessels per one-degree cell and day, with totals labelled 'all'.

    Totals are computed by merging the per-cell HyperLogLog sketches to avoid rescanning the pings.
    """
    sketches = (
        pings.filter(is_valid_position())
        .groupBy(
            floor("latitude").alias("y"),
            floor("longitude").alias("x"),
            utc_date("received_at").alias("day"),
        )
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg("mmsi", _SKETCH_BITS).alias("sketch"),
        )
        .withColumns(
            {"cell": concat_ws(":", "y", "x"), "ping_date": col("day").cast("string")}
        )
    )
    return (
        sketches.cube("cell", "ping_date")
        .agg(
            F.sum("pings").alias("pings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vessels"),
        )
        .fillna("all")
    )


def compute_area_speed_quantiles(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of reported speed in each area's bounding box."""
    pings_with_speed = pings.filter(col("speed_knots") < SPEED_NOT_AVAILABLE)
    area_pings = box_join(
        pings_with_speed.select("id", "latitude", "longitude", "speed_knots"), areas
    )
    probabilities = {"p50_knots": 0.5, "p90_knots": 0.9, "p99_knots": 0.99}
    histogram = area_pings.groupBy("aoi_id", "speed_knots").count()
    quantiles = histogram_quantiles(histogram, ["aoi_id"], "speed_knots", probabilities)
    return quantiles.withColumnRenamed("count", "pings")
