"""Detect loitering vessels: those that stay at low speed within a small radius."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, count_if, zeroifnull

from tideglass.functions.columns import decimal_mean
from tideglass.functions.geo import distance_km
from tideglass.functions.times import MINUTE, elapsed
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.tracks.positions import VESSEL_FIELDS
from tideglass.settings import LoiterRule


def _count_slow_pings(rule: LoiterRule) -> Column:
    return count_if(col("speed_knots") <= rule.max_speed_knots).alias("slow_pings")


def filter_candidate_pings(
    pings: DataFrame, rule: LoiterRule = LoiterRule()
) -> DataFrame:
    """Return all pings of vessels with at least ``rule.min_slow_pings`` low-speed pings."""
    candidates = pings.groupBy("mmsi").agg(_count_slow_pings(rule))
    candidates = candidates.filter(col("slow_pings") >= rule.min_slow_pings)
    columns = ("id", *VESSEL_FIELDS)
    return lookup_join(pings.select(*columns), candidates, ["mmsi"]).select(
        *columns, "slow_pings"
    )


def find_loitering(
    pings: DataFrame, rule: LoiterRule = LoiterRule(), keys: Sequence[str] = ("mmsi",)
) -> DataFrame:
    """Return the ping groups (one per vessel by default) that match the loitering rule.

    A single aggregation checks count, duration and speed, treating null speeds as zero in the
    average. The radius around the centroid is then computed only for the groups that pass.
    """
    candidates = (
        pings.groupBy(*keys)
        .agg(
            _count_slow_pings(rule),
            count("*").alias("pings"),
            elapsed(F.min("received_at"), F.max("received_at"), MINUTE).alias(
                "duration_minutes"
            ),
            decimal_mean(zeroifnull("speed_knots")).alias("avg_speed_knots"),
            avg("latitude").alias("center_lat"),
            avg("longitude").alias("center_lon"),
        )
        .filter(
            (col("slow_pings") >= rule.min_slow_pings)
            & (col("pings") >= rule.min_pings)
            & (col("duration_minutes") >= rule.min_minutes)
            & (col("avg_speed_knots") <= rule.max_speed_knots)
        )
        .drop("slow_pings")
    )
    radius = F.max(distance_km("center_lat", "center_lon", "latitude", "longitude"))
    return (
        lookup_join(
            pings.select(*keys, "received_at", "latitude", "longitude"),
            candidates,
            keys,
        )
        .groupBy(*candidates.columns)
        .agg(radius.alias("radius_km"))
        .filter(col("radius_km") <= rule.max_radius_km)
        .withColumn("radius_km", bround("radius_km", 6))
    )
