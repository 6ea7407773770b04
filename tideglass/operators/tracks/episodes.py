"""Detect loitering episodes by sessionizing each vessel's slow pings on a maximum time gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, explode, sequence, zeroifnull

from tideglass.functions.geo import distance_km
from tideglass.functions.times import MINUTE, elapsed, slot
from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.sessions import sessionize
from tideglass.operators.core.staging import materialize_with_size
from tideglass.operators.tracks.spells import select_stay_inputs
from tideglass.settings import EpisodeRule

EPISODE_COLUMNS = (
    "mmsi",
    "start_at",
    "end_at",
    "pings",
    "avg_speed_knots",
    "center_lat",
    "center_lon",
)


def slow_pings(pings: DataFrame, rule: EpisodeRule = EpisodeRule()) -> DataFrame:
    """Apply :func:`select_stay_inputs` to the pings with a low or null speed."""
    max_speed = rule.max_speed_knots
    return select_stay_inputs(
        pings.filter(zeroifnull("speed_knots") <= max_speed), max_speed
    )


def find_episodes(pings: DataFrame, rule: EpisodeRule = EpisodeRule()) -> DataFrame:
    """Find all sufficiently long episodes in a static table and apply :func:`with_loitering_flag`."""
    low_speed_pings = slow_pings(pings, rule)
    ping_count = col("pings")
    means = {
        "avg_speed_knots": col("centiknots") / (ping_count * 100),
        "center_lat": col("latitude") / ping_count,
        "center_lon": col("longitude") / ping_count,
    }
    episodes = (
        sessionize(
            low_speed_pings,
            ["mmsi"],
            rule.max_gap,
            ["centiknots", "latitude", "longitude"],
        )
        .withColumns(means)
        .filter(col("pings") >= rule.min_pings)
        .filter(elapsed("start_at", "end_at", MINUTE) >= rule.min_minutes)
    )
    return with_loitering_flag(
        with_radius(episodes.select(*EPISODE_COLUMNS), low_speed_pings, rule), rule
    )


def with_radius(
    episodes: DataFrame, low_speed_pings: DataFrame, rule: EpisodeRule
) -> DataFrame:
    """Add ``radius_km``, the distance from each episode's centre to the farthest of its pings."""
    radius = F.max(distance_km("center_lat", "center_lon", "latitude", "longitude"))
    episode_pings = join_episode_pings(episodes, low_speed_pings, rule)
    return episode_pings.groupBy(*episodes.columns).agg(radius.alias("radius_km"))


def join_episode_pings(
    episodes: DataFrame, low_speed_pings: DataFrame, rule: EpisodeRule
) -> DataFrame:
    """Join each episode to its ping positions, using time buckets to bound the range join."""
    bucket_width = rule.max_gap * 16
    bucket = explode(
        sequence(slot("start_at", bucket_width), slot("end_at", bucket_width))
    )
    episode_buckets, size = materialize_with_size(
        episodes.withColumn("_period", bucket)
    )
    positions = low_speed_pings.select(
        "mmsi",
        "received_at",
        "latitude",
        "longitude",
        slot("received_at", bucket_width).alias("_period"),
    )
    in_episode = col("received_at").between(col("start_at"), col("end_at"))
    return size_aware_join(
        positions, episode_buckets, size, ["mmsi", "_period"], condition=in_episode
    )


def with_loitering_flag(episodes: DataFrame, rule: EpisodeRule) -> DataFrame:
    """Add ``loitering`` based on the unrounded radius, and round the radius to the millimetre."""
    radius = col("radius_km")
    columns = {
        "radius_km": bround(radius, 6),
        "loitering": radius <= rule.max_radius_km,
    }
    return episodes.withColumns(columns)
