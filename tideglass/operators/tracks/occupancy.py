"""Compute area occupancy: vessel stays and concurrent vessel counts per area."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    unix_micros,
)

from tideglass.functions.times import HOUR, micros, slot, slot_start
from tideglass.operators.core.ranking import with_exclusive_running_sum
from tideglass.operators.core.sessions import sessionize
from tideglass.operators.core.spatial import polygon_join
from tideglass.operators.tracks.movement import select_valid_positions

ABSENCE_TIMEOUT = HOUR
AREA_VESSEL_KEYS = ("aoi_id", "mmsi")


def max_stay_gap(timeout: timedelta) -> timedelta:
    """Return the maximum gap allowed between consecutive pings of the same stay."""
    if timeout <= timedelta.resolution:
        raise ValueError("The absence must be longer than a microsecond")
    return timeout - timedelta.resolution


def find_area_stays(
    pings: DataFrame, areas: DataFrame, timeout: timedelta = ABSENCE_TIMEOUT
) -> DataFrame:
    """Sessionize pings per vessel and area. A stay ends after ``timeout`` with no ping inside."""
    return sessionize(
        polygon_join(select_valid_positions(pings), areas),
        AREA_VESSEL_KEYS,
        max_stay_gap(timeout),
    )


def compute_hourly_occupancy(stays: DataFrame) -> DataFrame:
    """Compute arrivals, departures, and peak and mean occupancy per area and occupied UTC hour.

    A vessel is present from the first to the last ping of its stay, inclusive. ``peak_at`` is when
    the peak is first reached. A running sum over arrivals and departures (a sweep line) avoids a
    self-join on stays, and range partitioning distributes a busy port across many tasks.
    """
    timeline = _build_occupancy_timeline(stays).withColumn(
        "net", col("arrivals") - col("departures")
    )
    running_totals = with_exclusive_running_sum(
        timeline, ["aoi_id"], ["at"], "net", "before"
    )
    occupancy = col("before") + col("arrivals")
    event_micros = unix_micros("at")
    remaining_micros = micros(HOUR) - pmod(event_micros, lit(micros(HOUR)))
    mean_occupancy = min_by("before", "at") + F.sum(
        col("net") * remaining_micros
    ) / micros(HOUR)
    return running_totals.groupBy(
        "aoi_id", slot_start(slot("at", HOUR), HOUR).alias("hour_start")
    ).agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("departures").alias("departures"),
        F.max(occupancy).alias("peak_vessels"),
        max_by("at", struct(occupancy, -event_micros)).alias("peak_at"),
        mean_occupancy.alias("mean_vessels"),
    )


def _build_occupancy_timeline(stays: DataFrame) -> DataFrame:
    """Count arrivals and departures per area and time, with a row per hour boundary in a stay."""

    def make_event(timestamp: Column, arrivals: int = 0, departures: int = 0) -> Column:
        counts = lit(arrivals).alias("arrivals"), lit(departures).alias("departures")
        return struct(timestamp.alias("at"), *counts)

    start, end = col("start_at"), col("end_at")
    stay_events = array(make_event(start, arrivals=1), make_event(end, departures=1))
    hours = sequence(slot(start, HOUR), slot(end, HOUR))
    hour_markers = transform(
        hours, lambda hour: make_event(greatest(slot_start(hour, HOUR), start))
    )
    return (
        stays.select("aoi_id", inline(concat(stay_events, hour_markers)))
        .groupBy("aoi_id", "at")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
