"""Build vessel track histories, summary statistics, polylines and playback frames."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    signum,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tideglass.functions.columns import decimal_mean, lerp, steps
from tideglass.functions.geo import is_valid_position
from tideglass.functions.times import micros, slot
from tideglass.operators.core.sequences import PING_ORDER, in_order, with_slices
from tideglass.operators.tracks.positions import VESSEL_FIELDS


def build_track_history(pings: DataFrame) -> DataFrame:
    """Return every ping with ``ping_no``, its sequence number in the vessel's track."""
    ordered = in_order(with_slices(pings.select("id", *VESSEL_FIELDS), "mmsi"), "mmsi")
    return ordered.select("mmsi", "ping_no", "id", *VESSEL_FIELDS[1:])


def compute_track_stats(pings: DataFrame) -> DataFrame:
    """Compute each vessel's ping count, speed stats, start time and position, and last-seen time."""
    first_ping = F.min(struct(*PING_ORDER, "latitude", "longitude"))
    return pings.groupBy("mmsi").agg(
        count("*").alias("pings"),
        decimal_mean("speed_knots").alias("avg_speed_knots"),
        F.max("speed_knots").cast("double").alias("max_speed_knots"),
        first_ping.received_at.alias("start_at"),
        first_ping.latitude.alias("start_lat"),
        first_ping.longitude.alias("start_lon"),
        F.max("received_at").alias("last_seen"),
    )


def build_track_paths(pings: DataFrame, segments_per_chunk: int = 200) -> DataFrame:
    """Split each full track into polylines of bounded size. Adjacent chunks share a vertex."""
    ping_idx = col("ping_no") - 1
    chunk_idx = (ping_idx / segments_per_chunk).cast("int")
    is_boundary = (ping_idx > 0) & (ping_idx % segments_per_chunk == 0)
    chunk_indices = when(is_boundary, array(chunk_idx - 1, chunk_idx)).otherwise(
        array(chunk_idx)
    )
    vertex = struct("ping_no", array("longitude", "latitude").alias("point"))
    return (
        build_track_history(pings)
        .withColumn("piece_no", explode(chunk_indices))
        .groupBy("mmsi", "piece_no")
        .agg(
            count("*").cast("int").alias("points"),
            F.min("received_at").alias("start_at"),
            F.max("received_at").alias("end_at"),
            sort_array(collect_list(vertex)).point.alias("path"),
        )
        .filter(col("points") >= 2)
    )


def build_playback_frames(
    pings: DataFrame, frame_minutes: int = 10, max_gap_minutes: int = 30
) -> DataFrame:
    """Resample vessel positions to common frame times, interpolating across short gaps only.

    Only the first and last ping between two frames are needed, so pings are aggregated before the
    window function runs. This limits each vessel's window partition to one row per frame.
    """
    frame_interval = timedelta(minutes=frame_minutes)
    step_us = micros(frame_interval)
    max_gap_us = micros(timedelta(minutes=max_gap_minutes))
    position = struct(unix_micros("received_at").alias("time"), "latitude", "longitude")
    slot_endpoints = (
        pings.filter(is_valid_position())
        .groupBy("mmsi", slot("received_at", frame_interval).alias("slot"))
        .agg(
            min_by(position, struct("received_at", bitwise_not("id"))).alias("first"),
            max_by(position, struct(*PING_ORDER)).alias("last"),
        )
        .withColumn(
            "before", lag("last").over(Window.partitionBy("mmsi").orderBy("slot"))
        )
    )

    start = col("before")
    end = col("first")
    frame = col("frame")
    slot_start_us = col("slot") * step_us
    gap_frames = steps(
        (floor(start.time / step_us) + 1) * step_us, slot_start_us, step_us
    )
    frames = when(end.time - start.time <= max_gap_us, gap_frames).when(
        end.time == slot_start_us, array(slot_start_us)
    )

    is_exact = frame == end.time
    fraction = (frame - start.time) / (end.time - start.time)
    dlon = end.longitude - start.longitude
    unwrapped_lon = start.longitude + (dlon - signum(dlon) * 360) * fraction
    longitude = (
        when(is_exact, end.longitude)
        .when(F.abs(dlon) > 180, pmod(unwrapped_lon + 180, lit(360)) - 180)
        .otherwise(lerp(start.longitude, end.longitude, fraction))
    )
    latitude = when(is_exact, end.latitude).otherwise(
        lerp(start.latitude, end.latitude, fraction)
    )
    return slot_endpoints.withColumn("frame", explode(frames)).select(
        "mmsi",
        timestamp_micros(frame).alias("frame_at"),
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        (~is_exact).alias("interpolated"),
    )
