"""Aggregate the traffic near each event over a lookback window ending at its detection.

Joining every event to its pings would be quadratic in a dense area. Instead, the pings in a grid
cell are filtered and sorted by time once per event site. The window for each detection time at that
site is then found by binary search.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tideglass.functions.geo import KM_PER_DEGREE, chord, unit_vector, is_valid_position
from tideglass.functions.times import micros, slot
from tideglass.operators.core.arrow import values
from tideglass.operators.core.grids import CELL, cover_circles, sphere_cell
from tideglass.operators.core.joins import heavy_keys, lookup_join, size_aware_join
from tideglass.operators.core.spatial import (
    POINT_TO_CENTRE_COLUMNS,
    SQUARED_CHORD,
    min_distance_km,
)
from tideglass.operators.core.staging import materialize, materialize_with_size, spread
from tideglass.operators.fusion.placement import SITE_COLUMNS
from tideglass.session import ROWS_PER_SLICE, tuning

_RADII_PER_TILE = 16
_SLICES_PER_SHARD = 4

_PING_GROUP_KEYS = [CELL, "kind", "busy_craft"]
_SHARD_PAIR_KEYS = [*_PING_GROUP_KEYS, "ping_share", "event_share"]
_METRIC_COLUMNS = ["pings", "craft", SQUARED_CHORD, "time"]
_PARTIAL_ACTIVITY_SCHEMA = f"""
    id bigint, kind string, busy_craft string,
    pings bigint, craft bigint, {SQUARED_CHORD} double, time bigint
"""


def compute_activity_before_detection(
    geolocated_events: DataFrame, asset_pings: DataFrame, radius_km: float, hours: float
) -> DataFrame:
    """Aggregate the nearby traffic for each event that has a detection time.

    Returns ping and distinct asset counts by kind, the minimum distance and the latest ping time.
    """
    lookback = timedelta(hours=hours)
    cell_size = _RADII_PER_TILE * radius_km / KM_PER_DEGREE

    def position_and_time_columns(time_col: str) -> list[Column]:
        vector = [
            axis.alias(name) for name, axis in zip("xyz", unit_vector(*SITE_COLUMNS))
        ]
        return [
            *vector,
            unix_micros(time_col).alias("time"),
            slot(time_col, lookback).alias("period"),
        ]

    events = materialize(
        geolocated_events.filter(isnotnull("detected_at")).select(
            "id",
            sphere_cell(*SITE_COLUMNS, cell_size).alias(CELL),
            *position_and_time_columns("detected_at"),
        )
    )
    periods = explode(array(col("period") - 1, "period")).alias("period")
    event_counts = (
        events.select(CELL, periods)
        .groupBy(CELL, "period")
        .agg(F.count("*").alias("events"))
    )
    valid_pings = asset_pings.filter(is_valid_position()).withColumnsRenamed(
        POINT_TO_CENTRE_COLUMNS
    )
    pings = cover_circles(valid_pings, radius_km, cell_size).select(
        "id", "kind", "asset_id", CELL, *position_and_time_columns("received_at")
    )
    pings = materialize(lookup_join(pings, event_counts, [CELL, "period"]))

    max_squared_chord = chord(radius_km) ** 2
    lookback_micros = micros(lookback)
    partials = (
        spread(_assign_shards(pings, events), *_SHARD_PAIR_KEYS)
        .groupBy(*_SHARD_PAIR_KEYS)
        .applyInArrow(
            lambda group: _aggregate_shard_pair(
                group, max_squared_chord, lookback_micros
            ),
            _PARTIAL_ACTIVITY_SCHEMA,
        )
    )
    return _merge_partial_aggregates(partials, events.select("id"))


def _assign_shards(pings: DataFrame, events: DataFrame) -> DataFrame:
    """Split each cell's rows into bounded-size shards, pairing every ping shard with every event shard.

    An asset normally stays within one shard, so distinct counts are additive. A hot asset with too
    many pings gets dedicated shards and its id is stored in ``busy_craft``, prefixed with '#' because
    an id can be empty. Event rows have a null ``asset_id``.
    """
    rows_per_shard = _SLICES_PER_SHARD * tuning(pings.sparkSession, ROWS_PER_SLICE)
    asset_key = [CELL, "kind", "asset_id"]
    is_hot_key = isnotnull("count")
    pings = pings.join(
        broadcast(heavy_keys(pings, asset_key, rows_per_shard)), asset_key, "left"
    ).withColumn(
        "busy_craft", when(is_hot_key, concat(lit("#"), "asset_id")).otherwise("")
    )
    shard_counts, size = materialize_with_size(
        pings.groupBy(*_PING_GROUP_KEYS).agg(
            ceil(F.count("*") / rows_per_shard).alias("ping_shares"),
            ceil(F.max("events") / rows_per_shard).alias("event_shares"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )

    def salt_and_replicate(
        df: DataFrame, row_hash: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        df = df.withColumn(salt_col, pmod(row_hash, f"{salt_col}s")).withColumn(
            replica_col, replica_ids
        )
        return df.select(*_SHARD_PAIR_KEYS, "id", "asset_id", "time", *"xyz")

    in_period_range = col("period").between(col("first_period"), col("last_period") + 1)
    candidate_events = (
        size_aware_join(events, shard_counts, size, [CELL])
        .filter(in_period_range)
        .withColumn("asset_id", lit(None))
    )
    ping_hash = xxhash64("asset_id", when(is_hot_key, col("id")))
    return salt_and_replicate(
        size_aware_join(pings, shard_counts, size, _PING_GROUP_KEYS),
        ping_hash,
        "ping_share",
        "event_share",
    ).union(
        salt_and_replicate(
            candidate_events, xxhash64("id"), "event_share", "ping_share"
        )
    )


def _aggregate_shard_pair(
    group: pa.Table, max_squared_chord: float, lookback: int
) -> pa.Table:
    """Compute per-event partial aggregates for one ping shard and one event shard of a cell."""
    is_event = pc.field("asset_id").is_null()
    pings = group.filter(~is_event).sort_by(
        [("asset_id", "ascending"), ("time", "ascending")]
    )
    times, *axes = values(pings, "time", *"xyz")
    asset_codes = np.asarray(
        pings["asset_id"].combine_chunks().dictionary_encode().indices
    )

    events = group.filter(is_event).sort_by([(axis, "ascending") for axis in "xyz"])
    window_ends = values(events, "time")[0]
    sites = np.column_stack(values(events, *"xyz"))
    partials = []
    for event_indices in np.split(
        np.arange(len(window_ends)), 1 + np.diff(sites, axis=0).any(axis=1).nonzero()[0]
    ):
        site = sites[event_indices[0]] if len(event_indices) else np.zeros(3)
        squared_chords = sum((axis - centre) ** 2 for axis, centre in zip(axes, site))
        nearby = np.flatnonzero(squared_chords <= max_squared_chord)
        has_pings, *metrics = _windows(
            times[nearby],
            asset_codes[nearby],
            squared_chords[nearby],
            window_ends[event_indices],
            lookback,
        )
        partials.append((event_indices[has_pings], *metrics))

    matched_indices, *metrics = map(np.concatenate, zip(*partials))
    matched_events = events.select(["id", "kind", "busy_craft"]).take(matched_indices)
    return pa.table(
        matched_events.columns + metrics, matched_events.column_names + _METRIC_COLUMNS
    )


def _windows(
    times: np.ndarray,
    asset_codes: np.ndarray,
    squared_chords: np.ndarray,
    window_ends: np.ndarray,
    lookback: int,
) -> tuple[np.ndarray, ...]:
    """Return a mask of the non-empty lookback windows, followed by the metrics for those windows.

    The metrics are ping count, distinct asset count, minimum squared chord and latest ping time.
    Pings must be sorted by asset and time. A window's distinct asset count is its ping count minus
    the number of consecutive same-asset ping pairs that lie entirely within it.
    """
    time_order = np.argsort(times)
    sorted_times = times[time_order]
    start = sorted_times.searchsorted(window_ends - lookback)
    stop = sorted_times.searchsorted(window_ends, "right")
    has_pings = start < stop
    start = start[has_pings]
    stop = stop[has_pings]
    window_ends = window_ends[has_pings]

    is_consecutive = (np.diff(asset_codes) == 0) & (np.diff(times) <= lookback)
    pair_starts = np.sort(times[:-1][is_consecutive])
    pair_ends = np.sort(times[1:][is_consecutive])
    repeat_counts = pair_ends.searchsorted(
        window_ends, "right"
    ) - pair_starts.searchsorted(window_ends - lookback)
    bounds = np.column_stack([start, stop]).ravel()
    min_squared_chords = np.minimum.reduceat(
        np.append(squared_chords[time_order], np.inf), bounds
    )[::2]
    return (
        has_pings,
        stop - start,
        stop - start - repeat_counts,
        min_squared_chords,
        sorted_times[stop - 1],
    )


def _merge_partial_aggregates(partials: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Merge partial aggregates per event, counting a hot asset once even if it spans several shards."""
    asset_count = when(col("busy_craft") == "", F.sum("craft")).otherwise(1)

    def sum_for_kind(metric: str, kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col(metric)))

    counts = {
        "vessel_pings": sum_for_kind("pings", "vessel"),
        "aircraft_pings": sum_for_kind("pings", "aircraft"),
        "vessels": sum_for_kind("craft", "vessel"),
        "aircraft": sum_for_kind("craft", "aircraft"),
    }
    activity = (
        partials.groupBy("id", "kind", "busy_craft")
        .agg(
            F.sum("pings").alias("pings"),
            asset_count.alias("craft"),
            F.min(SQUARED_CHORD).alias(SQUARED_CHORD),
            F.max("time").alias("time"),
        )
        .groupBy("id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            min_distance_km().alias("nearest_km"),
            timestamp_micros(F.max("time")).alias("last_activity"),
        )
    )
    return event_ids.join(activity, "id", "left").fillna(0, list(counts))
