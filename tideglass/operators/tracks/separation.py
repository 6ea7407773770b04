"""Separate the tracks of vessels that share an MMSI by linking physically reachable pings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    zeroifnull,
)

from tideglass.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, unit_vector
from tideglass.functions.times import HOUR, micros, slot
from tideglass.operators.core.arrow import (
    group_starts,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.core.components import (
    connected_components,
    min_component_labels,
)
from tideglass.operators.core.crowds import (
    TILE_COLUMNS,
    assign_slice,
    tiles_across_components,
)
from tideglass.operators.core.grids import CELL, clique_cell, cover_circles
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.sequences import split_by_sender_volume
from tideglass.operators.core.spatial import POINT_TO_CENTRE_COLUMNS
from tideglass.operators.core.staging import materialize, materialize_with_size, spread
from tideglass.operators.tracks.movement import select_valid_positions
from tideglass.session import ROWS_PER_SLICE, tuning
from tideglass.settings import LinkRule

_POSITION_KEYS = ["mmsi", "received_at", "lat", "lon"]
_CELL_PERIOD_KEYS = ["mmsi", "period", CELL]
_TRACK_SUMMARY_COLUMNS = ["track_id", "track_pings", "track_start", "track_end"]

# Period and cell size as a multiple of the longest link, so that few pings are replicated.
_LINKS_ACROSS = 6


def separate_tracks(pings: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Assign each valid ping to a track: a connected component of linked pings with one MMSI.

    The track id is its smallest ping id. A regular MMSI is processed in a single task. A skewed
    MMSI is linked per grid cell, and the results are merged using connected components.
    """
    regular, skewed = split_by_sender_volume(
        select_valid_positions(pings).withColumnsRenamed(POINT_TO_CENTRE_COLUMNS),
        "mmsi",
    )

    def assign_tracks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["mmsi"]):
            row_idx = np.arange(batch.num_rows)
            roots = _find_component_roots(batch, ["mmsi"], rule)
            (ids,) = values(batch, "id")
            min_ids, last_idx = ids.copy(), row_idx.copy()
            np.minimum.at(min_ids, roots, ids)
            np.maximum.at(last_idx, roots, row_idx)
            time_bounds = (
                batch.column("received_at").take(idx)
                for idx in (roots, last_idx[roots])
            )
            track_stats = (min_ids[roots], np.bincount(roots)[roots], *time_bounds)
            yield append_columns(
                batch.select(["id", "mmsi"]),
                **dict(zip(_TRACK_SUMMARY_COLUMNS, track_stats))
            )

    tracks = _with_time_order_metrics(regular, ["mmsi"]).mapInArrow(
        assign_tracks,
        """id bigint, mmsi bigint, track_id bigint, track_pings bigint,
        track_start timestamp, track_end timestamp""",
    )
    return (
        tracks
        if skewed is None
        else tracks.unionByName(_separate_busy_tracks(skewed, rule))
    )


def _separate_busy_tracks(pings: DataFrame, rule: LinkRule) -> DataFrame:
    """Assign tracks for skewed MMSIs. Duplicate pings share a single graph ``node``."""
    nodes = materialize(
        pings.groupBy(*_POSITION_KEYS).agg(
            F.min("id").alias("node"), count("*").alias("pings")
        )
    )
    labelled = materialize(_with_components(nodes, _links(nodes.drop("pings"), rule)))
    aggregations = (
        F.min("node"),
        F.sum("pings"),
        F.min("received_at"),
        F.max("received_at"),
    )
    tracks = (
        labelled.groupBy("component")
        .agg(*aggregations)
        .toDF("component", *_TRACK_SUMMARY_COLUMNS)
    )
    track_lookup = lookup_join(labelled, tracks, ["component"]).select(
        *_POSITION_KEYS, *_TRACK_SUMMARY_COLUMNS
    )
    return lookup_join(pings, track_lookup, _POSITION_KEYS).select(
        "id", "mmsi", *_TRACK_SUMMARY_COLUMNS
    )


def _links(nodes: DataFrame, rule: LinkRule) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full link graph.

    Any two linked pings share a bucket: the later ping's period and the cell of their midpoint.
    """
    period = _LINKS_ACROSS * rule.max_apart
    received_at = col("received_at")
    periods = sequence(
        slot(received_at, period), slot(received_at + lit(rule.max_apart), period)
    )
    cells = cover_circles(
        nodes, rule.max_km / 2, _LINKS_ACROSS * rule.max_km / KM_PER_DEGREE
    )
    bucketed = cells.withColumn("period", explode(periods))

    rows_per_slice = tuning(nodes.sparkSession, ROWS_PER_SLICE)
    hot_buckets = bucketed.groupBy(*_CELL_PERIOD_KEYS).agg(
        ceil(count("*") / rows_per_slice).alias("slices")
    )
    hot_buckets, hot_bucket_bytes = materialize_with_size(
        hot_buckets.filter(col("slices") > 1)
    )
    slice_id = zeroifnull(assign_slice(_CELL_PERIOD_KEYS, col("slices")))
    sliced = size_aware_join(
        bucketed, hot_buckets, hot_bucket_bytes, _CELL_PERIOD_KEYS, "left"
    )
    edges = _forests(sliced.withColumns(dict.fromkeys(TILE_COLUMNS, slice_id)), rule)
    if not hot_bucket_bytes:
        return edges

    # Pings in the same clique cell and time slot are always linked, connecting a bucket's slices.
    clique_key = struct(
        "mmsi",
        slot(received_at, rule.max_apart),
        clique_cell("lat", "lon", rule.same_place_km),
    )
    hot_nodes = materialize(
        size_aware_join(
            bucketed, hot_buckets, hot_bucket_bytes, _CELL_PERIOD_KEYS, "semi"
        )
    )
    cliques = hot_nodes.select(clique_key.alias("spot"), col("node").alias("a"))
    clique_edges = lookup_join(
        cliques, cliques.groupBy("spot").agg(F.min("a").alias("b")), ["spot"]
    )
    edges = materialize(edges.union(clique_edges.select("a", "b")))
    tiles = tiles_across_components(
        materialize(_with_components(hot_nodes, edges)),
        _CELL_PERIOD_KEYS,
        lit(1),
        rows_per_slice,
    )
    return edges.union(_forests(tiles, rule))


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _forests(tiled_nodes: DataFrame, rule: LinkRule) -> DataFrame:
    keys = [*_CELL_PERIOD_KEYS, *TILE_COLUMNS]

    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, keys):
            (nodes,) = values(batch, "node")
            yield pa.record_batch(
                {"a": nodes, "b": nodes[_find_component_roots(batch, keys, rule)]}
            )

    tiles = tiled_nodes.select(*keys, "node", *_POSITION_KEYS[1:])
    return _with_time_order_metrics(tiles, keys).mapInArrow(
        link_to_roots, "a bigint, b bigint"
    )


def _with_time_order_metrics(pings: DataFrame, keys: list[str]) -> DataFrame:
    ordered = spread(pings, *keys).sortWithinPartitions(*keys, "received_at")
    derived_columns = {
        "time": unix_micros("received_at"),
        **dict(zip("xyz", unit_vector("lat", "lon"))),
    }
    return ordered.withColumns(derived_columns).drop("lat", "lon")


def _find_component_roots(
    batch: pa.RecordBatch, keys: list[str], rule: LinkRule
) -> np.ndarray:
    """Return the first row index of each ping's connected component within its group.

    Iteration k compares each ping with the row k positions ahead, skipping rows already in its
    component and stopping once the time gap exceeds ``rule.max_apart``. A continuous track
    therefore takes two iterations regardless of its density.
    """
    timestamps, *axes = values(batch, "time", *"xyz")
    group_ids = group_starts(batch, keys).cumsum()
    num_rows = batch.num_rows
    roots = np.arange(num_rows)
    src, dst = roots, roots + 1
    while len(src):
        run_ends = np.append(np.flatnonzero(np.diff(roots)) + 1, num_rows)
        same_component = roots[src] == roots.take(dst, mode="clip")
        dst[same_component] = run_ends.take(
            np.searchsorted(run_ends, dst[same_component], "right"), mode="clip"
        )
        src, dst = src[dst < num_rows], dst[dst < num_rows]
        gap_micros = timestamps[dst] - timestamps[src]
        is_candidate = (group_ids[src] == group_ids[dst]) & (
            gap_micros <= micros(rule.max_apart)
        )
        src, dst, gap_hours = (
            src[is_candidate],
            dst[is_candidate],
            gap_micros[is_candidate] / micros(HOUR),
        )

        chord = np.sqrt(sum((axis[src] - axis[dst]) ** 2 for axis in axes))
        distance_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
        is_linked = distance_km <= np.maximum(
            rule.same_place_km, rule.max_km_per_hour * gap_hours
        )
        roots = min_component_labels(
            num_rows, roots[src[is_linked]], roots[dst[is_linked]]
        )[roots]
        dst = dst + 1
    return roots
