"""Exact neighbour counts in dense regions, without materializing a row per pair of neighbours."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tideglass.functions.geo import KM_PER_DEGREE, chord, unit_vector
from tideglass.operators.core.arrow import values
from tideglass.operators.core.grids import CELL, cover_circles, sphere_cell
from tideglass.operators.core.joins import heavy_keys
from tideglass.operators.core.staging import spread
from tideglass.session import ROWS_PER_SLICE, tuning

_RADII_PER_TILE = 64
_SLICES_PER_SHARE = 4
_MAX_LEAF_POINTS = 64


def neighbour_counts(points: DataFrame, radius_km: float) -> DataFrame:
    """Count the neighbours within the radius of each ``point_id``, grouped by neighbour ``label``.

    ``points`` has bigint ``point_id`` and ``label`` columns and ``lat``, ``lon`` coordinates. A
    point counts as its own neighbour. Each map tile gets its own points and those just across its
    border. Dense tiles are split into shards of bounded size, with one group per pair of shards.
    """
    tile_degrees = _RADII_PER_TILE * radius_km / KM_PER_DEGREE
    points = points.withColumns(dict(zip("xyz", unit_vector("lat", "lon"))))
    queries = points.withColumn(CELL, sphere_cell("lat", "lon", tile_degrees))
    candidates = cover_circles(points, radius_km, tile_degrees)

    rows_per_shard = _SLICES_PER_SHARE * tuning(points.sparkSession, ROWS_PER_SLICE)
    skewed_cells = broadcast(heavy_keys(candidates, [CELL], rows_per_shard))
    num_shards = coalesce(ceil(col("count") / rows_per_shard), lit(1))

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return df.join(skewed_cells, CELL, "left").select(
            CELL,
            "point_id",
            "label",
            *"xyz",
            lit(salt_column == "_asking").alias("asks"),
            pmod(xxhash64("point_id"), num_shards).alias(salt_column),
            explode(sequence(lit(0), num_shards - 1)).alias(replica_column),
        )

    max_chord_sq = chord(radius_km) ** 2
    return (
        salt_and_replicate(queries, "_asking", "_counted")
        .unionByName(salt_and_replicate(candidates, "_counted", "_asking"))
        .transform(spread, CELL, "_asking", "_counted")
        .groupBy(CELL, "_asking", "_counted")
        .applyInArrow(
            lambda tile: _count_tile_neighbours(tile, max_chord_sq),
            "point_id bigint, label bigint, neighbours bigint",
        )
        .groupBy("point_id", "label")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _count_tile_neighbours(tile: pa.Table, max_chord_sq: float) -> pa.Table:
    """Count the candidates within squared chord distance ``max_chord_sq`` of each query point."""
    point_ids, labels, is_query = values(tile, "point_id", "label", "asks")
    vectors = np.column_stack(values(tile, *"xyz"))
    results = [np.empty((3, 0), dtype=np.int64)]
    leaves = _split_into_leaves(
        vectors, np.flatnonzero(is_query), np.flatnonzero(~is_query), max_chord_sq
    )
    for leaf, confirmed, candidates in leaves:
        unique_labels, inverse = np.unique(
            labels[np.concatenate([confirmed, candidates])], return_inverse=True
        )
        chord_sq = sum((axis[leaf, None] - axis[candidates]) ** 2 for axis in vectors.T)
        query_idx, candidate_idx = np.nonzero(chord_sq <= max_chord_sq)
        match_counts = np.bincount(
            query_idx * len(unique_labels) + inverse[len(confirmed) :][candidate_idx],
            minlength=len(leaf) * len(unique_labels),
        ).reshape(len(leaf), len(unique_labels))
        counts = match_counts + np.bincount(
            inverse[: len(confirmed)], minlength=len(unique_labels)
        )
        query_idx, label_idx = np.nonzero(counts)
        results.append(
            np.stack(
                [
                    point_ids[leaf[query_idx]],
                    unique_labels[label_idx],
                    counts[query_idx, label_idx],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["point_id", "label", "neighbours"])


def _split_into_leaves(
    vectors: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    max_chord_sq: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Recursively bisect the query points into k-d tree leaves.

    Yield each leaf with the candidates within range of all its points, and those that still need
    an exact distance check.
    """
    if not len(queries) or not len(candidates):
        return
    bbox_min = vectors[queries].min(axis=0)
    bbox_max = vectors[queries].max(axis=0)
    below = bbox_min - vectors[candidates]
    above = vectors[candidates] - bbox_max
    maybe_in_range = (np.maximum(np.maximum(below, above), 0) ** 2).sum(
        axis=1
    ) <= max_chord_sq
    if len(queries) > _MAX_LEAF_POINTS:
        sort_indices = np.argsort(vectors[queries, np.argmax(bbox_max - bbox_min)])
        for half in np.array_split(queries[sort_indices], 2):
            yield from _split_into_leaves(
                vectors, half, candidates[maybe_in_range], max_chord_sq
            )
    else:
        always_in_range = (np.minimum(below, above) ** 2).sum(axis=1) <= max_chord_sq
        yield queries, candidates[always_in_range], candidates[
            maybe_in_range & ~always_in_range
        ]
