"""Spatial joins: equi-joins on grid cells, refined by an exact spatial predicate.

Points have ``latitude`` and ``longitude`` columns; centres have ``lat`` and ``lon``. Points with
invalid coordinates never match.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tideglass.functions.geo import (
    BBOX_COLUMNS,
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    chord,
    chord_to_km,
    distance_km,
    in_bbox,
    unit_vector,
    is_valid_position,
)
from tideglass.functions.geodesic import (
    MAX_GEODESIC_RATIO,
    MIN_GEODESIC_RATIO,
    geodesic_km,
)
from tideglass.functions.polygons import strictly_inside
from tideglass.operators.core import grids
from tideglass.operators.core.grids import CELL
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.ranking import top_per_key
from tideglass.operators.core.staging import (
    materialize,
    materialize_with_size,
    spread,
    with_columns_evaluated_once,
)

POINT_TO_CENTRE_COLUMNS = {"latitude": "lat", "longitude": "lon"}
CENTRE_TO_POINT_COLUMNS = {"lat": "latitude", "lon": "longitude"}
SQUARED_CHORD = "squared_chord"
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM

_POINT_COLUMNS = ("latitude", "longitude")
_CENTRE_COLUMNS = ("lat", "lon")
_POINT_AXES = ("_x", "_y", "_z")
_CENTRE_AXES = ("_centre_x", "_centre_y", "_centre_z")

# A circle as wide as a cell usually overlaps four, and more only where cells narrow near a pole.
_MAX_CELLS_PER_CIRCLE = 16

# Cell sizes for nearest-neighbour search, from about 2 km up to one cell for the globe.
_LEVEL_DEGREES = [0.02 * 4**level for level in range(8)]

# A chord of about 6 mm, so rounding never excludes the point that determined the search radius.
_TOLERANCE = 1e-9


def box_join(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join points to the ``aoi_id`` of every bounding box that contains them, boundary included."""
    indexed = points.withColumn(CELL, grids.box_cell(*_POINT_COLUMNS))
    matches = lookup_join(
        indexed, grids.cover_boxes(areas.select("aoi_id", *BBOX_COLUMNS)), [CELL]
    )
    return matches.filter(in_bbox()).select("aoi_id", *points.columns)


def split_by_boxes(points: DataFrame, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split points into those inside any bounding box and the rest. Overlaps add no duplicates."""
    boxes, box_bytes = materialize_with_size(
        grids.cover_boxes(areas.select(*BBOX_COLUMNS))
    )
    indexed = points.withColumn(CELL, grids.box_cell(*_POINT_COLUMNS))
    inside, outside = (
        size_aware_join(indexed, boxes, box_bytes, [CELL], how, in_bbox()).select(
            *points.columns
        )
        for how in ("left_semi", "left_anti")
    )
    return inside, outside


def polygon_join(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join points to the ``aoi_id`` of every polygon that contains them, boundary excluded."""
    indexed = points.withColumn(CELL, grids.band_cell(*_POINT_COLUMNS))
    return (
        lookup_join(
            indexed,
            grids.cover_polygons(areas.select("aoi_id", *BBOX_COLUMNS, "geom")),
            [CELL],
        )
        .filter(in_bbox() & strictly_inside("edges", *_POINT_COLUMNS))
        .select("aoi_id", *points.columns)
    )


def radius_join(
    points: DataFrame, centres: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all point-centre pairs at most ``radius_km`` apart, with their ``distance_km``.

    ``keys`` are extra join keys, such as a time bucket. The inputs must share no other column name.
    """
    cell_size = 2 * radius_km / KM_PER_DEGREE
    centres, centre_bytes = materialize_with_size(_with_centre_axes(centres))
    indexed = _with_point_axes(points).withColumn(
        CELL, grids.sphere_cell(*_POINT_COLUMNS, cell_size)
    )
    circles = grids.cover_circles(centres, radius_km, cell_size)
    circle_bytes = centre_bytes * _MAX_CELLS_PER_CIRCLE
    candidates = size_aware_join(
        indexed, circles, circle_bytes, [CELL, *keys], many=True
    )

    # Chord length resolves nearly every candidate; only those on the boundary need trigonometry.
    squared_chord = col(SQUARED_CHORD)
    maybe_inside = squared_chord <= (chord(radius_km) + 1e-12) ** 2
    definitely_inside = squared_chord < (chord(radius_km) - 1e-12) ** 2
    return _with_distances(candidates).filter(
        maybe_inside & (definitely_inside | (col("distance_km") <= radius_km))
    )


def geodesic_join(points: DataFrame, centres: DataFrame, radius_km: float) -> DataFrame:
    """Return all point-centre pairs at most ``radius_km`` apart on the WGS84 ellipsoid.

    Spherical distance resolves all pairs except in a boundary band of one percent of the radius.
    The geodesic is computed only there, in a separate step so that the join still uses codegen.
    """
    candidates = radius_join(points, centres, radius_km / MIN_GEODESIC_RATIO)
    definitely_inside = (
        col(SQUARED_CHORD) < (chord(radius_km / MAX_GEODESIC_RATIO) - 1e-12) ** 2
    )
    is_inside = definitely_inside | (
        geodesic_km(*_CENTRE_COLUMNS, *_POINT_COLUMNS) <= radius_km
    )
    matches = with_columns_evaluated_once(candidates, _inside=is_inside).filter(
        "_inside"
    )
    return matches.select(*points.columns, *centres.columns)


def min_distance_km() -> Column:
    """Aggregate :func:`radius_join` rows to their minimum distance.

    Trigonometry is evaluated once per group instead of once per row.
    """
    return chord_to_km(sqrt(F.min(SQUARED_CHORD)))


def nearest_join(
    points: DataFrame,
    centres: DataFrame,
    k: int,
    tie_breakers: Sequence[str] = (),
    max_km: float = HALF_CIRCUMFERENCE_KM,
) -> DataFrame:
    """Return the exact ``k`` nearest points to each distinct (lat, lon), with ``nearness_rank``.

    Points are counted at every grid resolution, and a nearby cell with at least ``k`` points gives
    an upper bound on a centre's search radius. That radius can still cover an entire port, so
    candidates are hashed into buckets and the ``k``-th smallest per-bucket minimum distance
    tightens the bound before the candidates are sorted.
    """
    max_cell_size = 2 * max_km / KM_PER_DEGREE
    cell_sizes = [size for size in _LEVEL_DEGREES if size < max_cell_size] + [
        max_cell_size
    ]
    resolution = explode(lit(cell_sizes)).alias("_size")
    num_buckets = 3 * k
    bucket = pmod(xxhash64(*points.columns), lit(num_buckets)).alias("_lot")
    indexed, indexed_bytes = materialize_with_size(
        _with_point_axes(spread(points, *points.columns))
        .select("*", bucket, resolution)
        .withColumn(CELL, grids.sphere_cell(*_POINT_COLUMNS, "_size"))
    )

    def find_candidates(search_bounds: DataFrame) -> DataFrame:
        eligible_sizes = [
            when(col("_km") <= 2 * size * KM_PER_DEGREE, size) for size in cell_sizes
        ]
        circles = (
            materialize(_with_centre_axes(spread(search_bounds, *_CENTRE_COLUMNS)))
            .withColumn("_km", chord_to_km(col("_reach")))
            .withColumn("_size", coalesce(*eligible_sizes))
            .transform(grids.cover_circles, "_km", "_size")
        )
        candidates = _with_distances(
            size_aware_join(circles, indexed, indexed_bytes, ["_size", CELL])
        )
        return candidates.filter(col(SQUARED_CHORD) <= col("_reach") * col("_reach"))

    unique_centres = _with_centre_axes(
        spread(centres.select(*_CENTRE_COLUMNS).distinct(), *_CENTRE_COLUMNS)
    )
    bucket_minima = [
        F.min(when(col("_lot") == n, col(SQUARED_CHORD))) for n in range(num_buckets)
    ]
    kth_chord = sqrt(array_sort(array(*bucket_minima))[k - 1]) + _TOLERANCE
    refined_bounds = (
        find_candidates(
            _knn_search_bound(
                unique_centres.select("*", resolution), indexed, k, max_km
            )
        )
        .groupBy(*_CENTRE_COLUMNS)
        .agg(least(F.max("_reach"), kth_chord).alias("_reach"))
    )
    final_candidates = find_candidates(refined_bounds).select(
        *_CENTRE_COLUMNS, *points.columns, "distance_km"
    )
    nearest = top_per_key(
        final_candidates,
        _CENTRE_COLUMNS,
        ["distance_km", *tie_breakers],
        k,
        "nearness_rank",
    )
    return nearest.filter(col("distance_km") <= max_km)


def _knn_search_bound(
    centres: DataFrame, indexed: DataFrame, k: int, max_km: float
) -> DataFrame:
    """Compute an upper bound on each centre's search radius, as a chord length.

    The bound is the shortest chord to the far bounding-box corner of the points in any nearby cell
    that has at least ``k`` of them, capped at ``max_km``.
    """
    cell_stats = (
        indexed.groupBy("_size", CELL)
        .agg(
            count("*").alias("_points"),
            *[F.min(axis).alias(f"_low{axis}") for axis in _POINT_AXES],
            *[F.max(axis).alias(f"_high{axis}") for axis in _POINT_AXES],
        )
        .filter(col("_points") >= k)
    )
    max_offsets = [
        greatest(col(centre) - col(f"_low{axis}"), col(f"_high{axis}") - col(centre))
        for axis, centre in zip(_POINT_AXES, _CENTRE_AXES)
    ]
    radius = (
        least(sqrt(F.min(_squared_length(max_offsets))), lit(chord(max_km)))
        + _TOLERANCE
    )
    nearby_cells = grids.cover_circles(
        centres, col("_size") * (KM_PER_DEGREE / 2), "_size"
    )
    return (
        lookup_join(nearby_cells, cell_stats, ["_size", CELL], "left")
        .groupBy(*_CENTRE_COLUMNS)
        .agg(radius.alias("_reach"))
    )


def _with_point_axes(points: DataFrame) -> DataFrame:
    return points.filter(is_valid_position()).withColumns(
        dict(zip(_POINT_AXES, unit_vector(*_POINT_COLUMNS)))
    )


def _with_centre_axes(centres: DataFrame) -> DataFrame:
    return centres.withColumns(dict(zip(_CENTRE_AXES, unit_vector(*_CENTRE_COLUMNS))))


def _with_distances(candidates: DataFrame) -> DataFrame:
    offsets = [
        col(point) - col(centre) for point, centre in zip(_POINT_AXES, _CENTRE_AXES)
    ]
    return candidates.withColumns(
        {
            SQUARED_CHORD: _squared_length(offsets),
            "distance_km": distance_km(*_CENTRE_COLUMNS, *_POINT_COLUMNS),
        }
    ).drop(CELL, *_POINT_AXES, *_CENTRE_AXES)


def _squared_length(components: Sequence[Column]) -> Column:
    x, y, z = components
    return x * x + y * y + z * z
