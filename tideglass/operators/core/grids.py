"""Spatial grids that turn spatial searches into equi-joins.

Each point maps to one ``CELL`` and each shape is replicated to every cell it overlaps, so joining
on the cell finds each match exactly once. Bounding boxes and polygons use a planar grid; circles
use a spherical grid whose cells stay roughly square on the ground.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    shiftleft,
    sin,
    when,
)

from tideglass.functions.columns import ColumnLike, as_column, clamp
from tideglass.functions.geo import BBOX_COLUMNS, KM_PER_DEGREE, chord, unit_vector
from tideglass.functions.polygons import edges_between, ring_edges

CELL = "_cell"

_BOX_DEGREES = 1 / 2
_BAND_DEGREES = 1 / 64


def box_cell(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Return a point's cell ID in the grid used by :func:`cover_boxes`."""
    return _cell_id(_row(lat, _BOX_DEGREES), _plane_column(lon))


def cover_boxes(
    shapes: DataFrame, bbox_cols: Sequence[str] = BBOX_COLUMNS
) -> DataFrame:
    """Explode each row to every cell its bounding box (south, north, west, east) overlaps."""
    south, north, west, east = bbox_cols
    return _cover_plane_columns(
        _cover_rows(shapes, south, north, _BOX_DEGREES), west, east
    )


def band_cell(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Return a point's cell ID in the grid used by :func:`cover_polygons`."""
    return _cell_id(_row(lat, _BAND_DEGREES), _plane_column(lon))


def cover_polygons(areas: DataFrame) -> DataFrame:
    """Explode each area to every cell of its bounding box, with the ``edges`` in that cell's band.

    Cells are thin latitude bands, so a point is tested against few edges, even on a long coastline.
    """
    south = col("_row") * _BAND_DEGREES - 90
    edges_df = areas.withColumn("edges", ring_edges("geom")).drop("geom")
    bands = _cover_rows(edges_df, "min_lat", "max_lat", _BAND_DEGREES).withColumn(
        "edges", edges_between("edges", south - 1e-9, south + (_BAND_DEGREES + 1e-9))
    )
    return _cover_plane_columns(bands, "min_lon", "max_lon")


def sphere_cell(lat: ColumnLike, lon: ColumnLike, size: ColumnLike) -> Column:
    """Return a point's cell ID in the grid used by :func:`cover_circles` (``size`` in degrees)."""
    row = _row(lat, size)
    num_columns = _columns_in_row(row, size)
    return _cell_id(row, pmod(_sphere_column(as_column(lon), num_columns), num_columns))


def cover_circles(
    centres: DataFrame, radius_km: ColumnLike, size: ColumnLike
) -> DataFrame:
    """Explode each centre to every cell its circle overlaps, across the antimeridian and poles."""
    lat, lon, row, num_columns = map(col, ("lat", "lon", "_row", "_columns"))
    radius_deg = as_column(radius_km) / KM_PER_DEGREE + 1e-7
    half_width = when(F.abs(lat) + radius_deg >= 90 - 1e-5, 180.0).otherwise(
        degrees(asin(least(sin(radians(radius_deg)) / cos(radians(lat)), lit(1.0))))
    )
    south = clamp(lat - radius_deg, -90.0, 90.0)
    north = clamp(lat + radius_deg, -90.0, 90.0)
    west = _sphere_column(lon - col("_half_width"), num_columns)
    east = least(
        _sphere_column(lon + col("_half_width"), num_columns), west + num_columns - 1
    )
    return (
        _cover_rows(centres.withColumn("_half_width", half_width), south, north, size)
        .withColumn("_columns", _columns_in_row(row, size))
        .withColumn("_column", explode(sequence(west, east)))
        .select(
            *centres.columns, _cell_id(row, pmod("_column", num_columns)).alias(CELL)
        )
    )


def clique_cell(lat: ColumnLike, lon: ColumnLike, diagonal_km: float) -> Column:
    """Return a point's cell ID in a 3D grid of cubes with a diagonal just under ``diagonal_km``."""
    side_length = 0.999 * chord(diagonal_km) / math.sqrt(3)
    cells_per_axis = math.floor(2 / side_length) + 1
    x, y, z = (floor((axis + 1) / side_length) for axis in unit_vector(lat, lon))
    return (x * cells_per_axis + y) * cells_per_axis + z


def _cell_id(row: Column, column: Column) -> Column:
    return shiftleft(row, 32).bitwiseXOR(column)


def _row(lat: ColumnLike, height: ColumnLike) -> Column:
    return floor((as_column(lat) + 90) / as_column(height))


def _cover_rows(
    shapes: DataFrame, south: ColumnLike, north: ColumnLike, height: ColumnLike
) -> DataFrame:
    row_indices = sequence(_row(south, height), _row(north, height))
    return shapes.withColumn("_row", explode(row_indices))


def _plane_column(lon: ColumnLike) -> Column:
    return floor((as_column(lon) + 180) / _BOX_DEGREES)


def _cover_plane_columns(df: DataFrame, west: str, east: str) -> DataFrame:
    column_indices = sequence(_plane_column(west), _plane_column(east))
    cells = df.withColumn("_column", explode(column_indices))
    return cells.withColumn(CELL, _cell_id(col("_row"), col("_column"))).drop(
        "_row", "_column"
    )


def _columns_in_row(row: Column, size: ColumnLike) -> Column:
    """Return the number of columns in a grid row, which decreases towards the poles.

    The cosine is approximated by a parabola so that results are bit-identical on every machine.
    """
    size = as_column(size)
    scaled_lat = (row + 0.5) * size / 90 - 1
    return greatest(floor((1 - scaled_lat * scaled_lat) * 360 / size), lit(1))


def _sphere_column(lon: Column, num_columns: Column) -> Column:
    return floor((lon + 180) / 360 * num_columns)
