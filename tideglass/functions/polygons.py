"""Polygon predicates that treat longitude and latitude as planar coordinates.

The predicates take edge arrays instead of rings, so a join only needs to attach the edges at
each row's latitude.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exists,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from tideglass.functions.columns import ColumnLike, as_column
from tideglass.functions.geo import BBOX_COLUMNS


def ring_edges(ring: ColumnLike) -> Column:
    """Convert a closed ring of (lon, lat) points to an array of (x1, y1, x2, y2) edges."""
    n_edges = size(ring) - 1
    return zip_with(
        F.slice(ring, 1, n_edges),
        F.slice(ring, 2, n_edges),
        lambda a, b: struct(
            a.lon.alias("x1"), a.lat.alias("y1"), b.lon.alias("x2"), b.lat.alias("y2")
        ),
    )


def _overlaps(end1: Column, end2: Column, low: Column, high: Column) -> Column:
    return (least(end1, end2) <= high) & (greatest(end1, end2) >= low)


def _orientation(edge: Column, lat: Column, lon: Column) -> Column:
    """Return the cross product: positive left of the edge, negative right, zero if collinear."""
    return (edge.x2 - edge.x1) * (lat - edge.y1) - (edge.y2 - edge.y1) * (lon - edge.x1)


def edges_between(edges: ColumnLike, south: Column, north: Column) -> Column:
    """Filter to edges overlapping a latitude band; only these are needed to test points in it."""
    return F.filter(edges, lambda edge: _overlaps(edge.y1, edge.y2, south, north))


def strictly_inside(edges: ColumnLike, lat: ColumnLike, lon: ColumnLike) -> Column:
    """Check whether a point is inside a polygon by the even-odd rule, excluding the boundary."""
    lat, lon = as_column(lat), as_column(lon)

    def update_parity(inside: Column, edge: Column) -> Column:
        orientation = _orientation(edge, lat, lon)
        crosses_lat = (edge.y1 > lat) != (edge.y2 > lat)
        # A point on the boundary yields null, which propagates through the remaining edges.
        return (
            when(greatest(edge.x1, edge.x2) < lon, inside)
            .when(least(edge.x1, edge.x2) > lon, inside != crosses_lat)
            .when(~_overlaps(edge.y1, edge.y2, lat, lat), inside)
            .when(
                orientation != 0,
                inside != (crosses_lat & ((orientation > 0) == (edge.y2 > edge.y1))),
            )
        )

    return coalesce(aggregate(edges, lit(False), update_parity), lit(False))


def intersects_bbox(edges: ColumnLike) -> Column:
    """Check whether a polygon intersects or touches the row's bounding box (``BBOX_COLUMNS``)."""
    south, north, west, east = map(col, BBOX_COLUMNS)

    def edge_intersects(edge: Column) -> Column:
        orientations = [
            _orientation(edge, lat, lon)
            for lat in (south, north)
            for lon in (west, east)
        ]
        return (
            _overlaps(edge.x1, edge.x2, west, east)
            & _overlaps(edge.y1, edge.y2, south, north)
            & (least(*orientations) <= 0)
            & (greatest(*orientations) >= 0)
        )

    return exists(edges, edge_intersects) | strictly_inside(edges, south, west)
