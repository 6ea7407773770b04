"""Spherical geometry helpers for coordinates, distances and map outlines."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asin,
    col,
    cos,
    degrees,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
    zip_with,
)

from tideglass.functions.columns import ColumnLike, as_column, clamp

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")

# Circle outlines use 64 segments and approximate one degree as 111 km.
_DISPLAY_KM_PER_DEGREE = 111.0
_RING_SEGMENTS = 64


def is_valid_position(
    lat: ColumnLike = "latitude", lon: ColumnLike = "longitude"
) -> Column:
    """Check that coordinates are in range; transponders send 91/181 for "not available"."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def distance_km(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return asin(sqrt(clamp(haversine, 0.0, 1.0))) * (2 * EARTH_RADIUS_KM)


def unit_vector(lat: ColumnLike, lon: ColumnLike) -> tuple[Column, Column, Column]:
    """Convert a position to a unit vector (x, y, z) for proximity checks without trigonometry."""
    phi, lam = radians(lat), radians(lon)
    return cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi)


def chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_km(length: Column) -> Column:
    """Convert a unit-sphere chord length to km; the inverse of :func:`chord`."""
    return asin(when(length > 2, 1.0).otherwise(length / 2)) * (2 * EARTH_RADIUS_KM)


def in_bbox(lat: ColumnLike = "latitude", lon: ColumnLike = "longitude") -> Column:
    """Check whether a position is within the row's ``BBOX_COLUMNS`` bounds, inclusive."""
    south, north, west, east = map(col, BBOX_COLUMNS)
    return as_column(lat).between(south, north) & as_column(lon).between(west, east)


def bbox_centre() -> tuple[Column, Column]:
    """Return the latitude and longitude of the centre of the row's bounding box."""
    return (col("min_lat") + col("max_lat")) / 2, (col("min_lon") + col("max_lon")) / 2


def circle_bbox(lat: ColumnLike, lon: ColumnLike, radius_km: float) -> list[Column]:
    """Return a circle's bounding box as ``BBOX_COLUMNS``.

    The box may extend past the antimeridian, and spans all longitudes if the circle covers a pole.
    """
    lat = as_column(lat)
    lon = as_column(lon)
    radius_deg = radius_km / KM_PER_DEGREE + 1e-7
    sin_half_width = least(
        math.sin(math.radians(radius_deg)) / cos(radians(lat)), lit(1.0)
    )
    half_width = when(F.abs(lat) + radius_deg >= 90 - 1e-5, 180.0).otherwise(
        degrees(asin(sin_half_width))
    )
    bounds = lat - radius_deg, lat + radius_deg, lon - half_width, lon + half_width
    return [bound.alias(name) for name, bound in zip(BBOX_COLUMNS, bounds)]


def bbox_outline() -> Column:
    """Return the row's bounding box as a closed, anticlockwise ring of [lon, lat] points."""
    corners = [
        array("min_lon", "min_lat"),
        array("max_lon", "min_lat"),
        array("max_lon", "max_lat"),
        array("min_lon", "max_lat"),
    ]
    return array(*corners, corners[0])


def circle_outline(lat: ColumnLike, lon: ColumnLike, radius_km: float) -> Column:
    """Approximate a circle as a closed ring of [lon, lat] points for display.

    Longitudes are not wrapped at the antimeridian.
    """
    lat, lon = as_column(lat), as_column(lon)
    bearings = np.linspace(0, 2 * math.pi, _RING_SEGMENTS + 1)
    radius_deg = radius_km / _DISPLAY_KM_PER_DEGREE
    cos_lat = cos(radians(lat))
    lon_scale = when(F.abs(cos_lat) < 1e-6, 0.0).otherwise(1 / cos_lat)
    lon_scales = array_repeat(lon_scale, len(bearings))
    lons = zip_with(
        lit(radius_deg * np.sin(bearings)),
        lon_scales,
        lambda dx, scale: lon + dx * scale,
    )
    return zip_with(
        lons, lit(radius_deg * np.cos(bearings)), lambda x, dy: array(x, lat + dy)
    )
