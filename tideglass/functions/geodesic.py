"""Geodesic distance on the WGS84 ellipsoid as a single column expression.

Uses the series from Vincenty, "Direct and inverse solutions of geodesics on the ellipsoid"
(1975), which are accurate to a fraction of a millimetre. The geodesic is mapped onto an auxiliary
sphere, where the longitude difference is solved iteratively.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    atan2,
    coalesce,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tideglass.functions.columns import ColumnLike, as_column, clamp
from tideglass.functions.geo import EARTH_RADIUS_KM, distance_km

# The defining constants of WGS84.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)

# Bounds on the ratio of geodesic to great-circle distance between the same coordinates, derived
# from the minimum and maximum radii of curvature with a margin for rounding error.
MIN_GEODESIC_RATIO = POLAR_RADIUS_KM**2 / EQUATOR_RADIUS_KM / EARTH_RADIUS_KM - 1e-6
MAX_GEODESIC_RATIO = EQUATOR_RADIUS_KM**2 / POLAR_RADIUS_KM / EARTH_RADIUS_KM + 1e-6

_NEAR_ANTIPODAL_KM = 19_000
_ITERATIONS, _HALVINGS = 8, 48
_PERTURBATION_DEGREES = 1e-7


def geodesic_km(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Compute the geodesic distance in km between two valid positions.

    Paths may cross the antimeridian or the poles. Fixed-point iteration doesn't converge for
    near-antipodal points, so these use bisection instead. If their latitudes are exactly opposite,
    there are two shortest paths, and one endpoint is perturbed by a centimetre to break the tie.
    """
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    is_near_antipodal = distance_km(lat1, lon1, lat2, lon2) > _NEAR_ANTIPODAL_KM
    is_ambiguous = is_near_antipodal & (F.abs(lat1 + lat2) < _PERTURBATION_DEGREES)
    reduced_lat1 = _reduced_latitude(lat1)
    reduced_lat2 = _reduced_latitude(
        when(is_ambiguous, _PERTURBATION_DEGREES - lat1).otherwise(lat2)
    )
    delta_lon = F.abs(lon2 - lon1)
    return _bind_terms(
        lambda endpoints: _evaluate_on_arc(
            endpoints, _auxiliary_longitude(endpoints), _arc_length_km
        ),
        sin1=sin(reduced_lat1),
        cos1=cos(reduced_lat1),
        sin2=sin(reduced_lat2),
        cos2=cos(reduced_lat2),
        span=radians(when(delta_lon > 180, 360 - delta_lon).otherwise(delta_lon)),
        opposite=is_near_antipodal,
    )


def _bind_terms(func: Callable[[Column], Column], **terms: Column) -> Column:
    """Apply ``func`` to a struct of ``terms``, so that each term is evaluated only once."""
    fields = struct(*[term.alias(name) for name, term in terms.items()])
    return transform(array(fields), func)[0]


def _reduced_latitude(lat: Column) -> Column:
    return atan2((1 - FLATTENING) * sin(radians(lat)), F.abs(cos(radians(lat))))


def _auxiliary_longitude(endpoints: Column) -> Column:
    """Solve for the longitude difference on the auxiliary sphere."""

    def make_bounds(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    def midpoint(bounds: Column) -> Column:
        return (bounds.low + bounds.high) / 2

    def refine_bounds(bounds: Column, _: Column) -> Column:
        estimate = midpoint(bounds)
        return _bind_terms(
            lambda terms: when(
                ~endpoints.opposite, make_bounds(terms.implied, terms.implied)
            )
            .when(terms.implied > estimate, make_bounds(estimate, bounds.high))
            .otherwise(make_bounds(bounds.low, estimate)),
            implied=endpoints.span
            + _evaluate_on_arc(endpoints, estimate, _longitude_correction),
        )

    upper_bound = least(endpoints.span + FLATTENING * math.pi, lit(math.pi))
    initial_bounds = make_bounds(
        endpoints.span, when(endpoints.opposite, upper_bound).otherwise(endpoints.span)
    )
    steps = sequence(lit(1), when(endpoints.opposite, _HALVINGS).otherwise(_ITERATIONS))
    return aggregate(steps, initial_bounds, refine_bounds, midpoint)


def _evaluate_on_arc(
    endpoints: Column, delta_lon: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the great-circle arc between endpoints ``delta_lon`` apart in longitude.

    The arc is a struct with these fields, given in Vincenty's notation:

    - ``angle``, ``sin``, ``cos``: the angular length sigma, with its sine and cosine.
    - ``heading``: sin(alpha), where alpha is the azimuth at the equator.
    - ``tilt``: cos(alpha) squared.
    - ``mid``: cos(2 * sigma_m), where sigma_m is the arc from the equator to the midpoint.
    """

    def bind_arc_terms(arc: Column) -> Column:
        sin_alpha = coalesce(try_divide(arc.across, arc.sin), lit(0.0))
        cos_sq_alpha = greatest(1 - F.pow(sin_alpha, 2), lit(1e-30))
        cos_2sigma_m = clamp(
            arc.cos - 2 * endpoints.sin1 * endpoints.sin2 / cos_sq_alpha, -1.0, 1.0
        )
        sigma_terms = {"angle": atan2(arc.sin, arc.cos), "sin": arc.sin, "cos": arc.cos}
        return _bind_terms(
            func, **sigma_terms, heading=sin_alpha, tilt=cos_sq_alpha, mid=cos_2sigma_m
        )

    y = endpoints.cos2 * sin(delta_lon)
    x = endpoints.cos2 * cos(delta_lon)
    return _bind_terms(
        bind_arc_terms,
        sin=hypot(y, endpoints.cos1 * endpoints.sin2 - endpoints.sin1 * x),
        cos=endpoints.sin1 * endpoints.sin2 + endpoints.cos1 * x,
        across=endpoints.cos1 * y,
    )


def _longitude_correction(arc: Column) -> Column:
    c = FLATTENING / 16 * arc.tilt * (4 + FLATTENING * (4 - 3 * arc.tilt))
    periodic_term = c * arc.sin * (arc.mid + c * arc.cos * (2 * arc.mid * arc.mid - 1))
    return (1 - c) * FLATTENING * arc.heading * (arc.angle + periodic_term)


def _arc_length_km(arc: Column) -> Column:
    root = sqrt(1 + arc.tilt * ((EQUATOR_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1))
    k = (root - 1) / (root + 1)
    scale = (1 + k * k / 4) / (1 - k)
    b = k * (1 - 3 / 8 * k * k)
    cos_sq_2sigma_m = arc.mid * arc.mid
    third_term = (
        b / 6 * arc.mid * (4 * arc.sin * arc.sin - 3) * (4 * cos_sq_2sigma_m - 3)
    )
    delta_sigma = (
        b
        * arc.sin
        * (arc.mid + b / 4 * (arc.cos * (2 * cos_sq_2sigma_m - 1) - third_term))
    )
    return POLAR_RADIUS_KM * scale * (arc.angle - delta_sigma)
