"""Derive voyages, reporting gaps, position jumps, visits and state changes from ordered pings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tideglass.functions.geo import distance_km, is_valid_position
from tideglass.functions.labels import SPEED_NOT_AVAILABLE, is_moving
from tideglass.functions.times import HOUR, MINUTE, elapsed
from tideglass.operators.core.sequences import (
    PING_ORDER,
    SLICE,
    in_order,
    runs,
    with_offset_run_column,
    with_slices,
)
from tideglass.operators.core.spatial import polygon_join

KM_PER_NAUTICAL_MILE = 1.852

# Positions closer than this count as the same place.
SAME_PLACE_KM = 1.5


def select_valid_positions(pings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the MMSI, ordering columns, coordinates and ``extra_columns`` of valid pings."""
    return pings.filter(is_valid_position()).select(
        "mmsi", *PING_ORDER, "latitude", "longitude", *extra_columns
    )


def _with_legs(pings: DataFrame) -> DataFrame:
    """Return valid pings with the ``previous`` ping and the distance and time elapsed since it."""
    sliced = with_slices(select_valid_positions(pings, "speed_knots"), "mmsi")
    return in_order(
        sliced, "mmsi", ["received_at", "latitude", "longitude"]
    ).withColumns(
        {
            "leg_km": when(
                isnotnull("previous"),
                distance_km(
                    "previous.latitude", "previous.longitude", "latitude", "longitude"
                ),
            ),
            "leg_hours": elapsed("previous.received_at", "received_at", HOUR),
        }
    )


def _differs(earlier: Column, later: Column) -> Column:
    return earlier != later


def find_reporting_gaps(pings: DataFrame, min_hours: float = 2.0) -> DataFrame:
    """Find gaps of at least ``min_hours`` between consecutive pings, with the distance moved."""
    return (
        _with_legs(pings)
        .filter(col("leg_hours") >= min_hours)
        .select(
            "mmsi",
            col("previous.received_at").alias("silent_from"),
            col("received_at").alias("silent_to"),
            col("leg_hours").alias("gap_hours"),
            col("previous.latitude").alias("from_lat"),
            col("previous.longitude").alias("from_lon"),
            col("latitude").alias("to_lat"),
            col("longitude").alias("to_lon"),
            col("leg_km").alias("distance_km"),
            (col("leg_km") > SAME_PLACE_KM).alias("moved"),
        )
    )


def find_position_jumps(pings: DataFrame, max_knots: float = 60.0) -> DataFrame:
    """Find MMSIs with legs faster than ``max_knots``, a sign of a shared id or bad positions."""
    leg_km = col("leg_km")
    max_leg_km = col("leg_hours") * (max_knots * KM_PER_NAUTICAL_MILE)
    is_jump = (leg_km > SAME_PLACE_KM) & (leg_km > max_leg_km)
    return (
        _with_legs(pings)
        .groupBy("mmsi")
        .agg(
            count(leg_km).alias("legs"),
            count_if(is_jump).alias("jumps"),
            F.max(when(is_jump, leg_km)).alias("longest_jump_km"),
            F.min(when(is_jump, col("received_at"))).alias("first_jump_at"),
            F.max(when(is_jump, col("received_at"))).alias("last_jump_at"),
        )
        .filter(col("jumps") > 0)
    )


def split_into_voyages(pings: DataFrame, max_gap_minutes: float = 30.0) -> DataFrame:
    """Sessionize each track into voyages, with their distance and average speed."""

    def exceeds_max_gap(earlier: Column, later: Column) -> Column:
        return elapsed(earlier, later, MINUTE) > max_gap_minutes

    is_same_voyage = ~exceeds_max_gap(col("previous.received_at"), col("received_at"))
    aggregations = {
        "start_at": (F.min, "received_at"),
        "end_at": (F.max, "received_at"),
        "pings": (F.sum, lit(1)),
        "distance_km": (F.sum, when(is_same_voyage, col("leg_km")).otherwise(0.0)),
        "speed_sum": (F.sum, "speed_knots"),
        "speeds": (F.sum, isnotnull("speed_knots").cast("int")),
    }
    return runs(
        _with_legs(pings), ["mmsi"], "received_at", exceeds_max_gap, aggregations
    ).select(
        "mmsi",
        col("run_no").alias("voyage_no"),
        "start_at",
        "end_at",
        "pings",
        "distance_km",
        try_divide(col("speed_sum").cast("double"), "speeds").alias("avg_speed_knots"),
    )


def build_name_history(pings: DataFrame) -> DataFrame:
    """Build each vessel's reported name history, one row per validity period (SCD Type 2)."""
    names = pings.select("mmsi", *PING_ORDER, "vessel_name")
    named_pings = with_slices(names.filter(col("vessel_name") != ""), "mmsi")
    aggregations = {
        "vessel_name": (F.min, "vessel_name"),
        "valid_from": (F.min, "received_at"),
        "pings": (F.sum, lit(1)),
    }
    periods = runs(named_pings, ["mmsi"], "vessel_name", _differs, aggregations)
    return with_offset_run_column(
        periods, ["mmsi"], 1, "valid_from", "valid_to"
    ).select(
        "mmsi",
        col("run_no").alias("version_no"),
        "vessel_name",
        "valid_from",
        "valid_to",
        "pings",
    )


def find_area_visits(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Find vessel visits to area polygons. A ping outside ends a visit; a reporting gap doesn't."""
    ordered = in_order(
        with_slices(select_valid_positions(pings), "mmsi"), "mmsi", ["received_at"]
    )
    area_pings = polygon_join(
        ordered.select(
            "mmsi", SLICE, *PING_ORDER, "latitude", "longitude", "ping_no", "next"
        ),
        areas,
    )
    aggregations = {
        "entered_at": (F.min, "received_at"),
        "last_inside_at": (F.max, "received_at"),
        "followed_at": (F.max, "next.received_at"),
        "still_inside": (F.max, isnull("next")),
        "pings": (F.sum, lit(1)),
    }
    visits = runs(
        area_pings,
        ["aoi_id", "mmsi"],
        "ping_no",
        lambda prev, curr: curr != prev + 1,
        aggregations,
    )
    return visits.select(
        "aoi_id",
        "mmsi",
        col("run_no").alias("visit_no"),
        "entered_at",
        "last_inside_at",
        when(~col("still_inside"), col("followed_at")).alias("left_at"),
        elapsed("entered_at", "last_inside_at", MINUTE).alias("dwell_minutes"),
        "pings",
    )


def get_motion_states(pings: DataFrame) -> DataFrame:
    """Return a ``moving`` flag for each ping with a known speed."""
    has_speed = col("speed_knots") != SPEED_NOT_AVAILABLE
    return pings.filter(has_speed).select(
        "mmsi", "id", "received_at", is_moving().alias("moving")
    )


def find_motion_periods(states: DataFrame) -> DataFrame:
    """Return the first ping of each run of identical states from :func:`get_motion_states`.

    ``previous_since`` is the start time of the previous run, or null for a vessel's first run.
    """
    aggregations = {"head": (F.min, struct(*PING_ORDER, "moving"))}
    periods = runs(
        with_slices(states, "mmsi"), ["mmsi"], "moving", _differs, aggregations
    )
    return with_offset_run_column(
        periods, ["mmsi"], -1, "head.received_at", "previous_since"
    ).select("mmsi", "head.*", "previous_since")


def state_changes_of(periods: DataFrame) -> DataFrame:
    """Return the moving/docked state transitions in the output of :func:`find_motion_periods`."""
    return periods.filter(isnotnull("previous_since")).select(
        "id",
        "mmsi",
        col("received_at").alias("changed_at"),
        when(col("moving"), "moving").otherwise("docked").alias("new_state"),
        "previous_since",
    )
