"""Apply an analyst's filters to current vessels and aircraft, and format the results for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    zeroifnull,
)

from tideglass.functions.labels import (
    alert_flag,
    display_callsign,
    is_moving,
    or_unknown,
    speed_band,
    vessel_status,
)
from tideglass.functions.times import format_utc
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import with_row_number
from tideglass.operators.core.spatial import box_join
from tideglass.operators.tracks.loitering import find_loitering
from tideglass.operators.tracks.positions import (
    union_assets,
    get_latest_aircraft,
    get_latest_vessels,
    filter_recent_pings,
)
from tideglass.settings import TrafficView


def get_current_aircraft(
    pings: DataFrame, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return aircraft whose latest ping is in the altitude range, with no fallback to older pings."""
    return get_latest_aircraft(pings, view).filter(
        col("altitude_m").between(*view.altitude_range)
    )


def get_current_vessels(
    pings: DataFrame, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return vessels whose latest ping is in the speed range and in one of the selected states."""
    if view.states:
        return get_vessels_with_status(pings, view).drop("loitering", "status")
    return _get_vessels_in_speed_range(pings, view)


def get_vessels_with_status(
    pings: DataFrame,
    view: TrafficView = TrafficView(),
    loitering: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of :func:`get_current_vessels` with a ``loitering`` flag and a ``status``.

    Pass ``loitering`` to use loitering vessels that were precomputed or found with a custom rule.
    """
    if loitering is None:
        loitering = find_loitering(filter_recent_pings(pings, view))
    vessels = flag_members(
        _get_vessels_in_speed_range(pings, view), loitering, "loitering"
    )
    if view.states:
        state_conditions = {
            "Moving": is_moving(),
            "Docked": ~is_moving(),
            "Loitering": col("loitering"),
        }
        state_matches = array(*[state_conditions[state] for state in view.states])
        vessels = vessels.filter(array_contains(state_matches, True))
    return vessels.withColumn("status", vessel_status("loitering", "speed_knots"))


def _get_vessels_in_speed_range(pings: DataFrame, view: TrafficView) -> DataFrame:
    return get_latest_vessels(pings, view).filter(
        col("speed_knots").between(*view.speed_range)
    )


def flag_members(vessels: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking the vessels in ``members``, which must be unique by mmsi."""
    flags = members.select("mmsi", lit(True).alias(flag_col))
    return vessels.join(flags, "mmsi", "left").fillna({flag_col: False})


def count_assets_by_area(
    assets: DataFrame, areas: DataFrame, **conditions: Column
) -> DataFrame:
    """Count the assets in each area's bounding box that match each named condition."""
    counts = (
        box_join(assets, areas)
        .groupBy("aoi_id")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return (
        areas.select("aoi_id")
        .join(counts, "aoi_id", "left")
        .fillna(0, list(conditions))
    )


def count_fleet_by_area(
    vessels: DataFrame, aircraft: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count each area's aircraft, and its vessels from :func:`get_vessels_with_status` by state."""
    return count_assets_by_area(
        union_assets(vessels, aircraft),
        areas,
        vessels=col("kind") == "vessel",
        moving=is_moving(),
        docked=~is_moving(),
        loitering=col("loitering"),
        aircraft=col("kind") == "aircraft",
    )


def build_asset_directory(vessels: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Build pick lists from :func:`get_vessels_with_status` and aircraft, each numbered by name."""
    entries = union_assets(
        vessels.select(
            "mmsi", or_unknown("vessel_name").alias("vessel_name"), "loitering"
        ),
        aircraft.select("icao24", display_callsign().alias("callsign")),
    ).select(
        "kind",
        "asset_id",
        "asset_name",
        concat("asset_name", lit(" ("), "asset_id", lit(")")).alias("label"),
        coalesce("loitering", lit(False)).alias("loitering"),
    )
    return with_row_number(entries, ["kind"], ["asset_name", "asset_id"], "list_no")


def list_aircraft_by_area(
    aircraft: DataFrame, areas: DataFrame, short_list_size: int
) -> DataFrame:
    """List the :func:`get_current_aircraft` rows in each area's bbox, numbered by ICAO address."""
    area_aircraft = box_join(aircraft, areas).select(
        "aoi_id", "icao24", "callsign", "altitude_m", "velocity_ms"
    )
    numbered = with_row_number(area_aircraft, ["aoi_id"], ["icao24"], "list_no")
    totals = numbered.groupBy("aoi_id").agg(count("*").alias("list_total"))
    return lookup_join(numbered, totals, ["aoi_id"]).select(
        "aoi_id",
        "icao24",
        "list_no",
        "list_total",
        (col("list_no") <= short_list_size).alias("on_short_list"),
        or_unknown(nullif("callsign", lit(""))).alias("callsign"),
        bround("altitude_m").cast("int").alias("altitude_m"),
        bround("velocity_ms", 1).cast("double").alias("velocity_ms"),
    )


def with_vessel_display_values(pings: DataFrame) -> DataFrame:
    """Fill nulls and format vessel ping values for map tooltips, and add a speed band."""
    speed = bround(zeroifnull("speed_knots"), 1).cast("double")
    return pings.withColumns(
        {
            "vessel_name": or_unknown("vessel_name"),
            "speed_knots": speed,
            "heading": zeroifnull("heading").cast("int"),
            "last_seen": format_utc("received_at"),
            "speed_band": speed_band(speed),
        }
    )


def build_vessel_markers(vessels: DataFrame, correlated: DataFrame) -> DataFrame:
    """Build map markers from :func:`get_vessels_with_status`, flagged if loitering or near an event."""
    return with_vessel_display_values(
        flag_members(vessels, correlated, "correlated")
    ).select(
        "mmsi",
        "vessel_name",
        "latitude",
        "longitude",
        "speed_knots",
        "heading",
        "last_seen",
        "speed_band",
        alert_flag(col("correlated"), col("loitering")).alias("alert_flag"),
    )


def build_aircraft_markers(aircraft: DataFrame) -> DataFrame:
    """Build map markers from :func:`get_current_aircraft`."""
    return aircraft.select(
        "icao24",
        display_callsign().alias("callsign"),
        or_unknown("origin_country").alias("origin_country"),
        "latitude",
        "longitude",
        bround("altitude_m").cast("int").alias("altitude_m"),
        bround(zeroifnull("velocity_ms"), 1).cast("double").alias("velocity_ms"),
        bround(zeroifnull("heading")).cast("int").alias("heading"),
        format_utc("received_at").alias("last_seen"),
    )
