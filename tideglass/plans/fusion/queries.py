"""Queries that geolocate change events and correlate them with traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideglass.functions.times import display_date
from tideglass.operators.core.staging import materialize
from tideglass.operators.fusion import activity, assessments, correlation, placement
from tideglass.operators.imagery.scenes import rasters
from tideglass.operators.tracks import fleet
from tideglass.operators.tracks.positions import union_assets, get_latest_vessels
from tideglass.settings import EventFilter, TrafficView
from tideglass.sources.regions import TRACK_TABLES, Region
from tideglass.sources.tables import read_table, read_tables, read_tiles


def _load_geolocated_events(
    spark: SparkSession, data_dir: str, region: Region = Region()
) -> DataFrame:
    events = read_table(spark, data_dir, "anomaly_events")
    return placement.geolocate_events(events, region.areas(spark, data_dir))


def _load_current_assets(
    spark: SparkSession, data_dir: str, view: TrafficView
) -> DataFrame:
    vessels, aircraft = read_tables(spark, data_dir, "vessel_tracks", "aircraft_tracks")
    return union_assets(
        fleet.get_current_vessels(vessels, view),
        fleet.get_current_aircraft(aircraft, view),
    )


def _correlated(spark: SparkSession, data_dir: str, view: TrafficView) -> DataFrame:
    return correlation.correlate_events(
        _load_geolocated_events(spark, data_dir),
        _load_current_assets(spark, data_dir, view),
        view.radius_km,
    )


def correlated_events(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return each land-change event with its priority and the vessels and aircraft now nearby."""
    events = _correlated(spark, data_dir, view).select(*correlation.CORRELATED_COLUMNS)
    return correlation.rank_events_by_area(events)


def correlated_event_table(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    event_filter: EventFilter = EventFilter(),
) -> DataFrame:
    """Return each area's deduplicated correlated events, with their scores and dates."""
    events = correlation.filter_events(
        _correlated(spark, data_dir, view), event_filter
    ).select(
        *correlation.CORRELATED_COLUMNS,
        "cnn_score",
        display_date("date_old").alias("date_old"),
        display_date("date_new").alias("date_new"),
        "row_px",
        "col_px",
        "patch_size",
    )
    return correlation.deduplicate_events(events)


def ranked_event_lists(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    event_filter: EventFilter = EventFilter(0.45, ("URGENT", "HIGH", "MEDIUM")),
    min_ndvi_delta: float = 0.35,
    correlated_limit: int = 10,
    land_change_limit: int = 8,
) -> DataFrame:
    """Return each area's top distinct events for the correlation and land-change views."""
    events = correlation.filter_events(_correlated(spark, data_dir, view), event_filter)
    return correlation.build_shortlists(
        events, min_ndvi_delta, correlated_limit, land_change_limit
    )


def analyst_assessments(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Generate a plain-text assessment of each correlated event."""
    return assessments.assess_events(_correlated(spark, data_dir, view), view.radius_km)


def anomaly_nearby_assets(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    with_motion: bool = False,
) -> DataFrame:
    """Return all current vessels and aircraft within the radius of each event, nearest first.

    ``with_motion`` adds each asset's speed, heading and altitude.
    """
    motion_columns = (
        ("speed_knots", "velocity_ms", "heading", "altitude_m") if with_motion else ()
    )
    events = _load_geolocated_events(spark, data_dir)
    assets = _load_current_assets(spark, data_dir, view)
    return correlation.find_nearby_assets(
        events, assets, view.radius_km, motion_columns
    )


def anomaly_nearest_vessels(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    count: int = 3,
) -> DataFrame:
    """Return the current vessels nearest to each event, with no distance or speed filter."""
    vessels = get_latest_vessels(read_table(spark, data_dir, "vessel_tracks"), view)
    return correlation.find_nearest_vessels(
        _load_geolocated_events(spark, data_dir), vessels, count
    )


def anomaly_activity_window(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 20.0,
    hours: float = 24.0,
    region: Region = Region(),
) -> DataFrame:
    """Report all traffic near each event in the ``hours`` before its detection."""
    events = _load_geolocated_events(spark, data_dir, region)
    pings = union_assets(
        *region.pings_around(data_dir, TRACK_TABLES, events, radius_km)
    )
    return activity.compute_activity_before_detection(events, pings, radius_km, hours)


def priority_by_radius(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    radii_km: tuple[int, ...] = (5, 20, 50, 200),
) -> DataFrame:
    """Count each area's events by priority at each correlation radius."""
    return correlation.count_priorities_by_radius(
        _load_geolocated_events(spark, data_dir),
        _load_current_assets(spark, data_dir, view),
        radii_km,
    )


def correlated_vessels(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return the current vessels that are near any land-change event."""
    vessels = fleet.get_current_vessels(
        read_table(spark, data_dir, "vessel_tracks"), view
    )
    events = _load_geolocated_events(spark, data_dir).filter(
        col("confidence") >= min_confidence
    )
    return correlation.find_vessels_near_events(events, vessels, view.radius_km)


def vessel_map_layer(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return the current vessels with display values, a speed band and an alert flag."""
    vessels = materialize(
        fleet.get_vessels_with_status(
            read_table(spark, data_dir, "vessel_tracks"), view
        )
    )
    events = _load_geolocated_events(spark, data_dir).filter(
        col("confidence") >= min_confidence
    )
    return fleet.build_vessel_markers(
        vessels, correlation.find_vessels_near_events(events, vessels, view.radius_km)
    )


def anomaly_map_layer(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 20.0,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return each event with its stable id, display dates, search ring and true centre, if known."""
    grids = rasters(read_tiles(spark, data_dir, archive_dir))
    return placement.build_event_markers(
        _load_geolocated_events(spark, data_dir), grids, radius_km
    )


def aoi_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's centre and bounding box outline."""
    return placement.build_area_markers(read_table(spark, data_dir, "aoi"))
