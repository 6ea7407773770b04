"""Queries on the track tables."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tideglass.operators.core.staging import materialize
from tideglass.operators.fusion.placement import SITE_COLUMNS, build_area_markers
from tideglass.operators.tracks import (
    behaviour,
    encounters,
    episodes,
    fleet,
    history,
    loitering,
    movement,
    occupancy,
    positions,
    separation,
    simplification,
    traffic,
)
from tideglass.operators.tracks.positions import union_assets, filter_recent_pings
from tideglass.settings import (
    EncounterRule,
    EpisodeRule,
    LinkRule,
    LoiterRule,
    TrafficView,
)
from tideglass.sources.regions import TRACK_TABLES, Region
from tideglass.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _read_vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_tracks")


def _read_aircraft_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aircraft_tracks")


def _get_search_centres(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] | None,
    region: Region,
) -> DataFrame:
    if centre:
        return spark.range(1).select(
            *[
                lit(float(coord)).alias(name)
                for name, coord in zip(SITE_COLUMNS, centre)
            ]
        )
    return build_area_markers(region.areas(spark, data_dir)).select(
        "aoi_id", *SITE_COLUMNS
    )


def latest_vessel_positions(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return the latest ping for each vessel in the look-back window."""
    return positions.get_latest_vessels(_read_vessel_tracks(spark, data_dir), view)


def latest_aircraft_positions(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return the latest ping for each aircraft in the look-back window."""
    return positions.get_latest_aircraft(_read_aircraft_tracks(spark, data_dir), view)


def vessels_in_radius(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    centre: tuple[float, float] | None = None,
    region: Region = Region(),
    on_ellipsoid: bool = False,
) -> DataFrame:
    """Return each vessel's latest ping within the search radius of each area's centre.

    If ``centre`` (latitude, longitude) is given, search around that point instead. Uses
    great-circle distance, or WGS84 geodesic distance if ``on_ellipsoid`` is set.
    """
    centres = _get_search_centres(spark, data_dir, centre, region)
    (pings,) = region.pings_around(
        data_dir, ["vessel_tracks"], centres, view.radius_km, view.since
    )
    return positions.get_latest_pings_within_radius(
        pings, positions.VESSEL_FIELDS, centres, view, on_ellipsoid
    )


def aircraft_in_radius(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    centre: tuple[float, float] | None = None,
    region: Region = Region(),
    on_ellipsoid: bool = False,
) -> DataFrame:
    """Return each aircraft's latest ping within the search radius of each area's centre.

    If ``centre`` (latitude, longitude) is given, search around that point instead. Uses
    great-circle distance, or WGS84 geodesic distance if ``on_ellipsoid`` is set.
    """
    centres = _get_search_centres(spark, data_dir, centre, region)
    (pings,) = region.pings_around(
        data_dir, ["aircraft_tracks"], centres, view.radius_km, view.since
    )
    return positions.get_latest_pings_within_radius(
        pings, positions.AIRCRAFT_FIELDS, centres, view, on_ellipsoid
    )


def vessel_track_history(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    mmsi: int | None = None,
) -> DataFrame:
    """Return recent vessel pings numbered in time order, optionally filtered by ``mmsi``."""
    pings = filter_recent_pings(_read_vessel_tracks(spark, data_dir), view)
    return history.build_track_history(
        pings if mmsi is None else pings.filter(col("mmsi") == mmsi)
    )


def vessel_track_paths(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return each vessel's recent track as map-ready polylines of bounded length."""
    return history.build_track_paths(
        filter_recent_pings(_read_vessel_tracks(spark, data_dir), view)
    )


def vessel_track_stats(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Compute the ping count, speed statistics and start of each vessel's recent track."""
    return history.compute_track_stats(
        filter_recent_pings(_read_vessel_tracks(spark, data_dir), view)
    )


def vessel_track_dots(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return recent pings as map points with tooltips; ``is_start`` flags a track's first ping."""
    points = fleet.with_vessel_display_values(
        vessel_track_history(spark, data_dir, view)
    )
    return points.withColumn("is_start", col("ping_no") == 1).drop("id", "received_at")


def track_playback_frames(
    spark: SparkSession, data_dir: str, frame_minutes: int = 10
) -> DataFrame:
    """Resample vessel tracks to a common time grid for playback."""
    return history.build_playback_frames(
        _read_vessel_tracks(spark, data_dir), frame_minutes
    )


def track_simplification(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Return all valid pings, flagging those needed to preserve each track's shape."""
    return simplification.simplify_tracks(
        _read_vessel_tracks(spark, data_dir), tolerance
    )


def loiter_candidate_pings(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    rule: LoiterRule = LoiterRule(),
) -> DataFrame:
    """Return recent pings for vessels with enough low-speed pings to be loitering candidates."""
    return loitering.filter_candidate_pings(
        filter_recent_pings(_read_vessel_tracks(spark, data_dir), view), rule
    )


def loitering_vessels(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    rule: LoiterRule = LoiterRule(),
) -> DataFrame:
    """Find vessels that stayed slow and within a small radius throughout the look-back window."""
    return loitering.find_loitering(
        filter_recent_pings(_read_vessel_tracks(spark, data_dir), view), rule
    )


def loitering_episodes(
    spark: SparkSession, data_dir: str, rule: EpisodeRule = EpisodeRule()
) -> DataFrame:
    """Find all sustained low-speed episodes and flag those where the vessel stayed in one place."""
    return episodes.find_episodes(_read_vessel_tracks(spark, data_dir), rule)


def vessel_state_filter(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(states=("Moving", "Loitering")),
) -> DataFrame:
    """Return current vessels with their status, filtered by state and speed range."""
    return fleet.get_vessels_with_status(
        _read_vessel_tracks(spark, data_dir), view
    ).select(
        "mmsi",
        "vessel_name",
        "status",
        "latitude",
        "longitude",
        "speed_knots",
        "heading",
        "received_at",
    )


def aircraft_map_layer(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return current aircraft in the altitude range, with display values."""
    return fleet.build_aircraft_markers(
        fleet.get_current_aircraft(_read_aircraft_tracks(spark, data_dir), view)
    )


def aircraft_panel_lists(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    short_list_size: int = 6,
) -> DataFrame:
    """List current aircraft per area with altitude and speed, flagging those on the short list."""
    aircraft = fleet.get_current_aircraft(_read_aircraft_tracks(spark, data_dir), view)
    return fleet.list_aircraft_by_area(
        aircraft, read_table(spark, data_dir, "aoi"), short_list_size
    )


def _load_current_fleet(
    spark: SparkSession, data_dir: str, view: TrafficView
) -> tuple[DataFrame, DataFrame]:
    vessels = fleet.get_vessels_with_status(_read_vessel_tracks(spark, data_dir), view)
    return vessels, fleet.get_current_aircraft(
        _read_aircraft_tracks(spark, data_dir), view
    )


def asset_directory(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return all current vessels and aircraft as sorted selection lists."""
    return fleet.build_asset_directory(*_load_current_fleet(spark, data_dir, view))


def fleet_counts(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Count the aircraft and the moving, docked and loitering vessels currently in each area."""
    return fleet.count_fleet_by_area(
        *_load_current_fleet(spark, data_dir, view), read_table(spark, data_dir, "aoi")
    )


def vessel_details(
    spark: SparkSession,
    data_dir: str,
    view: TrafficView = TrafficView(),
    mmsi: int | None = None,
) -> DataFrame:
    """Return the latest ping, status and track statistics for all current vessels or one MMSI."""
    pings = _read_vessel_tracks(spark, data_dir)
    if mmsi is not None:
        pings = pings.filter(col("mmsi") == mmsi)
    track_stats = history.compute_track_stats(filter_recent_pings(pings, view))
    track_stats = track_stats.select(
        "mmsi", "pings", "avg_speed_knots", "max_speed_knots"
    )
    return (
        fleet.get_vessels_with_status(pings, view)
        .drop("loitering")
        .join(track_stats, "mmsi")
    )


def aoi_traffic_summary(
    spark: SparkSession, data_dir: str, region: Region = Region()
) -> DataFrame:
    """Count pings and distinct assets strictly inside each area's polygon, by day."""
    areas = region.areas(spark, data_dir)
    pings = union_assets(*region.pings_in(data_dir, TRACK_TABLES, areas))
    return traffic.compute_daily_area_traffic(pings, areas)


def traffic_density_grid(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: tuple[int, ...] = traffic.ZOOM_LEVELS,
) -> DataFrame:
    """Aggregate vessel and aircraft traffic into heat-map cells at several zoom levels."""
    pings = union_assets(
        _read_vessel_tracks(spark, data_dir), _read_aircraft_tracks(spark, data_dir)
    )
    return traffic.build_density_grid(pings, cells_per_degree)


def approx_distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessel counts per grid cell and day, with subtotals and a grand total."""
    return traffic.build_distinct_vessel_cube(_read_vessel_tracks(spark, data_dir))


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, region: Region = Region()
) -> DataFrame:
    """Compute approximate vessel speed quantiles per area, for tuning the speed thresholds."""
    areas = region.areas(spark, data_dir)
    (pings,) = region.pings_in(data_dir, ["vessel_tracks"], areas)
    return traffic.compute_area_speed_quantiles(pings, areas)


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's reported names with their validity intervals."""
    return movement.build_name_history(_read_vessel_tracks(spark, data_dir))


def vessel_voyages(
    spark: SparkSession, data_dir: str, max_gap_minutes: float = 30.0
) -> DataFrame:
    """Sessionize each track into voyages, splitting on reporting gaps."""
    return movement.split_into_voyages(
        _read_vessel_tracks(spark, data_dir), max_gap_minutes
    )


def vessel_silence_gaps(
    spark: SparkSession, data_dir: str, min_hours: float = 2.0
) -> DataFrame:
    """Find long reporting gaps in vessel tracks and the distance moved during each gap."""
    return movement.find_reporting_gaps(_read_vessel_tracks(spark, data_dir), min_hours)


def impossible_position_jumps(
    spark: SparkSession, data_dir: str, max_knots: float = 60.0
) -> DataFrame:
    """Find MMSIs with position jumps that imply a physically impossible speed."""
    return movement.find_position_jumps(_read_vessel_tracks(spark, data_dir), max_knots)


def shared_mmsi_separation(
    spark: SparkSession, data_dir: str, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Separate pings from vessels that share an MMSI into physically plausible tracks."""
    return separation.separate_tracks(_read_vessel_tracks(spark, data_dir), rule)


def aoi_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel visits to each area's polygon, with entry, exit and dwell time."""
    return movement.find_area_visits(
        *read_tables(spark, data_dir, "vessel_tracks", "aoi")
    )


def area_occupancy(
    spark: SparkSession,
    data_dir: str,
    absence_minutes: float = 60.0,
    region: Region = Region(),
) -> DataFrame:
    """Compute hourly vessel arrivals, departures and concurrent occupancy for each area."""
    areas = region.areas(spark, data_dir)
    (pings,) = region.pings_in(data_dir, ["vessel_tracks"], areas)
    stays = occupancy.find_area_stays(pings, areas, timedelta(minutes=absence_minutes))
    return occupancy.compute_hourly_occupancy(stays)


def vessel_encounters(
    spark: SparkSession, data_dir: str, rule: EncounterRule = EncounterRule()
) -> DataFrame:
    """Find pairs of low-speed vessels that stayed close to each other."""
    return encounters.find_encounters(_read_vessel_tracks(spark, data_dir), rule)


def encounter_groups(
    spark: SparkSession, data_dir: str, rule: EncounterRule = EncounterRule()
) -> DataFrame:
    """Group vessels into connected components of the encounter graph."""
    return encounters.find_partner_groups(vessel_encounters(spark, data_dir, rule))


def anchorage_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 1.5, min_neighbours: int = 4
) -> DataFrame:
    """Find anchorages by density-based clustering of vessels' last stationary positions."""
    return encounters.find_anchorages(
        _read_vessel_tracks(spark, data_dir), radius_km, min_neighbours
    )


def nav_status_classifier(
    spark: SparkSession, data_dir: str, view: TrafficView = TrafficView()
) -> DataFrame:
    """Predict each recent ping's navigational status from movement, and log the accuracy."""
    predictions = materialize(
        behaviour.predict_nav_status(_read_vessel_tracks(spark, data_dir), view.since)
    )
    labelled = predictions.filter(col("nav_status").isin(*behaviour.LEARNED_STATUSES))
    total, correct = labelled.agg(
        count("*"), count_if(col("nav_status") == col("predicted_status"))
    ).first()
    log.info(
        "Accuracy: %d of %d known statuses (%.1f%%)",
        correct,
        total,
        100 * correct / max(total, 1),
    )
    return predictions


def unusual_vessel_behaviour(
    spark: SparkSession, data_dir: str, cell_km: float = 5.0
) -> DataFrame:
    """Rank all vessels by how far their routes and speeds deviate from those of other vessels."""
    return behaviour.rank_unusual_vessels(_read_vessel_tracks(spark, data_dir), cell_km)
