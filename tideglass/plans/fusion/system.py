"""End-to-end pipeline from raw feeds and downloads to prioritized events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from tideglass.operators.fusion import correlation, placement
from tideglass.operators.tracks import fleet
from tideglass.operators.tracks.positions import union_assets
from tideglass.plans.events.jobs import anomaly_event_load
from tideglass.plans.feeds.jobs import aircraft_feed_to_tracks, vessel_feed_to_tracks
from tideglass.plans.imagery.weekly import EVENT_FILES_SUBDIR, weekly_imagery_run
from tideglass.session import resolve_output_dir
from tideglass.settings import ChangeRule, TrafficView
from tideglass.sources.folders import Versions
from tideglass.sources.tables import read_table, read_tables, table_path

_STORED_TABLES = ("vessel_tracks", "aircraft_tracks", "anomaly_events")


def fused_activity_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    view: TrafficView = TrafficView(),
    rule: ChangeRule = ChangeRule(),
) -> DataFrame:
    """Ingest both feeds, run the imagery pipeline, load its events and correlate all stored data.

    The track tables and the warehouse are written to ``work_dir``, which is itself a valid data
    directory; the input is not modified. Each stage checkpoints there, so a rerun or restart does
    only the remaining work. ``is_new`` flags events that are not in the input warehouse.
    """
    work_dir = resolve_output_dir(spark, work_dir, "fused_activity")
    vessel_dir, aircraft_dir, warehouse_dir = (
        table_path(work_dir, name) for name in _STORED_TABLES
    )
    vessel_feed_to_tracks(spark, data_dir, vessel_dir)
    aircraft_feed_to_tracks(spark, data_dir, aircraft_dir)
    weekly_imagery_run(spark, data_dir, view.as_of, f"{work_dir}/imagery", rule)
    anomaly_event_load(
        spark, data_dir, warehouse_dir, f"{work_dir}/imagery/{EVENT_FILES_SUBDIR}"
    )

    vessels, aircraft, events = read_tables(spark, work_dir, *_STORED_TABLES)
    assets = union_assets(
        fleet.get_current_vessels(vessels, view),
        fleet.get_current_aircraft(aircraft, view),
    )
    input_events = read_table(spark, data_dir, "anomaly_events", missing_ok=True)
    flagged_events = events.join(
        input_events.select("id", lit(False).alias("is_new")), "id", "left"
    )
    geolocated_events = placement.geolocate_events(
        flagged_events.fillna({"is_new": True}), read_table(spark, data_dir, "aoi")
    )

    is_new = col("is_new")
    new_event_key = concat_ws("-", lit("new"), "aoi_id", "row_px", "col_px")
    tiebreakers = is_new, when(is_new, struct("row_px", "col_px"))
    ranked_events = correlation.rank_events_by_area(
        correlation.correlate_events(geolocated_events, assets, view.radius_km),
        *tiebreakers,
    )
    result = ranked_events.select(
        when(is_new, new_event_key)
        .otherwise(col("id").cast("string"))
        .alias("event_key"),
        "is_new",
        "aoi_id",
        "date_old",
        "date_new",
        *correlation.CORRELATED_COLUMNS[2:],
        "event_rank",
    )
    return Versions(spark, f"{work_dir}/correlated_events").replace(result)
