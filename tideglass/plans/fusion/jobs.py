"""Dashboard refresh job."""

from pyspark.sql import DataFrame, SparkSession

from tideglass.functions.geo import is_valid_position
from tideglass.functions.times import timestamp_literal
from tideglass.operators.fusion import correlation, placement
from tideglass.operators.fusion.headlines import summarize_areas
from tideglass.operators.tracks import fleet
from tideglass.operators.tracks.loitering import find_loitering
from tideglass.operators.tracks.positions import union_assets, filter_recent_pings
from tideglass.session import resolve_output_dir
from tideglass.settings import EventFilter, LoiterRule, TrafficView
from tideglass.sources.folders import Versions, store
from tideglass.sources.tables import read_tables


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: TrafficView = TrafficView(),
    event_filter: EventFilter = EventFilter(),
    rule: LoiterRule = LoiterRule(),
) -> DataFrame:
    """Write all dashboard tables and return summary metrics for each area.

    Downstream tables are built from the upstream tables as written, which keeps them consistent.
    All tables are published together as one version that replaces the previous refresh.
    """
    vessel_pings, aircraft_pings, events, areas = read_tables(
        spark, data_dir, "vessel_tracks", "aircraft_tracks", "anomaly_events", "aoi"
    )
    with Versions(
        spark, resolve_output_dir(spark, output_dir, "dashboard")
    ).publishing() as version_dir:

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return store(
                df.withColumn("as_of", timestamp_literal(view.as_of)),
                f"{version_dir}/{name}",
            )

        write_table("areas", placement.build_area_markers(areas))
        loitering = write_table(
            "loitering_vessels",
            find_loitering(filter_recent_pings(vessel_pings, view), rule),
        )
        vessels = fleet.get_vessels_with_status(vessel_pings, view, loitering)
        aircraft = fleet.get_current_aircraft(aircraft_pings, view)
        assets = union_assets(
            write_table("vessels", vessels.filter(is_valid_position())),
            write_table("aircraft", aircraft.filter(is_valid_position())),
        )
        correlated = correlation.correlate_events(
            placement.geolocate_events(events, areas), assets, view.radius_km
        )
        ranked_events = write_table(
            "correlated_events",
            correlation.rank_events_by_area(
                correlation.filter_events(correlated, event_filter)
            ),
        )
        return write_table(
            "headlines", summarize_areas(areas, assets, ranked_events, events)
        )
