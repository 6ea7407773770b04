"""Plans that load and search the spatial track store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tideglass.functions.geo import BBOX_COLUMNS
from tideglass.operators.core.places import key_ranges
from tideglass.operators.tracks.positions import union_assets, filter_recent_pings
from tideglass.operators.tracks.search import (
    get_area_midpoints,
    search,
    build_search_boxes,
)
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF, TrafficView
from tideglass.sources.tables import read_tables
from tideglass.sources.track_store import TrackStore

log = logging.getLogger(__name__)


def spatial_track_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    radius_km: float = 20.0,
) -> DataFrame:
    """Add new pings to the track store, then run bounding box and radius searches for each area.

    The radius is measured from the box's midpoint on the WGS84 ellipsoid.
    Logs the fraction of the store that searching only the first area would scan.
    """
    table_names = ("vessel_tracks", "aircraft_tracks", "aoi")
    vessels, aircraft, areas = read_tables(spark, data_dir, *table_names)
    store = TrackStore(spark, resolve_output_dir(spark, store_dir, "track_store"))
    added_counts = store.vessels.add(vessels), store.aircraft.add(aircraft)
    log.info("Stored %d vessel pings and %d aircraft pings", *added_counts)

    first_area = areas.orderBy("aoi_id").limit(1)
    scan_fraction = store.share_read(
        key_ranges(
            build_search_boxes(first_area, get_area_midpoints(first_area), radius_km)
        )
    )
    log.info(
        "A search for the first area reads %.2f%% of the store", 100 * scan_fraction
    )
    return _search_store(store, areas, get_area_midpoints(areas), radius_km)


def search_track_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    box: tuple[float, float, float, float] | None = None,
    centre: tuple[float, float] | None = None,
    radius_km: float = 20.0,
    hours: float | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Search a track store (default ``<data_dir>/track_store``) by bounding box or radius.

    ``box`` is (south, north, west, east) and crosses the antimeridian if west > east. ``centre`` is
    (latitude, longitude). ``hours`` excludes pings more than that many hours before ``as_of``.
    """
    if not box and not centre:
        raise ValueError("Give a box or a centre to search")
    box_rows = [tuple(map(float, box))] if box else []
    if box and box[2] > box[3]:
        south, north, west, east = box_rows.pop()
        box_rows = [(south, north, west, 180.0), (south, north, -180.0, east)]
    centre_rows = [tuple(map(float, centre))] if centre else []
    boxes, centres = (
        spark.createDataFrame(
            [(0, *row) for row in rows],
            ", ".join(["aoi_id int", *(f"{c} double" for c in columns)]),
        )
        for rows, columns in ((box_rows, BBOX_COLUMNS), (centre_rows, ("lat", "lon")))
    )
    store = TrackStore(spark, store_dir or f"{data_dir}/track_store")
    view = None if hours is None else TrafficView(as_of, hours)
    return _search_store(store, boxes, centres, radius_km, view).drop("aoi_id")


def _search_store(
    store: TrackStore,
    boxes: DataFrame,
    centres: DataFrame,
    radius_km: float,
    view: TrafficView | None = None,
) -> DataFrame:
    ranges = key_ranges(build_search_boxes(boxes, centres, radius_km))
    assets = union_assets(*store.read(ranges, view and view.since))
    return search(
        filter_recent_pings(assets, view) if view else assets, boxes, centres, radius_km
    )
