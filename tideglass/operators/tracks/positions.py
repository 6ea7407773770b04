"""Find the latest known position of each vessel and aircraft."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tideglass.functions.geodesic import geodesic_km
from tideglass.functions.times import as_utc, timestamp_literal
from tideglass.operators.core.ranking import last_per_key
from tideglass.operators.core.sequences import PING_ORDER
from tideglass.operators.core.spatial import geodesic_join, radius_join
from tideglass.settings import TrafficView
from tideglass.sources.schemas import RECEIVED_DATE

VESSEL_FIELDS = (
    "mmsi",
    "vessel_name",
    "longitude",
    "latitude",
    "speed_knots",
    "heading",
    "received_at",
)
AIRCRAFT_FIELDS = (
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
    "altitude_m",
    "velocity_ms",
    "heading",
    "received_at",
)


def filter_recent_pings(
    pings: DataFrame, view: TrafficView = TrafficView()
) -> DataFrame:
    """Filter pings to the look-back window, pruning date partitions if the table has them."""
    bounds = [
        (operator.ge, view.since),
        *([(operator.le, view.until)] if view.until else []),
    ]
    for compare, bound in bounds:
        pings = pings.filter(compare(col("received_at"), timestamp_literal(bound)))
        if RECEIVED_DATE in pings.columns:
            pings = pings.filter(
                compare(col(RECEIVED_DATE), as_utc(bound).date().isoformat())
            )
    return pings


def get_latest_pings(
    pings: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns``, which must include ``keys``, from the latest ping for each key."""
    required_columns = dict.fromkeys([*columns, *PING_ORDER])
    return last_per_key(pings.select(*required_columns), keys, PING_ORDER).select(
        *columns
    )


def get_latest_vessels(
    pings: DataFrame, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return each vessel's latest ping in the look-back window."""
    columns = (*VESSEL_FIELDS[:-1], "nav_status", "received_at")
    return get_latest_pings(filter_recent_pings(pings, view), ["mmsi"], columns)


def get_latest_aircraft(
    pings: DataFrame, view: TrafficView = TrafficView()
) -> DataFrame:
    """Return each aircraft's latest ping in the look-back window."""
    return get_latest_pings(
        filter_recent_pings(pings, view), ["icao24"], AIRCRAFT_FIELDS
    )


def get_latest_pings_within_radius(
    pings: DataFrame,
    fields: Sequence[str],
    centres: DataFrame,
    view: TrafficView = TrafficView(),
    on_ellipsoid: bool = False,
) -> DataFrame:
    """Return each asset's latest ping within the radius of each centre, even if it has since left.

    ``fields`` must start with the asset's id column. All columns of ``centres`` except ``lat`` and
    ``lon`` form its key. Distances are spherical, or WGS84 geodesic if ``on_ellipsoid`` is set.
    """
    centre_keys = [name for name in centres.columns if name not in ("lat", "lon")]
    keys = [*centre_keys, fields[0]]
    output_columns = [*centre_keys, *fields]
    pings = filter_recent_pings(pings, view).select("id", *fields)
    if not on_ellipsoid:
        nearby_pings = radius_join(pings, centres, view.radius_km)
        return get_latest_pings(nearby_pings, keys, [*output_columns, "distance_km"])
    nearby_pings = geodesic_join(pings, centres, view.radius_km)
    distance = geodesic_km("lat", "lon", "latitude", "longitude").alias("distance_km")
    return get_latest_pings(nearby_pings, keys, [*output_columns, "lat", "lon"]).select(
        *output_columns, distance
    )


def union_assets(vessels: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Union vessels and aircraft, with common ``kind``, ``asset_id`` and ``asset_name`` columns.

    Columns that exist in only one input are null for rows from the other.
    """

    def with_asset_columns(
        df: DataFrame, kind: str, id_column: str, name_column: str
    ) -> DataFrame:
        key_columns = {"kind": lit(kind), "asset_id": col(id_column).cast("string")}
        return (
            df.withColumns(key_columns)
            .drop(id_column)
            .withColumnRenamed(name_column, "asset_name")
        )

    return with_asset_columns(vessels, "vessel", "mmsi", "vessel_name").unionByName(
        with_asset_columns(aircraft, "aircraft", "icao24", "callsign"),
        allowMissingColumns=True,
    )
