"""Correlate geolocated events with nearby vessels and aircraft.

Patches lie on a grid, so an area's events share a few hundred sites regardless of event count.
Each spatial join runs once per distinct site and the result is joined back to the events. This
keeps the cost linear under skew, such as one area holding a third of both events and traffic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bround,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from tideglass.functions.labels import anomaly_id, priority, priority_rank
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import first_per_key, with_row_number, top_per_key
from tideglass.operators.core.spatial import min_distance_km, nearest_join, radius_join
from tideglass.operators.core.staging import materialize, spread
from tideglass.operators.fusion.placement import SITE_COLUMNS
from tideglass.settings import PRIORITIES, EventFilter

CORRELATED_COLUMNS = (
    "id",
    "aoi_id",
    "anomaly_id",
    "priority",
    "status",
    "confidence",
    "ndvi_delta",
    *SITE_COLUMNS,
    "nearby_vessels",
    "nearby_aircraft",
    "nearest_km",
    "last_activity",
)

_ASSET_FIELDS = ("kind", "asset_id", "latitude", "longitude", "received_at")


def _join_assets_to_sites(
    assets: DataFrame, events: DataFrame, radius_km: float
) -> DataFrame:
    return radius_join(
        spread(assets, *assets.columns),
        events.select(*SITE_COLUMNS).distinct(),
        radius_km,
    )


def _priority_order(*tie_breakers: Column) -> list[Column]:
    return [priority_rank(), -col("confidence"), *tie_breakers, col("id")]


def correlate_events(
    events: DataFrame, assets: DataFrame, radius_km: float, **count_conditions: Column
) -> DataFrame:
    """Enrich geolocated events with a priority and a summary of current assets within the radius.

    Each entry in ``count_conditions`` adds a column counting the nearby assets that satisfy it.
    """
    flags = [condition.alias(name) for name, condition in count_conditions.items()]
    site_activity = (
        _join_assets_to_sites(assets.select(*_ASSET_FIELDS, *flags), events, radius_km)
        .groupBy(*SITE_COLUMNS)
        .agg(
            count_if(col("kind") == "vessel").alias("nearby_vessels"),
            count_if(col("kind") == "aircraft").alias("nearby_aircraft"),
            bround(min_distance_km(), 2).alias("nearest_km"),
            F.max("received_at").alias("last_activity"),
            *[count_if(name).alias(name) for name in count_conditions],
        )
    )
    return (
        lookup_join(events, site_activity, SITE_COLUMNS, "left")
        .fillna(0, ["nearby_vessels", "nearby_aircraft", *count_conditions])
        .withColumns(
            {
                "anomaly_id": anomaly_id(),
                "priority": priority(
                    "confidence", col("nearby_vessels") + col("nearby_aircraft")
                ),
                "status": lit("NEW"),
                "ndvi_delta": col("mean_delta"),
            }
        )
    )


def rank_events_by_area(correlated: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Add ``event_rank``, which orders each area's events by priority and confidence.

    Ties are broken by ``tie_breakers``, then by id.
    """
    return with_row_number(
        correlated, ["aoi_id"], _priority_order(*tie_breakers), "event_rank"
    )


def filter_events(correlated: DataFrame, event_filter: EventFilter) -> DataFrame:
    """Filter correlated events by the analyst's minimum confidence and selected priorities."""
    return correlated.filter(
        (col("confidence") >= event_filter.min_confidence)
        & col("priority").isin(*event_filter.priorities)
    )


def deduplicate_events(correlated: DataFrame) -> DataFrame:
    """Keep the highest-priority event for each area and ``anomaly_id``."""
    deduplicated = first_per_key(
        correlated, ["aoi_id", "anomaly_id"], _priority_order()
    )
    return deduplicated.select(*correlated.columns)


def build_shortlists(
    correlated: DataFrame,
    min_ndvi_delta: float,
    correlated_limit: int,
    land_change_limit: int,
) -> DataFrame:
    """Build each area's 'correlated' and 'land_change' lists, with totals before truncation."""
    event_columns = ["id", "anomaly_id", "priority", "confidence", "ndvi_delta"]
    keys = ["aoi_id", "list_name"]
    is_land_change = col("list_name") == "land_change"
    entries = materialize(
        deduplicate_events(correlated.select("aoi_id", *event_columns))
        .withColumn("list_name", explode(lit(["correlated", "land_change"])))
        .filter(~is_land_change | (col("ndvi_delta") >= min_ndvi_delta))
    )
    max_limit = max(correlated_limit, land_change_limit)
    return (
        top_per_key(entries, keys, _priority_order(), max_limit, "list_no")
        .filter(
            col("list_no")
            <= when(is_land_change, land_change_limit).otherwise(correlated_limit)
        )
        .join(entries.groupBy(*keys).agg(count("*").alias("list_total")), keys)
        .select(*keys, "list_no", *event_columns, "list_total")
    )


def find_nearby_assets(
    events: DataFrame,
    assets: DataFrame,
    radius_km: float,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the current assets within the radius of each event, ranked by distance per kind."""
    output_columns = [
        "kind",
        "asset_id",
        "asset_name",
        "distance_km",
        "received_at",
        *extra_columns,
    ]
    assets = assets.select(*_ASSET_FIELDS, "asset_name", *extra_columns)
    matches = _join_assets_to_sites(assets, events, radius_km)
    ranked = with_row_number(
        matches.select(*SITE_COLUMNS, *output_columns),
        [*SITE_COLUMNS, "kind"],
        ["distance_km", "asset_id"],
        "nearness_rank",
    )
    return (
        lookup_join(
            spread(events.select("id", *SITE_COLUMNS), "id"), ranked, SITE_COLUMNS
        )
        .select("id", *output_columns, col("nearness_rank").cast("int"))
        .withColumn("distance_km", bround("distance_km", 2))
    )


def find_vessels_near_events(
    events: DataFrame, vessels: DataFrame, radius_km: float
) -> DataFrame:
    """Return current vessels within the radius of any event, with the distance to the nearest."""
    vessel_columns = ["mmsi", "vessel_name", "latitude", "longitude", "received_at"]
    matches = _join_assets_to_sites(vessels.select(*vessel_columns), events, radius_km)
    return matches.groupBy(*vessel_columns).agg(
        min_distance_km().alias("nearest_event_km")
    )


def find_nearest_vessels(events: DataFrame, vessels: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` current vessels nearest to each event, with no distance limit."""
    nearest = nearest_join(
        vessels.select("mmsi", "latitude", "longitude"), events, k, ["mmsi"]
    )
    output_columns = ["nearness_rank", "mmsi", "distance_km"]
    per_event = lookup_join(
        events.select("id", *SITE_COLUMNS),
        nearest.select(*SITE_COLUMNS, *output_columns),
        SITE_COLUMNS,
    )
    return per_event.select("id", *output_columns)


def count_priorities_by_radius(
    events: DataFrame, assets: DataFrame, radii_km: Sequence[int]
) -> DataFrame:
    """Count each area's events by priority at each correlation radius.

    Priority only distinguishes zero, one or multiple nearby assets, so the two nearest assets
    suffice for every radius. This avoids enumerating all matches for large radii.
    """
    positions = assets.select("asset_id", "latitude", "longitude")
    two_nearest = (
        nearest_join(positions, events, 2, max_km=max(radii_km))
        .groupBy(*SITE_COLUMNS)
        .agg(collect_list("distance_km").alias("distances"))
    )
    nearby_count = array_size(F.filter("distances", lambda km: km <= col("radius_km")))
    return (
        lookup_join(
            events.select("id", "aoi_id", "confidence", *SITE_COLUMNS),
            two_nearest,
            SITE_COLUMNS,
            "left",
        )
        .withColumn("radius_km", explode(lit(sorted(set(radii_km)))))
        .withColumn("priority", priority("confidence", zeroifnull(nearby_count)))
        .groupBy("aoi_id", "radius_km")
        .agg(
            *[
                count_if(col("priority") == p).alias(f"{p.lower()}_events")
                for p in PRIORITIES
            ]
        )
    )
