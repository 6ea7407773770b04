"""Streaming aggregations whose state, kept in Spark's state store, is no larger than their output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.sequences import PING_ORDER
from tideglass.operators.core.spatial import min_distance_km, radius_join
from tideglass.operators.core.staging import materialize, materialize_with_size
from tideglass.operators.fusion.placement import SITE_COLUMNS
from tideglass.operators.tracks.positions import union_assets
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.running import Job, start
from tideglass.streaming.sinks import UpsertTable, schema_of


def latest_positions(
    vessel_pings: DataFrame,
    aircraft_pings: DataFrame,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> Job:
    """Maintain each asset's latest position and ping count. An older ping never replaces a newer one."""
    keys = ["kind", "asset_id"]
    position = struct("asset_name", "latitude", "longitude", "received_at")
    latest = (
        union_assets(vessel_pings, aircraft_pings)
        .groupBy(*keys)
        .agg(
            max_by(position, struct(*PING_ORDER)).alias("latest"),
            count("*").alias("pings"),
        )
        .select(*keys, "latest.*", "pings")
    )
    table = UpsertTable(table_dir, schema_of(latest), keys)
    return start(latest, table.upsert, table, trigger, "update")


def proximity_alerts(
    vessel_pings: DataFrame,
    geolocated_events: DataFrame,
    radius_km: float,
    table_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> Job:
    """Maintain one alert per event and vessel that came within ``radius_km`` after its detection.

    Events with the same site and detection time share one key. The spatial join and the state use
    only the distinct keys, and each updated aggregate is then joined back to its events.
    """
    join_keys = [*SITE_COLUMNS, "detected_at"]
    events, event_bytes = materialize_with_size(
        geolocated_events.select(col("id").alias("event_id"), *join_keys)
    )
    pings = vessel_pings.select("mmsi", "received_at", "latitude", "longitude")
    proximity_stats = (
        radius_join(pings, events.select(*join_keys).distinct(), radius_km)
        .filter(col("received_at") >= col("detected_at"))
        .groupBy(*join_keys, "mmsi")
        .agg(
            count("*").alias("hits"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            min_distance_km().alias("nearest_km"),
        )
    )
    table = UpsertTable(
        table_dir,
        f"event_id bigint, {schema_of(proximity_stats.drop(*join_keys))}",
        ["event_id", "mmsi"],
    )

    def upsert_alerts(updates: DataFrame, batch_id: int) -> None:
        alerts = size_aware_join(materialize(updates), events, event_bytes, join_keys)
        table.upsert(alerts.drop(*join_keys), batch_id)

    return start(proximity_stats, upsert_alerts, table, trigger, "update")
