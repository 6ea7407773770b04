"""Proximity queries for vessels and aircraft: encounters, anchorages and overflights."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tideglass.functions.geo import is_valid_position
from tideglass.functions.labels import is_moving
from tideglass.functions.times import SECOND, elapsed, slot, slot_start
from tideglass.operators.core.components import connected_components
from tideglass.operators.core.density import neighbour_counts
from tideglass.operators.core.grids import clique_cell
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.spatial import (
    POINT_TO_CENTRE_COLUMNS,
    CENTRE_TO_POINT_COLUMNS,
    min_distance_km,
    radius_join,
)
from tideglass.operators.core.staging import materialize, spread
from tideglass.operators.tracks.positions import get_latest_pings
from tideglass.settings import EncounterRule, OverflightRule


def find_encounters(
    pings: DataFrame, rule: EncounterRule = EncounterRule()
) -> DataFrame:
    """Find pairs of slow vessels that were close in several time slots, e.g. ship-to-ship transfers.

    Pings are deduplicated to one position per vessel and slot, and compared only with nearby
    positions. Vessels with too few slow slots for an encounter are filtered out before the join.
    Partitioning by vessel avoids skew from busy ports and lets each task aggregate its own matches.
    """
    slot_width = timedelta(minutes=rule.slot_minutes)
    slotted = pings.filter(is_valid_position()).withColumn(
        "slot", slot("received_at", slot_width)
    )
    positions = materialize(
        get_latest_pings(
            slotted,
            ["mmsi", "slot"],
            ["mmsi", "slot", *POINT_TO_CENTRE_COLUMNS, "speed_knots"],
        )
        .filter(col("speed_knots") <= rule.max_speed_knots)
        .withColumn("slow_slots", count("*").over(Window.partitionBy("mmsi")))
        .filter(col("slow_slots") >= rule.min_slots)
        .drop("speed_knots", "slow_slots")
    )
    nearby_pairs = radius_join(
        spread(positions.withColumnRenamed("mmsi", "mmsi_b"), "mmsi_b"),
        positions.withColumnsRenamed({"mmsi": "mmsi_a", **POINT_TO_CENTRE_COLUMNS}),
        rule.max_distance_km,
        ["slot"],
    )
    return (
        nearby_pairs.filter(col("mmsi_a") < col("mmsi_b"))
        .groupBy("mmsi_a", "mmsi_b")
        .agg(
            count("*").alias("slots"),
            slot_start(F.min("slot"), slot_width).alias("first_slot"),
            slot_start(F.max("slot"), slot_width).alias("last_slot"),
            min_distance_km().alias("closest_km"),
        )
        .filter(col("slots") >= rule.min_slots)
    )


def find_partner_groups(pairs: DataFrame) -> DataFrame:
    """Group the vessels from :func:`find_encounters` into connected components."""
    edges = materialize(
        pairs.select(col("mmsi_a").alias("a"), col("mmsi_b").alias("b"))
    )
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    partner_counts = endpoints.groupBy("node").agg(count("*").alias("partners"))
    members = materialize(partner_counts.join(connected_components(edges), "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias("mmsi"), "partners", "group_id", "group_size"
    )


def find_anchorages(
    pings: DataFrame, radius_km: float = 1.5, min_neighbours: int = 4
) -> DataFrame:
    """Cluster the vessels' latest stationary positions with exact DBSCAN.

    To avoid a row per pair of neighbours in dense areas, core points are grouped into cells small
    enough that all points in a cell are neighbours, and only the cells are linked (Gan and Tao,
    "DBSCAN Revisited").
    """
    stationary_pings = pings.filter(is_valid_position() & ~is_moving())
    stops = materialize(
        get_latest_pings(
            stationary_pings, ["mmsi"], ["mmsi", *POINT_TO_CENTRE_COLUMNS]
        ).toDF("point_id", "lat", "lon")
    )
    counts = neighbour_counts(
        stops.withColumn("label", lit(0).cast("bigint")), radius_km
    )
    stops = materialize(stops.join(counts.drop("label"), "point_id"))

    is_core = col("neighbours") >= min_neighbours
    core_points = stops.filter(is_core).select(
        "point_id",
        "lat",
        "lon",
        clique_cell(*CENTRE_TO_POINT_COLUMNS, radius_km).alias("label"),
    )
    cell_edges = (
        neighbour_counts(core_points, radius_km)
        .select("point_id", col("label").alias("a"))
        .join(core_points.select("point_id", col("label").alias("b")), "point_id")
    )
    components = connected_components(cell_edges).withColumnRenamed("node", "label")

    # Join fan-out is bounded: a non-core point has fewer than min_neighbours matches.
    reachable = radius_join(
        core_points.withColumnsRenamed(
            {"point_id": "core_id", **CENTRE_TO_POINT_COLUMNS}
        ),
        stops.filter(~is_core),
        radius_km,
    )
    border_points = reachable.groupBy("point_id").agg(
        min_by("label", struct("distance_km", "core_id")).alias("label")
    )
    labelled_points = core_points.select(
        "point_id", "label", lit("core").alias("point_role")
    ).unionByName(border_points.withColumn("point_role", lit("border")))
    members = materialize(
        lookup_join(labelled_points, components, ["label"], "left").select(
            "point_id", "point_role", coalesce("component", "label").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min(when(col("point_role") == "core", col("point_id"))).alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    return stops.join(
        lookup_join(members, clusters, ["component"]), "point_id", "left"
    ).select(
        col("point_id").alias("mmsi"),
        "neighbours",
        coalesce("point_role", lit("noise")).alias("point_role"),
        "cluster_id",
        "cluster_size",
    )


def overflights(
    aircraft_pings: DataFrame,
    vessel_pings: DataFrame,
    rule: OverflightRule = OverflightRule(),
) -> DataFrame:
    """Join low-altitude aircraft pings to vessel pings that are close in space and time.

    ``seconds_apart`` is the aircraft's timestamp minus the vessel's. The join only compares pings
    with matching grid cells and time slots.
    """
    slot_width = 2 * rule.max_apart
    tolerance = lit(rule.max_apart)
    overhead_at = col("overhead_at")
    aircraft = (
        aircraft_pings.filter(
            is_valid_position() & (col("altitude_m") <= rule.max_altitude_m)
        )
        .withColumnsRenamed(
            {
                "id": "aircraft_ping_id",
                "received_at": "overhead_at",
                **POINT_TO_CENTRE_COLUMNS,
            }
        )
        .withColumn(
            "slot",
            explode(
                sequence(
                    slot(overhead_at - tolerance, slot_width),
                    slot(overhead_at + tolerance, slot_width),
                )
            ),
        )
    )
    vessels = vessel_pings.withColumnRenamed("id", "vessel_ping_id").withColumn(
        "slot", slot("received_at", slot_width)
    )
    return (
        radius_join(
            spread(vessels, "vessel_ping_id"), aircraft, rule.max_distance_km, ["slot"]
        )
        .withColumn("seconds_apart", elapsed("received_at", overhead_at, SECOND))
        .filter(F.abs("seconds_apart") <= rule.max_apart.total_seconds())
    )
