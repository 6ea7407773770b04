"""Small hand-computed test cases for boundary conditions: ties, thresholds, nulls and ±180.

All traffic, areas and images are synthetic.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

import numpy as np
import pytest

from tests.rows import (
    NOW,
    add_rows,
    aircraft_ping,
    area,
    download_rows,
    event,
    frame,
    raster_rows,
    topic_record,
    vessel_ping,
    with_ids,
)
from tests.support import assert_same_records, records, side_by_side
from tideglass.plans.index import get_all_plans
from tideglass.sources.schemas import TABLES

# Kilometres per degree along the equator or a meridian.
KM_PER_DEGREE = math.radians(6371)
OLD, NEW = "20260310", "20260320"

# An event at the top left of this area is placed at latitude 0 and longitude 179.95.
DATE_LINE_AREA = area(
    1, [(179.949, -0.47), (179.997, -0.47), (179.997, 0.01), (179.949, 0.01)]
)
SQUARE_AREA = area(1, [(0, 0), (2, 0), (2, 2), (0, 2)], "two_word")


class Example(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    tables: dict[str, list[dict]]


def make_example(columns: str, *rows: tuple, **tables: list[dict]) -> Example:
    tables_with_ids = {
        name: with_ids(data) if "id" in TABLES[name] else data
        for name, data in tables.items()
    }
    return Example(columns.split(), list(rows), tables_with_ids)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the look-back window."""
    return NOW - timedelta(hours=24) + timedelta(minutes=minutes)


def ship(
    mmsi: int, minutes: float, lat: float = 0, lon: float = 0, speed=0, **fields
) -> dict:
    return vessel_ping(mmsi, at(minutes), lat, lon, speed, **fields)


def plane_ping(
    icao24: str, minutes: float, lat: float = 0, lon: float = 0, **fields
) -> dict:
    return aircraft_ping(icao24, at(minutes), lat, lon, **{"altitude_m": 100, **fields})


def moored_pings(mmsi: int, lon: float, speed=0, minutes=(0, 10, 40)) -> list[dict]:
    return [ship(mmsi, minute, 0, lon, speed) for minute in minutes]


def loitering_pings(mmsi: int, lon: float, last_minute: float = 45) -> list[dict]:
    return moored_pings(mmsi, lon, 0.4, (*range(7), last_minute))


def scene_rows(day: str, red: list, nir: list, aoi_id: int = 1, **grid) -> list[dict]:
    bands = {"B04": red, "B08": nir}.items()
    return [
        row
        for band, image in bands
        for row in raster_rows(aoi_id, day, band, np.array(image), **grid)
    ]


def feed_message(
    message_id: int, feed: str, minutes: float, payload: str, **fields
) -> dict:
    return {
        "message_id": message_id,
        "feed": feed,
        "received_at": at(minutes),
        "payload": payload,
        **fields,
    }


def files(*paths: str) -> list[dict]:
    return [
        {"file_path": path, "aoi_id": 1, "modified_at": NOW, "size_bytes": 1}
        for path in paths
    ]


def commit(seconds: float, offset: int | None) -> dict:
    commit_key = {
        "group_id": "vessel-consumer-group",
        "topic": "ais.vessels",
        "partition_no": 0,
    }
    return {**commit_key, "committed_offset": offset, "committed_at": at(seconds / 60)}


DATE_LINE_TABLES = {
    "aoi": [DATE_LINE_AREA],
    "anomaly_events": [event(confidence=0.65, detected_at=NOW, mean_delta=0.35)],
    "vessel_tracks": [
        ship(2, 0, 0, -179.95, 30),
        ship(1, 0, 0, -179.95, 30.01),
        ship(3, 0, 0, 179.65),
    ],
}
PROXIMITY_CHAIN_PINGS = [
    *moored_pings(1, 179.998),
    *moored_pings(2, -179.998, speed=5),
    *moored_pings(3, -179.994),
    *moored_pings(4, 179.998, minutes=(0, 9.9, 10)),
    *moored_pings(5, 179.998),
    ship(5, 40, 0, 179.998, None),
]

EXAMPLES = {
    "adsb_state_vectors": make_example(
        "message_id state_no icao24 time_position longitude",
        (1, 0, " A", datetime(1970, 1, 1, 0, 1, tzinfo=timezone.utc), None),
        (1, 1, None, None, None),
        feed_messages=[
            feed_message(
                n,
                "adsb",
                0,
                json.dumps({"states": [[" A", None, None, 60], []]}),
                http_status=code,
            )
            for n, code in ((1, 200), (2, 503), (3, None))
        ],
    ),
    "ais_reporting_delay": make_example(
        "hour_start messages untimed late median_delay_s p95_delay_s max_delay_s",
        (at(0), 4, 1, 1, 60.0, 114.0, 120.0),
        (at(60), 1, 1, 0, None, None, None),
        feed_messages=[
            *[
                feed_message(n, "ais", n, frame({}, time_utc=at(1).isoformat()))
                for n in (0, 2, 3)
            ],
            *[feed_message(n, "ais", n, "{}") for n in (59, 60)],
            feed_message(9, "ais", 0, "[]"),
        ],
    ),
    "consumer_lag_history": make_example(
        "checked_at partition_count total_lag max_lag",
        (at(0), 1, 5, 5),
        (at(0.5), 1, -2, -2),
        (at(1), 2, 5, 4),
        topic_records=[topic_record(4, at(0)), topic_record(0, at(1), partition_no=1)],
        offset_commits=[commit(30, 7), commit(30, 3), commit(31, 1), commit(40, None)],
    ),
    "latest_aircraft_positions": make_example(
        "icao24 callsign",
        ("", "EDGE"),
        ("AB", "UPPER"),
        ("ab", None),
        aircraft_tracks=[
            plane_ping("ab", 5, callsign="TIED"),
            plane_ping("ab", 5),
            plane_ping("AB", 1, callsign="UPPER"),
            plane_ping("", 0, callsign="EDGE"),
            plane_ping("gone", -0.01),
        ],
    ),
    "aircraft_in_radius": make_example(
        "icao24 received_at distance_km",
        ("a", at(1), 0.1 * KM_PER_DEGREE),
        aoi=[area(1, [(179.9, -1), (180, -1), (180, 1), (179.9, 1)])],
        aircraft_tracks=[
            plane_ping("a", 0, 0, 179.95),
            plane_ping("a", 1, 0, -179.95),
            plane_ping("a", 2, 0, -179.8),
        ],
    ),
    "vessel_track_paths": make_example(
        "mmsi piece_no points start_at",
        (1, 0, 201, at(0)),
        (2, 0, 201, at(0)),
        (2, 1, 2, at(200)),
        vessel_tracks=[
            ship(mmsi, n)
            for mmsi, count in ((1, 201), (2, 202), (3, 1))
            for n in range(count)
        ],
    ),
    "vessel_track_stats": make_example(
        "mmsi pings avg_speed_knots max_speed_knots start_lat",
        (1, 3, 52.15, 102.3, 91.0),
        (2, 1, None, None, 0.0),
        vessel_tracks=[
            ship(1, 0, 91, 181, 102.3),
            ship(1, 0, 5, 5, 2),
            ship(1, 9, speed=None),
            ship(2, 0, speed=None),
        ],
    ),
    "vessel_track_dots": make_example(
        "ping_no speed_knots speed_band is_start",
        (1, 0.0, "docked", True),
        (2, 0.4, "docked", False),
        (3, 12.0, "fast", False),
        vessel_tracks=[ship(1, 0, speed=speed) for speed in (None, 0.45, 11.95)],
    ),
    "track_playback_frames": make_example(
        "frame_at longitude interpolated",
        (at(0), 179.0, False),
        (at(10), -179.0, True),
        (at(20), -177.0, True),
        (at(30), -175.0, False),
        vessel_tracks=[
            ship(1, 0, 0, 5),
            ship(1, 0, 0, 179),
            ship(1, 30, 0, -175),
            ship(1, 60.5, 0, -170),
        ],
    ),
    "loiter_candidate_pings": make_example(
        "id slow_pings",
        *[(ping_id, 3) for ping_id in (1, 2, 3, 4)],
        vessel_tracks=[
            *[ship(1, 0, speed=5)] * 3,
            ship(1, 1, speed=20),
            *[ship(2, 0, speed=v) for v in (0, 0, None, 5.01)],
        ],
    ),
    "vessel_state_filter": make_example(
        "mmsi status",
        (1, "Loitering"),
        (3, "Moving"),
        vessel_tracks=[
            *loitering_pings(1, 0),
            *loitering_pings(2, 0, last_minute=44.9),
            ship(3, 0, speed=0.5),
        ],
    ),
    "vessel_details": make_example(
        "mmsi status pings max_speed_knots",
        (1, "Docked", 2, 40.0),
        vessel_tracks=[
            ship(1, 0, speed=40),
            ship(1, 0, speed=0.49),
            ship(2, 0),
            ship(2, 1, speed=None),
        ],
    ),
    "fleet_counts": make_example(
        "aoi_id vessels moving docked loitering aircraft",
        (1, 2, 1, 1, 1, 1),
        (2, 0, 0, 0, 0, 0),
        aoi=[SQUARE_AREA, {**DATE_LINE_AREA, "aoi_id": 2}],
        vessel_tracks=[
            *loitering_pings(1, 2),
            ship(2, 0, 2, 0, 0.5),
            ship(3, 0, 2.001, 0),
        ],
        aircraft_tracks=[
            plane_ping("a", 0, altitude_m=15000),
            plane_ping("b", 0, altitude_m=-0.01),
        ],
    ),
    "aircraft_map_layer": make_example(
        "icao24 callsign origin_country altitude_m velocity_ms heading last_seen",
        ("a", "Unknown", "Unknown", 2, 0.2, 0, "2026-03-30 00:00:59"),
        aircraft_tracks=[
            plane_ping("a", 0.999, callsign="\xa0 ", altitude_m=2.5, velocity_ms=0.25),
            plane_ping("b", 0),
            plane_ping("b", 1, altitude_m=None),
        ],
    ),
    "aircraft_panel_lists": make_example(
        "icao24 list_no list_total on_short_list callsign altitude_m velocity_ms",
        ("", 1, 7, True, "Unknown", 4, None),
        *[
            (icao24, rank, 7, rank < 7, " ", 0, 0.4)
            for rank, icao24 in enumerate("ZabcdÉ", 2)
        ],
        aoi=[SQUARE_AREA],
        aircraft_tracks=[
            *[
                plane_ping(
                    icao24, 0, 2, 2, callsign=" ", altitude_m=0.5, velocity_ms=0.35
                )
                for icao24 in "ÉdcbaZ"
            ],
            plane_ping("", 0, callsign="", altitude_m=3.5),
        ],
    ),
    "asset_directory": make_example(
        "kind list_no label",
        ("aircraft", 1, "Unknown (a)"),
        ("vessel", 1, " (3)"),
        ("vessel", 2, "Unknown (10)"),
        ("vessel", 3, "Unknown (9)"),
        ("vessel", 4, "ahoy (1)"),
        vessel_tracks=[
            ship(9, 0),
            ship(10, 0),
            ship(1, 0, vessel_name="ahoy"),
            ship(3, 0, vessel_name=""),
        ],
        aircraft_tracks=[plane_ping("a", 0, callsign="\t")],
    ),
    "aoi_traffic_summary": make_example(
        "kind ping_date pings craft",
        ("aircraft", date(2026, 3, 30), 2, 2),
        ("vessel", date(2026, 3, 29), 2, 1),
        aoi=[SQUARE_AREA],
        vessel_tracks=[
            *[ship(1, -0.01, 1, 1)] * 2,
            ship(2, 0, 0, 1),
            ship(3, 0, 2, 2),
            ship(4, 0, 1, 0),
        ],
        aircraft_tracks=[plane_ping("a", 0, 1, 1), plane_ping("A", 0, 1, 1)],
    ),
    "traffic_density_grid": make_example(
        "cells_per_degree cell_y cell_x pings craft",
        (1, -1, 180, 2, 1),
        (8, -1, 1440, 2, 1),
        (64, -8, 11520, 2, 1),
        vessel_tracks=[*[ship(1, 0, -0.125, 180)] * 2, ship(2, 0, 91, 181)],
    ),
    "approx_speed_quantiles": make_example(
        "pings p50_knots p90_knots p99_knots",
        (3, 2.0, 102.29, 102.29),
        aoi=[SQUARE_AREA],
        vessel_tracks=[
            ship(1, 0, 2, 2, speed) for speed in (1, 2, 102.29, 102.3, None)
        ],
    ),
    "vessel_name_history": make_example(
        "version_no vessel_name valid_from valid_to pings",
        (1, "A", at(0), at(4), 2),
        (2, "a", at(4), at(5), 1),
        (3, "A", at(5), None, 1),
        vessel_tracks=[
            ship(1, n, vessel_name=name)
            for n, name in enumerate(["A", None, "", "A", "a", "A"])
        ],
    ),
    "vessel_voyages": make_example(
        "voyage_no pings distance_km avg_speed_knots",
        (1, 2, KM_PER_DEGREE, 3.0),
        (2, 1, 0.0, None),
        vessel_tracks=[
            ship(1, 0, 0, 179.5, 3),
            ship(1, 30, 0, -179.5, None),
            ship(1, 45, 91),
            ship(1, 60.1, speed=None),
        ],
    ),
    "vessel_silence_gaps": make_example(
        "silent_from gap_hours distance_km moved",
        (at(0), 2.0, 0.01 * KM_PER_DEGREE, False),
        vessel_tracks=[
            ship(1, 0, 0, 179.995),
            ship(1, 60, 91, 181),
            ship(1, 120, 0, -179.995),
            ship(1, 239.9),
        ],
    ),
    "impossible_position_jumps": make_example(
        "mmsi legs jumps longest_jump_km first_jump_at last_jump_at",
        (1, 4, 2, KM_PER_DEGREE, at(0), at(120)),
        vessel_tracks=[
            *[
                ship(1, minute, 0, lon)
                for minute, lon in (
                    (0, 0),
                    (0, 0.01),
                    (0, 0.03),
                    (60, 1.02),
                    (120, 2.02),
                )
            ],
            *[ship(2, 0, 0, lon) for lon in (179.999, -179.999)],
        ],
    ),
    "aoi_visits": make_example(
        "visit_no left_at dwell_minutes pings",
        (1, at(700), 600.5, 2),
        (2, None, 0.0, 1),
        aoi=[SQUARE_AREA],
        vessel_tracks=[
            ship(1, 0, 1, 1),
            ship(1, 9, 91, 181),
            ship(1, 600.5, 1, 1),
            ship(1, 700, 2, 1),
            ship(1, 700, 1, 1),
        ],
    ),
    "vessel_encounters": make_example(
        "mmsi_a mmsi_b slots last_slot closest_km",
        (1, 2, 3, at(40), 0.004 * KM_PER_DEGREE),
        (2, 3, 3, at(40), 0.004 * KM_PER_DEGREE),
        vessel_tracks=PROXIMITY_CHAIN_PINGS,
    ),
    "encounter_groups": make_example(
        "mmsi partners group_id group_size",
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
        vessel_tracks=PROXIMITY_CHAIN_PINGS,
    ),
    "anchorage_clusters": make_example(
        "mmsi neighbours point_role cluster_id cluster_size",
        (1, 3, "border", 3, 4),
        (2, 3, "border", 3, 4),
        (3, 4, "core", 3, 4),
        (4, 3, "border", 3, 4),
        (5, 2, "noise", None, None),
        vessel_tracks=[
            *[
                ship(mmsi, 0, 0, lon)
                for mmsi, lon in enumerate([179.99, 179.99, 180, -179.99, -179.98], 1)
            ],
            ship(3, 9, 50, 50, 0.5),
            ship(6, 0, 0, 180, None),
        ],
    ),
    "event_summary": make_example(
        "total_events avg_confidence date_pairs earliest_date latest_date",
        (3, 0.5, 2, OLD, "soon"),
        anomaly_events=[
            event(),
            event(date_new="soon", confidence=None),
            event(date_old=None),
        ],
    ),
    "top_anomaly_events": make_example(
        "event_rank id",
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 1),
        anomaly_events=[
            event(),
            *[event(detected_at=at(0))] * 2,
            event(detected_at=at(1)),
            event(confidence=None),
        ],
    ),
    "anomaly_feed": make_example(
        "id feed_rank date_old date_new",
        (2, 1, date(2026, 3, 10), None),
        anomaly_events=[
            event(confidence=0.4499),
            event(confidence=0.45, date_new="20260230"),
        ],
    ),
    "recurring_anomaly_patches": make_example(
        "detections avg_confidence last_confidence longest_pause_days",
        (2, 0.7, 0.9, 12),
        anomaly_events=[
            event(),
            *[
                event(date_new="20260401", confidence=score)
                for score in (0.9, 0.1, None)
            ],
            event(date_new="20260431"),
            *[event(row_px=16)] * 2,
        ],
    ),
    "correlated_event_table": make_example(
        "id priority nearby_vessels nearest_km date_new",
        (1, "HIGH", 1, 11.12, "2026-03-20"),
        **DATE_LINE_TABLES | {"anomaly_events": [event(confidence=0.55)] * 2},
    ),
    "ranked_event_lists": make_example(
        "list_name list_no id list_total",
        ("correlated", 1, 2, 2),
        ("correlated", 2, 3, 2),
        ("land_change", 1, 3, 1),
        aoi=[SQUARE_AREA],
        anomaly_events=[
            event(mean_delta=0.9),
            event(confidence=0.6),
            event(confidence=0.45, mean_delta=0.35, row_px=16),
            event(confidence=0.44, mean_delta=0.9, row_px=32),
        ],
    ),
    "anomaly_nearest_vessels": make_example(
        "nearness_rank mmsi distance_km",
        (1, 1, 0.1 * KM_PER_DEGREE),
        (2, 2, 0.1 * KM_PER_DEGREE),
        (3, 3, 0.3 * KM_PER_DEGREE),
        **DATE_LINE_TABLES,
    ),
    "anomaly_activity_window": make_example(
        "id vessel_pings aircraft_pings vessels aircraft nearest_km last_activity",
        (1, 2, 2, 2, 1, 0.05 * KM_PER_DEGREE, NOW),
        aircraft_tracks=[
            plane_ping("a", minute, 0, 180) for minute in (-0.01, 0, 1440, 1440.01)
        ],
        **DATE_LINE_TABLES,
    ),
    "priority_by_radius": make_example(
        "radius_km urgent_events high_events medium_events low_events",
        (5, 0, 1, 2, 0),
        (20, 0, 2, 1, 0),
        (50, 1, 1, 1, 0),
        (200, 1, 1, 1, 0),
        **DATE_LINE_TABLES
        | {"anomaly_events": [event(confidence=c) for c in (0.65, 0.55, 0.45)]},
    ),
    "correlated_vessels": make_example(
        "mmsi nearest_event_km", (2, 0.1 * KM_PER_DEGREE), **DATE_LINE_TABLES
    ),
    "vessel_map_layer": make_example(
        "mmsi heading speed_band alert_flag",
        (1, 0, "docked", "Correlated | Loitering"),
        (2, 359, "medium", "Normal"),
        **DATE_LINE_TABLES
        | {
            "vessel_tracks": [
                *loitering_pings(1, -180),
                ship(2, 0, 0, 180.01, 4.95, heading=359.9),
            ]
        },
    ),
    "anomaly_map_layer": make_example(
        "anomaly_id date_new lat lon true_lat true_lon",
        ("ANO-unknown--300-99999", "N/A", 2.0, 2.0, 44.0, 100_255.0),
        aoi=[SQUARE_AREA],
        anomaly_events=[
            event(date_new="20260229", row_px=-300, col_px=99_999, patch_size=0)
        ],
        band_tiles=scene_rows(OLD, [[1]], [[1]], x0=0, y0=0, step=1),
    ),
    "aoi_map_layer": make_example(
        "lat lon outline",
        (0.0, 179.5, [[179, -1], [180, -1], [180, 1], [179, 1], [179, -1]]),
        aoi=[area(1, [(179, 0), (180, -1), (180, 1)])],
    ),
    "download_band_members": make_example(
        "band download_id member_no scene_date",
        ("B04", 2, 1, "20260329"),
        download_blocks=[
            block
            for download_id, names in (
                (1, ["B08_10m"]),
                (2, ["B04_60m", "B04_20m", "B04_10m"]),
            )
            for block in download_rows(
                download_id,
                1,
                "a_b_20260329T1.zip",
                NOW,
                {f"x_{name}.jp2": np.ones((1, 1), int) for name in names},
                32631,
                0,
                0,
                10,
            )
        ],
    ),
    "raster_file_manifest": make_example(
        "file_path",
        ("a/b.TIFF",),
        imagery_files=files("a/b.TIFF", "a/b.TIFF", "a/c.Tif", "a/d.tif.aux"),
    ),
    "before_after_rasters": make_example(
        "aoi_id date_old before_path after_path picked_by",
        (1, OLD, "a/2026-03-10.tif", None, "date"),
        (1, "20260101", "a/2026-03-10.tif", f"a/{NEW}/z.tif", "fallback"),
        (2, OLD, None, None, "none"),
        anomaly_events=[
            event(),
            event(date_old="20260101"),
            event(date_old="20261301"),
            event(aoi_id=2),
        ],
        imagery_files=files(f"A/{OLD}.tif", "a/2026-03-10.tif", f"a/{NEW}/z.tif"),
    ),
    "tile_archive_upload": make_example(
        "object_key pixel_count pixel_sum",
        (f"{NEW}/two_word_{NEW}_B04.tif", 2, 65535),
        (f"{NEW}/two_word_{NEW}_B08.tif", 1, 7),
        aoi=[SQUARE_AREA],
        band_tiles=scene_rows(NEW, [[0, 65535]], [[7]])
        + scene_rows(NEW, [[1]], [[1]], aoi_id=9),
    ),
    "scene_date_pairs": make_example(
        "aoi_id date_old status",
        (1, OLD, "incomplete"),
        (2, None, "too_few"),
        aoi=[SQUARE_AREA, {**SQUARE_AREA, "aoi_id": 2}],
        band_tiles=scene_rows("20260101", [[1]], [[1]])
        + scene_rows(OLD, [[1]], [[1, 1]])
        + scene_rows(NEW, [[1]], [[1]]),
    ),
    "ndvi_rasters": make_example(
        "min_ndvi max_ndvi ndvi",
        (-1.0, 0.5, [0.0, -1.0, 0.5]),
        band_tiles=scene_rows(NEW, [[0, 65535, 1000]], [[0, 0, 3000]])
        + scene_rows(OLD, [[1]], [[1, 1]]),
    ),
    "aoi_ndvi_series": make_example(
        "scene_date pixel_count mean_ndvi median_ndvi mean_change",
        ("20260101", 0, None, None, None),
        (OLD, 2, 0.75, 0.75, None),
        (NEW, 3, 1 / 3, 0.0, 1 / 3 - 0.75),
        aoi=[SQUARE_AREA],
        band_tiles=[
            block
            for day, red, nir in (
                ("20260101", [5, 0, 0, 0], [1, 0, 0, 0]),
                (OLD, [5, 0, 1, 0], [1, 0, 3, 4]),
                (NEW, [5, 1, 1, 0], [1, 1, 1, 4]),
            )
            for block in scene_rows(day, [red], [nir], x0=-0.25, y0=1, step=0.5)
        ],
    ),
    "ndvi_grid_alignment": make_example(
        "col_px covered ndvi",
        *[
            (col, col < 4, value)
            for col, value in enumerate([1.0, 1.0, 0.75, 0.5, 0.0])
        ],
        band_tiles=scene_rows(OLD, [[1] * 5], [[1] * 5], x0=-0.5, y0=0, step=1)
        + scene_rows(NEW, [[0, 1]], [[1, 3]], x0=0, y0=0, step=2),
    ),
    "cloud_screened_change": make_example(
        "aoi_id clear_fraction clear_mean_delta verdict",
        (1, 0.5, 0.0, "dismissed"),
        (2, 0.0, None, "obscured"),
        band_tiles=[
            *scene_rows(OLD, [[5000, 1]], [[5000, 1]]),
            *scene_rows(NEW, [[1, 0]], [[1, 9]]),
            *scene_rows(OLD, [[1]], [[1]], aoi_id=2),
            *scene_rows(NEW, [[1]], [[5001]], aoi_id=2),
        ],
    ),
    "patch_training_set": make_example(
        "col_px label label_count deltas",
        (0, 0, 1, [0.0] * 256),
        (16, 1, 1, [0.3, 0.0] * 128),
        band_tiles=scene_rows(OLD, [[0] * 18], [[0] * 18])
        + scene_rows(NEW, [[7] * 18], [[7] * 16 + [13, 7]]),
    ),
    "patch_quality_diagnostics": make_example(
        "id side window_h window_w nodata_fraction bright_fraction near_edge"
        " high_nodata brightness",
        (1, "after", 4, 4, 0.25, 0.25, False, True, "moderate"),
        (2, "after", 1, 4, 0.25, 0.75, True, True, "high"),
        anomaly_events=[
            event(row_px=1, col_px=1, patch_size=4),
            event(row_px=99, col_px=-5, patch_size=4),
            event(patch_size=0),
        ],
        band_tiles=scene_rows(NEW, [[1]], [[50, 0, 50, 50, 100, 7]] * 6),
    ),
    "approx_stretch_limits": make_example(
        "band pixel_count lo hi",
        ("B04", 3, 0.0, 65535.0),
        ("B08", 2, 5.0, 5.0),
        band_tiles=scene_rows(OLD, [[0, 9]], [[5]]) + scene_rows(NEW, [[65535]], [[5]]),
    ),
}


@pytest.fixture(scope="module")
def worked_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    plans = get_all_plans()

    def run_example(name: str) -> list[dict]:
        data_dir = add_rows(
            root / name, **dict.fromkeys(TABLES, []) | EXAMPLES[name].tables
        )
        return records(plans[name](spark, data_dir))

    with side_by_side(request, run_example) as runs:
        yield runs


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_hand_computed_result(worked_runs, name):
    columns, expected_rows, _ = EXAMPLES[name]
    assert_same_records(
        worked_runs[name].result(),
        [dict(zip(columns, row)) for row in expected_rows],
        columns,
    )
