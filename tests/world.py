"""A small synthetic dataset that exercises edge cases. No name, id or message in it is real.

Its areas touch ±180, the pole and the equator. Pings are skewed, with a third on one vessel id.
Timestamps and positions tie or fall exactly on boundaries, and some payloads and files are
deliberately corrupted.
"""

import json
import random
from datetime import timedelta

import numpy as np

from tests.rows import (
    NOW,
    aircraft_ping,
    area,
    download_rows,
    event,
    frame,
    raster_rows,
    vessel_ping,
)

AREAS = [
    area(
        1,
        [(103.5, 1.0), (104.0, 1.0), (104.0, 1.5), (103.75, 1.25), (103.5, 1.5)],
        "notched_bay",
    ),
    area(
        2,
        [(103.875, 1.125), (103.875, 1.375), (104.25, 1.375), (104.25, 1.125)],
        "overlap",
    ),
    area(
        3,
        [(179.75, 24.0), (180.0, 24.0), (180.0, 24.25), (179.75, 24.25)],
        "far_east_edge",
    ),
    area(4, [(-180.0, 24.0), (-179.75, 24.125), (-180.0, 24.25)], "far_west"),
    area(5, [(-2.0, 89.75), (2.0, 89.75), (2.0, 90.0), (-2.0, 90.0)], "pole"),
    area(6, [(-0.25, 0.0), (0.0, -0.25), (0.25, 0.0), (0.0, 0.25)], "origin"),
    area(7, [(10.0, -60.0), (10.5, -60.0), (10.5, -59.5), (10.0, -59.5)], "deserted"),
    area(8, [(50.0, 50.0), (50.5, 50.0), (50.25, 50.5)], "unused"),
]

_HARBOURS = [
    (1.2, 103.9),
    (24.1, 179.999),
    (89.995, 0.5),
    (0.002, 0.001),
    (1.21, 103.91),
]
_BOUNDARY_POINTS = [
    (1.0, 103.75),
    (1.25, 103.75),
    (1.25, 103.6),
    (1.375, 103.875),
    (0.125, 0.125),
    (90.0, 0.0),
]
_SPEEDS = [0, 0.1, 0.25, 0.45, 0.49, 0.5, 4.95, 5, 5.01, 11.95, 30, 30.01, 102.3, None]
_CORRUPT_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "keep-alive",
    "[]",
    "[{}]",
    "{}",
    '{"MetaData": {"MMSI": 5}',
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "aoi": AREAS,
        "vessel_tracks": _assign_ids(rng, _generate_vessel_pings(rng)),
        "aircraft_tracks": _assign_ids(rng, _generate_aircraft_pings(rng)),
        "anomaly_events": _assign_ids(rng, _events(rng)),
        "feed_messages": _generate_messages(rng),
        "topic_records": _generate_topic_records(rng),
        "offset_commits": _commits(rng),
        "band_tiles": _generate_tiles(),
        "download_blocks": _generate_downloads(),
        "scene_catalog": _generate_catalog(rng),
        "imagery_files": _generate_files(rng),
        "model_weights": _generate_weights(),
    }


def _assign_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return [{**row, "id": row_id} for row_id, row in enumerate(rows, 1)]


def _random_point_near(
    rng: random.Random, centre: tuple[float, float], spread: float
) -> tuple[float, float]:
    lat = min(centre[0] + rng.uniform(-spread, spread), 90.0)
    return lat, (centre[1] + rng.uniform(-spread, spread) + 180) % 360 - 180


def _random_timestamps(
    rng: random.Random, count: int, gap_minutes: list[float]
) -> list:
    ts = NOW - timedelta(minutes=rng.choice([1560, 1500, 1440, 1430]))
    return [ts := ts + timedelta(minutes=rng.choice(gap_minutes)) for _ in range(count)]


def _generate_vessel_pings(rng: random.Random) -> list[dict]:
    pings = []
    for mmsi in range(1, 46):
        centre = _random_point_near(
            rng, _HARBOURS[mmsi % 5], 0.004 if mmsi < 25 else 0.03
        )
        is_stationary = mmsi % 4
        centre = (min(centre[0], 89.998 - mmsi * 1e-4), centre[1])
        for ts in _random_timestamps(
            rng, rng.choice([1, 9, 20, 25]), [0, 3.5, 5, 5, 10, 10, 10, 30, 31, 120]
        ):
            position = (
                _random_point_near(rng, centre, 0.001)
                if is_stationary
                else rng.choice([*_BOUNDARY_POINTS, (91.0, 181.0)])
            )
            speed = rng.choice(_SPEEDS[:6] + [None] if is_stationary else _SPEEDS)
            name = rng.choice([f"SHIP {mmsi % 7}"] * 8 + ["ship ö", "", None])
            heading = rng.choice([0, 359.99, 511, None])
            pings.append(
                vessel_ping(
                    mmsi, ts, *position, speed, vessel_name=name, heading=heading
                )
            )
    for ts in _random_timestamps(
        rng, len(pings) // 2, [0, 0, 0.25, 1, 1, 2, 2, 5] * 4 + [30, 125]
    ):
        position = _random_point_near(
            rng, rng.choice(_HARBOURS[:1] * 4 + _HARBOURS[1:2]), 0.01
        )
        name = rng.choice(["SHARED"] * 9 + ["OTHER"])
        pings.append(
            vessel_ping(999, ts, *position, rng.choice(_SPEEDS), vessel_name=name)
        )
    return pings


def _generate_aircraft_pings(rng: random.Random) -> list[dict]:
    return [
        aircraft_ping(
            icao24,
            ts,
            *rng.choice(
                [_random_point_near(rng, _HARBOURS[index % 5], 0.004)] * 9
                + [(95.0, 0.0)]
            ),
            altitude_m=rng.choice(
                [None, -5, 0, 500.5, 1000, 1000.01, 1501.5, 15000, 15000.01]
            ),
            callsign=rng.choice(["ABC1  ", "\xa0x\t", "  ", "", None]),
            velocity_ms=rng.choice([None, 100.25, 100.35]),
        )
        for index, icao24 in enumerate(["", "abc", "ABC", " abc", "1", *"defghijk"])
        for ts in _random_timestamps(
            rng, 60 if index == 0 else 12, [0, 0.5, 0.5, 5, 10, 10.01, 25]
        )
    ]


def _events(rng: random.Random) -> list[dict]:
    def choose_or_none(*values):
        return rng.choice([*values] * 4 + [None])

    return [
        event(
            aoi_id=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99]),
            date_old=choose_or_none(
                "20260301", "20260310", "20260310", "2026031", "20250101"
            ),
            date_new=choose_or_none(
                "20260320", "20260320", "20260310", "20260231", "latest", "20250106"
            ),
            row_px=choose_or_none(-512, 0, 16, 30, 224, 6144),
            col_px=choose_or_none(0, 16, 192, 304, 400),
            patch_size=choose_or_none(16, 16, 16, 512, 0),
            mean_delta=choose_or_none(0.15, 0.2, 0.35, 0.6345),
            cnn_score=choose_or_none(0.1, 0.8, 0.95),
            confidence=choose_or_none(-0.1, 0.3, 0.45, 0.55, 0.6, 0.65, 0.9),
            detected_at=choose_or_none(
                *[NOW - timedelta(minutes=minutes) for minutes in (0, 1380, 1440, 9000)]
            ),
        )
        for _ in range(160)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    def make_ais_payload() -> str:
        report = {
            "Sog": rng.choice([0.005, 9.305, 9999.995, None]),
            "Cog": 1.5,
            "TrueHeading": 511,
        }
        bodies = [
            {"PositionReport": {**report, "NavigationalStatus": 5}},
            {"PositionReport": {}, "StandardClassBPositionReport": report},
            {"ExtendedClassBPositionReport": report, "PositionReport": {"Spare": None}},
            {"ShipStaticData": {"Name": "X"}},
        ]
        sent_times = [
            f"2026-03-29 22:59:{rng.randrange(60):02d}.123456789 +0000 UTC",
            "2026-03-29 23:00:00 +0000 UTC",
            "2026-03-30T04:30:00+05:30",
            "2031-01-01T00:00:00Z",
            "2026-02-30T00:00:00Z",
            "not set",
            None,
        ]
        metadata = {
            "MMSI": rng.choice([1, 1, 1, 2, 2, 9_000_000_000, 0, None]),
            "latitude": rng.choice([1.0, 1.25, 1.25, 0.1, 0, 45.0, None]),
            "longitude": rng.choice([103.9, 103.9, 104.0, 0.1, 0.0]),
            "time_utc": rng.choice(sent_times),
            **rng.choice(
                [
                    {"ShipName": "\xa0A b\t\u3000"},
                    {"ShipName": "C"},
                    {"ShipName": None},
                    {},
                ]
            ),
        }
        return frame(rng.choice(bodies), **metadata)

    def make_state_vector() -> list:
        fields = [
            rng.choice([" aB ", "", "c", None]),
            rng.choice(["X1  ", None]),
            "Nowhere",
            1774657477,
            None,
        ]
        fields += [
            rng.choice([103.9, 103.9, 0.0, 7, None]),
            1.25,
            rng.choice([10.005, 1e9, None]),
        ]
        fields += [
            rng.choice([False, False, True, None]),
            1,
            2.5,
            -0.005,
            rng.choice([None, [], [1, 2]]),
        ]
        return [*fields, 3.0, "0700", False, 0, "extra"][
            : rng.choice([0, 7, 17, 17, 18])
        ]

    def make_adsb_payload() -> str:
        states = [make_state_vector() for _ in range(rng.randrange(6))]
        return json.dumps(
            rng.choice([{"time": 1, "states": states}] * 5 + [{"states": None}])
        )

    payloads = [("ais", None, make_ais_payload()) for _ in range(300)] + [
        ("adsb", 200, make_adsb_payload()) for _ in range(60)
    ]
    payloads += [
        (feed, 200, text) for feed in ("ais", "adsb") for text in _CORRUPT_PAYLOADS
    ]
    payloads += [
        (feed, 200, text + suffix)
        for feed, _, text in payloads[290:310]
        for suffix in ("}", " x", ",{}")
    ]
    payloads += [("adsb", status, make_adsb_payload()) for status in (None, 429)]
    return [
        {
            "message_id": message_id,
            "feed": feed,
            "received_at": NOW
            - timedelta(hours=25, seconds=-rng.choice([0, 60, 61, 1800.5, 3600, 7300])),
            "http_status": status,
            "payload": payload,
        }
        for message_id, (feed, status, payload) in enumerate(payloads)
    ]


def _generate_topic_records(rng: random.Random) -> list[dict]:
    def make_payload() -> str | None:
        fields = {
            "mmsi": rng.choice([1, 2, 3, 999, 0, 1234, None]),
            "icao24": rng.choice(["abc", " A ", "", None]),
            "vessel_name": rng.choice([" padded ", None]),
            "latitude": rng.choice([1.5, 1.5, 91, -3.25, 0.0, None]),
            "longitude": rng.choice([103.5, 103.5, 181, 0]),
            "speed_knots": rng.choice([1.005, -2.675, 9999.994, 9999.995, None]),
            "altitude_m": rng.choice([0.125, 99999999.99, 1.5e8, None]),
        }
        return rng.choice([json.dumps(fields)] * 9 + [rng.choice(_CORRUPT_PAYLOADS)])

    return [
        {
            "topic": topic,
            "partition_no": partition,
            "record_offset": 100 * partition + offset,
            "received_at": NOW
            - timedelta(hours=24, seconds=rng.randrange(-400, 400) * 7.5),
            "payload": make_payload(),
        }
        for topic in ("ais.vessels", "adsb.aircraft")
        for partition, count in enumerate([60, 10, 1])
        for offset in range(count)
    ]


def _commits(rng: random.Random) -> list[dict]:
    return [
        {
            "group_id": rng.choice(
                ["vessel-consumer-group", "aircraft-consumer-group", "unwatched"]
            ),
            "topic": rng.choice(["ais.vessels", "adsb.aircraft"]),
            "partition_no": rng.choice([0, 0, 1, 5]),
            "committed_offset": rng.choice([None, *range(0, 200, 17)]),
            "committed_at": NOW
            - timedelta(hours=24, seconds=rng.randrange(-20, 20) * 195),
        }
        for _ in range(200)
    ]


def _generate_tiles() -> list[dict]:
    rng = np.random.default_rng(1)

    def make_scene(
        aoi_id: int, day: str, height: int, width: int, **grid: float
    ) -> list[dict]:
        rows, cols = np.mgrid[:height, :width]
        red = rng.integers(900, 1100, (height, width))
        nir = (2000 + 1300 * np.sin(rows / 7 + int(day)) * np.cos(cols / 11)).astype(
            int
        )
        red[rows > 4 * cols + 20] = nir[rows > 4 * cols + 20] = 0
        red[3:12, 20:30], nir[5:8, 1:3] = 7000 + int(day) % 100, 65535
        return raster_rows(aoi_id, day, "B04", red, **grid) + raster_rows(
            aoi_id, day, "B08", nir, **grid
        )

    # Pixel centres of this grid fall exactly on the first area's corners and edges.
    edge_aligned_grid = {"x0": 103.5 - 1 / 256, "y0": 1.5 + 1 / 256, "step": 1 / 128}
    uniform_band = np.full((40, 50), 1234)
    return [
        *make_scene(1, "20260301", 33, 31, x0=103.503, y0=1.49, step=0.0171),
        *make_scene(1, "20260310", 70, 67, **edge_aligned_grid),
        *make_scene(1, "20260320", 70, 67, x0=103.51, y0=1.5, step=0.0071),
        *make_scene(2, "20260310", 66, 97, x0=103.875, y0=1.375, step=0.0039),
        *make_scene(2, "20260320", 41, 70, x0=103.9013, y0=1.3907, step=0.00517),
        *make_scene(3, "20260310", 3, 4, x0=179.75, y0=24.25, step=0.0611),
        *make_scene(3, "20260320", 150, 260, x0=179.7503, y0=24.2511, step=0.00083),
        *make_scene(4, "20260310", 20, 40, x0=-180.0, y0=24.25, step=0.0061),
        *make_scene(4, "20260320", 1, 1, x0=-100.0, y0=0.0, step=0.01),
        *make_scene(5, "20260301", 17, 17, x0=-2.0, y0=90.0, step=0.013),
        *raster_rows(5, "20260310", "B04", uniform_band)
        + raster_rows(5, "20260310", "B08", uniform_band[:39]),
        *make_scene(5, "20260320", 17, 17, x0=-2.0, y0=90.0, step=0.013),
        *raster_rows(6, "20260310", "B04", uniform_band)
        + raster_rows(6, "20260310", "B08", uniform_band),
        *raster_rows(7, "20260320", "B04", uniform_band[:1]),
        *make_scene(99, "20260310", 16, 33) + make_scene(99, "20260320", 16, 33),
    ]


def product_name(day: str, tile: int) -> str:
    """Build a synthetic product name in the Sentinel-2 style."""
    return f"S2A_MSIL2A_{day}T030000_T{tile}.SAFE"


def _generate_downloads() -> list[dict]:
    rng = np.random.default_rng(2)

    def make_archive(
        download_id: int,
        aoi_id: int,
        day: str,
        hours_ago: int,
        members: list[str],
        *grid,
    ) -> list[dict]:
        name = product_name(day, aoi_id)
        fetched_at = NOW - timedelta(hours=hours_ago)
        images = [
            rng.integers(1, 2000 * (1 + index % 3), (70, 75))
            for index in range(len(members))
        ]
        return download_rows(
            download_id,
            aoi_id,
            f"{name}.zip",
            fetched_at,
            dict(zip(members, images)),
            *grid,
        )

    band_files = ["x_B04_10m.jp2", "x_B08_10m.jp2"]
    mixed_files = [
        "MSK_B04.jp2",
        "x_B04_60m.jp2",
        "x_b08_10m.jp2",
        "x_B04_20m.jp2",
        *band_files,
    ]
    return [
        *make_archive(
            1, 1, "20260325", 90, band_files, 32648, 330_000.0, 168_000.0, 800.0
        ),
        *make_archive(
            2, 1, "20260329", 5, band_files, 32648, 330_000.0, 168_000.0, 800.0
        ),
        *make_archive(
            3, 1, "20260329", 5, mixed_files, 32648, 340_000.0, 160_000.0, 700.0
        ),
        *make_archive(
            4, 3, "20260320", 5, band_files, 32660, 778_000.0, 2_686_000.0, 450.0
        ),
        *make_archive(
            5, 6, "20260329", 5, band_files[1:], 32731, 137_000.0, 10_030_000.0, 900.0
        ),
        *make_archive(
            6, 7, "20260328", 5, band_files, 32732, 555_000.0, 3_405_000.0, 900.0
        ),
        *make_archive(7, 99, "20260329", 5, band_files, 32601, 0.0, 0.0, 900.0),
    ]


def _generate_catalog(rng: random.Random) -> list[dict]:
    def make_product(
        index: int,
        name: str,
        sensed_at,
        lat: float,
        lon: float,
        radius: float,
        **overrides,
    ) -> dict:
        vertices = [
            (lon - radius, lat),
            (lon, lat - radius),
            (min(lon + radius, 180.0), lat),
            (lon, lat + radius),
        ]
        return {
            "product_id": f"p{index:03d}",
            "product_name": name,
            "collection_name": "SENTINEL-2",
            "product_type": "S2MSI2A",
            "content_start": sensed_at,
            "cloud_cover": rng.choice([None, 5.0, 80.0]),
            "footprint": area(0, vertices)["geom"],
            **overrides,
        }

    yesterday = NOW - timedelta(days=1)
    products = [
        make_product(900, product_name("20260329", 1), yesterday, 1.25, 103.6, 0.125),
        make_product(901, product_name("20260320", 3), yesterday, 24.0, 179.0, 0.75),
        make_product(902, product_name("20260329", 6), yesterday, 0.0, 0.0, 3.0),
    ]
    invalid_overrides = [
        {"product_type": None},
        {"collection_name": "sentinel-2"},
        {"footprint": None},
        {"content_start": None},
    ]
    for index in range(50):
        sensed_at = NOW - timedelta(days=rng.choice([0, 2, 2, 9, 30, 31]))
        centre = (rng.choice([0.5, 1.25, 2.0]), rng.choice([103.0, 104.5, 104.75]))
        radius, overrides = rng.choice([0.25, 0.875, 1.0, 2.0]), rng.choice(
            [{}] * 12 + invalid_overrides
        )
        products.append(
            make_product(
                index,
                product_name("20260301", index),
                sensed_at,
                *centre,
                radius,
                **overrides,
            )
        )
    return products + products[::3]


def _generate_files(rng: random.Random) -> list[dict]:
    def make_event_record() -> dict | None:
        fields = {
            "row": rng.choice([0, 16, 224, None]),
            "col": rng.choice([0, 16, 192]),
            "confidence": rng.choice([0.5, 1, None]),
            "detected_at": rng.choice(
                [
                    "2026-03-30T02:00:00+02:00",
                    "2026-03-31T09:00:00.5-04:00",
                    "soon",
                    None,
                ]
            ),
        }
        return rng.choice([fields] * 10 + [{"col": 1}, None])

    contents_by_path = {
        f"{folder}/events/anomalies_20260310_vs_{day}.json": json.dumps(
            [make_event_record() for _ in range(20)], indent=2
        )
        for folder in ("1", "1/deeper", "2", "99")
        for day in ("20260320", "20260231")
    }
    valid_json = contents_by_path["1/events/anomalies_20260310_vs_20260320.json"]
    for index, text in enumerate(
        [
            None,
            "",
            "[]",
            "{}",
            '{"row": 1, "col": 1}',
            valid_json[:-9],
            valid_json + "]",
        ]
    ):
        contents_by_path[f"3/events/anomalies_20260101_vs_2026020{index}.json"] = text
    for name in (
        "anomalies_20260310_vs_20260320.JSON",
        "anomalies_20260310_vs_20260320.json.bak",
    ):
        contents_by_path[f"4/events/{name}"] = valid_json
    image_paths = [
        "1/a_20260310.tif",
        "1/b_2026-03-10.TIFF",
        "1/c_1202603201.tiff",
        "1/20260301/d.TIF",
        "1/é.tif",
    ]
    image_paths += [
        "2/only.tif",
        "3/x_20260320.Tif",
        "3/x_20260320.tif.xml",
        "5/20260310_20260320.tif",
    ]
    files = [
        {
            "file_path": path,
            "aoi_id": int(path.split("/")[0]),
            "modified_at": NOW,
            "size_bytes": 1,
            "file_text": text,
        }
        for path, text in {**contents_by_path, **dict.fromkeys(image_paths)}.items()
    ]
    return files + files[::2]


def _generate_weights() -> list[dict]:
    rng = np.random.default_rng(3)
    shapes = {"conv1": (16, 1, 3, 3), "conv2": (32, 16, 3, 3), "conv3": (64, 32, 3, 3)}
    shapes |= {"dense1": (128, 1024), "dense2": (1, 128)}
    return [
        {
            "tensor_name": f"{layer}.{param_name}",
            "shape": list(dimensions),
            "weights": rng.normal(0, np.sqrt(2 / np.prod(shape[1:])), dimensions)
            .ravel()
            .tolist(),
        }
        for layer, shape in shapes.items()
        for param_name, dimensions in (("weight", shape), ("bias", shape[:1]))
    ]
