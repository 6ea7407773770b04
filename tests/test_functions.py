"""Unit tests for column expressions, using hand-picked inputs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.rows import area
from tideglass.functions import geo, labels, polygons, text, times
from tideglass.functions.pixels import ndvi


@pytest.fixture
def check(spark, as_if_huge):
    """Return a helper that checks an expression on columns a and b against {input: expected}."""

    def assert_cases(expression, schema: str, cases: dict) -> None:
        rows = [
            (n, *(args if isinstance(args, tuple) else [args]))
            for n, args in enumerate(cases)
        ]
        actual = (
            spark.createDataFrame(rows, f"n int, {schema}")
            .orderBy("n")
            .select(expression)
            .toArrow()
        )
        assert dict(zip(cases, actual[0].to_pylist())) == cases

    return assert_cases


def test_parse_zoned_time(check):
    timestamp = datetime(2026, 4, 8, 18, 25, tzinfo=timezone.utc)
    cases = {
        "2026-04-08 18:25:00.330991928 +0000 UTC": timestamp.replace(
            microsecond=330991
        ),
        "2026-04-08 18:25:00 +0000 UTC": timestamp,
        "2026-04-08T23:55:00,25+05:30": timestamp.replace(microsecond=250000),
        "2026-04-08T14:25-0400": timestamp,
        "2026-04-08T18:25:00Z": timestamp,
        **dict.fromkeys(
            [
                "2026-04-08T18:25:00",
                "2026-04-08",
                "2026-13-08T18:25:00Z",
                "now",
                "",
                None,
            ]
        ),
    }
    check(times.parse_zoned_time("a"), "a string", cases)


def test_parse_compact_date_rejects_invalid_dates(check):
    invalid_dates = [
        "20260229",
        "2026031",
        "202603011",
        " 20260301",
        "20260301\n",
        "2026-03-01",
        "00000101",
        None,
    ]
    check(
        times.parse_compact_date("a"),
        "a string",
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_parse_json_strict_requires_single_complete_value(check):
    # These inputs are intentionally malformed.
    malformed = [
        '{"x": 1',
        '{"x": 1}}',
        '{"x": 1} y',
        '{"x": 1},{}',
        '{"x": 1},{"x": 2}]',
        '{"x": 1},null] junk',
        "{'x': 1}",
        '[{"x": 1}]',
        "null",
        "",
        None,
    ]
    cases = {
        ' {"x": 1, "y": 2}\n': {"x": 1},
        "{}": {"x": None},
        **dict.fromkeys(malformed),
    }
    check(text.parse_json_strict("a", "struct<x int>"), "a string", cases)
    array_cases = {
        "[1]": [1],
        "[]": [],
        **dict.fromkeys(["[1],[2]]", "[1],null]", "[1", "{}", "1"]),
    }
    check(text.parse_json_strict("a", "array<bigint>"), "a string", array_cases)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip("a"),
        "a string",
        {"\xa0\t a  B\u3000\n": "a  B", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_distances(check):
    one_degree_km = pytest.approx(111.19492664)
    cases = {
        (0.0, 179.5): 0.0,
        (1.0, 179.5): one_degree_km,
        (0.0, -179.5): one_degree_km,
        (0.0, -0.5): pytest.approx(20015.0868),
    }
    check(geo.distance_km(0.0, 179.5, "a", "b"), "a double, b double", cases)


@pytest.mark.parametrize("direction", [1, -1])
def test_boundary_points_are_outside_a_polygon(check, direction):
    ring = area(
        1, [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 2.0), (0.0, 4.0)][::direction]
    )["geom"]
    vertices = array(
        *[
            struct(*[lit(value).alias(axis) for axis, value in point.items()])
            for point in ring
        ]
    )
    inside = [(1.0, 1.0), (2.0, 1.0), (2.0, 3.0), (3.0, 0.5)]
    outside = [
        (0.0, 2.0),
        (2.0, 0.0),
        (2.0, 4.0),
        (2.0, 2.0),
        (3.0, 3.0),
        (3.0, 2.0),
        (4.0, 4.0),
        (2.0, -1.0),
    ]
    cases = dict.fromkeys(inside, True) | dict.fromkeys(outside, False)
    check(
        polygons.strictly_inside(polygons.ring_edges(vertices), "a", "b"),
        "a double, b double",
        cases,
    )


def test_priorities(check):
    cases = {
        (0.65, 2): "URGENT",
        (0.65, 1): "HIGH",
        (0.9, 0): "HIGH",
        (0.55, 1): "HIGH",
        (0.6499, 9): "HIGH",
        (0.55, 0): "MEDIUM",
        (0.45, 9): "MEDIUM",
        (0.4499, 9): "LOW",
    }
    check(labels.priority("a", "b"), "a double, b int", cases)


def test_speed_bands(check):
    cases = {
        None: "unknown",
        0.4: "docked",
        0.5: "slow",
        4.9: "slow",
        5.0: "medium",
        12.0: "fast",
    }
    check(labels.speed_band("a"), "a double", cases)


def test_ndvi(check):
    cases = {(1000, 3000): 0.5, (0, 0): 0.0, (65535, 0): -1.0, (0, 1): 1.0}
    check(ndvi(col("a"), col("b")), "a int, b int", cases)
