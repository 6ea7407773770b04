"""Tests for area occupancy against a hand-computed example."""

from datetime import timedelta

import pytest

from tests.rows import NOW, add_rows, area, vessel_ping, with_ids
from tests.support import to_sorted_tuples
from tideglass.functions.times import HOUR, MINUTE
from tideglass.operators.tracks.occupancy import max_stay_gap
from tideglass.plans.tracks.queries import area_occupancy


def test_stay_bounds_are_inclusive_and_hourly_occupancy_is_forward_filled(
    spark, tmp_path, as_if_huge
):
    # Vessel 2 leaves at the instant of vessel 3's zero-length stay. Vessel 3 returns exactly 1h later.
    ping_minutes = {1: [30, 80, 130, 180], 2: [0, 45], 3: [45, 45, 105]}
    pings = [
        vessel_ping(mmsi, NOW + m * MINUTE, 1, 1)
        for mmsi, minutes in ping_minutes.items()
        for m in minutes
    ]
    pings.append(vessel_ping(1, NOW + 50 * MINUTE, 9, 9))
    harbour = area(7, [(0, 0), (2, 0), (2, 2), (0, 2)])
    result_df = area_occupancy(
        spark, add_rows(tmp_path, aoi=[harbour], vessel_tracks=with_ids(pings))
    )
    assert to_sorted_tuples(result_df, *result_df.columns) == [
        (7, NOW, 3, 2, 3, NOW + 45 * MINUTE, 1.25),
        (7, NOW + HOUR, 1, 1, 2, NOW + 105 * MINUTE, 1),
        (7, NOW + 2 * HOUR, 0, 0, 1, NOW + 2 * HOUR, 1),
        (7, NOW + 3 * HOUR, 0, 1, 1, NOW + 3 * HOUR, 0),
    ]


def test_max_stay_gap_rejects_zero_duration():
    with pytest.raises(ValueError):
        max_stay_gap(timedelta(0))
