"""Test the core operators against brute-force references and check their handling of key skew."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    desc,
    least,
    lit,
    parse_json,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    timestamp_micros,
)

from tests import brute_force
from tests.rows import NOW
from tests.support import records, session_settings, to_sorted_tuples
from tideglass.operators.core.components import connected_components
from tideglass.operators.core.density import neighbour_counts
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.quantiles import exact_percentiles
from tideglass.operators.core.ranking import with_row_number, with_exclusive_running_sum
from tideglass.operators.core.sequences import SLICE, with_slices
from tideglass.operators.core.spatial import nearest_join, radius_join
from tideglass.operators.core.staging import materialize_with_size
from tideglass.session import BROADCAST_BYTES, ROWS_PER_SLICE


def _random_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points clustered at the poles and the antimeridian, plus some scattered globally."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.choice([-1, 1]) * rng.uniform(89.7, 90), rng.uniform(-180, 180)),
        lambda: (
            rng.uniform(69.8, 70.2),
            (rng.uniform(179.3, 180.7) + 180) % 360 - 180,
        ),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


POINTS = [*_random_points(150, 1), (90.0, 0.0), (70.0, 180.0), (70.1, -180.0)]
CENTRES = [*_random_points(40, 2), (-90.0, 180.0)]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        [(n, *coords) for n, coords in enumerate(POINTS)],
        ["point", "latitude", "longitude"],
    )


@pytest.fixture
def centres(spark):
    return spark.createDataFrame(CENTRES, ["lat", "lon"])


@pytest.mark.parametrize("radius_km", [3, 20, 900, 25_000])
def test_radius_join_finds_each_pair_once(points, centres, radius_km):
    expected = [
        (*centre, point_id)
        for centre in CENTRES
        for point_id, point in enumerate(POINTS)
        if brute_force.distance_km(centre, point) <= radius_km
    ]
    assert to_sorted_tuples(
        radius_join(points, centres, radius_km), "lat", "lon", "point"
    ) == sorted(expected)


@pytest.mark.parametrize("available", [2, len(POINTS)])
def test_nearest_join_finds_neighbours_at_any_distance(points, centres, available):
    def get_nearest_ids(centre):
        return sorted(
            range(available), key=lambda n: brute_force.distance_km(centre, POINTS[n])
        )[:3]

    actual_df = nearest_join(
        points.filter(col("point") < available), centres, 3, ["point"]
    )
    expected = [
        (*centre, rank, n)
        for centre in CENTRES
        for rank, n in enumerate(get_nearest_ids(centre), 1)
    ]
    assert to_sorted_tuples(
        actual_df, "lat", "lon", "nearness_rank", "point"
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_slice", [20, 5000])
def test_neighbour_counts_for_dense_cluster_across_antimeridian(spark, rows_per_slice):
    rng = random.Random(3)
    cluster = [
        (rng.gauss(10, 0.006), (rng.gauss(180, 0.006) + 180) % 360 - 180)
        for _ in range(220)
    ]
    cluster += cluster[:20]
    expected = Counter(
        (a, b % 3)
        for a, b in np.ndindex(240, 240)
        if brute_force.distance_km(cluster[a], cluster[b]) <= 1.5
    )
    df = spark.createDataFrame(
        [(n, n % 3, *coords) for n, coords in enumerate(cluster)],
        ["point_id", "label", "lat", "lon"],
    )
    with session_settings(spark, {ROWS_PER_SLICE: str(rows_per_slice)}):
        counts = to_sorted_tuples(
            neighbour_counts(df, 1.5), "point_id", "label", "neighbours"
        )
    assert {(point, label): count for point, label, count in counts} == expected


def test_connected_components_of_chain_ring_and_star_graphs(spark, as_if_huge):
    nodes = random.Random(4).sample(range(-5000, 5000), 330)
    chain = nodes[:200]
    ring = nodes[200:250]
    star = nodes[250:328]
    pair = nodes[328:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *[(star[0], n) for n in star],
        tuple(pair),
    ]
    groups = connected_components(spark.createDataFrame(edges * 2, ["a", "b"])).groupBy(
        "component"
    )
    actual = to_sorted_tuples(
        groups.agg(sort_array(collect_list("node")).alias("nodes")), "nodes"
    )
    assert actual == sorted((sorted(members),) for members in (chain, ring, star, pair))


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_huge):
    df = spark.range(900).select("id", least(col("id") % 6, lit(2)).alias("key"))
    actual = records(
        with_row_number(df, ["key"], [desc("id")], "place"), "key", "place"
    )
    for key in range(3):
        ids = [n for n in reversed(range(900)) if min(n % 6, 2) == key]
        assert [
            (row["place"], row["id"]) for row in actual if row["key"] == key
        ] == list(enumerate(ids, 1))


def test_exact_percentiles_interpolate_across_bins(spark):
    samples = {
        1: [4.0],
        2: [-3.0, 50.0],
        3: [1.0] * 9 + [9.5],
        4: np.random.default_rng(5).normal(size=101).tolist(),
    }
    rows = [
        (key, int(value // 1), [value])
        for key, values in samples.items()
        for value in values
    ]
    actual_df = exact_percentiles(
        spark.createDataFrame(rows, ["key", "bin", "values"]),
        ["key"],
        {"a": 0.5, "b": 0.95},
    )
    for key, median, p95 in to_sorted_tuples(actual_df, "key", "a", "b"):
        assert [median, p95] == pytest.approx(np.percentile(samples.pop(key), [50, 95]))
    assert not samples


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10)
    lookup_df = spark.range(10).withColumn("texts", array(repeat(lit("x"), 1000)))
    size_bytes = materialize_with_size(lookup_df)[1]
    assert 10_000 < size_bytes < 11_000
    for threshold, operator in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        with session_settings(spark, {BROADCAST_BYTES: str(threshold)}):
            plan = (
                lookup_join(df, lookup_df, ["id"])
                ._jdf.queryExecution()
                .sparkPlan()
                .toString()
            )
        assert operator in plan.splitlines()[1]


def test_skewed_join_key_is_distributed_across_all_partitions(spark, as_if_huge):
    df = spark.range(3000).withColumn("key", lit(1))
    lookup_df = spark.range(5).toDF("key")
    partition_sizes_df = (
        lookup_join(df, lookup_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    counts = [count for (count,) in to_sorted_tuples(partition_sizes_df, "count")]
    assert sum(counts) == 3000 and len(counts) == 3


@pytest.mark.parametrize("seconds_apart", [40, 0])
def test_skewed_key_is_sliced_despite_duplicate_and_outlier_timestamps(
    spark, seconds_apart
):
    timestamps = [NOW - timedelta(seconds=seconds_apart * n + 1) for n in range(2000)]
    pings = [(1, ts) for ts in timestamps] + [
        (1, NOW - timedelta(days=20_000)),
        (2, NOW),
    ]
    pings_df = spark.createDataFrame(
        [(n, *ping) for n, ping in enumerate(pings)], ["id", "mmsi", "received_at"]
    )
    with session_settings(spark, {ROWS_PER_SLICE: "100"}):
        slice_sizes_df = with_slices(pings_df, "mmsi").groupBy("mmsi", SLICE).count()
    slices = to_sorted_tuples(slice_sizes_df, "mmsi", SLICE, "count")
    assert max(count for _, _, count in slices) <= 110
    assert slices[-1] == (2, None, 1)


def test_bursts_at_multiple_timestamps_are_all_sliced(spark):
    timestamp = timestamp_micros(col("id") % 2 * 3_600_000_000 + col("id") % 3)
    pings_df = spark.range(20_000).withColumns(
        {"mmsi": lit(1), "received_at": timestamp}
    )
    with session_settings(spark, {ROWS_PER_SLICE: "500"}):
        sizes = to_sorted_tuples(
            with_slices(pings_df, "mmsi").groupBy(SLICE).count(), "count"
        )
    assert max(sizes) == (500,) and sum(count for (count,) in sizes) == 20_000


def test_running_sum_continues_across_partitions_of_skewed_key(spark, as_if_huge):
    rows = [(int(n % 10 > 0), n, n % 7) for n in range(300)]
    df = spark.createDataFrame(rows, "key int, place int, amount int")
    actual_df = with_exclusive_running_sum(df, ["key"], ["place"], "amount", "before")
    assert to_sorted_tuples(actual_df, "place", "before") == [
        (index, sum(row[2] for row in rows[:index] if row[0] == key))
        for key, index, _ in rows
    ]


def test_salted_join_supports_unhashable_columns(spark, as_if_huge):
    struct_col = struct("id", create_map(lit("a"), "id").alias("meta"))
    df = spark.range(60).select(
        lit(1).alias("key"), struct_col.alias("row"), parse_json(lit("1"))
    )
    joined_df = lookup_join(
        df, spark.range(2).select(col("id").cast("int").alias("key")), ["key"]
    )
    actual = joined_df.select("row.meta.a", spark_partition_id()).collect()
    assert (
        sorted(n for n, _ in actual) == list(range(60))
        and len({partition for _, partition in actual}) > 1
    )
