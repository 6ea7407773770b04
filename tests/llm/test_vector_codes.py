"""Test product quantisation against a brute-force implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, create_map, expr

from tests.llm.corpora import to_multiset
from tests.support import assert_same_table, records
from tideglass.llm.kernels.lloyd import update_assignments
from tideglass.llm.queries import vector_codes
from tideglass.llm.specifications import PRODUCT_CODES
from tideglass.llm.vector_codes import Codebooks, Quantiser, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"
BLANKS = {"label": 7, "embedding": 11}
INVALID_VECTORS = [None, [], [0.5] * 5, [0.5] * 12]
INVALID_VECTORS += [[0.0] * 5 + [invalid] for invalid in (None, math.nan, -math.inf)]


def nearest(point: list[int], entries: list[list[int]]) -> tuple[int, int]:
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), index)
        for index, centroid in enumerate(entries)
    )


def reference_lloyd(
    vectors: list[list[float]], quantiser: Quantiser
) -> tuple[list, list[tuple]]:
    """Return the codebooks and each vector's code and error. Vectors must be sorted by id."""
    sub_dim = len(vectors[0]) // quantiser.parts
    codebooks = []
    results = []
    for start in range(0, len(vectors[0]), sub_dim):
        points = [
            [math.floor(256 * x) for x in vector[start : start + sub_dim]]
            for vector in vectors
        ]
        centroids = points[: quantiser.entries]
        for _ in range(quantiser.rounds):
            assignments = [nearest(point, centroids)[1] for point in points]
            for index in set(assignments):
                cluster = [
                    point for point, code in zip(points, assignments) if code == index
                ]
                centroids[index] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        codebooks.append(centroids)
        results.append([nearest(point, centroids) for point in points])
    per_vector = (zip(*parts) for parts in zip(*results))
    return codebooks, [
        (bytes(codes), sum(distances)) for distances, codes in per_vector
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate vectors on a coarse grid so ties are common, with duplicate rows and a null id."""
    rng = random.Random(13)
    ids = [*range(300), 1, 2, None]
    vector_rows = [(n, [rng.randint(-9, 9) / 512 for _ in range(6)], 1) for n in ids]
    return vector_rows + vector_rows[3:6]


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.floats(0, 1))
def test_incremental_assignment_matches_full_search_including_ties(
    seed, move_probability
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (40, 2))
    centroids = rng.integers(-2, 3, (8, 2))
    distances, codes = np.array([nearest(point, centroids) for point in points]).T
    moved = rng.random(8) < move_probability
    centroids[moved] = rng.integers(-2, 3, (moved.sum(), 2))
    expected_comparisons = np.where(moved[codes], 8, moved.sum())
    assert (
        update_assignments(points, centroids, moved, codes, distances)
        == expected_comparisons
    ).all()
    assert list(zip(distances, codes)) == [
        nearest(point, centroids) for point in points
    ]


@pytest.mark.parametrize("rounds", [0, 2, 7])
def test_codes_and_codebooks_match_brute_force(spark, rows, rounds, as_if_huge):
    quantiser = Quantiser(parts=3, entries=9, rounds=rounds)
    invalid_rows = [(-n, vector, 1) for n, vector in enumerate(INVALID_VECTORS, 1)]
    conflicting_columns = dict.fromkeys(
        ["carried", "codes", "code", "error", "count"], create_map()
    )
    df = spark.createDataFrame(rows + invalid_rows, SCHEMA).withColumns(
        conflicting_columns
    )
    codebooks, encoded_df = compress_vectors(df, quantiser)

    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[0], [math.floor(256 * x) for x in row[1]]

    ids, vectors, _ = zip(*sorted(rows, key=sort_key))
    expected_codebooks, results = reference_lloyd(vectors, quantiser)
    assert codebooks.entries.tolist() == expected_codebooks
    expected = ((vec_id, *result) for vec_id, result in zip(ids, results))
    assert to_multiset(
        encoded_df.select("vec_id", "code", "error").collect()
    ) == to_multiset(expected)
    if rounds == 7:
        assert (
            encoded_df.agg(avg("comparisons")).first()[0] < 0.6 * (rounds + 1) * 3 * 9
        )


def test_small_input_becomes_the_codebook_and_round_trips(spark):
    vectors = [[0.25, -0.5], [1.0, -1 / 1024], [1e30, 0.0]]
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    codebooks, encoded_df = compress_vectors(df, Quantiser(parts=2))
    actual = records(encoded_df.withColumn("decoded", codebooks.decode()), "vec_id")
    clipped = math.isqrt(2**62 - 1) // 2
    assert [row["error"] for row in actual] == [0, 0, 0]
    assert [row["decoded"] for row in actual] == [
        [0.25, -0.5],
        [1, -1 / 256],
        [clipped / 256, 0],
    ]
    assert (
        codebooks.sha256()
        == hashlib.sha256(f"64,256,{clipped},-128,-1,0".encode()).hexdigest()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    codebooks, encoded_df = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert encoded_df.count() == 0 and codebooks.entries.size == 0
    with pytest.raises(ValueError, match="empty"):
        codebooks.encode(spark.createDataFrame(rows, SCHEMA))


def test_saved_codebooks_encode_streaming_vectors_to_nearest_centroids(
    spark, rows, tmp_path
):
    centroids = np.random.default_rng(0).integers(-4, 5, (3, 9, 2))
    Codebooks(centroids, 256).save(spark, f"{tmp_path}/codebooks")
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks")
    invalid_rows = [(-1, vector, 1) for vector in INVALID_VECTORS]
    spark.createDataFrame(rows + invalid_rows, SCHEMA).write.parquet(f"{tmp_path}/new")
    encoded_df = codebooks.encode(
        spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/new"), ["label"]
    )
    writer = encoded_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/codes", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()

    expected = []
    for vec_id, vector, label in rows:
        subvectors = np.floor(256 * np.array(vector)).reshape(3, 2)
        distances, codes = zip(*map(nearest, subvectors, centroids))
        expected.append((vec_id, bytes(codes), int(sum(distances)), label))
    actual_df = spark.read.parquet(f"{tmp_path}/codes")
    assert to_multiset(
        actual_df.select("vec_id", "code", "error", "carried.label").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("size", [3, 256])
def test_null_and_invalid_codes_decode_to_null(spark, size):
    codebooks = Codebooks(np.arange(2 * size).reshape(2, size, 1), 1)
    codes = [None, b"", b"\x01", b"\x01\x02", b"\x00\xff", b"\x00\x00\x00", b"\x02\x00"]
    df = spark.createDataFrame(list(enumerate(codes)), "n int, code binary")
    max_code_vector = [0, 511] if size == 256 else None
    expected = [None, None, None, [1, size + 2], max_code_vector, None, [2, size]]
    for num_partitions in (1, 7):
        decoded_df = df.repartition(num_partitions).withColumn(
            "vector", codebooks.decode()
        )
        assert [row["vector"] for row in records(decoded_df, "n")] == expected


def test_sample_embeddings_with_nulls_match_sql_spec(spark, sample_dir, tmp_path):
    embeddings_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    masked_columns = {
        name: expr(f"if(vec_id % {n} > 0, {name}, null)") for name, n in BLANKS.items()
    }
    embeddings_df.withColumns(masked_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{tmp_path}/embeddings.parquet")
        )
        expected = connection.sql(PRODUCT_CODES).to_arrow_table()
    assert_same_table(vector_codes(spark, str(tmp_path)).toArrow(), expected)
