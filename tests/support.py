"""Test helpers for creating Spark sessions, running SQL specifications and comparing results."""

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tideglass.plans.specification import render_specification
from tideglass.session import (
    BROADCAST_BYTES,
    EDGES_PER_TASK,
    ROWS_PER_SLICE,
    build_session,
)
from tideglass.sources.schemas import TABLES

# Force small tables through the large-scale code paths, using a non-UTC session time zone.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    ROWS_PER_SLICE: "5",
    EDGES_PER_TASK: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# A mean of four-decimal scores can fall exactly between two four-decimal values. The rounding
# direction then depends on the order of summation.
_COLUMN_TOLERANCES = {"avg_confidence": 1.01e-4}


def local_session() -> SparkSession:
    """Create a local Spark session tuned for many short jobs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``check(name)`` concurrently for every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently speeds up the
    suite considerably. Each test then blocks only on its own future.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(check, name)
            for name in (item.callspec.params["name"] for item in test_items)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, failing_calls: set[int]
) -> list:
    """Patch a function to raise InterruptedError on the given 1-based calls. Return a call log."""
    original, calls = getattr(target, name), []

    @functools.wraps(original)
    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) in failing_calls:
            raise InterruptedError(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text, without truncating pushed filters."""
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return rows._jdf.queryExecution().sparkPlan().toString()


def rows_scanned(rows: DataFrame) -> int:
    """Run the query and count the rows its Parquet scans output. The plan must have no shuffles."""
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).longMetric("numOutputRows").value()
        for n in range(leaves.size())
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def records(rows: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: [row[name] for name in order]
    )


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row.values()) for row in records(rows.select(*columns))),
        key=_nulls_first_key,
    )


def _nulls_first_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, e, abs_tol) for a, e in pairs
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def assert_same_records(
    actual: Sequence[Mapping], expected: Sequence[Mapping], sort_columns: Sequence[str]
) -> None:
    """Assert that the records match in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = (
        sorted(
            rows, key=lambda row: _nulls_first_key(row[name] for name in sort_columns)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            name
            for name in expected_row
            if not _is_close(
                actual_row[name], expected_row[name], _COLUMN_TOLERANCES.get(name, 1e-9)
            )
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ: got {actual_row}, expected {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and pass :func:`assert_same_records`."""
    assert actual.column_names == expected.column_names
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    assert_same_records(
        actual.to_pylist(), expected.to_pylist(), [f.name for f in sort_fields]
    )


def assert_matches_sql_spec(rows: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the rows match the named SQL specification and return the row count."""
    expected = run_sql(render_specification(name), data_dir)
    assert_same_table(rows.toArrow(), expected)
    return expected.num_rows
