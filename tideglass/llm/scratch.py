"""Intermediate tables on shared storage, cleaned up as soon as a job no longer needs them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tideglass.session import resolve_output_dir
from tideglass.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until the next garbage collection, and the disks must hold the shuffle
    output of every step of a job at once. Use this around actions that persist their results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new directory as compressed Parquet and read it back."""
    spark = df.sparkSession
    with releasing_shuffles(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`write_table`, but bucketed so that grouping by ``key`` avoids a shuffle."""
    spark = df.sparkSession
    with _temporary_table_name(spark) as name, releasing_shuffles(spark):
        writer = df.write.options(**_PARQUET_OPTIONS).bucketBy(num_buckets, key)
        writer.saveAsTable(name, format="parquet", path=Folder(spark, path).uri())
        return spark.table(name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`."""
    location = Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Files and DataFrames remain valid after the drop.
    """
    name = f"tideglass_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class ScratchDirectory:
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, name: str):
        self._folder = Folder(spark, resolve_output_dir(spark, None, name))
        self._names: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(".")

    def new_path(self) -> str:
        """Allocate a unique path for a new table."""
        name = uuid.uuid4().hex[:12]
        self._names[path := f"{self._folder.path}/{name}"] = name
        return path

    def table(self, df: DataFrame) -> DataFrame:
        """Write a scratch table. Anything derived from it must be computed before the block exits."""
        return write_table(df, self.new_path())

    def discard(self, path: str) -> None:
        """Delete a table early. ``path`` must have been returned by :meth:`new_path`."""
        self._remove(self._names.pop(path))

    def _remove(self, name: str) -> None:
        file_system, location = self._folder.locate(name)
        file_system.delete(location, True)
