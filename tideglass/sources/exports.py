"""Read Parquet exports whose column names and types differ between files.

Schema merging fails when two files have conflicting types. Instead, the executors read every footer,
files with the same schema are scanned together by Spark's native reader, and each group is then
conformed to the target schema.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tideglass.operators.core.arrow import append_columns
from tideglass.operators.core.staging import materialize, spread
from tideglass.sources.folders import Folder
from tideglass.sources.listing import list_files, filter_visible_files
from tideglass.sources.named_files import open_file_system
from tideglass.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)

ABSENT = "absent"

_INVALID_FINGERPRINT = ""


@dataclass(frozen=True)
class Exports:
    """The ``rows`` from all readable files, and the ``file_path`` of each of the ``bad_files``.

    Each row lists the columns that failed conversion in ``UNREADABLE`` and the columns missing
    from its source file in ``ABSENT``.
    """

    rows: DataFrame
    bad_files: DataFrame


def read_exports(spark: SparkSession, input_dir: str, columns: Columns) -> Exports:
    """Read all files under ``input_dir`` into one schema using :func:`conform_to_schema`.

    A file is reported as bad if it isn't Parquet or has column names that differ only in case.
    """
    root = Folder(spark, input_dir).uri()
    files = materialize(
        _with_schema_fingerprints(
            filter_visible_files(list_files(spark, input_dir)), root
        )
    )

    def normalize_schema(df: DataFrame) -> DataFrame:
        missing_columns = sorted(columns.keys() - {name.lower() for name in df.columns})
        missing_array = lit(missing_columns).cast("array<string>")
        return conform_to_schema(df, columns, name_unreadable=True).withColumn(
            ABSENT, missing_array
        )

    def read_schema_group(fingerprint: str, paths: list[str]) -> DataFrame:
        escaped_paths = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{root}{path}") for path in paths
        ]
        try:
            return spark.read.parquet(*escaped_paths, recursiveFileLookup=True)
        except AnalysisException as error:
            if not str(error.getCondition()).startswith("PARQUET_TYPE"):
                raise
            return _read_with_arrow(
                files.where(F.col("layout") == fingerprint), root, columns
            )

    scans = [read_schema_group(*group) for group in _group_paths_by_schema(files)] or [
        create_empty_df(spark, to_ddl(columns))
    ]
    rows = reduce(lambda acc, df: acc.union(df), map(normalize_schema, scans))
    return Exports(
        rows, files.where(F.col("layout") == _INVALID_FINGERPRINT).select("file_path")
    )


def _read_with_arrow(files: DataFrame, root: str, columns: Columns) -> DataFrame:
    """Read ``columns`` with PyArrow when Spark rejects the schema (e.g. nanosecond timestamps)."""

    def open_parquet(path: str) -> pq.ParquetFile:
        file_system, base_path = open_file_system(root)
        return pq.ParquetFile(f"{base_path}/{path}", filesystem=file_system)

    def coerce_timestamp_field(field: pa.Field) -> pa.Field:
        is_timestamp = pa.types.is_timestamp(field.type)
        return pa.field(
            field.name,
            pa.timestamp("us", field.type.tz) if is_timestamp else field.type,
        )

    with open_parquet(files.first().file_path) as sample_file:
        schema = pa.schema(
            coerce_timestamp_field(f)
            for f in sample_file.schema_arrow
            if f.name.lower() in columns
        )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch.column("file_path").to_pylist()
        ):
            with open_parquet(path) as file:
                for record_batch in file.iter_batches(columns=schema.names):
                    yield record_batch.cast(schema, safe=False)

    return files.mapInArrow(
        read_files, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _with_schema_fingerprints(files: DataFrame, root: str) -> DataFrame:
    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_file_system(root)
        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            fingerprints = [
                _schema_fingerprint(file_system, f"{base_path}/{path}")
                for path in paths
            ]
            yield append_columns(batch, layout=pa.array(fingerprints, pa.string()))

    paths = spread(files.select("file_path"), "file_path")
    return paths.mapInArrow(add_fingerprints, "file_path string, layout string")


def _schema_fingerprint(file_system: fs.FileSystem, path: str) -> str:
    """Hash a Parquet file's column names and their physical and logical types."""
    with file_system.open_input_file(path) as file:
        try:
            parquet = pq.ParquetFile(file)
        except pa.ArrowInvalid:
            return _INVALID_FINGERPRINT
    names = [name.lower() for name in parquet.schema_arrow.names]
    if len(set(names)) < len(names):
        return _INVALID_FINGERPRINT
    column_specs = sorted(
        f"{col.path} {col.physical_type} {col.logical_type}" for col in parquet.schema
    )
    return hashlib.sha256(repr(column_specs).encode()).hexdigest()


def _group_paths_by_schema(files: DataFrame) -> list[tuple[str, list[str]]]:
    """Group paths by schema fingerprint, collapsing each single-schema directory to one path."""

    def get_path_prefix(depth: Column) -> Column:
        return call_function("substring_index", F.col("path"), lit("/"), depth)

    depth = size(split("path", "/"))
    path_prefixes = explode(transform(sequence(lit(1), depth), get_path_prefix))
    rooted_files = files.withColumn("path", concat(lit("/"), "file_path"))
    single_schema_paths = (
        rooted_files.select(path_prefixes.alias("path"), "layout")
        .groupBy("path")
        .agg(F.min("layout").alias("layout"), F.max("layout").alias("last"))
        .where(F.col("layout") == F.col("last"))
    )
    parent = when(depth > 1, get_path_prefix(depth - 1)).alias("parent")
    parents = single_schema_paths.select(F.col("path").alias("parent"))
    outermost_paths = single_schema_paths.select("*", parent).join(
        parents, "parent", "left_anti"
    )
    schema_groups = outermost_paths.where(
        F.col("layout") != _INVALID_FINGERPRINT
    ).groupBy("layout")
    return sorted(schema_groups.agg(collect_list("path")).collect())
