"""Distributed file listing and reading on the executors.

Spark's built-in file sources list on the driver, skip empty files and never reprocess a path.
Here a listing is an ordinary DataFrame, so it can be joined with an earlier one to detect changes
before any file is opened. Like :mod:`named_files`, this module uses Arrow's file systems.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from tideglass.operators.core.arrow import append_columns
from tideglass.operators.core.staging import spread
from tideglass.sources.folders import Folder
from tideglass.sources.named_files import open_file_system

# Metadata used to detect whether a file has changed.
FILE_METADATA_COLUMNS = {
    "file_path": "string",
    "modified_ns": "bigint",
    "size_bytes": "bigint",
}

_ENTRIES_SCHEMA = (
    "file_path string, modified_ns bigint, size_bytes bigint, is_file boolean"
)
_ENTRY_TYPES = pa.string(), pa.int64(), pa.int64(), pa.bool_()
_BYTES_PER_BATCH = 8 << 20
_FILES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``FILE_METADATA_COLUMNS`` of every file under a folder, with relative paths.

    Subfolders are distributed across tasks. A missing folder gives an empty result. The folder is
    listed again each time the DataFrame is evaluated.
    """
    root = Folder(spark, folder).uri()

    def list_entries(path: str, recursive: bool) -> Iterator[tuple]:
        file_system, base = open_file_system(root)
        selector = fs.FileSelector(f"{base}/{path}".rstrip("/"), True, recursive)
        for info in file_system.get_file_info(selector):
            yield info.path[len(base) + 1 :], info.mtime_ns, info.size, info.is_file

    def to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(rows, _FILES_PER_BATCH):
            columns = list(map(pa.array, zip(*chunk), _ENTRY_TYPES))
            yield pa.record_batch(columns, [*FILE_METADATA_COLUMNS, "is_file"])

    def expand_subfolders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            folders = (
                entry["file_path"]
                for entry in batch.to_pylist()
                if not entry["is_file"]
            )
            yield from to_record_batches(
                entry for path in folders for entry in list_entries(path, True)
            )

    def list_top_level(
        seed_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            entry for _ in seed_batches for entry in list_entries("", False)
        )

    top_level = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, _ENTRIES_SCHEMA
    )
    return (
        spread(top_level, "file_path")
        .mapInArrow(expand_subfolders, _ENTRIES_SCHEMA)
        .filter("is_file")
        .drop("is_file")
    )


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Drop markers, checksums, temporary files and other paths that Spark's readers treat as hidden."""
    return files.filter(~col("file_path").rlike(r"(^|/)(\.|_[^/=]*(/|$))"))


def with_file_text(files: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's contents as ``file_text``, or null if it isn't UTF-8 or no longer exists."""
    root = Folder(files.sparkSession, folder).uri()

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = open_file_system(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(batch.column("file_path").to_pylist(), 1):
                contents.append(_read_bytes(file_system, f"{base}/{path}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == batch.num_rows:
                    rows = batch[num_read - len(contents) : num_read]
                    yield append_columns(
                        rows, file_text=pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    binary_df = files.mapInArrow(
        read_files, f"{files.schema.toNullable().toDDL()}, file_text binary"
    )
    return binary_df.withColumn("file_text", try_validate_utf8("file_text"))


def _read_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
