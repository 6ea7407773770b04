"""Readers for a data folder's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tideglass.sources.archive import TileArchive
from tideglass.sources.folders import Folder
from tideglass.sources.schemas import TABLES, to_ddl, create_empty_df
from tideglass.sources.warehouse import EventWarehouse

_STORES = {"anomaly_events": EventWarehouse, "band_tiles": TileArchive}
_UNLIMITED_FILE_AGE = "365000d"
_BYTES_PER_CORE = 128 << 20


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a stream.

    With ``interval_seconds``, the stream polls until stopped; otherwise it processes the available
    data and terminates. Micro-batches are limited by ``max_files`` if set, or else by ``max_bytes``.
    """

    interval_seconds: float | None = None
    max_files: int | None = None
    max_bytes: int = 64 << 30

    def source_options(self) -> dict[str, int | str]:
        """Return file source options, overriding Spark's default of skipping files over a week old."""
        if self.max_files:
            return {
                "maxFileAge": _UNLIMITED_FILE_AGE,
                "maxFilesPerTrigger": self.max_files,
            }
        return {"maxFileAge": _UNLIMITED_FILE_AGE, "maxBytesPerTrigger": self.max_bytes}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. With ``missing_ok``, a missing table is read as empty.

    The event and tile tables may also be backed by the warehouse and archive that the jobs maintain.
    """
    path = table_path(data_dir, name)
    schema = to_ddl(TABLES[name])
    if name in _STORES and not (store := _STORES[name](spark, path)).is_empty():
        return store.read()
    if missing_ok and not Folder(spark, path).holds("."):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_tiles(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Read the current raster blocks from ``archive_dir`` if given, otherwise read ``band_tiles``."""
    if archive_dir:
        return TileArchive(spark, archive_dir).read()
    return read_table(spark, data_dir, "band_tiles")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Read a table as a stream, starting from its first file."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(
        **trigger.source_options()
    )
    return reader.parquet(pattern, recursiveFileLookup=True)


def stream_feed(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream the raw feed messages, repartitioned for parsing if needed."""
    messages = stream_table(spark, data_dir, "feed_messages", trigger)
    return repartition_if_small(
        messages, table_path(data_dir, "feed_messages"), "message_id"
    )


def repartition_if_small(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Repartition a stream by ``keys`` only if its input at ``path`` is too small to use all cores."""
    spark = df.sparkSession
    is_large_enough = (
        Folder(spark, path).size()
        >= _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return df if is_large_enough else df.repartition(*keys)
