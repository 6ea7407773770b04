"""Read and write event files: one JSON array per area and compared date pair."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    format_string,
    regexp_replace,
    struct,
    substring_index,
    to_json,
)

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize
from tideglass.operators.events.loading import EVENT_FILE_PATTERN, SCORES
from tideglass.operators.imagery.scenes import PAIR_KEYS
from tideglass.sources.folders import Folder
from tideglass.sources.listing import list_files, with_file_text
from tideglass.sources.named_files import write_named_files

log = logging.getLogger(__name__)

_JSON_OPTIONS = {
    "pretty": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def write_event_files(
    events: DataFrame, compared_pairs: DataFrame, output_dir: str
) -> int:
    """Write ``<aoi_id>/events/anomalies_<old>_vs_<new>.json``, sorted by descending confidence.

    Returns the number of files written. No file is created for a compared pair without events; if
    an earlier run left one, it is overwritten with an empty array so stale events are not loaded.
    """
    position_columns = col("row_px").alias("row"), col("col_px").alias("col")
    event_json = to_json(
        struct(*position_columns, "patch_size", *SCORES, "detected_at"), _JSON_OPTIONS
    )
    file_path = format_string(
        "%d/events/anomalies_%s_vs_%s.json", "aoi_id", "date_old", "date_new"
    )
    pairs_without_events = compared_pairs.select(*PAIR_KEYS).join(
        events.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti"
    )
    chunks = (
        events.withColumn("content", regexp_replace(event_json, "(?m)^", "  "))
        .unionByName(pairs_without_events, allowMissingColumns=True)
        .withColumn("file_path", file_path)
    )
    sort_order = [desc("confidence"), "row_px", "col_px"]
    Folder(events.sparkSession, output_dir).create()
    file_count = write_named_files(
        chunks, output_dir, sort_order, b"[\n", b",\n", b"\n]\n"
    )
    log.info("Wrote %d event files under %s", file_count, output_dir)
    return file_count


def list_event_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the path, modification time and size of each event file without opening it."""
    normalized_path = regexp_replace("file_path", "^(?=events/[^/]*$)", "./")
    files = list_files(spark, input_dir).withColumn("file_path", normalized_path)
    return files.filter(col("file_path").rlike(EVENT_FILE_PATTERN))


def with_aoi_id(files: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``aoi_id`` from each file's top-level directory (area ID or name); null if unresolved."""
    subdir_names = explode(array("aoi_name", col("aoi_id").cast("string"))).alias(
        "subfolder"
    )
    aoi_lookup = (
        areas.select("aoi_id", subdir_names)
        .groupBy("subfolder")
        .agg(F.min("aoi_id").alias("aoi_id"))
    )
    keyed_files = files.withColumn("subfolder", substring_index("file_path", "/", 1))
    aoi_id = coalesce("aoi_id", col("subfolder").try_cast("bigint")).alias("aoi_id")
    return lookup_join(keyed_files, aoi_lookup, ["subfolder"], "left").select(
        *files.columns, aoi_id
    )


def read_event_files(
    spark: SparkSession, input_dir: str, areas: DataFrame
) -> DataFrame:
    """Return one row per event file under ``input_dir``, with its ``aoi_id`` and ``file_text``."""
    return with_file_text(
        with_aoi_id(materialize(list_event_files(spark, input_dir)), areas), input_dir
    )
