"""Maintenance jobs for the stored vessel tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tideglass.functions.times import utc_date
from tideglass.operators.core.merging import init_merge_target, is_upserted, merge_newer
from tideglass.operators.feeds.records import VESSELS, parse_topic
from tideglass.operators.tracks import upkeep
from tideglass.operators.tracks.positions import get_latest_pings
from tideglass.session import resolve_output_dir
from tideglass.sources.folders import Folder, Versions, replace_partitions
from tideglass.sources.schemas import RECEIVED_DATE, VESSEL_TRACKS
from tideglass.sources.tables import read_table, read_tables


def track_table_compaction(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    dates: tuple[date, ...] = (),
) -> DataFrame:
    """Deduplicate the vessel track table and rewrite it partitioned by date.

    If ``dates`` is set, only those partitions are rewritten. Returns daily statistics before and
    after. Files are sorted by vessel and time to allow data skipping when reading one vessel.

    A streaming sink is rejected as the target: it is partitioned by batch, and downstream streams
    track its files by name. Compact it into a different directory.
    """
    table_dir = resolve_output_dir(spark, table_dir, "vessel_tracks")
    target = Folder(spark, table_dir)
    incompatible_layout_globs = ("_checkpoint", f"{RECEIVED_DATE}=*/*=*", "*.parquet")
    if any(map(target.find, incompatible_layout_globs)):
        raise ValueError(
            f"{table_dir} holds a table of another layout; compact into a new folder"
        )

    date_col = col(RECEIVED_DATE)
    date_filter = date_col.isin(*dates) if dates else lit(True)
    pings = read_table(spark, data_dir, "vessel_tracks")
    if RECEIVED_DATE not in pings.columns:
        pings = pings.withColumn(RECEIVED_DATE, utc_date("received_at"))
    pings = pings.select(*VESSEL_TRACKS, date_col).filter(date_filter)

    deduplicated = upkeep.deduplicate_pings(pings).sortWithinPartitions(
        date_col, "mmsi", "received_at"
    )
    replace_partitions(deduplicated, table_dir, RECEIVED_DATE)

    compacted = spark.read.schema(pings.schema).parquet(table_dir).filter(date_filter)
    stats_after = compacted.groupBy(date_col).agg(
        count("*").alias("rows_after"),
        count_distinct("mmsi").alias("vessels"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return (
        pings.groupBy(date_col)
        .agg(count("*").alias("rows_before"))
        .join(stats_after, RECEIVED_DATE)
    )


def latest_position_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert records from the vessel topic into a table of each vessel's latest position.

    If the table doesn't exist, it is initialized from the track table. A merge with no inserts or
    updates leaves the table unchanged.
    """
    pings, records = read_tables(spark, data_dir, "vessel_tracks", "topic_records")
    table = Versions(spark, resolve_output_dir(spark, table_dir, "latest_positions"))
    target = table.latest_or_start(
        init_merge_target(get_latest_pings(pings, ["mmsi"], upkeep.POSITION_COLUMNS))
    )
    updates = upkeep.get_position_updates(parse_topic(records, VESSELS))
    return table.replace_if_any(
        merge_newer(target, updates, ["mmsi"], "received_at"), is_upserted()
    )
