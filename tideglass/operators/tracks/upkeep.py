"""Deduplication and position updates for the stored vessel tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, min_by

from tideglass.operators.core.ranking import last_per_key
from tideglass.operators.feeds.records import is_position_missing

POSITION_COLUMNS = ("mmsi", "vessel_name", "latitude", "longitude", "received_at")


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate pings on all columns except ``id`` and ``created_at``, keeping the lowest id."""
    dedup_keys = [name for name in pings.columns if name not in ("id", "created_at")]
    aggregations = F.min("id").alias("id"), min_by("created_at", "id").alias(
        "created_at"
    )
    return pings.groupBy(*dedup_keys).agg(*aggregations).select(*pings.columns)


def get_position_updates(records: DataFrame) -> DataFrame:
    """Return each vessel's latest position from parsed topic records."""
    offset_columns = ["partition_no", "record_offset"]
    valid_records = records.filter(isnotnull("mmsi") & ~is_position_missing()).select(
        *POSITION_COLUMNS, *offset_columns
    )
    return last_per_key(
        valid_records, ["mmsi"], ["received_at", *offset_columns]
    ).select(*POSITION_COLUMNS)
