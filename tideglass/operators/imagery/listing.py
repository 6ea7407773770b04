"""Raster file discovery from the imagery directory listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    substring_index,
    transform,
    translate,
    when,
)

from tideglass.functions.times import parse_compact_date
from tideglass.operators.core.ranking import top_per_key
from tideglass.operators.imagery.scenes import PAIR_KEYS

# Match raster file extensions, and dates at any position in a file name (including overlaps).
_RASTER_FILE_PATTERN = r"\.(tif|tiff|TIF|TIFF)\z"
_FILENAME_DATE_PATTERN = r"(?=(\d{8}|\d{4}-\d\d-\d\d))"


def list_raster_files(listing: DataFrame) -> DataFrame:
    """Return distinct raster files with all candidate yyyyMMdd dates found in their names."""
    filename = substring_index("file_path", "/", -1)
    matches = regexp_extract_all(filename, lit(_FILENAME_DATE_PATTERN))
    dates = array_distinct(transform(matches, lambda text: translate(text, "-", "")))
    return (
        listing.filter(col("file_path").rlike(_RASTER_FILE_PATTERN))
        .select("aoi_id", "file_path", "modified_at", "size_bytes")
        .distinct()
        .withColumn("named_dates", dates)
    )


def select_before_after_files(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Match files to each date pair, using the area's last two by path if neither date matches."""
    files = list_raster_files(listing)
    files_by_date = (
        files.select("aoi_id", "file_path", explode("named_dates").alias("date"))
        .groupBy("aoi_id", "date")
        .agg(F.max("file_path"))
    )
    fallback_files = (
        top_per_key(files, ["aoi_id"], [desc("file_path")], 2, "place")
        .groupBy("aoi_id")
        .agg(F.min("file_path").alias("last_but_one"), F.max("file_path").alias("last"))
    )
    has_valid_dates = (
        parse_compact_date("date_old").isNotNull()
        & parse_compact_date("date_new").isNotNull()
    )
    has_date_match = isnotnull("old_match") | isnotnull("new_match")
    return (
        events.select(*PAIR_KEYS)
        .distinct()
        .filter(has_valid_dates)
        .join(
            files_by_date.toDF("aoi_id", "date_old", "old_match"),
            ["aoi_id", "date_old"],
            "left",
        )
        .join(
            files_by_date.toDF("aoi_id", "date_new", "new_match"),
            ["aoi_id", "date_new"],
            "left",
        )
        .join(fallback_files, "aoi_id", "left")
        .select(
            *PAIR_KEYS,
            when(has_date_match, col("old_match"))
            .otherwise(col("last_but_one"))
            .alias("before_path"),
            when(has_date_match, col("new_match"))
            .otherwise(col("last"))
            .alias("after_path"),
            when(has_date_match, "date")
            .when(isnotnull("last"), "fallback")
            .otherwise("none")
            .alias("picked_by"),
        )
    )
