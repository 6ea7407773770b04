"""Summaries and ranked views of the event warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    desc_nulls_last,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    zeroifnull,
)

from tideglass.functions.times import parse_compact_date
from tideglass.operators.core.ranking import with_row_number
from tideglass.operators.events.loading import EVENT_COLUMNS

NO_DATE = "N/A"


def _confidence_order() -> list[Column]:
    return [desc("confidence"), desc_nulls_last("detected_at"), asc("id")]


def mean_confidence() -> Column:
    """Build the ``avg_confidence`` aggregate, defaulting to 0 when there are no values."""
    return zeroifnull(bround(avg("confidence"), 4)).alias("avg_confidence")


def date_span() -> tuple[Column, Column]:
    """Build the ``earliest_date`` and ``latest_date`` aggregates, comparing dates as strings."""
    return (
        coalesce(F.min("date_old"), lit(NO_DATE)).alias("earliest_date"),
        coalesce(F.max("date_new"), lit(NO_DATE)).alias("latest_date"),
    )


def summarize(events: DataFrame) -> DataFrame:
    """Return a single row of summary statistics, even if the warehouse is empty."""
    return events.agg(
        count("*").alias("total_events"),
        mean_confidence(),
        zeroifnull(bround(F.max("confidence"), 4)).alias("top_confidence"),
        count_distinct(concat("date_old", lit("_"), "date_new")).alias("date_pairs"),
        *date_span(),
    )


def top_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-confidence events, breaking ties by most recent detection."""
    top = (
        events.filter(isnotnull("confidence"))
        .orderBy(*_confidence_order())
        .limit(limit)
    )
    rank = row_number().over(Window.orderBy(*_confidence_order()))
    return top.select(rank.alias("event_rank"), "id", *EVENT_COLUMNS)


def ranked_feed(
    events: DataFrame, min_confidence: float, limit: int | None = None
) -> DataFrame:
    """Return events at or above ``min_confidence``, with parsed dates and a gapless ``feed_rank``."""
    filtered = events.filter(col("confidence") >= min_confidence).select(
        "id", *EVENT_COLUMNS
    )
    feed = with_row_number(filtered, [], _confidence_order(), "feed_rank")
    if limit is not None:
        feed = feed.filter(col("feed_rank") <= limit)
    dates = {name: parse_compact_date(name) for name in ("date_old", "date_new")}
    return feed.select("id", "feed_rank", *EVENT_COLUMNS).withColumns(dates)


def recurring_patches(events: DataFrame) -> DataFrame:
    """Return patch locations flagged on at least two distinct dates, ignoring duplicate loads."""
    location_key = ["aoi_id", "patch_size", "row_px", "col_px"]
    detections = (
        events.withColumn("day", parse_compact_date("date_new"))
        .dropna(subset=["row_px", "col_px", "confidence", "day"])
        .filter(col("patch_size") > 0)
        .groupBy(*location_key, "day")
        .agg(F.max("confidence").alias("confidence"))
    )
    previous_date = lag("day").over(Window.partitionBy(*location_key).orderBy("day"))
    return (
        detections.withColumn("pause", datediff("day", previous_date))
        .groupBy(*location_key)
        .agg(
            count("*").alias("detections"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            avg("confidence").alias("avg_confidence"),
            max_by("confidence", "day").alias("last_confidence"),
            F.max("pause").alias("longest_pause_days"),
        )
        .filter(col("detections") >= 2)
    )
