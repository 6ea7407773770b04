"""Queries on the event warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tideglass.operators.events import reports
from tideglass.sources.tables import read_table


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the change event warehouse."""
    return reports.summarize(read_table(spark, data_dir, "anomaly_events"))


def top_anomaly_events(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the change events with the highest confidence."""
    return reports.top_events(read_table(spark, data_dir, "anomaly_events"), limit)


def anomaly_feed(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.45,
    limit: int | None = None,
) -> DataFrame:
    """Return events at or above ``min_confidence`` as a typed, fully ranked feed."""
    return reports.ranked_feed(
        read_table(spark, data_dir, "anomaly_events"), min_confidence, limit
    )


def recurring_anomaly_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patch locations that were flagged repeatedly."""
    return reports.recurring_patches(read_table(spark, data_dir, "anomaly_events"))
