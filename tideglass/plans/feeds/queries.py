"""Queries for feed diagnostics and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideglass.operators.core.staging import materialize
from tideglass.operators.feeds import adsb, ais, lag
from tideglass.session import resolve_output_dir
from tideglass.sources.folders import report
from tideglass.sources.tables import read_table, read_tables


def adsb_state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 17 typed fields of every polled state vector, including ground traffic."""
    return adsb.state_vectors(read_table(spark, data_dir, "feed_messages"))


def ais_message_outcomes(
    spark: SparkSession, data_dir: str, reject_dir: str | None = None
) -> DataFrame:
    """Count vessel message outcomes by hour and write dropped messages to a reject table."""
    outcomes = materialize(
        ais.message_outcomes(read_table(spark, data_dir, "feed_messages"))
    )
    dropped = outcomes.filter(col("outcome") != "ok")
    report(
        dropped,
        resolve_output_dir(spark, reject_dir, "dropped_messages"),
        "Dropped vessel messages",
    )
    return ais.hourly_outcomes(outcomes)


def ais_reporting_delay(
    spark: SparkSession, data_dir: str, late_seconds: float = 60.0
) -> DataFrame:
    """Summarize the delay between event time and arrival time of vessel messages, per hour."""
    return ais.reporting_delay(
        read_table(spark, data_dir, "feed_messages"), late_seconds
    )


def consumer_lag_report(
    spark: SparkSession,
    data_dir: str,
    monitored: tuple[tuple[str, str], ...] = lag.MONITORED_PAIRS,
) -> DataFrame:
    """Return the lag of each monitored (group, topic) pair, per partition and in total."""
    records, commits = read_tables(spark, data_dir, "topic_records", "offset_commits")
    return lag.lag_report(records, commits, monitored)


def consumer_lag_history(
    spark: SparkSession,
    data_dir: str,
    monitored: tuple[tuple[str, str], ...] = lag.MONITORED_PAIRS,
    check_seconds: int = lag.CHECK_SECONDS,
) -> DataFrame:
    """Return each monitored (group, topic) pair's lag at every check interval over the whole log."""
    records, commits = read_tables(spark, data_dir, "topic_records", "offset_commits")
    return lag.lag_history(records, commits, monitored, check_seconds)
