"""Summary metrics for each area's dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tideglass.operators.events.reports import NO_DATE, date_span, mean_confidence
from tideglass.operators.tracks.fleet import count_assets_by_area


def summarize_areas(
    areas: DataFrame, assets: DataFrame, correlated: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one summary row per area, including areas with no data.

    Counts reflect the analyst's filters; confidence and dates cover all of the area's ``events``.
    """
    asset_counts = count_assets_by_area(
        assets,
        areas,
        active_vessels=col("kind") == "vessel",
        active_aircraft=col("kind") == "aircraft",
    )
    anomaly_counts = correlated.groupBy("aoi_id").agg(
        count("*").alias("anomalies"),
        count_if(col("priority").isin("URGENT", "HIGH")).alias("high_priority"),
    )
    return (
        areas.select("aoi_id", "aoi_name")
        .join(asset_counts, "aoi_id")
        .join(anomaly_counts, "aoi_id", "left")
        .join(
            events.groupBy("aoi_id").agg(mean_confidence(), *date_span()),
            "aoi_id",
            "left",
        )
        .fillna(0, ["anomalies", "high_priority", "avg_confidence"])
        .fillna(NO_DATE, ["earliest_date", "latest_date"])
    )
