"""Analyst-facing classifications and display labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    when,
)

from tideglass.functions.columns import ColumnLike, as_column
from tideglass.functions.text import strip
from tideglass.functions.times import parse_compact_date
from tideglass.settings import PRIORITIES

MOVING_KNOTS = 0.5
UNKNOWN = "Unknown"

# Sentinel values that transponders send for missing readings.
SPEED_NOT_AVAILABLE = 102.3
COURSE_NOT_AVAILABLE = 360

# Minimum speed in knots for each band above "docked".
_SPEED_BANDS = {"fast": 12.0, "medium": 5.0, "slow": MOVING_KNOTS}


def classify_by_threshold(
    value: ColumnLike, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose threshold is met; ``default`` for nulls or if none is met."""
    value = as_column(value)
    matches = [
        when(value >= threshold, label) for label, threshold in thresholds.items()
    ]
    return coalesce(*matches, lit(default))


def is_moving(speed: ColumnLike = "speed_knots") -> Column:
    """Return whether a vessel is moving, or null if its speed is null."""
    return as_column(speed) >= MOVING_KNOTS


def speed_band(speed: ColumnLike) -> Column:
    """Classify a speed as 'docked', 'slow', 'medium' or 'fast', or 'unknown' if null."""
    return when(isnull(speed), "unknown").otherwise(
        classify_by_threshold(speed, _SPEED_BANDS, "docked")
    )


def vessel_status(loitering: ColumnLike, speed: ColumnLike) -> Column:
    """Classify a vessel as 'Loitering', 'Moving' or 'Docked', in that order of precedence."""
    status = when(as_column(loitering), "Loitering")
    return status.when(is_moving(speed), "Moving").otherwise("Docked")


def alert_flag(correlated: Column, loitering: Column) -> Column:
    """Return a vessel's pipe-separated alert reasons, or 'Normal' if there are none."""
    reasons = concat_ws(
        " | ", when(correlated, "Correlated"), when(loitering, "Loitering")
    )
    return when(correlated | loitering, reasons).otherwise("Normal")


def or_unknown(text: ColumnLike) -> Column:
    """Replace nulls with 'Unknown'."""
    return coalesce(text, lit(UNKNOWN))


def display_callsign(callsign: ColumnLike = "callsign") -> Column:
    """Return the trimmed callsign, or 'Unknown' if it is null or blank."""
    return or_unknown(nullif(strip(callsign), lit("")))


def priority(confidence: ColumnLike, nearby_asset_count: ColumnLike) -> Column:
    """Assign an event's review priority from its confidence and the number of nearby assets."""
    confidence = as_column(confidence)
    nearby_asset_count = as_column(nearby_asset_count)
    is_high_confidence = confidence >= 0.65
    return (
        when(is_high_confidence & (nearby_asset_count >= 2), "URGENT")
        .when(
            is_high_confidence | ((confidence >= 0.55) & (nearby_asset_count >= 1)),
            "HIGH",
        )
        .when(confidence >= 0.45, "MEDIUM")
        .otherwise("LOW")
    )


def priority_rank(label: ColumnLike = "priority") -> Column:
    """Rank a priority label from 1 (most urgent) to 4 (least urgent)."""
    return array_position(lit(list(PRIORITIES)), as_column(label))


def anomaly_id() -> Column:
    """Build a human-readable event id that is stable across reloads."""
    day = when(parse_compact_date("date_new").isNotNull(), col("date_new")).otherwise(
        "unknown"
    )
    return concat_ws("-", lit("ANO"), day, "row_px", "col_px")
