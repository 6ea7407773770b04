"""Generate text assessments of correlated events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, when

from tideglass.functions.labels import classify_by_threshold
from tideglass.functions.text import counted, format_fixed_point
from tideglass.functions.times import display_date, format_utc

# Lower bounds of each class for mean NDVI change, CNN score and nearby asset count.
_MAGNITUDE_THRESHOLDS = {"significant": 0.35, "moderate": 0.20}
_RELIABILITY_THRESHOLDS = {"high": 0.95, "moderate": 0.80}
_ACTIVITY_THRESHOLDS = {"elevated": 3, "present": 1}

_INTERPRETATIONS = {
    "elevated": "Activity is elevated, so the change may be tied to work going on at the site.",
    "present": "Activity is present but light; it may or may not have to do with the change.",
    "none": "With none of the tracked traffic close by, the finding rests on the imagery alone.",
}
_NEXT_STEPS = {
    "URGENT": "Imagery and traffic both point here; take it ahead of the queue.",
    "HIGH": "Take it up within the current shift.",
    "MEDIUM": "Compare it with the next scene when that arrives.",
    "LOW": "Keep it on file in case it recurs.",
}

_ASSESSMENT_TEMPLATE = """Assessment of %s (confidence %s)
Change: The vegetation index shows a %s shift (mean delta %s). \
The patch network backs this with %s reliability (score %s).
Collection window: %s to %s.
Movement: %s
Interpretation: %s
Priority: %s. %s
Please have an analyst review this event."""


def _label_to_sentence(label_col: str, sentences: Mapping[str, str]) -> Column:
    return coalesce(
        *[when(col(label_col) == key, text) for key, text in sentences.items()]
    )


def _format_score(name: str) -> Column:
    return coalesce(format_fixed_point(name, 3), lit("not recorded"))


def _describe_movement(radius_km: float) -> Column:
    asset_counts_text = concat_ws(
        " and ",
        counted("nearby_vessels", "vessel", "vessels"),
        counted("nearby_aircraft", "aircraft", "aircraft"),
    )
    activity_text = format_string(
        f"%s within {radius_km:g} km; closest at %s km, last heard %s UTC.",
        asset_counts_text,
        format_fixed_point("nearest_km", 1),
        format_utc("last_activity"),
    )
    no_activity_text = f"No vessels or aircraft are within {radius_km:g} km."
    return when(col("activity") == "none", no_activity_text).otherwise(activity_text)


def assess_events(correlated: DataFrame, radius_km: float) -> DataFrame:
    """Classify each correlated event by magnitude, reliability and activity, and add a text assessment."""
    nearby_count = col("nearby_vessels") + col("nearby_aircraft")
    classes = {
        "magnitude": classify_by_threshold("mean_delta", _MAGNITUDE_THRESHOLDS, "low"),
        "reliability": classify_by_threshold(
            "cnn_score", _RELIABILITY_THRESHOLDS, "lower"
        ),
        "activity": classify_by_threshold(nearby_count, _ACTIVITY_THRESHOLDS, "none"),
    }
    text = format_string(
        _ASSESSMENT_TEMPLATE,
        "anomaly_id",
        _format_score("confidence"),
        "magnitude",
        _format_score("mean_delta"),
        "reliability",
        _format_score("cnn_score"),
        display_date("date_old"),
        display_date("date_new"),
        _describe_movement(radius_km),
        _label_to_sentence("activity", _INTERPRETATIONS),
        "priority",
        _label_to_sentence("priority", _NEXT_STEPS),
    )
    return correlated.withColumns(classes).select(
        "id", "anomaly_id", "priority", *classes, text.alias("assessment")
    )
