"""Parse the raw vessel feed, which contains one AIS frame per message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from tideglass.functions.text import parse_json_strict, strip
from tideglass.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    parse_zoned_time,
    slot,
    slot_start,
)
from tideglass.operators.core.quantiles import exact_percentiles
from tideglass.operators.core.rejects import REJECT_REASON, with_reject_reason
from tideglass.operators.core.staging import materialize
from tideglass.operators.feeds.records import is_position_missing

SOURCE = "aisstream"

# Message types that report a position, in order of preference.
REPORT_KINDS = (
    "PositionReport",
    "StandardClassBPositionReport",
    "ExtendedClassBPositionReport",
)

# The variant distinguishes a null name from a missing one; the map lets us detect empty reports.
_FRAME_SCHEMA = f"""struct<
    MetaData struct<
        MMSI bigint, ShipName variant, latitude double, longitude double, time_utc string
    >,
    Message struct<{", ".join(f"{kind} map<string, variant>" for kind in REPORT_KINDS)}>
>"""


def parse_frames(messages: DataFrame) -> DataFrame:
    """Parse each vessel message into a normalized record, with a reject reason if it is invalid."""
    meta = col("_frame.MetaData")
    body = col("_frame.Message")
    reports = [when(size(body[kind]) > 0, body[kind]) for kind in REPORT_KINDS]
    frames = (
        messages.filter(col("feed") == "ais")
        .withColumn("_frame", parse_json_strict("payload", _FRAME_SCHEMA))
        .withColumn("_report", coalesce(*reports))
    )
    report = col("_report")
    reject_rules = {
        "bad_json": isnull("_frame"),
        "no_report": report.isNull(),
        "null_name": is_variant_null(meta.ShipName),
        "no_mmsi": zeroifnull(meta.MMSI) == 0,
    }
    return with_reject_reason(frames, reject_rules).select(
        "message_id",
        "received_at",
        "payload",
        meta.MMSI.alias("mmsi"),
        strip(coalesce(meta.ShipName.try_cast("string"), lit(""))).alias("vessel_name"),
        meta.latitude.alias("latitude"),
        meta.longitude.alias("longitude"),
        report["Sog"].alias("speed_knots"),
        report["TrueHeading"].alias("heading"),
        report["Cog"].alias("course"),
        report["NavigationalStatus"].try_cast("int").alias("nav_status"),
        parse_zoned_time(meta.time_utc).alias("event_time"),
        lit(SOURCE).alias("source"),
        REJECT_REASON,
    )


def vessel_records(messages: DataFrame) -> DataFrame:
    """Convert frames to vessel topic records. Unparseable times fall back to ``received_at``."""
    return parse_frames(messages).withColumns(
        {
            "speed_knots": col("speed_knots").try_cast("double"),
            "heading": col("heading").try_cast("int"),
            "course": col("course").try_cast("double"),
            "event_time": coalesce("event_time", "received_at"),
        }
    )


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Label each vessel message 'ok' or with its reject reason, keeping only rejected payloads."""
    is_rejected = isnotnull(REJECT_REASON)
    return with_reject_reason(
        parse_frames(messages), {"no_position": is_position_missing()}
    ).select(
        "message_id",
        "received_at",
        coalesce(REJECT_REASON, lit("ok")).alias("outcome"),
        when(is_rejected, col("payload")).alias("payload"),
    )


def hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the hourly count and share of each outcome from :func:`message_outcomes`."""
    counts = (
        _with_hour(outcomes)
        .groupBy("hour_start", "outcome")
        .agg(count("*").alias("messages"))
    )
    return counts.withColumn(
        "share", expr("messages / sum(messages) OVER (PARTITION BY hour_start)")
    )


def reporting_delay(messages: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Compute hourly delay statistics (event time to receipt) for parseable vessel messages."""
    frames = parse_frames(messages).filter(~col(REJECT_REASON).eqNullSafe("bad_json"))
    delay = elapsed("event_time", "received_at", SECOND)
    delays = materialize(_with_hour(frames).select("hour_start", delay.alias("delay")))
    counts = delays.groupBy("hour_start").agg(
        count("*").alias("messages"),
        count_if(isnull("delay")).alias("untimed"),
        count_if(col("delay") > late_seconds).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )
    # Log-scale bins are narrow for typical delays and keep the bin count low for outliers.
    binned = delays.dropna().select(
        "hour_start",
        floor(asinh("delay") * 256).alias("bin"),
        array("delay").alias("values"),
    )
    fractions = {"median_delay_s": 0.5, "p95_delay_s": 0.95}
    percentiles = exact_percentiles(binned, ["hour_start"], fractions)
    return counts.join(percentiles, "hour_start", "left").select(
        "hour_start", "messages", "untimed", "late", *fractions, "max_delay_s"
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", slot_start(slot("received_at", HOUR), HOUR))
