"""Parse the raw aircraft feed, where each poll returns a snapshot of ADS-B state vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from tideglass.functions.text import parse_json_strict, strip
from tideglass.functions.times import from_epoch_seconds
from tideglass.operators.core.rejects import (
    REJECT_REASON,
    filter_accepted,
    with_reject_reason,
)
from tideglass.operators.feeds.records import AIRCRAFT

SOURCE = "opensky"
POLL_SECONDS = 30.0

# State vector fields, in the order the API returns them.
STATE_VECTOR = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "timestamp",
    "last_contact": "timestamp",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}

_SNAPSHOT_SCHEMA = "struct<states array<array<variant>>>"


def _entry(name: str) -> Column:
    return get("_vector", list(STATE_VECTOR).index(name))


def _cast_state_field(name: str) -> Column:
    if STATE_VECTOR[name] == "timestamp":
        return from_epoch_seconds(_entry(name).try_cast("bigint")).alias(name)
    return _entry(name).try_cast(STATE_VECTOR[name]).alias(name)


def _explode_polls(messages: DataFrame) -> DataFrame:
    """Return one row per state vector, and one rejected row per failed or malformed poll."""
    polls = messages.filter(col("feed") == "adsb").withColumn(
        "_snapshot", parse_json_strict("payload", _SNAPSHOT_SCHEMA)
    )
    reject_rules = {
        "failed_poll": ~col("http_status").eqNullSafe(200),
        "bad_json": isnull("_snapshot"),
    }
    is_valid = isnull(REJECT_REASON)
    return (
        with_reject_reason(polls, reject_rules)
        .withColumn("payload", when(~is_valid, col("payload")))
        .select(
            "message_id",
            posexplode_outer(when(is_valid, col("_snapshot.states"))).alias(
                "state_no", "_vector"
            ),
            "received_at",
            "payload",
            REJECT_REASON,
        )
        .filter(~is_valid | isnotnull("state_no"))
    )


def state_vectors(messages: DataFrame) -> DataFrame:
    """Return all state vectors from successful polls as typed columns, without further filtering."""
    vectors = filter_accepted(_explode_polls(messages))
    return vectors.select(
        "message_id", "state_no", *map(_cast_state_field, STATE_VECTOR)
    )


def parse_polls(messages: DataFrame) -> DataFrame:
    """Normalize each state vector, accepting only airborne aircraft with an id and a position."""
    records = _explode_polls(messages).select(
        "message_id",
        "state_no",
        "received_at",
        coalesce("payload", to_json("_vector")).alias("payload"),
        strip(_cast_state_field("icao24")).alias("icao24"),
        strip(coalesce(_cast_state_field("callsign"), lit(""))).alias("callsign"),
        *map(_cast_state_field, ("origin_country", "latitude", "longitude")),
        _entry("baro_altitude").alias("altitude_m"),
        _entry("velocity").alias("velocity_ms"),
        _entry("true_track").alias("heading"),
        _entry("vertical_rate").alias("vertical_rate"),
        *map(_cast_state_field, ("on_ground", "squawk")),
        col("received_at").alias("event_time"),
        lit(SOURCE).alias("source"),
        REJECT_REASON,
    )
    reject_rules = {
        "no_sender": isnull("icao24"),
        "no_position": isnull("latitude") | isnull("longitude"),
        "on_ground": col("on_ground"),
    }
    return with_reject_reason(records, reject_rules)


def aircraft_records(messages: DataFrame) -> DataFrame:
    """Convert state vectors to records for the aircraft topic."""
    double_columns = {name: col(name).try_cast("double") for name in AIRCRAFT.measures}
    return parse_polls(messages).withColumns(double_columns)
