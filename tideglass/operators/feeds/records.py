"""Validate normalized records for the track tables.

Measures remain variants until they are stored, so they are rounded from their exact decimal
representation rather than from the nearest double.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_variant_null, isnotnull, isnull, zeroifnull

from tideglass.functions.text import parse_json_strict
from tideglass.operators.core.rejects import REJECT_REASON, with_reject_reason
from tideglass.sources.schemas import AIRCRAFT_TRACKS, VESSEL_TRACKS, Columns, to_ddl

_STORAGE_GENERATED_COLUMNS = ("id", "received_at", "created_at")


@dataclass(frozen=True)
class TrackKind:
    """Configuration specific to the vessel or aircraft pipeline."""

    topic: str
    consumer_group: str
    sender: str
    table: Columns

    @property
    def fields(self) -> Columns:
        """The track table's columns that a record supplies."""
        return {
            name: data_type
            for name, data_type in self.table.items()
            if name not in _STORAGE_GENERATED_COLUMNS
        }

    @property
    def measures(self) -> Columns:
        """The fields that are stored as decimals."""
        return {
            name: data_type
            for name, data_type in self.table.items()
            if data_type.startswith("decimal")
        }


VESSELS = TrackKind("ais.vessels", "vessel-consumer-group", "mmsi", VESSEL_TRACKS)
AIRCRAFT = TrackKind(
    "adsb.aircraft", "aircraft-consumer-group", "icao24", AIRCRAFT_TRACKS
)


def is_position_missing() -> Column:
    """Check whether a coordinate is null or exactly 0, which receivers send before they have a fix."""
    return (zeroifnull("latitude") == 0) | (zeroifnull("longitude") == 0)


def parse_topic(records: DataFrame, kind: TrackKind) -> DataFrame:
    """Filter records to ``kind.topic`` and parse their JSON payloads into columns."""
    payload_ddl = to_ddl({**kind.fields, **dict.fromkeys(kind.measures, "variant")})
    parsed = records.filter(col("topic") == kind.topic).withColumn(
        "_record", parse_json_strict("payload", f"struct<{payload_ddl}>")
    )
    return with_reject_reason(parsed, {"bad_json": isnull("_record")}).select(
        "partition_no",
        "record_offset",
        "received_at",
        "payload",
        "_record.*",
        REJECT_REASON,
    )


def conform_to_schema(records: DataFrame, kind: TrackKind) -> DataFrame:
    """Cast measures to their storage types, rounding half away from zero, and reject invalid rows."""
    cast_measures = {
        name: col(name).try_cast(data_type) for name, data_type in kind.measures.items()
    }
    cast_failures = [
        isnotnull(name) & ~is_variant_null(name) & value.isNull()
        for name, value in cast_measures.items()
    ]
    reject_rules = {
        "no_sender": isnull(kind.sender),
        "no_position": is_position_missing(),
        "out_of_range": reduce(operator.or_, cast_failures),
    }
    return with_reject_reason(records, reject_rules).withColumns(cast_measures)
