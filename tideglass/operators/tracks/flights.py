"""Sessionize aircraft pings into flights."""

from datetime import timedelta
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideglass.functions.times import micros
from tideglass.operators.core.arrow import values
from tideglass.operators.tracks.spells import EXTENT_SCHEMA, build_partial_sessions

FLIGHT_GAP = timedelta(minutes=10)


class Flight(NamedTuple):
    """A flight session with its altitude range, if known, and its last ping's id and callsign."""

    first_at: int
    last_at: int
    pings: int
    lowest: float | None
    highest: float | None
    id: int
    callsign: str | None

    SCHEMA = (
        f"{EXTENT_SCHEMA}, lowest double, highest double, id bigint, callsign string"
    )

    @staticmethod
    def details(pings: pa.RecordBatch, offsets: np.ndarray) -> list[pa.Array]:
        (altitudes,) = values(pings, "altitude_m")
        altitude_bounds = (
            ufunc.reduceat(altitudes, offsets[:-1]) for ufunc in (np.fmin, np.fmax)
        )
        last_pings = pings.select(["id", "callsign"]).take(offsets[1:] - 1)
        return [
            *(pa.array(bound, from_pandas=True) for bound in altitude_bounds),
            *last_pings.columns,
        ]

    def joined(self, other: Self) -> Self:
        altitudes = {self.lowest, self.highest, other.lowest, other.highest} - {None}
        return max(
            self, other, key=lambda flight: (flight.last_at, flight.id)
        )._replace(
            first_at=self.first_at,
            pings=self.pings + other.pings,
            lowest=min(altitudes, default=None),
            highest=max(altitudes, default=None),
        )


def build_partial_flights(
    pings: DataFrame, max_gap: timedelta = FLIGHT_GAP
) -> DataFrame:
    """Aggregate pings into partial :class:`Flight` sessions keyed by icao24."""
    altitude = col("altitude_m").cast("double")
    flight_inputs = pings.select("icao24", "id", "received_at", "callsign", altitude)
    return build_partial_sessions(flight_inputs, Flight, micros(max_gap), ["icao24"])
