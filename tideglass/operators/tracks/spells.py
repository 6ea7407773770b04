"""Gap-based sessions of a sender's pings, stored as summaries that can be merged in any order.

Times are epoch microseconds. Because any two summaries can be merged, each task pre-aggregates the
pings it reads. This limits skew: even a hot key with a third of all pings reaches its stateful
task as only a few rows per upstream task.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, zeroifnull

from tideglass.functions.geo import is_valid_position
from tideglass.functions.times import DAY, micros
from tideglass.operators.core.arrow import coalesce_batches, group_starts, values
from tideglass.operators.core.hulls import outline

# Coordinates are summed as fixed-point integers so that means don't depend on summation order.
UNITS_PER_DEGREE = 1 << 55

EXTENT_SCHEMA = "first_at bigint, last_at bigint, pings bigint"

_PINGS_PER_BATCH = 1 << 18


class PingSession(Protocol):
    """A named tuple whose fields match its ``SCHEMA``, which begins with ``EXTENT_SCHEMA``."""

    SCHEMA: str
    first_at: int
    last_at: int
    pings: int

    @staticmethod
    def details(
        pings: pa.RecordBatch, offsets: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        """Compute the fields after ``EXTENT_SCHEMA`` for each offset range of the sorted pings."""

    def joined(self, other: Self) -> Self:
        """Merge this session with ``other``, which must not start earlier."""


class LastPingSession(NamedTuple):
    """A session summary that includes its latest ping."""

    first_at: int
    last_at: int
    pings: int
    id: int
    latitude: float
    longitude: float

    SCHEMA = f"{EXTENT_SCHEMA}, id bigint, latitude double, longitude double"

    @staticmethod
    def details(pings: pa.RecordBatch, offsets: np.ndarray) -> list[np.ndarray]:
        return [
            column[offsets[1:] - 1]
            for column in values(pings, "id", "latitude", "longitude")
        ]

    def joined(self, other: Self) -> Self:
        latest = max(self, other, key=lambda session: (session.last_at, session.id))
        return latest._replace(first_at=self.first_at, pings=self.pings + other.pings)


class StaySession(NamedTuple):
    """A session summary with speed and coordinate sums and its positions' hull (``outline``)."""

    first_at: int
    last_at: int
    pings: int
    slow_pings: int
    centiknots: int
    lat_sum: Decimal
    lon_sum: Decimal
    outline: list[float]

    SCHEMA = (
        f"{EXTENT_SCHEMA}, slow_pings bigint, centiknots bigint, lat_sum decimal(38, 0),"
        " lon_sum decimal(38, 0), outline array<double>"
    )

    @staticmethod
    def details(
        pings: pa.RecordBatch, offsets: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        *metrics, lats, lons = values(
            pings, "slow", "centiknots", "latitude", "longitude"
        )
        scaled_coords = (
            np.rint(axis * UNITS_PER_DEGREE).astype(np.int64).astype(object)
            for axis in (lats, lons)
        )
        positions = lats + 1j * lons
        outlines = [
            outline(positions[start:stop]).view(float)
            for start, stop in pairwise(offsets)
        ]
        return [
            *(
                np.add.reduceat(metric, offsets[:-1], dtype=np.int64)
                for metric in metrics
            ),
            *(
                pa.array(np.add.reduceat(axis, offsets[:-1]), pa.decimal128(38))
                for axis in scaled_coords
            ),
            pa.array(outlines),
        ]

    def joined(self, other: Self) -> Self:
        positions = np.array(self.outline + other.outline).view(complex)
        return self._replace(
            last_at=max(self.last_at, other.last_at),
            pings=self.pings + other.pings,
            slow_pings=self.slow_pings + other.slow_pings,
            centiknots=self.centiknots + other.centiknots,
            lat_sum=self.lat_sum + other.lat_sum,
            lon_sum=self.lon_sum + other.lon_sum,
            outline=outline(positions).view(float).tolist(),
        )


def select_stay_inputs(pings: DataFrame, max_speed_knots: float) -> DataFrame:
    """Select :class:`StaySession` inputs from valid positions. Null speeds become 0 centiknots."""
    return pings.filter(is_valid_position()).select(
        *("mmsi", "id", "received_at", "latitude", "longitude"),
        (col("speed_knots") <= max_speed_knots).eqNullSafe(True).alias("slow"),
        (zeroifnull("speed_knots") * 100).cast("bigint").alias("centiknots"),
    )


def build_partial_sessions(
    pings: DataFrame,
    session_type: type[PingSession],
    max_gap: int,
    keys: Sequence[str] = ("mmsi",),
    period: timedelta = DAY,
) -> DataFrame:
    """Pre-aggregate batch or streaming pings into partial sessions by ``keys``, without a shuffle.

    Pings at most ``max_gap`` apart can share a partial session if in the same UTC ``period``.
    """
    period_micros = micros(period)

    def sessionize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _PINGS_PER_BATCH):
            ordered = batch.sort_by(
                [(name, "ascending") for name in (*keys, "at", "id")]
            )
            (timestamps,), is_start = values(ordered, "at"), group_starts(ordered, keys)
            is_start[1:] |= (np.diff(timestamps) > max_gap) | (
                np.diff(timestamps // period_micros) != 0
            )
            offsets = np.append(np.flatnonzero(is_start), len(timestamps))
            extent = timestamps[is_start], timestamps[offsets[1:] - 1], np.diff(offsets)
            key_columns = (ordered[key].filter(is_start) for key in keys)
            columns = [*key_columns, *extent, *session_type.details(ordered, offsets)]
            yield pa.record_batch(columns, [*keys, *session_type._fields])

    epoch_pings = pings.withColumn("at", unix_micros("received_at")).drop("received_at")
    key_schema = pings.select(*keys).schema.toNullable().toDDL()
    return epoch_pings.mapInArrow(
        sessionize_batches, f"{key_schema}, {session_type.SCHEMA}"
    )


def merged(partial_sessions: Iterable[PingSession], max_gap: int) -> list[PingSession]:
    """Merge one sender's partial sessions, which may overlap, into full sessions sorted by time."""
    sessions = []
    for session in sorted(partial_sessions, key=lambda session: session.first_at):
        within_max_gap = sessions and session.first_at - sessions[-1].last_at <= max_gap
        sessions.append(sessions.pop().joined(session) if within_max_gap else session)
    return sessions
