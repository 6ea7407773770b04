"""Per-asset summaries for the fleet list, which can be merged in any order and expire over time.

Times are epoch microseconds. Each field comes from the latest ping that meets some condition, so
pings older than the look-back window cannot affect future results and are safe to evict.
"""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from tideglass.functions.labels import SPEED_NOT_AVAILABLE, is_moving
from tideglass.operators.core.arrow import coalesce_batches, release_memory, values

ASSET_KEYS = ("kind", "asset_id")
ASSET_SCHEMA = "kind string, asset_id string"
NEVER_SEEN_TIMESTAMP = -(1 << 62)

_MOTION_TIME_COLUMNS = ["moving_at", "docked_at"]
_PINGS_PER_BATCH = 1 << 14
_MAX_BUFFERED_CRAFT = 1 << 16


class Sighting(NamedTuple):
    """An asset's latest ping and its last moving and docked times (or ``NEVER_SEEN_TIMESTAMP``)."""

    last_at: int
    id: int
    asset_name: str | None
    latitude: float
    longitude: float
    speed_knots: Decimal | None
    altitude_m: Decimal | None
    moving_at: int
    docked_at: int

    SCHEMA = (
        "last_at bigint, id bigint, asset_name string, latitude double, longitude double,"
        " speed_knots decimal(6, 2), altitude_m decimal(10, 2), moving_at bigint, docked_at bigint"
    )

    def joined(self, other: Self) -> Self:
        """Merge two sightings of the same asset."""
        latest = max(self, other, key=lambda sighting: (sighting.last_at, sighting.id))
        return latest._replace(
            moving_at=max(self.moving_at, other.moving_at),
            docked_at=max(self.docked_at, other.docked_at),
        )

    def since(self, cutoff: int) -> Self | None:
        """Return a copy with times before ``cutoff`` reset, or None if the latest ping expired."""
        if self.last_at < cutoff:
            return None
        expired_fields = [
            name for name in _MOTION_TIME_COLUMNS if getattr(self, name) < cutoff
        ]
        return self._replace(**dict.fromkeys(expired_fields, NEVER_SEEN_TIMESTAMP))

    def oldest(self) -> int:
        """Return the timestamp of the earliest ping that still contributes to this sighting."""
        return min(
            ts
            for ts in (self.last_at, self.moving_at, self.docked_at)
            if ts != NEVER_SEEN_TIMESTAMP
        )


def build_sightings(asset_pings: DataFrame) -> DataFrame:
    """Pre-aggregate batch or streaming pings into ``ASSET_KEYS`` and :class:`Sighting` columns.

    No shuffle is needed: each task reduces its pings to one row per asset as it reads them, and
    flushes its buffer at ``_MAX_BUFFERED_CRAFT`` rows. Memory use is therefore bounded regardless
    of ping count or fleet size.
    """
    event_micros = unix_micros("received_at")
    has_speed = col("speed_knots") != SPEED_NOT_AVAILABLE
    time_columns = {
        "last_at": event_micros,
        "moving_at": when(has_speed & is_moving(), event_micros).otherwise(
            NEVER_SEEN_TIMESTAMP
        ),
        "docked_at": when(has_speed & ~is_moving(), event_micros).otherwise(
            NEVER_SEEN_TIMESTAMP
        ),
    }
    ping_sightings = asset_pings.withColumns(time_columns).select(
        *ASSET_KEYS, *Sighting._fields
    )
    return ping_sightings.mapInArrow(
        _preaggregate_batches, f"{ASSET_SCHEMA}, {Sighting.SCHEMA}"
    )


def _preaggregate_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in coalesce_batches(batches, _PINGS_PER_BATCH):
        buffer = [_aggregate_by_craft(pa.concat_batches([*buffer, batch]))]
        if len(buffer[0]) >= _MAX_BUFFERED_CRAFT:
            yield buffer.pop()
    yield from buffer
    release_memory()


def _aggregate_by_craft(batch: pa.RecordBatch) -> pa.RecordBatch:
    kind_codes, id_codes = (
        np.asarray(batch[name].dictionary_encode("encode").indices, np.int64)
        for name in ASSET_KEYS
    )
    group_keys = kind_codes << 32 | id_codes
    order = np.lexsort([*values(batch, "id", "last_at"), group_keys])
    starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    latest = batch.drop_columns(_MOTION_TIME_COLUMNS).take(
        order[np.append(starts[1:], len(batch)) - 1]
    )
    max_times = (
        np.maximum.reduceat(times[order], starts)
        for times in values(batch, *_MOTION_TIME_COLUMNS)
    )
    return pa.record_batch([*latest.columns, *max_times], schema=batch.schema)
