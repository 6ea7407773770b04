"""Scan pruning: determine which part of a stored table a micro-batch has to read."""

import operator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, timestamp_micros, unix_micros

from tideglass.functions.times import DAY, micros, slot
from tideglass.operators.core.joins import MAX_HEAVY_KEYS
from tideglass.operators.core.ranges import merge_ranges
from tideglass.operators.core.ranking import top_per_key

_SLOT_DURATION = timedelta(minutes=10)
_MAX_SENDERS_PER_SLOT = 32
_MAX_SENDERS = 1024
_MAX_SPANS = 32
_MAX_TIME_MICROS = 1 << 62


class TimeRange(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    start: int
    end: int


@dataclass(frozen=True)
class ScanScope:
    """Time ranges to scan for all senders (``everyone``) or only for ``senders`` (``few``).

    A scope may cover more than was requested, but never less. The default is a full scan.
    """

    everyone: tuple[TimeRange, ...] = (TimeRange(-_MAX_TIME_MICROS, _MAX_TIME_MICROS),)
    few: tuple[TimeRange, ...] = ()
    senders: tuple = ()

    @classmethod
    def around(
        cls,
        df: DataFrame,
        time_column: str,
        margin: timedelta = timedelta(0),
        sender: str | None = None,
    ) -> Self:
        """Build a scope covering everything within ``margin`` of the timestamps in ``df``.

        Collects one row per non-empty ten-minute bucket. Buckets with only a few senders, as is
        typical of late data, are scanned for those senders only.
        """
        time_micros = unix_micros(time_column)
        bucketed = df.withColumn("_slot", slot(time_column, _SLOT_DURATION))
        bucket_bounds = bucketed.groupBy("_slot").agg(
            F.min(time_micros) - micros(margin), F.max(time_micros) + micros(margin)
        )
        if sender is None:
            return cls(
                _merged([TimeRange(*bounds) for _, *bounds in bucket_bounds.collect()])
            )

        distinct_senders = bucketed.select("_slot", sender).distinct()
        capped_senders = top_per_key(
            distinct_senders, ["_slot"], [sender], _MAX_SENDERS_PER_SLOT + 1, "_place"
        )
        senders_by_bucket = capped_senders.groupBy("_slot").agg(collect_list(sender))
        global_ranges = []
        sender_ranges = []
        senders = set()
        for _, start, end, bucket_senders in sorted(
            bucket_bounds.join(senders_by_bucket, "_slot").collect()
        ):
            is_sparse = (
                len(bucket_senders) <= _MAX_SENDERS_PER_SLOT
                and len(senders) < _MAX_SENDERS
            )
            (sender_ranges if is_sparse else global_ranges).append(
                TimeRange(start, end)
            )
            senders.update(bucket_senders if is_sparse else ())
        return cls(_merged(global_ranges), _merged(sender_ranges), tuple(senders))

    @classmethod
    def during(
        cls, df: DataFrame, start_column: str, end_column: str, sender: str
    ) -> Self:
        """Build a scope from the first start to the last end, limited to the senders if few."""
        bounds = df.agg(
            unix_micros(F.min(start_column)), unix_micros(F.max(end_column))
        ).first()
        senders = [
            sender_id
            for (sender_id,) in df.select(sender).distinct().take(MAX_HEAVY_KEYS + 1)
        ]
        if len(senders) > MAX_HEAVY_KEYS:
            return cls((TimeRange(*bounds),))
        return cls((), (TimeRange(*bounds),), tuple(senders))

    def onwards(self) -> Self:
        """Return a scope with the same lower bounds and no upper bound."""
        global_ranges, sender_ranges = (
            tuple(TimeRange(start, _MAX_TIME_MICROS) for start, _ in ranges[:1])
            for ranges in (self.everyone, self.few)
        )
        return type(self)(global_ranges, sender_ranges, self.senders)

    def includes(self, day: date) -> bool:
        """Return whether the scope overlaps the given UTC date."""
        day_start = micros(day - date(1970, 1, 1))
        ranges = self.everyone + self.few
        return any(
            start < day_start + micros(DAY) and day_start <= end
            for start, end in ranges
        )

    def condition(self, time_column: str, sender: str | None) -> Column:
        """Build a predicate that lets Parquet statistics skip out-of-scope files and pages."""

        def in_range(start: int, end: int) -> Column:
            lower, upper = (timestamp_micros(lit(bound)) for bound in (start, end))
            meets_lower_bound = (
                lit(True) if start == -_MAX_TIME_MICROS else col(time_column) >= lower
            )
            return (
                meets_lower_bound
                if end == _MAX_TIME_MICROS
                else meets_lower_bound & (col(time_column) <= upper)
            )

        def in_any_range(ranges: tuple[TimeRange, ...]) -> Column:
            return reduce(
                operator.or_,
                (in_range(*time_range) for time_range in ranges),
                lit(False),
            )

        matches_sender = (
            col(sender).isin(*self.senders) if sender and self.senders else lit(True)
        )
        return in_any_range(self.everyone) | (in_any_range(self.few) & matches_sender)


def _merged(ranges: list[TimeRange]) -> tuple[TimeRange, ...]:
    return tuple(TimeRange(*bounds) for bounds in merge_ranges(ranges, _MAX_SPANS))
