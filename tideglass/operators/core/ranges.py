"""Compact integer range filters for Parquet file and page skipping."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit

Range = tuple[int, int]


def merge_ranges(ranges: Sequence[Range], max_ranges: int) -> list[Range]:
    """Merge ranges into at most ``max_ranges`` sorted ranges, preserving only the widest gaps."""
    if not ranges:
        return []
    starts, ends = (sorted(endpoints) for endpoints in zip(*ranges))
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if end + 1 < start]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [starts[0], *(bound for gap in widest_gaps for bound in gap), ends[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(value: Column, ranges: Sequence[Range]) -> Column:
    """Return whether a value is in any of the sorted, inclusive ranges, using binary search."""
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (value <= lower[-1][1]) & in_ranges(value, lower)
    return in_lower | (value >= upper[0][0]) & in_ranges(value, upper)
