"""Small arithmetic helpers shared by the other expressions."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

ColumnLike = Column | str | float
Numbers = TypeVar("Numbers")


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def clamp(value: ColumnLike, low: ColumnLike, high: ColumnLike) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return least(greatest(as_column(value), as_column(low)), as_column(high))


def lerp(start: Numbers, end: Numbers, fraction: Numbers) -> Numbers:
    """Linearly interpolate columns or arrays. The result is exact when the endpoints are equal."""
    return start + (end - start) * fraction


def floor_to(value: ColumnLike, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def steps(start: ColumnLike, stop: ColumnLike, step: int = 1) -> Column:
    """Return the sequence from ``start`` to ``stop`` inclusive, or null if ``stop < start``."""
    start, stop = as_column(start), as_column(stop)
    return when(start <= stop, sequence(start, stop, lit(step)))


def decimal_mean(value: ColumnLike) -> Column:
    """Aggregate a decimal column to its mean as a double, computed from the exact sum.

    ``avg`` would round the result to a few decimal places.
    """
    return try_divide(F.sum(value).cast("double"), count(value))
