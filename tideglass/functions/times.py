"""UTC timestamp arithmetic, parsing and formatting for feeds and event files."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

from tideglass.functions.columns import ColumnLike, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 with an offset, or the vessel feed's "2026-03-29 07:05:09.25 +0000 UTC".
_ZONED_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?| \+0000 UTC)\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, assuming naive datetimes are already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(as_utc(dt))


def micros(span: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return span // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return micros(as_utc(dt) - datetime.fromtimestamp(0, timezone.utc))


def slot(timestamp: ColumnLike, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing a timestamp."""
    return floor(unix_micros(timestamp) / micros(width))


def slot_start(index: ColumnLike, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket at ``index``."""
    return timestamp_micros(as_column(index) * micros(width))


def elapsed(start: ColumnLike, end: ColumnLike, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / micros(unit)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def format_utc(timestamp: ColumnLike) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return timestamp_micros(try_multiply(seconds, lit(micros(SECOND))))


def parse_zoned_time(text: ColumnLike) -> Column:
    """Parse a timestamp with an explicit offset, truncated to microseconds; null if invalid."""
    text = as_column(text)
    iso = replace(replace(text, lit(","), lit(".")), lit(" +0000 UTC"), lit("Z"))
    with_seconds = when(substring(text, 17, 1) == ":", iso).otherwise(
        overlay(iso, lit(":00"), 17, 0)
    )
    return when(text.rlike(_ZONED_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def parse_compact_date(text: ColumnLike) -> Column:
    """Strictly parse a yyyyMMdd string, returning null unless it is a valid date."""
    text = as_column(text)
    iso_date = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def display_date(text: ColumnLike) -> Column:
    """Format a yyyyMMdd string as 'yyyy-MM-dd', or 'N/A' if it isn't a valid date."""
    return coalesce(parse_compact_date(text).cast("string"), lit("N/A"))
