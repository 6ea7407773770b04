"""Strict type coercion that returns null for invalid or ambiguous values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tideglass.functions.text import strip
from tideglass.functions.times import parse_compact_date, parse_zoned_time

_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"


def coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a column from ``source_type`` to ``target_type``, ignoring the session time zone.

    Unlike a cast, this never truncates a fractional number, interprets a number as a timestamp or
    accepts NaN or infinity. Dates use the yyyyMMdd format. Timestamps use ISO 8601 and default to
    UTC if they have no time zone.
    """
    is_string = isinstance(source_type, StringType)
    if isinstance(target_type, NumericType):
        if is_string:
            return _coerce_to_number(
                when(strip(value).rlike(_NUMBER_PATTERN), strip(value)), target_type
            )
        if isinstance(source_type, NumericType):
            return _coerce_to_number(value, target_type)
    elif source_type == target_type:
        return value
    elif isinstance(target_type, DateType):
        if is_string or isinstance(source_type, NumericType):
            digits = value if is_string else _coerce_to_number(value, LongType())
            return parse_compact_date(digits.cast("string"))
    elif isinstance(target_type, TimestampType):
        if is_string or isinstance(source_type, TimestampNTZType):
            text = strip(value.cast("string"))
            return coalesce(
                parse_zoned_time(text), parse_zoned_time(concat(text, lit("Z")))
            )
    elif type(source_type) is type(target_type) or isinstance(target_type, StringType):
        return value.try_cast(target_type)
    return lit(None).cast(target_type)


def _coerce_to_number(value: Column, target_type: NumericType) -> Column:
    if not isinstance(target_type, IntegralType):
        return when(
            F.abs(value.try_cast("double")) < float("inf"), value.try_cast(target_type)
        )
    decimal_value = value.try_cast("decimal(38, 18)")
    return when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(target_type)
    )
