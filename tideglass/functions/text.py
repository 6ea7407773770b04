"""Trimming, number formatting and strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tideglass.functions.columns import ColumnLike, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_tideglass_seal"


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def format_fixed_point(number: ColumnLike, decimals: int) -> Column:
    """Format a number with ``decimals`` decimal places and no thousands separator."""
    return call_function("format_number", as_column(number), lit("0." + "0" * decimals))


def counted(count: ColumnLike, singular: str, plural: str) -> Column:
    """Format a count with its noun, such as '1 vessel' or '3 vessels'; return null for zero."""
    count = as_column(count)
    noun = when(count == 1, singular).when(count > 1, plural)
    return concat(count.cast("string"), lit(" "), noun)


def parse_json_strict(text: ColumnLike, schema: str) -> Column:
    """Parse JSON with a struct or array ``schema``, returning null for malformed input.

    ``from_json`` alone partially parses truncated input and ignores anything after the first value.
    To detect both, the input is wrapped in a two-element array whose second element must parse as
    a sentinel. The sentinel is the input's own hash, so the input can't spoof it.

    The result is a generator expression that emits exactly one value per row, which prevents the
    optimizer from repeating the parse in every downstream filter.
    """
    data_type = DataType.fromDDL(schema)
    sentinel = xxhash64(text)
    is_struct = isinstance(data_type, StructType)
    prefix, suffix = (f',{{"{_SENTINEL_FIELD}":', "}]") if is_struct else (",[", "]]")
    wrapped_json = concat(
        lit("["), text, lit(prefix), sentinel.cast("string"), lit(suffix)
    )
    parsed_pair = from_json(
        wrapped_json,
        ArrayType(data_type.add(_SENTINEL_FIELD, "long") if is_struct else data_type),
        _STRICT_JSON,
    )

    def validate_and_unwrap(pair: Column) -> Column:
        payload, trailer = get(pair, 0), get(pair, 1)
        parsed_sentinel = (
            trailer[_SENTINEL_FIELD] if is_struct else get(trailer, 0).try_cast("long")
        )
        return when(
            parsed_sentinel == sentinel,
            payload.dropFields(_SENTINEL_FIELD) if is_struct else payload,
        )

    return explode(transform(array(parsed_pair), validate_and_unwrap))
