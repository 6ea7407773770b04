"""Spatial indexing of positions with a global Hilbert curve.

Sorting by Hilbert key clusters geographically nearby rows, and every square cell of the curve's
grid maps to one contiguous key range. Grid columns wrap at the antimeridian.
"""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    expr,
    floor,
    get,
    lit,
    shiftleft,
    shiftright,
)

from tideglass.functions.columns import ColumnLike, as_column, clamp

# The grid has 2^18 cells per side; each is about 150 by 75 metres at the equator.
LEVELS = 18
GRID_SIZE = 1 << LEVELS

_BITS_PER_STEP = 3


def grid_column(lon: ColumnLike) -> Column:
    """Return the grid column for a longitude, without wrapping or clamping at the antimeridian."""
    return floor((as_column(lon) + 180) / 360 * GRID_SIZE)


def grid_row(lat: ColumnLike) -> Column:
    """Return the grid row for a latitude, clamped at the poles."""
    return clamp(floor((as_column(lat) + 90) / 180 * GRID_SIZE), 0, GRID_SIZE - 1)


def hilbert_key(column: Column, row: Column) -> Column:
    """Return a grid cell's zero-based index along the Hilbert curve.

    The accumulator holds the key prefix, with the curve's orientation in its two lowest bits.
    ``aggregate`` is used because unrolling would repeat all earlier expressions in each step.
    """
    transition_table = expr(f"array({', '.join(map(str, _state_transitions()))})")

    def step(acc: Column, shift: Column) -> Column:
        table_index = acc.bitwiseAND(3)
        for axis in (column, row):
            bits = call_function("shiftright", axis, shift).bitwiseAND(
                2**_BITS_PER_STEP - 1
            )
            table_index = shiftleft(table_index, _BITS_PER_STEP).bitwiseOR(bits)
        key_prefix = shiftleft(shiftright(acc, 2), 2 * _BITS_PER_STEP + 2)
        return key_prefix.bitwiseOR(get(transition_table, table_index.cast("int")))

    shifts = lit(list(range(LEVELS - _BITS_PER_STEP, -1, -_BITS_PER_STEP)))
    return shiftright(aggregate(shifts, lit(0).cast("bigint"), step), 2)


def _state_transitions() -> Iterator[int]:
    """Yield packed (key digits, next orientation) for each (orientation, column bits, row bits)."""
    bit_patterns = range(2**_BITS_PER_STEP)
    for mirrored, swapped, column, row in product(
        (0, 1), (0, 1), bit_patterns, bit_patterns
    ):
        digits = 0
        for bit in reversed(range(_BITS_PER_STEP)):
            x_bit = column >> bit & 1 ^ mirrored
            y_bit = row >> bit & 1 ^ mirrored
            if swapped:
                x_bit, y_bit = y_bit, x_bit
            digits = 4 * digits + (3 * x_bit ^ y_bit)
            if not y_bit:
                swapped, mirrored = swapped ^ 1, mirrored ^ x_bit
        yield 4 * digits + 2 * mirrored + swapped
