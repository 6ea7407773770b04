"""The Hilbert key that tables are clustered by, and the key ranges that cover bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from tideglass.functions.geo import is_valid_position
from tideglass.functions.hilbert import LEVELS, grid_column, grid_row, hilbert_key
from tideglass.operators.core.ranges import Range, merge_ranges
from tideglass.operators.core.staging import with_columns_evaluated_once

PLACE = "place"
INVALID_PLACE = -1

_MAX_RANGES = 48
_FETCHED_LEVELS = 6


def with_hilbert_key(points: DataFrame) -> DataFrame:
    """Add ``PLACE``: the Hilbert key of valid coordinates, otherwise ``INVALID_PLACE``."""
    cell = struct(
        grid_column("longitude").alias("column"), grid_row("latitude").alias("row")
    )
    indexed = with_columns_evaluated_once(points, _cell=when(is_valid_position(), cell))
    key = hilbert_key(col("_cell.column"), col("_cell.row"))
    return with_columns_evaluated_once(
        indexed, **{PLACE: coalesce(key, lit(INVALID_PLACE))}
    ).drop("_cell")


def cell_range(level: int, cell_index: int) -> Range:
    """Return the inclusive key range of one of the globe's 4^``level`` cells."""
    keys_per_cell = 4 ** (LEVELS - level)
    return cell_index * keys_per_cell, (cell_index + 1) * keys_per_cell - 1


def cell_number(key_col: str, level: int) -> Column:
    """Return the index of the cell that contains a key, out of 4^``level`` cells."""
    return shiftright(key_col, 2 * (LEVELS - level))


def key_ranges(boxes: DataFrame) -> list[Range]:
    """Return at most ``_MAX_RANGES`` Hilbert key ranges that cover all the bounding boxes.

    Longitudes may exceed +/-180. Each box is covered by at most 5 x 5 cells sized to fit it.
    If that yields more than 4,096 cells, neighbouring cells are merged before being collected.
    """
    bounds = {
        "west": grid_column("min_lon"),
        "east": grid_column("max_lon"),
        "south": grid_row("min_lat"),
        "north": grid_row("max_lat"),
    }
    west, east, south, north = map(col, bounds)
    log2_size = ceil(log2(greatest(east - west, north - south, lit(3)) + 1)) - 2
    cells = boxes.withColumns(bounds).withColumn(
        "size", F.pow(2, log2_size).cast("bigint")
    )
    size = col("size")
    for axis, start, end in (("column", west, east), ("row", south, north)):
        cell_origins = sequence(start - pmod(start, size), end, size)
        cells = cells.withColumn(axis, explode(cell_origins))
    keyed = with_columns_evaluated_once(
        cells, key=hilbert_key(col("column"), col("row"))
    )
    start = col("key") - col("key") % (size * size)
    ranges = keyed.select(start.alias("first"), (start + size * size - 1).alias("last"))
    collected_ranges = ranges.take(4**_FETCHED_LEVELS + 1)
    if len(collected_ranges) > 4**_FETCHED_LEVELS:
        coarse_cells = ranges.groupBy(
            cell_number("first", _FETCHED_LEVELS).alias("cell")
        )
        collected_ranges = (
            coarse_cells.agg(F.min("first"), F.max("last")).drop("cell").collect()
        )
    return merge_ranges(collected_ranges, _MAX_RANGES)
