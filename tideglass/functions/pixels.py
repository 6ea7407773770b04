"""Pixel arithmetic for rasters stored as blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, percentile, when

from tideglass.functions.columns import ColumnLike, as_column, clamp

BLOCK_SIZE = 32
RED = "B04"
NEAR_INFRARED = "B08"

# A contrast stretch maps these two percentiles onto the display levels 0 to 255.
STRETCH_PERCENTILES = (0.02, 0.98)
MAX_LEVEL = 255
DARK_LEVEL = 3
BRIGHT_LEVEL = 230
CHANNELS = 3


def ndvi(red: Column, near_infrared: Column) -> Column:
    """Compute the normalized difference vegetation index; 0 where both bands are nodata."""
    return (near_infrared - red) / greatest(near_infrared + red, lit(1))


def pixel_row(index: ColumnLike) -> Column:
    """Convert a pixel index within a block to its raster row."""
    return col("row_off") + (as_column(index) / col("block_width")).cast("int")


def pixel_col(index: ColumnLike) -> Column:
    """Convert a pixel index within a block to its raster column."""
    return col("col_off") + as_column(index) % col("block_width")


def stretch_limits(value: ColumnLike, frequency: Column) -> tuple[Column, Column]:
    """Aggregate a histogram into the exact contrast stretch limits ``lo`` and ``hi``."""
    percentiles = percentile(value, list(STRETCH_PERCENTILES), frequency)
    lo, hi = percentiles[0], percentiles[1]
    return lo.alias("lo"), when(hi > lo, hi).otherwise(lo + 1).alias("hi")


def display_level(value: ColumnLike) -> Column:
    """Scale a value from the row's [``lo``, ``hi``] range to a display level, clamped to 0-255."""
    normalized = (as_column(value) - col("lo")) / (col("hi") - col("lo"))
    return (clamp(normalized, 0.0, 1.0) * MAX_LEVEL).cast("int")
