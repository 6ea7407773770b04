"""Reproject downloaded UTM images to WGS84 rasters clipped to each area's bounding box."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    try_divide,
    zeroifnull,
)

from tideglass.functions.columns import steps
from tideglass.functions.geo import BBOX_COLUMNS
from tideglass.functions.pixels import BLOCK_SIZE, pixel_col, pixel_row
from tideglass.functions.times import timestamp_literal
from tideglass.operators.core.arrow import (
    split_batches,
    pack_lists,
    values,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize, spread
from tideglass.operators.imagery.scenes import RASTER_KEYS
from tideglass.sources.schemas import BAND_TILES

METRES_PER_DEGREE = 111_320

# The WGS84 ellipsoid, and UTM's scale factor and false origin.
_SEMI_MAJOR_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0
_FALSE_NORTHING_M = 10_000_000.0

_MEMBER_KEYS = ["download_id", "member_no"]
_SOURCE_BLOCK_KEYS = [*_MEMBER_KEYS, "source_row_off", "source_col_off"]
_TARGET_BLOCK_KEYS = [
    *RASTER_KEYS,
    "min_lon",
    "max_lat",
    "step",
    "height",
    "width",
    "row_off",
    "col_off",
]
_BLOCKS_PER_BATCH = 64


def utm(
    lat: np.ndarray, lon: np.ndarray, epsg: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return UTM easting and northing in metres (EPSG 326zz/327zz) using the Krueger series."""
    n = _FLATTENING / (2 - _FLATTENING)
    eccentricity = 2 * np.sqrt(n) / (1 + n)
    radius = _SCALE * _SEMI_MAJOR_M / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    alphas = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        61 * n**3 / 240 - 103 * n**4 / 140,
        49561 * n**4 / 161280,
    )
    sin_lat = np.sin(np.radians(lat))
    dlon = np.radians(lon - (epsg % 100 * 6 - 183))
    tan_conformal = np.sinh(
        np.arctanh(sin_lat) - eccentricity * np.arctanh(eccentricity * sin_lat)
    )
    spherical = np.arctan2(tan_conformal, np.cos(dlon)) + 1j * np.arctanh(
        np.sin(dlon) / np.hypot(1, tan_conformal)
    )
    projected = radius * (
        spherical + sum(a * np.sin(2 * j * spherical) for j, a in enumerate(alphas, 1))
    )
    return (
        projected.imag + _FALSE_EASTING_M,
        projected.real + (epsg // 100 == 327) * _FALSE_NORTHING_M,
    )


def plan_grids(bands: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the smallest grid covering each band image's area bbox at the source resolution.

    Images of unknown areas are dropped.
    """

    def pixel_span(min_col: str, max_col: str) -> Column:
        return greatest(
            ceil((F.col(max_col) - F.col(min_col)) / F.col("step")), lit(1)
        ).cast("int")

    source_renames = {
        name: f"source_{name}" for name in ("x0", "y0", "height", "width")
    }
    dimensions = {
        "height": pixel_span("min_lat", "max_lat"),
        "width": pixel_span("min_lon", "max_lon"),
    }
    return materialize(
        bands.withColumnsRenamed(source_renames)
        .drop("archive_name", "member_name")
        .join(areas.select("aoi_id", *BBOX_COLUMNS), "aoi_id")
        .withColumn("step", F.col("pixel_m") / METRES_PER_DEGREE)
        .withColumns(dimensions)
    )


def reproject(
    download_blocks: DataFrame, grids: DataFrame, processed_at: datetime
) -> DataFrame:
    """Resample onto the target grids by nearest neighbour, returning ``band_tiles`` blocks.

    Each target block lists the pixels it needs from each source block. These requests are joined
    to the source blocks and regrouped by target block, so no task has to hold a whole raster.
    """
    target_blocks = (
        grids.withColumn("row_off", explode(steps(0, F.col("height") - 1, BLOCK_SIZE)))
        .withColumn("col_off", explode(steps(0, F.col("width") - 1, BLOCK_SIZE)))
        .transform(spread, *RASTER_KEYS, "row_off", "col_off")
    )
    key_schema = target_blocks.select(*_TARGET_BLOCK_KEYS, *_MEMBER_KEYS).schema.toDDL()
    pixel_requests = target_blocks.mapInArrow(
        _build_pixel_requests,
        f"{key_schema}, source_row_off int, source_col_off int, wanted array<int>",
    )
    source_blocks = lookup_join(
        download_blocks.select(*_MEMBER_KEYS, "row_off", "col_off", "pixels"),
        grids.select(*_MEMBER_KEYS),
        _MEMBER_KEYS,
        "left_semi",
    ).withColumnsRenamed({"row_off": "source_row_off", "col_off": "source_col_off"})

    # The high 16 bits of an entry hold the pixel's index in the target block. The low 16 bits hold
    # its index in the source block, which the lookup replaces with the pixel value.
    def lookup_pixel(entry: Column) -> Column:
        source_idx = entry.bitwiseAND(0xFFFF)
        return entry - source_idx + zeroifnull(get("pixels", source_idx))

    sorted_entries = sort_array(flatten(collect_list("answers")))
    return (
        pixel_requests.join(source_blocks.hint("merge"), _SOURCE_BLOCK_KEYS, "left")
        .withColumn("answers", transform("wanted", lookup_pixel))
        .groupBy(*_TARGET_BLOCK_KEYS)
        .agg(
            transform(sorted_entries, lambda entry: entry.bitwiseAND(0xFFFF)).alias(
                "pixels"
            )
        )
        .withColumnsRenamed({"min_lon": "x0", "max_lat": "y0", "step": "dx"})
        .withColumns(
            {
                "dy": F.col("dx"),
                "processed_at": timestamp_literal(processed_at),
                "block_width": least(
                    F.col("width") - F.col("col_off"), lit(BLOCK_SIZE)
                ),
            }
        )
        .select(*BAND_TILES)
    )


def _build_pixel_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the packed pixel indices to look up for each pair of target and source blocks."""
    for blocks in split_batches(batches, _BLOCKS_PER_BATCH):
        block_idx, pixel_idx, row, col = _locate_source_pixels(blocks)
        row_off = row // BLOCK_SIZE * BLOCK_SIZE
        col_off = col // BLOCK_SIZE * BLOCK_SIZE
        width = np.minimum(
            values(blocks, "source_width")[0][block_idx] - col_off, BLOCK_SIZE
        )
        entries = (
            (pixel_idx << 16) | ((row - row_off) * width + col - col_off)
        ).astype(np.int32)

        order = np.lexsort((col_off, row_off, block_idx))
        keys = np.stack([block_idx, row_off, col_off])[:, order]
        group_offsets = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        block_idx, row_off, col_off = keys[:, group_offsets].astype(np.int32)
        yield append_columns(
            blocks.select([*_TARGET_BLOCK_KEYS, *_MEMBER_KEYS]).take(block_idx),
            source_row_off=row_off,
            source_col_off=col_off,
            wanted=pack_lists(entries[order], np.append(group_offsets, len(order))),
        )


def _locate_source_pixels(blocks: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each target pixel's block index, index within the block, and source row and column.

    Pixels with no source get a negative row and column, which vary by block to avoid a hot key.
    """

    def block_values(name: str) -> np.ndarray:
        return values(blocks, name)[0][:, None, None]

    target_rows = block_values("row_off") + np.arange(BLOCK_SIZE)[:, None]
    target_cols = block_values("col_off") + np.arange(BLOCK_SIZE)
    lat = block_values("max_lat") - (target_rows + 0.5) * block_values("step")
    lon = block_values("min_lon") + (target_cols + 0.5) * block_values("step")
    with np.errstate(all="ignore"):
        x, y = utm(lat, lon, block_values("epsg"))
    source_row = np.floor((block_values("source_y0") - y) / block_values("pixel_m"))
    source_col = np.floor((x - block_values("source_x0")) / block_values("pixel_m"))

    in_bbox = (lat >= block_values("min_lat")) & (lon <= block_values("max_lon"))
    in_row_range = (source_row >= 0) & (source_row < block_values("source_height"))
    has_source = (
        in_bbox
        & in_row_range
        & (source_col >= 0)
        & (source_col < block_values("source_width"))
    )
    source_row = np.where(has_source, source_row, ~block_values("row_off")).astype(
        np.int64
    )
    source_col = np.where(has_source, source_col, ~block_values("col_off")).astype(
        np.int64
    )

    in_grid = (target_rows < block_values("height")) & (
        target_cols < block_values("width")
    )
    block_idx, pixel_idx = np.nonzero(in_grid.reshape(len(in_grid), -1))
    return block_idx, pixel_idx, source_row[in_grid], source_col[in_grid]


def compute_raster_moments(tiles: DataFrame) -> DataFrame:
    """Compute each raster's mean and value-weighted centroid, to help detect misaligned images."""
    value = F.col("value").cast("double")
    return (
        tiles.select("*", posexplode("pixels").alias("index", "value"))
        .groupBy(*RASTER_KEYS)
        .agg(
            avg(value).alias("mean_value"),
            try_divide(F.sum(value * pixel_row("index")), F.sum(value)).alias(
                "mean_row"
            ),
            try_divide(F.sum(value * pixel_col("index")), F.sum(value)).alias(
                "mean_col"
            ),
        )
    )
