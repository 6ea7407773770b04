"""Compute the vegetation index (NDVI) of individual scenes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    isnotnull,
    lag,
    size,
    zeroifnull,
    zip_with,
)

from tideglass.functions.pixels import BLOCK_SIZE, NEAR_INFRARED, RED, ndvi
from tideglass.functions.polygons import edges_between, ring_edges
from tideglass.operators.core.arrow import (
    group_starts,
    split_batches,
    pack_lists,
    values,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.quantiles import exact_percentiles
from tideglass.operators.core.staging import materialize, with_columns_evaluated_once
from tideglass.operators.imagery.blocks import (
    BLOCKS_PER_BATCH,
    PIXEL_OFFSETS,
    stack_blocks,
    compute_ndvi,
)
from tideglass.operators.imagery.scenes import SCENE_KEYS, scenes

_BINS_PER_UNIT = 128
_BINNED_SCHEMA = (
    "aoi_id bigint, scene_date string, bin bigint, total double, values array<double>"
)


def join_scene_bands(tiles: DataFrame) -> DataFrame:
    """Return the blocks of all complete scenes, with ``red`` and ``infrared`` pixel arrays.

    The join key includes height and width, which excludes scenes whose bands differ in size.
    """
    join_keys = [*SCENE_KEYS, "height", "width", "row_off", "col_off"]
    red = (
        tiles.filter(col("band") == RED).withColumnRenamed("pixels", "red").drop("band")
    )
    infrared = tiles.filter(col("band") == NEAR_INFRARED).select(
        *join_keys, col("pixels").alias("infrared")
    )
    return red.join(infrared.hint("merge"), join_keys)


def compute_ndvi_blocks(tiles: DataFrame) -> DataFrame:
    """Compute NDVI for each block of every complete scene."""
    return with_columns_evaluated_once(
        join_scene_bands(tiles), ndvi=zip_with("red", "infrared", ndvi)
    ).select(
        *SCENE_KEYS,
        "row_off",
        "col_off",
        "block_width",
        "ndvi",
        array_min("ndvi").alias("min_ndvi"),
        array_max("ndvi").alias("max_ndvi"),
    )


def compute_ndvi_series(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute NDVI stats per complete scene over valid pixels strictly inside the area's polygon.

    Only per-bin counts and sums are materialized. A second pass reads the values in the median's bin.
    """
    area_edges = areas.select("aoi_id", ring_edges("geom").alias("edges"))
    north, south = (
        col("y0") - (col("row_off") + offset) * col("dy") for offset in (0, BLOCK_SIZE)
    )
    binned = (
        lookup_join(join_scene_bands(tiles), area_edges, ["aoi_id"])
        .withColumn("edges", edges_between("edges", south, north))
        .mapInArrow(_bin_ndvi_in_polygon, _BINNED_SCHEMA)
    )
    histogram = materialize(
        binned.groupBy(*SCENE_KEYS, "bin").agg(
            F.sum(size("values")).alias("count"), F.sum("total").alias("total")
        )
    )
    means = histogram.groupBy(*SCENE_KEYS).agg(
        F.sum("count").alias("count"),
        (F.sum("total") / F.sum("count")).alias("mean_ndvi"),
    )
    prev_mean = lag("mean_ndvi").over(
        Window.partitionBy("aoi_id").orderBy("scene_date")
    )
    return (
        scenes(tiles)
        .filter(isnotnull("grid"))
        .join(areas, "aoi_id", "left_semi")
        .join(means, list(SCENE_KEYS), "left")
        .join(
            exact_percentiles(binned, SCENE_KEYS, {"median_ndvi": 0.5}, histogram),
            list(SCENE_KEYS),
            "left",
        )
        .select(
            *SCENE_KEYS,
            zeroifnull("count").alias("pixel_count"),
            "mean_ndvi",
            "median_ndvi",
            (col("mean_ndvi") - prev_mean).alias("mean_change"),
        )
    )


def _bin_ndvi_in_polygon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the NDVI values of valid pixels inside the polygon, grouped by scene and bin."""
    for batch in split_batches(batches, BLOCKS_PER_BATCH):
        (red, _), (infrared, _) = stack_blocks(batch, "red"), stack_blocks(
            batch, "infrared"
        )
        valid_mask = (red + infrared > 0) & _polygon_mask(batch)
        ndvi_values = compute_ndvi(red[valid_mask], infrared[valid_mask])

        is_scene_start = group_starts(batch, SCENE_KEYS)
        scene_idx = np.repeat(is_scene_start.cumsum() - 1, valid_mask.sum(axis=(1, 2)))
        bins = np.floor(ndvi_values * _BINS_PER_UNIT).astype(np.int64)
        order = np.lexsort((bins.astype(np.int16), scene_idx.astype(np.int16)))
        ndvi_values = ndvi_values[order]
        bins = bins[order]
        group_offsets = np.flatnonzero(
            np.diff(scene_idx, prepend=-1) | np.diff(bins, prepend=0)
        )
        yield append_columns(
            batch.select(SCENE_KEYS)
            .filter(is_scene_start)
            .take(scene_idx[group_offsets]),
            bin=bins[group_offsets],
            total=np.add.reduceat(ndvi_values, group_offsets),
            values=pack_lists(ndvi_values, np.append(group_offsets, len(ndvi_values))),
        )


def _polygon_mask(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pixel centres strictly inside each block's ``edges`` (even-odd rule)."""
    x0, y0, dx, dy, row_off, col_off = (
        column[:, None]
        for column in values(batch, "x0", "y0", "dx", "dy", "row_off", "col_off")
    )
    lats = y0 - (row_off + PIXEL_OFFSETS + 0.5) * dy
    lons = x0 + (col_off + PIXEL_OFFSETS + 0.5) * dx
    edges = batch.column("edges")
    endpoints = np.stack([np.asarray(field) for field in edges.flatten().flatten()])
    edge_to_block = np.repeat(
        np.arange(batch.num_rows), np.asarray(edges.value_lengths())
    )

    # Test each edge only against the pixel rows within its latitude range.
    south = endpoints[1::2].min(axis=0)[:, None]
    north = endpoints[1::2].max(axis=0)[:, None]
    edge_idx, row = np.nonzero(
        (south <= lats[edge_to_block]) & (lats[edge_to_block] <= north)
    )
    block_idx = edge_to_block[edge_idx]
    x1, y1, x2, y2 = endpoints[:, edge_idx, None]
    lat = lats[block_idx, row, None]
    lon = lons[block_idx]
    cross_product = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)

    inside, on_boundary = np.zeros(
        (2, batch.num_rows, len(PIXEL_OFFSETS), len(PIXEL_OFFSETS)), dtype=bool
    )
    np.logical_xor.at(
        inside,
        (block_idx, row),
        ((y1 > lat) != (y2 > lat)) & ((cross_product > 0) == (y2 > y1)),
    )
    np.logical_or.at(
        on_boundary,
        (block_idx, row),
        (cross_product == 0) & ((lon - x1) * (lon - x2) <= 0),
    )
    return inside & ~on_boundary
