"""Build RGB composites from a download's bands, which may differ in resolution."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tideglass.functions.pixels import MAX_LEVEL, stretch_limits
from tideglass.operators.core.arrow import (
    group_starts,
    split_batches,
    pack_bytes,
    unpack_lists,
    values,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import first_per_key
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery.blocks import (
    BLOCKS_PER_BATCH,
    compute_partial_histograms,
    unstack_blocks,
)
from tideglass.operators.imagery.catalog import list_archive_members
from tideglass.operators.imagery.regridding import (
    TARGET_BLOCK_KEYS,
    apply_by_target_block,
    sample_source_blocks,
    build_target_blocks,
)

COLOURS = ("red", "green", "blue")

_BAND_MEMBER_PATTERN = r"_(B8A|B[0-9]{2})_[0-9]+m\.jp2\z"
_BAND_COLUMNS = [f"{colour}_band" for colour in COLOURS]
_BLOCK_COLUMNS = ("row_off", "col_off", "block_width")
_IMAGE_COLUMNS = ("download_id", *_BAND_COLUMNS, "height", "width", "lo", "hi")

# Prevents floating-point error from truncating a value exactly on a level to the level below.
_LEVEL_EPSILON = 1e-6


def build_composite_blocks(download_blocks: DataFrame) -> DataFrame:
    """Build each download's contrast-stretched composite as blocks with 8-bit RGB channels.

    The first three bands by name map to red, green and blue, each using its highest-resolution
    archive member. Two bands map as (second, first, first), and a single band as greyscale. The
    composite uses the highest-resolution member's grid, and all channels share one stretch.
    """
    plans = materialize(_plan_composites(list_archive_members(download_blocks)))
    members = array_distinct(array(*COLOURS))
    member_channels = plans.withColumn("member", explode(members)).select(
        "download_id",
        "member.member_no",
        "member.source",
        "target",
        *[
            (col("member.band") == col(f"{colour}.band")).alias(colour)
            for colour in COLOURS
        ],
    )
    join_keys = ["download_id", "member_no"]
    source_blocks = lookup_join(
        download_blocks.select(*join_keys, *_BLOCK_COLUMNS, "pixels"),
        member_channels,
        join_keys,
    )
    channels_ddl = ", ".join(f"{colour} array<int>" for colour in COLOURS)
    schema = f"{source_blocks.select('download_id', *_BLOCK_COLUMNS).schema.toDDL()}, {channels_ddl}"
    stacked = apply_by_target_block(
        source_blocks, "download_id", [], _stack_channels, schema
    )

    limits = (
        compute_partial_histograms(
            stacked.withColumn("pixels", concat(*COLOURS)), ["download_id"]
        )
        .groupBy("download_id")
        .agg(*stretch_limits("value", col("count")))
    )
    bands = [
        col(f"{colour}.band").alias(name)
        for colour, name in zip(COLOURS, _BAND_COLUMNS)
    ]
    images = plans.select("download_id", *bands, "epsg", "target.*").join(
        limits, "download_id"
    )
    blocks = lookup_join(stacked, images, ["download_id"])
    levels_ddl = ", ".join(
        f"{colour} binary, {colour}_sum bigint" for colour in COLOURS
    )
    return blocks.mapInArrow(
        _stretch_channels, f"{blocks.drop(*COLOURS).schema.toDDL()}, {levels_ddl}"
    )


def summarize_composites(blocks: DataFrame) -> DataFrame:
    """Return the bands, size, stretch limits and mean channel levels of each composite."""
    pixel_count = col("height").cast("bigint") * col("width")
    means = [
        (F.sum(f"{colour}_sum") / pixel_count).alias(f"mean_{colour}")
        for colour in COLOURS
    ]
    return blocks.groupBy(*_IMAGE_COLUMNS).agg(*means)


def _plan_composites(members: DataFrame) -> DataFrame:
    """Select each download's ``target`` grid and the archive member for each colour channel."""
    pixel_size = col("pixel_m")
    grid = struct(
        "height", "width", "x0", "y0", pixel_size.alias("dx"), pixel_size.alias("dy")
    )
    band_members = members.withColumns(
        {"band": regexp_extract("member_name", _BAND_MEMBER_PATTERN, 1), "source": grid}
    )
    finest_per_band = first_per_key(
        band_members.filter(col("band") != ""),
        ["download_id", "band"],
        [pixel_size, "member_no"],
    )
    sorted_members = sort_array(
        collect_list(struct("band", "pixel_m", "member_no", "epsg", "source"))
    )
    selected_members = finest_per_band.groupBy("download_id").agg(
        F.slice(sorted_members, 1, len(COLOURS)).alias("used")
    )

    band_count = size("used")
    band_indices = (
        when(band_count == 3, lit([0, 1, 2]))
        .when(band_count == 2, lit([1, 0, 0]))
        .otherwise(lit([0] * 3))
    )
    reference_member = array_min(
        transform("used", lambda member: member.dropFields("band"))
    )
    return selected_members.select(
        "download_id",
        *[
            get("used", band_indices[i]).alias(colour)
            for i, colour in enumerate(COLOURS)
        ],
        reference_member.epsg.alias("epsg"),
        reference_member.source.alias("target"),
    )


def _stack_channels(pieces: pa.RecordBatch) -> pa.RecordBatch:
    is_group_start = group_starts(pieces, ["download_id", *TARGET_BLOCK_KEYS])
    blocks, valid_mask = build_target_blocks(
        pieces.filter(is_group_start), "download_id"
    )
    pixels = sample_source_blocks(pieces)
    channels = {}
    for colour, channel_mask in zip(COLOURS, values(pieces, *COLOURS)):
        merged = np.maximum.reduceat(
            pixels * channel_mask[:, None, None], np.flatnonzero(is_group_start)
        )
        channels[colour] = unstack_blocks(merged, valid_mask)
    return append_columns(blocks, **channels)


def _stretch_channels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCKS_PER_BATCH):
        columns = {}
        for colour in COLOURS:
            pixels, offsets = unpack_lists(batch.column(colour))
            lo, hi = (
                np.repeat(limit, np.diff(offsets))
                for limit in values(batch, "lo", "hi")
            )
            levels = (
                MAX_LEVEL * np.clip((pixels - lo) / (hi - lo), 0, 1) + _LEVEL_EPSILON
            ).astype(np.uint8)
            columns[colour] = pack_bytes(levels, offsets)
            columns[f"{colour}_sum"] = np.add.reduceat(
                levels, offsets[:-1], dtype=np.int64
            )
        yield append_columns(batch.drop_columns(list(COLOURS)), **columns)
