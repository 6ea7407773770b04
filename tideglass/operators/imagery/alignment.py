"""Compare two scenes pixel by pixel on the older scene's grid.

A single shuffle co-locates each block of the older scene (the target) with the newer blocks it
needs: the matching block if the scenes are the same size, otherwise all overlapping blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from tideglass.functions.columns import clamp, floor_to, lerp
from tideglass.functions.pixels import (
    BLOCK_SIZE,
    NEAR_INFRARED,
    RED,
    pixel_col,
    pixel_row,
)
from tideglass.operators.core.arrow import (
    group_starts,
    split_batches,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join, pruning_join
from tideglass.operators.imagery.blocks import (
    BLOCKS_PER_BATCH,
    PIXEL_OFFSETS,
    stack_blocks,
    compute_ndvi,
    unstack_blocks,
)
from tideglass.operators.imagery.scenes import (
    PAIR_KEYS,
    SCENE_KEYS,
    filter_comparable_pairs,
    get_latest_pairs,
    is_same_size,
)

# Element type of each per-block array that a comparison can return.
LAYER_TYPES = {
    "deltas": "double",
    "ndvi": "double",
    "covered": "boolean",
    "clear": "boolean",
}

# Value range of clear ground pixels; 0 is nodata and anything above the range is cloud.
CLEAR_VALUE_RANGE = (1, 5000)

_TARGET_KEYS = ("aoi_id", "date_new", "target_row_off", "target_col_off")
_BLOCK_COLUMNS = ("row_off", "col_off", "block_width")


@dataclass(frozen=True)
class _Axis:
    """The row or column axis of the ``old`` and ``new`` grids."""

    offset: str
    origin: str
    step: str
    size: str
    direction: int

    def mapping(self) -> dict[str, Column]:
        """Return the coefficients of the pixel transform ``new = shift + scale * old``."""
        old, new = F.col("old"), F.col("new")
        shift = (old[self.origin] - new[self.origin]) * self.direction
        return {
            f"{self.offset}_shift": shift / new[self.step],
            f"{self.offset}_scale": old[self.step] / new[self.step],
        }

    def send(self, source_blocks: DataFrame) -> DataFrame:
        """Replicate each source block for every target block offset that needs it on this axis."""
        offset = F.col(self.offset)
        size = F.col(f"old.{self.size}")

        def to_old_pixel(position: Column) -> Column:
            return (position - F.col(f"{self.offset}_shift")) / F.col(
                f"{self.offset}_scale"
            ) - 0.5

        # Interpolation extends half a pixel beyond the block; the extra 0.01 allows for rounding.
        bounds = {
            "_first": ceil(clamp(to_old_pixel(offset - 0.51), 0, size)).cast("int"),
            "_last": floor(
                clamp(to_old_pixel(offset + (BLOCK_SIZE + 0.51)), -1, size - 1)
            ).cast("int"),
        }
        target_offsets = when(~F.col("moves"), array(offset)).when(
            F.col("_first") <= F.col("_last"),
            sequence(floor_to("_first", BLOCK_SIZE), "_last", lit(BLOCK_SIZE)),
        )
        return source_blocks.withColumns(bounds).withColumn(
            f"target_{self.offset}", explode(target_offsets)
        )

    def locate(self, blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the old blocks' pixel centres in new-grid coordinates, and an in-bounds mask."""

        def get_grid_field(grid: str, field: str) -> np.ndarray:
            return np.asarray(blocks.column(grid).field(field))[:, None]

        pixels = values(blocks, self.offset)[0][:, None] + PIXEL_OFFSETS
        centres = (
            get_grid_field("old", self.origin)
            + (pixels + 0.5) * get_grid_field("old", self.step) * self.direction
        )
        positions = (
            (centres - get_grid_field("new", self.origin))
            * self.direction
            / get_grid_field("new", self.step)
        )
        size = get_grid_field("new", self.size)
        return np.clip(positions - 0.5, 0, size - 1), (positions >= 0) & (
            positions < size
        )


_ROW_AXIS = _Axis("row_off", "y0", "dy", "height", -1)
_COLUMN_AXIS = _Axis("col_off", "x0", "dx", "width", 1)


def compare_scenes(
    tiles: DataFrame,
    pairs: DataFrame,
    layers: Sequence[str] = ("deltas",),
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair and older-scene block, with ``layers`` as row-major arrays.

    See ``LAYER_TYPES`` for the available layers. ``ndvi`` is the newer scene's NDVI, resampled
    bilinearly if the scenes differ in size and 0 where ``covered`` is false; ``deltas`` is the
    absolute NDVI change. For scenes of equal size, a pixel is ``clear`` if both bands of both
    scenes are within ``CLEAR_VALUE_RANGE``.

    ``only`` optionally selects blocks by pair, ``row_off`` and ``col_off``; all others are
    filtered out before the shuffle.
    """

    def compute_layers(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks, stacks, valid_mask = _compare_blocks(batch, "clear" in layers)
        return append_columns(
            blocks,
            **{name: unstack_blocks(stacks[name], valid_mask) for name in layers},
        )

    source_blocks = _pieces(tiles, pairs)
    if only is not None:
        targets = only.select("aoi_id", "date_new", "row_off", "col_off").toDF(
            *_TARGET_KEYS
        )
        source_blocks = lookup_join(source_blocks, targets, _TARGET_KEYS, "left_semi")
    layers_ddl = ", ".join(f"{name} array<{LAYER_TYPES[name]}>" for name in layers)
    return _apply_by_target(
        source_blocks,
        compute_layers,
        f"{source_blocks.select(*PAIR_KEYS, *_BLOCK_COLUMNS).schema.toDDL()}, {layers_ddl}",
    )


def compute_partial_patch_sums(
    tiles: DataFrame, pairs: DataFrame, patch_size: int
) -> DataFrame:
    """Compute partial aggregates (count, sum and max) of the deltas for each block and patch."""

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks, stacks, valid_mask = _compare_blocks(batch, with_clear=False)
        rows, cols = (
            (offset[:, None] + PIXEL_OFFSETS) // patch_size
            for offset in values(blocks, *_BLOCK_COLUMNS[:2])
        )
        shape = (len(valid_mask), *[2 + (BLOCK_SIZE - 2) // patch_size] * 2)
        row_bins = np.arange(len(valid_mask))[:, None] * shape[1] + rows - rows[:, :1]
        bin_ids = (row_bins[:, :, None] * shape[2] + (cols - cols[:, :1])[:, None, :])[
            valid_mask
        ]
        deltas = stacks["deltas"][valid_mask]
        pixel_counts = np.bincount(bin_ids)
        max_deltas = np.zeros(len(pixel_counts))
        np.maximum.at(max_deltas, bin_ids, deltas)
        nonempty_bins = np.flatnonzero(pixel_counts)
        block_idx, row_idx, col_idx = np.unravel_index(nonempty_bins, shape)
        return append_columns(
            blocks.select(PAIR_KEYS).take(block_idx),
            row_px=((rows[block_idx, 0] + row_idx) * patch_size).astype(np.int32),
            col_px=((cols[block_idx, 0] + col_idx) * patch_size).astype(np.int32),
            pixels=pixel_counts[nonempty_bins],
            total=np.bincount(bin_ids, deltas)[nonempty_bins],
            greatest=max_deltas[nonempty_bins],
        )

    aggregates_ddl = (
        "row_px int, col_px int, pixels bigint, total double, greatest double"
    )
    return _apply_by_target(
        _pieces(tiles, pairs),
        aggregate_batch,
        f"{pairs.select(*PAIR_KEYS).schema.toDDL()}, {aggregates_ddl}",
    )


def _pieces(tiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the blocks of both scenes, keyed by each target block that needs them."""
    pair_scenes = (
        pairs.withColumns({**_ROW_AXIS.mapping(), **_COLUMN_AXIS.mapping()})
        .withColumn("resized", ~is_same_size(F.col("old"), F.col("new")))
        .withColumn("scene_date", explode(array("date_old", "date_new")))
        .withColumn(
            "moves", F.col("resized") & (F.col("scene_date") == F.col("date_new"))
        )
    )
    bands = tiles.filter(F.col("band").isin(RED, NEAR_INFRARED))
    source_blocks = pruning_join(
        bands.select(*SCENE_KEYS, "band", *_BLOCK_COLUMNS, "pixels"),
        pair_scenes,
        SCENE_KEYS,
        "scene_date",
    )
    return _COLUMN_AXIS.send(
        _trim_to_target_rows(_ROW_AXIS.send(source_blocks))
    ).select(
        *_TARGET_KEYS,
        "date_old",
        "old",
        "new",
        "resized",
        "scene_date",
        "band",
        *_BLOCK_COLUMNS,
        "pixels",
    )


def _apply_by_target(
    source_blocks: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by target block and apply ``func`` to batches of a few hundred targets."""
    return (
        source_blocks.repartition(*_TARGET_KEYS)
        .sortWithinPartitions(*_TARGET_KEYS, "scene_date", "row_off", "col_off", "band")
        .mapInArrow(
            lambda batches: map(
                func,
                rebatch_by_group(
                    split_batches(batches, 2 * BLOCKS_PER_BATCH), _TARGET_KEYS
                ),
            ),
            schema,
        )
    )


def _trim_to_target_rows(source_blocks: DataFrame) -> DataFrame:
    """Trim each replicated block to the pixel rows that overlap its target."""
    row_off = F.col("row_off")
    width = F.col("block_width")
    needs_resampling = F.col("moves")
    last_row = least(row_off + BLOCK_SIZE, "new.height") - 1

    def to_new_row(row_in_target: int, margin: int) -> Column:
        scaled = (F.col("target_row_off") + row_in_target) * F.col("row_off_scale")
        return clamp(F.col("row_off_shift") + scaled + margin, row_off, last_row).cast(
            "int"
        )

    top, bottom = F.col("_top"), F.col("_bottom")
    trimmed_pixels = F.slice(
        "pixels", (top - row_off) * width + 1, (bottom - top + 1) * width
    )
    return source_blocks.withColumns(
        {"_top": to_new_row(0, -1), "_bottom": to_new_row(BLOCK_SIZE, 1)}
    ).withColumns(
        {
            "row_off": when(needs_resampling, top).otherwise(row_off),
            "pixels": when(needs_resampling, trimmed_pixels).otherwise(F.col("pixels")),
        }
    )


def compute_latest_deltas(
    tiles: DataFrame, date_pair: tuple[str, str] | None = None
) -> DataFrame:
    """Compute block ``deltas`` between each area's two latest scenes, or those in ``date_pair``."""
    return compare_scenes(
        tiles, filter_comparable_pairs(get_latest_pairs(tiles, date_pair))
    )


def align_ndvi(tiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Resample the newer NDVI at every pixel of the older grid, for pairs that differ in size."""
    resized_pairs = pairs.filter(~is_same_size(F.col("old"), F.col("new")))
    return (
        compare_scenes(tiles, resized_pairs, ["covered", "ndvi"])
        .select("*", posexplode("ndvi").alias("index", "value"))
        .select(
            *PAIR_KEYS,
            pixel_row("index").alias("row_px"),
            pixel_col("index").alias("col_px"),
            get("covered", "index").alias("covered"),
            F.col("value").alias("ndvi"),
        )
    )


def _compare_blocks(
    batch: pa.RecordBatch, with_clear: bool
) -> tuple[pa.RecordBatch, dict[str, np.ndarray], np.ndarray]:
    """Return the old blocks, a stack per layer (see ``LAYER_TYPES``), and the non-padding mask.

    Rows must be grouped by target: the old block, then the new ones, each with its red band
    followed by its near-infrared band.
    """
    pixels, valid_mask = stack_blocks(batch, "pixels")
    ndvi = compute_ndvi(pixels[::2], pixels[1::2])
    blocks = batch.drop_columns("pixels").take(np.arange(0, batch.num_rows, 2))
    is_old = group_starts(blocks, _TARGET_KEYS)
    old_idx = np.flatnonzero(is_old)
    next_idx = np.minimum(old_idx + 1, blocks.num_rows - 1)

    layers = {"ndvi": ndvi[next_idx], "covered": valid_mask[2 * old_idx]}
    is_resized = values(blocks, "resized")[0][old_idx]
    if is_resized.any():
        layers["ndvi"][is_resized], layers["covered"][is_resized] = _resample(
            ndvi, blocks, is_old, old_idx[is_resized]
        )
    layers["deltas"] = abs(layers["ndvi"] - ndvi[old_idx])
    if with_clear:
        is_clear = (pixels >= CLEAR_VALUE_RANGE[0]) & (pixels <= CLEAR_VALUE_RANGE[1])
        both_bands_clear = is_clear[::2] & is_clear[1::2]
        layers["clear"] = both_bands_clear[old_idx] & both_bands_clear[next_idx]
    return (
        blocks.select([*PAIR_KEYS, *_BLOCK_COLUMNS]).take(old_idx),
        layers,
        valid_mask[2 * old_idx],
    )


def _resample(
    ndvi: np.ndarray, blocks: pa.RecordBatch, is_old: np.ndarray, target_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the newer NDVI interpolated at the target pixel centres, and its coverage mask."""

    def pack_key(
        group: np.ndarray, row: np.ndarray, col: np.ndarray | int
    ) -> np.ndarray:
        return (
            (group << 50)
            | ((row.astype(np.int64) // BLOCK_SIZE) << 25)
            | (col // BLOCK_SIZE)
        )

    # A target's new blocks form a full grid, so a pixel's block is looked up one axis at a time.
    # Uncovered pixels get arbitrary indices and are masked at the end.
    groups = 2 * is_old.cumsum() + ~is_old
    row_off, col_off = values(blocks, "row_off", "col_off")
    keys = pack_key(groups, row_off, col_off)
    first_new = np.minimum(target_idx + 1, len(keys) - 1)[:, None]

    def sample(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.int64)
        cols = cols.astype(np.int64)
        block_row_start = np.searchsorted(keys, pack_key(groups[first_new], rows, 0))
        row_idx = (
            block_row_start * BLOCK_SIZE
            + rows
            - row_off.take(block_row_start, mode="clip")
        )
        block_col = (
            np.searchsorted(keys, pack_key(groups[first_new], row_off[first_new], cols))
            - first_new
        )
        flat_idx = (
            row_idx[:, :, None] * BLOCK_SIZE
            + (block_col * BLOCK_SIZE**2 + cols % BLOCK_SIZE)[:, None, :]
        )
        return ndvi.take(flat_idx, mode="clip")

    (y, row_in_bounds), (x, col_in_bounds) = (
        axis.locate(blocks.take(target_idx)) for axis in (_ROW_AXIS, _COLUMN_AXIS)
    )
    top, bottom = (
        lerp(sample(rows, np.floor(x)), sample(rows, np.ceil(x)), x[:, None, :] % 1)
        for rows in (np.floor(y), np.ceil(y))
    )
    covered = row_in_bounds[:, :, None] & col_in_bounds[:, None, :]
    return np.where(covered, lerp(top, bottom, y[:, :, None] % 1), 0.0), covered
