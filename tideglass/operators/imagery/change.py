"""Detect change in square patches of NDVI ``deltas``, tiled from the raster's top left."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    avg,
    bround,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tideglass.functions.columns import floor_to, steps
from tideglass.functions.pixels import BLOCK_SIZE, pixel_col, pixel_row
from tideglass.operators.core.staging import (
    materialize,
    materialize_with_totals,
    with_columns_evaluated_once,
)
from tideglass.operators.imagery.alignment import (
    compare_scenes,
    compute_partial_patch_sums,
)
from tideglass.operators.imagery.scenes import PAIR_KEYS
from tideglass.settings import ChangeRule

PATCH_KEYS = (*PAIR_KEYS, "row_px", "col_px")
SCORE_DECIMALS = 4


def is_changed(rule: ChangeRule) -> Column:
    """Return whether a patch's unrounded ``mean_delta`` meets the threshold."""
    return col("mean_delta") >= rule.threshold


def label(rule: ChangeRule) -> Column:
    """Return a patch's training ``label``: 1 if it has changed, else 0."""
    return is_changed(rule).cast("int").alias("label")


def compute_patch_statistics(
    blocks: DataFrame, patch_size: int, **extra_aggregates: Column
) -> DataFrame:
    """Compute ``mean_delta``, ``max_delta`` and any extra aggregates over each patch's pixels.

    This compiles to one loop over each block, and only one row per patch is shuffled.
    """
    aggregates = {
        "mean_delta": avg("delta"),
        "max_delta": F.max("delta"),
        **extra_aggregates,
    }
    patches = blocks.select("*", posexplode("deltas").alias("index", "delta")).groupBy(
        *PAIR_KEYS,
        floor_to(pixel_row("index"), patch_size).alias("row_px"),
        floor_to(pixel_col("index"), patch_size).alias("col_px"),
    )
    return patches.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def _find_changed_patches_from_sums(
    tiles: DataFrame, pairs: DataFrame, rule: ChangeRule
) -> DataFrame:
    patches = compute_partial_patch_sums(tiles, pairs, rule.patch_size).groupBy(
        *PATCH_KEYS
    )
    mean = (F.sum("total") / F.sum("pixels")).alias("mean_delta")
    return patches.agg(mean, F.max("greatest").alias("max_delta")).filter(
        is_changed(rule)
    )


def find_changed_patches(
    tiles: DataFrame, pairs: DataFrame, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Return the patches whose mean change between a pair of scenes meets the threshold."""
    return _find_changed_patches_from_sums(tiles, pairs, rule).select(
        *PATCH_KEYS,
        lit(rule.patch_size).alias("patch_size"),
        *[
            bround(name, SCORE_DECIMALS).alias(name)
            for name in ("mean_delta", "max_delta")
        ],
    )


def compute_changed_patch_deltas(
    tiles: DataFrame, pairs: DataFrame, rule: ChangeRule
) -> DataFrame:
    """Compute :func:`patch_deltas` for the patches that :func:`find_changed_patches` selects.

    When patches span blocks, changed patches are first identified from partial sums. Only their
    blocks are then compared again and assembled into patches.
    """
    patch_size = rule.patch_size
    if not BLOCK_SIZE % patch_size:
        return patch_deltas(compare_scenes(tiles, pairs), patch_size).filter(
            is_changed(rule)
        )
    changed_keys = materialize(
        _find_changed_patches_from_sums(tiles, pairs, rule).select(*PATCH_KEYS)
    )
    required_blocks = changed_keys
    for offset_column, start in (
        ("row_off", col("row_px")),
        ("col_off", col("col_px")),
    ):
        required_blocks = required_blocks.withColumn(
            offset_column,
            explode(
                steps(floor_to(start, BLOCK_SIZE), start + patch_size - 1, BLOCK_SIZE)
            ),
        )
    candidates = patch_deltas(
        compare_scenes(tiles, pairs, only=required_blocks), patch_size
    )
    return candidates.join(changed_keys, list(PATCH_KEYS), "left_semi")


def screen_for_cloud(blocks: DataFrame, rule: ChangeRule = ChangeRule()) -> DataFrame:
    """Re-evaluate each changed patch using only its ``clear`` pixels and add a ``verdict``."""
    is_clear = get("clear", "index")
    verdict = (
        when(col("clear_fraction") < 0.5, "obscured")
        .when(col("clear_mean_delta") >= rule.threshold, "confirmed")
        .otherwise("dismissed")
    )
    patches = compute_patch_statistics(
        blocks,
        rule.patch_size,
        clear_fraction=avg(is_clear.cast("int")),
        clear_mean_delta=avg(when(is_clear, col("delta"))),
    )
    return (
        patches.filter(is_changed(rule))
        .drop("max_delta")
        .withColumn("verdict", verdict)
    )


def patch_deltas(blocks: DataFrame, patch_size: int) -> DataFrame:
    """Return one row per patch with its row-major ``deltas``, ``mean_delta`` and ``max_delta``.

    Patch sizes that evenly divide the block size are sliced in place; others need an extra shuffle.
    """
    row_off = col("row_off")
    col_off = col("col_off")
    width = col("block_width")
    row_end = row_off + (size("deltas") / width).cast("int")
    col_end = col_off + width
    col_start = greatest("col_px", col_off)
    length = least(col("col_px") + patch_size, col_end) - col_start
    rows = sequence(
        greatest("row_px", row_off), least(col("row_px") + patch_size, row_end) - 1
    )

    def slice_row(row: Column) -> Column:
        row_deltas = F.slice(
            "deltas", (row - row_off) * width + col_start - col_off + 1, length
        )
        return struct(
            row.alias("row"), col_start.alias("col"), row_deltas.alias("deltas")
        )

    patches = (
        blocks.withColumn(
            "row_px",
            explode(steps(floor_to(row_off, patch_size), row_end - 1, patch_size)),
        )
        .withColumn(
            "col_px",
            explode(steps(floor_to(col_off, patch_size), col_end - 1, patch_size)),
        )
        .select(*PATCH_KEYS, transform(rows, slice_row).alias("lines"))
    )
    if BLOCK_SIZE % patch_size:
        row_slices = sort_array(flatten(collect_list("lines")))
        patches = patches.groupBy(*PATCH_KEYS).agg(row_slices.alias("lines"))
    delta_sum = aggregate("deltas", lit(0.0), lambda acc, x: acc + x)
    return with_columns_evaluated_once(patches, deltas=flatten("lines.deltas")).select(
        *PATCH_KEYS,
        (delta_sum / size("deltas")).alias("mean_delta"),
        array_max("deltas").alias("max_delta"),
        "deltas",
    )


def build_training_set(blocks: DataFrame, rule: ChangeRule = ChangeRule()) -> DataFrame:
    """Return labelled patches with class counts and deltas padded to full size by repetition."""
    pixels_per_patch = rule.patch_size**2
    repeats = ceil(pixels_per_patch / size("deltas")).cast("int")
    padded_deltas = F.slice(
        flatten(array_repeat("deltas", repeats)), 1, pixels_per_patch
    )
    patches, counts = materialize_labelled_patches(
        patch_deltas(blocks, rule.patch_size).select("*", label(rule))
    )
    label_count = when(col("label") == 1, counts["positive"]).otherwise(
        counts["negative"]
    )
    return patches.select(
        *PATCH_KEYS,
        "mean_delta",
        "label",
        padded_deltas.alias("deltas"),
        label_count.cast("bigint").alias("label_count"),
    )


def materialize_labelled_patches(
    patches: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize labelled patches, counting ``positive`` and ``negative`` in the same pass."""
    is_positive = col("label") == 1
    return materialize_with_totals(
        patches, positive=count_if(is_positive), negative=count_if(~is_positive)
    )
