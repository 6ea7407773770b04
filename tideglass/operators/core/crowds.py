"""Helpers for finding connected nodes in groups that are too large for one task.

A group is hash-partitioned into *slices*, and each task processes one *tile*: a slice or a pair of
slices, identified by ``low`` and ``high``. Linking nodes within each slice usually resolves a large
group. Only nodes that remain in different components need to be compared across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tideglass.operators.core.joins import lookup_join

TILE_COLUMNS = ("low", "high")


def assign_slice(keys: Sequence[str], num_slices: Column) -> Column:
    """Hash ``node`` to a zero-based slice. Including the keys varies the assignment by group."""
    return pmod(xxhash64(*keys, "node"), num_slices)


def explode_slices(num_slices: Column) -> Column:
    """Generate one row per slice index."""
    return explode(sequence(lit(0), num_slices - 1))


def tiles_across_components(
    members: DataFrame, keys: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Replicate each ``node`` to its tiles, using slices with a total weight of about ``capacity``.

    Any two nodes in a group then share a tile, unless both belong to its largest ``component`` by
    weight. A group with a single component produces no tiles.
    """
    component_weights = members.groupBy(*keys, "component").agg(
        F.sum(weight).alias("_weight")
    )
    slice_counts = component_weights.groupBy(*keys).agg(
        max_by("component", "_weight").alias("_main"),
        ceil(F.max("_weight") / capacity).alias("_main_slices"),
        ceil((F.sum("_weight") - F.max("_weight")) / capacity).alias("_other_slices"),
    )
    in_main = col("component") == col("_main")
    num_main = col("_main_slices")
    num_other = col("_other_slices")
    slice_id = when(in_main, num_other + assign_slice(keys, num_main)).otherwise(
        assign_slice(keys, num_other)
    )
    return (
        lookup_join(members, slice_counts.filter(num_other > 0), keys)
        .withColumn(
            "_partner",
            explode_slices(when(in_main, num_other).otherwise(num_other + num_main)),
        )
        .withColumns(
            {"low": least(slice_id, "_partner"), "high": greatest(slice_id, "_partner")}
        )
        .select(*members.columns, *TILE_COLUMNS)
    )
