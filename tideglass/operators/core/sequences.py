"""Skew-tolerant window operations over each sender's time-ordered pings.

One ID can be shared by transponders worldwide and account for a third of the table. Such heavy
senders are split into slices. Window functions run within each slice, and one summary row per
slice carries state across slice boundaries. Regular senders are not split and need no summary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from tideglass.functions.times import DAY, slot
from tideglass.operators.core.joins import heavy_keys
from tideglass.operators.core.staging import materialize
from tideglass.session import ROWS_PER_SLICE, tuning

PING_ORDER = ("received_at", "id")
SLICE = "_slice"

Measure = tuple[Callable[[Column | str], Column], Column | str]


def split_by_sender_volume(
    pings: DataFrame, sender_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split pings into those from regular senders and those from heavy senders (None if absent).

    A sender is heavy if it exceeds the slice size on any one day. The list of heavy senders is
    short and is pushed down to the scan as a filter.
    """
    rows_per_slice = tuning(pings.sparkSession, ROWS_PER_SLICE)
    days = pings.select(sender_col, slot("received_at", DAY).alias("day"))
    heavy_ids = sorted(
        {
            row[sender_col]
            for row in heavy_keys(days, [sender_col, "day"], rows_per_slice).collect()
        }
    )
    if not heavy_ids:
        return pings, None
    return pings.filter(~col(sender_col).isin(heavy_ids)), pings.filter(
        col(sender_col).isin(heavy_ids)
    )


def slice_tracks(pings: DataFrame, sender_col: str) -> DataFrame:
    """Add a ``SLICE`` ID that increases along each track.

    IDs are assigned by row count after a range sort, so bursts and duplicates can't overfill one.
    """
    rows_per_slice = tuning(pings.sparkSession, ROWS_PER_SLICE)
    slice_id = expr(f"monotonically_increasing_id() div {rows_per_slice}")
    return materialize(
        pings.orderBy(sender_col, *PING_ORDER).withColumn(SLICE, slice_id)
    )


def with_slices(pings: DataFrame, sender_col: str) -> DataFrame:
    """Add a ``SLICE`` ID that increases along a heavy sender's track and is null for the rest."""
    regular_df, heavy_df = split_by_sender_volume(pings, sender_col)
    unsliced = regular_df.withColumn(SLICE, lit(None).cast("long"))
    return (
        unsliced
        if heavy_df is None
        else unsliced.unionByName(slice_tracks(heavy_df, sender_col))
    )


def in_order(
    sliced: DataFrame, sender_col: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``ping_no``, plus ``previous`` and ``next`` structs of any given fields."""
    slice_window = Window.partitionBy(sender_col, SLICE).orderBy(*PING_ORDER)
    sender_window = Window.partitionBy(sender_col).orderBy(SLICE)
    slice_aggs = {"_rows": count("*")}
    boundary_cols = {"_before": F.sum("_rows").over(sender_window) - col("_rows")}
    output_cols = {
        "ping_no": row_number().over(slice_window) + coalesce("_before", lit(0))
    }
    if fields:
        ping = struct(*fields)
        order = struct(*PING_ORDER)
        slice_aggs |= {"_head": min_by(ping, order), "_tail": max_by(ping, order)}
        boundary_cols |= {
            "_previous": lag("_tail").over(sender_window),
            "_next": lead("_head").over(sender_window),
        }
        output_cols |= {
            "previous": coalesce(lag(ping).over(slice_window), "_previous"),
            "next": coalesce(lead(ping).over(slice_window), "_next"),
        }
    boundaries = (
        sliced.filter(col(SLICE).isNotNull())
        .groupBy(sender_col, SLICE)
        .agg(*_alias_columns(slice_aggs))
        .select(sender_col, SLICE, *_alias_columns(boundary_cols))
    )
    return sliced.join(
        boundaries.hint("shuffle_hash"), [sender_col, SLICE], "left"
    ).select(*sliced.columns, *_alias_columns(output_cols))


def runs(
    sliced: DataFrame,
    keys: Sequence[str],
    compare_col: str,
    is_break: Callable[[Column, Column], Column],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Group each key's consecutive pings into runs: one row per run, with a 1-based ``run_no``.

    ``is_break(previous, current)`` takes the ``compare_col`` values of two consecutive pings and
    returns whether the second starts a new run. Each measure is (``F.sum``, ``F.min`` or ``F.max``,
    column); these functions can be reapplied to merge partial aggregates when a run spans slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*PING_ORDER)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_runs = materialize(
        sliced.withColumn(
            "_breaks", is_break(lag(compare_col).over(slice_window), col(compare_col))
        )
        .withColumns(
            {
                "_piece": count_if("_breaks").over(running_window),
                "_place": row_number().over(slice_window),
            }
        )
        .groupBy(*keys, SLICE, "_piece")
        .agg(
            min_by(compare_col, "_place").alias("_head"),
            max_by(compare_col, "_place").alias("_tail"),
            *[
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in measures.items()
            ],
        )
    )

    # A slice's first partial run either starts a run or continues the previous slice's last run.
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    starts_run = coalesce(
        is_break(lag("_tail").over(key_window), col("_head")), lit(True)
    )
    first_run_no = F.sum(col("_opens") + col("_breaks")).over(key_window) - col(
        "_breaks"
    )
    boundaries = (
        partial_runs.filter(col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(
            min_by("_head", "_piece").alias("_head"),
            max_by("_tail", "_piece").alias("_tail"),
            F.max("_piece").alias("_breaks"),
        )
        .withColumn("_opens", starts_run.cast("long"))
        .select(*keys, SLICE, first_run_no.alias("_first_run"))
    )
    return (
        partial_runs.join(boundaries, [*keys, SLICE], "left")
        .groupBy(
            *keys, (coalesce("_first_run", lit(1)) + col("_piece")).alias("run_no")
        )
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()])
    )


def with_offset_run_column(
    runs_df: DataFrame,
    keys: Sequence[str],
    offset: int,
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add a column from ``offset`` runs later (earlier if negative) to the :func:`runs` output."""
    shifted_runs = runs_df.select(
        *keys,
        (col("run_no") - offset).alias("run_no"),
        col(input_col).alias(output_col),
    )
    return runs_df.join(shifted_runs, [*keys, "run_no"], "left")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
