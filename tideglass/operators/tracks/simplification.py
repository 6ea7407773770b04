"""Simplify tracks for rendering and storage using the Douglas-Peucker algorithm.

A *segment* (the ``stretch`` column) runs between two retained pings and is split at its farthest
ping until it is within tolerance. A segment too large for one task is split using a sketch of
candidate pings from its slices, which yields the same split point. The result is therefore
independent of partitioning. A zigzag that shrinks by one ping per split shrinks by a whole slice
per pass.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from tideglass.operators.core.arrow import group_starts, values, rebatch_by_group
from tideglass.operators.core.hulls import hull_boundary_indices
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.sequences import (
    PING_ORDER,
    SLICE,
    slice_tracks,
    in_order,
    split_by_sender_volume,
)
from tideglass.operators.core.staging import materialize, materialize_with_size
from tideglass.operators.tracks.movement import select_valid_positions
from tideglass.session import ROWS_PER_SLICE, tuning
from tideglass.sources.schemas import to_ddl

# A track is split wherever the time gap or position jump exceeds these limits.
MAX_GAP = timedelta(minutes=30)
MAX_JUMP_DEGREES = 1.0

_LONG_SEGMENT_PINGS = 1024
_TIE_TOLERANCE_DEGREES = 1e-11

# Maximum number of hull pings that a segment's inner slices may contribute to its sketch.
_SKETCH_PINGS = 1 << 16

_SEGMENT_KEYS = ["mmsi", "stretch"]
_COORDINATE_COLUMNS = ("longitude", "latitude")
_RESULT_COLUMNS = ["id", "mmsi", "received_at"]
_SPLIT_CANDIDATE_TYPES = {
    **dict.fromkeys([*_SEGMENT_KEYS, "ping_no", "id"], "bigint"),
    **dict.fromkeys(_COORDINATE_COLUMNS, "double"),
    "received_at": "timestamp",
    "borrowed": "boolean",
}


def simplify_tracks(pings: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Flag as ``kept`` the pings needed to approximate each track within ``tolerance`` degrees."""
    regular, skewed = split_by_sender_volume(select_valid_positions(pings), "mmsi")
    segment_defaults = {"stretch": lit(0).cast("long"), "borrowed": lit(False)}
    short_segments = [regular.withColumns(segment_defaults)]
    finalized = []
    points = (
        None
        if skewed is None
        else _assign_track_segments(skewed.withColumns(segment_defaults))
    )
    while points is not None:
        points = _split_long_segments(
            materialize(points), tolerance, short_segments, finalized
        )

    def mark_kept_pings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _SEGMENT_KEYS):
            timestamps, x, y, is_duplicate = values(
                batch, "received_at", *_COORDINATE_COLUMNS, "borrowed"
            )
            is_start = group_starts(batch, _SEGMENT_KEYS)
            is_start[1:] |= np.diff(timestamps) > np.timedelta64(MAX_GAP)
            is_start[1:] |= (
                np.maximum(abs(np.diff(x)), abs(np.diff(y))) > MAX_JUMP_DEGREES
            )
            keep_mask = _douglas_peucker(
                x, y, is_start | np.roll(is_start, -1), tolerance
            )
            yield batch.select(_RESULT_COLUMNS).append_column(
                "kept", pa.array(keep_mask)
            ).filter(~is_duplicate)

    marked = (
        _union_all([part.select(*short_segments[0].columns) for part in short_segments])
        .repartition(*_SEGMENT_KEYS)
        .sortWithinPartitions(*_SEGMENT_KEYS, *PING_ORDER)
        .mapInArrow(
            mark_kept_pings,
            "id bigint, mmsi bigint, received_at timestamp, kept boolean",
        )
    )
    return _union_all([marked, *(part.select(*marked.columns) for part in finalized)])


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), parts)


def _assign_track_segments(pings: DataFrame) -> DataFrame:
    """Add ``ping_no`` and set ``stretch`` to the ``ping_no`` of each segment's first ping."""
    ordered = in_order(
        slice_tracks(pings, "mmsi"), "mmsi", ["received_at", *_COORDINATE_COLUMNS]
    )
    jump_degrees = greatest(
        *(F.abs(col(axis) - col(f"previous.{axis}")) for axis in _COORDINATE_COLUMNS)
    )
    within_max_gap = col("received_at") <= col("previous.received_at") + lit(MAX_GAP)
    segment_start = when(
        ~(within_max_gap & (jump_degrees <= MAX_JUMP_DEGREES)).eqNullSafe(True),
        col("ping_no"),
    )
    preceding_slices = (
        Window.partitionBy("mmsi")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_starts = (
        ordered.groupBy("mmsi", SLICE)
        .agg(F.max(segment_start).alias("opened"))
        .withColumn("opened", F.max("opened").over(preceding_slices))
    )
    start_in_slice = F.max(segment_start).over(
        Window.partitionBy("mmsi", SLICE).orderBy("ping_no")
    )
    return (
        ordered.join(previous_starts, ["mmsi", SLICE])
        .withColumn("stretch", coalesce(start_in_slice, "opened"))
        .select(*pings.columns, "ping_no")
    )


def _split_long_segments(
    points: DataFrame,
    tolerance: float,
    short_segments: list[DataFrame],
    finalized: list[DataFrame],
) -> DataFrame | None:
    """Run one splitting pass and return the remaining pings, or None if no segment is too long.

    Segments that fit in one task are appended to ``short_segments``, and pings with a final
    ``kept`` flag to ``finalized``. The split point appears in both halves, with the duplicate in
    the second half flagged as ``borrowed``.
    """
    ping_no, first, last, split_no = map(col, ("ping_no", "first", "last", "cut"))
    chord = array(
        *[
            agg_fn(axis, ping_no)
            for agg_fn in (min_by, max_by)
            for axis in _COORDINATE_COLUMNS
        ]
    )
    segment_bounds = points.groupBy(*_SEGMENT_KEYS).agg(
        F.min(ping_no).alias("first"),
        F.max(ping_no).alias("last"),
        chord.alias("chord"),
    )
    slice_size = (
        max(_LONG_SEGMENT_PINGS, tuning(points.sparkSession, ROWS_PER_SLICE)) // 2
    )
    long_segments, size_bytes = materialize_with_size(
        segment_bounds.filter(last - first > 2 * slice_size)
    )
    short_segments.append(
        size_aware_join(points, long_segments, size_bytes, _SEGMENT_KEYS, "anti")
    )
    if not size_bytes:
        return None

    slice_id = when(ping_no > last - slice_size, -1).otherwise(
        floor((ping_no - first) / slice_size)
    )
    hull_limit = floor(_SKETCH_PINGS * slice_size / (last - first))
    sliced = size_aware_join(
        points, long_segments, size_bytes, _SEGMENT_KEYS
    ).withColumns({SLICE: slice_id, "room": hull_limit})
    sketches = sliced.groupBy(*_SEGMENT_KEYS, SLICE).applyInArrow(
        _select_split_candidates,
        f"{to_ddl(_SPLIT_CANDIDATE_TYPES)}, inner boolean, faithful boolean",
    )
    split_results = materialize(
        sketches.groupBy(*_SEGMENT_KEYS).applyInArrow(
            lambda sketch: _split_at_end_slices(sketch, tolerance),
            f"{to_ddl(_SPLIT_CANDIDATE_TYPES)}, kept boolean, first bigint, last bigint, cut bigint",
        )
    )
    finalized.append(
        split_results.filter(~ping_no.between(first, last) & ~col("borrowed"))
    )
    remaining_bounds = split_results.filter(ping_no == first).select(
        *_SEGMENT_KEYS, first, last, split_no
    )
    remaining = lookup_join(points, remaining_bounds, _SEGMENT_KEYS).filter(
        ping_no.between(first, last)
    )
    within_tolerance = remaining.filter(split_no.isNull() & ~col("borrowed"))
    finalized.append(within_tolerance.withColumn("kept", ping_no.isin(first, last)))

    segment_ids = array(
        when(ping_no <= split_no, first), when(ping_no >= split_no, split_no)
    )
    return (
        remaining.withColumn("stretch", explode(array_compact(segment_ids)))
        .withColumn(
            "borrowed",
            col("borrowed") | ((col("stretch") == split_no) & (ping_no == split_no)),
        )
        .select(*points.columns)
    )


def _select_split_candidates(pings: pa.Table) -> pa.Table:
    """Select the candidate split points of one slice. The first and last slices are kept in full.

    The farthest ping from any line segment lies on its slice's convex hull. If the hull exceeds the
    size limit (``room``), only the ping farthest from the segment's chord is returned, and
    ``faithful`` is set to false.
    """
    pings, first_row = pings.sort_by("ping_no"), pings[:1].to_pylist()[0]
    is_inner, is_complete = first_row[SLICE] > 0, True
    if is_inner:
        x, y = values(pings, *_COORDINATE_COLUMNS)
        candidate_idx = hull_boundary_indices(x + 1j * y, _TIE_TOLERANCE_DEGREES)
        if not (is_complete := len(candidate_idx) <= first_row["room"]):
            candidate_idx = [_squared_distance(x, y, *first_row["chord"]).argmax()]
        pings = pings.take(candidate_idx)
    return _with_constants(
        pings.select(list(_SPLIT_CANDIDATE_TYPES)), inner=is_inner, faithful=is_complete
    )


def _split_at_end_slices(sketch: pa.Table, tolerance: float) -> pa.Table:
    """Repeatedly split a long segment while its farthest ping is in the first or last slice.

    The parts split off are simplified here. The remaining pings, from ``first`` to ``last``, are
    either within tolerance or have their next split point at ``cut``.
    """
    sketch = sketch.sort_by("ping_no")
    ping_no, x, y, is_inner, is_complete = values(
        sketch, "ping_no", *_COORDINATE_COLUMNS, "inner", "faithful"
    )
    first = 0
    last = len(x) - 1
    split_no = None
    first_inner = is_inner.argmax()
    keep_mask = np.zeros(len(x), bool)
    while split_no is None:
        keep_mask[[first, last]] = True
        span = slice(first, last + 1)
        dist_sq = _squared_distance(
            x[span], y[span], x[first], y[first], x[last], y[last]
        )
        farthest = first + dist_sq.argmax()
        if dist_sq.max() <= tolerance**2:
            break
        if is_inner[farthest] or not is_complete.all():
            split_no = ping_no[farthest]
        else:
            first, last = (
                (farthest, last) if farthest < first_inner else (first, farthest)
            )
    keep_mask[first:last] = True
    keep_flags = pa.array(_douglas_peucker(x, y, keep_mask, tolerance))
    marked = (
        sketch.select(list(_SPLIT_CANDIDATE_TYPES))
        .append_column("kept", keep_flags)
        .filter(~is_inner)
    )
    return _with_constants(
        marked,
        first=ping_no[first],
        last=ping_no[last],
        cut=pa.scalar(split_no, pa.int64()),
    )


def _with_constants(table: pa.Table, **constants) -> pa.Table:
    for name, value in constants.items():
        table = table.append_column(name, pa.repeat(value, len(table)))
    return table


def _squared_distance(x, y, start_x, start_y, end_x, end_y) -> np.ndarray:
    """Return the squared distance from each point to the line segment from start to end."""
    x = x - start_x
    y = y - start_y
    dx = end_x - start_x
    dy = end_y - start_y
    length_sq = dx * dx + dy * dy
    projection = np.clip(
        (x * dx + y * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return offset_x * offset_x + offset_y * offset_y


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on concatenated segments, updating ``keep_mask`` in place.

    ``keep_mask`` must initially mark the segment endpoints. Each iteration splits every segment
    that exceeds the tolerance at its farthest ping, choosing the first in a tie.
    """
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, pending)
        start = anchors[next_anchor - 1]
        end = anchors[next_anchor]
        dist_sq = _squared_distance(
            x[pending], y[pending], x[start], y[start], x[end], y[end]
        )

        _, offsets, segment_ids = np.unique(
            next_anchor, return_index=True, return_inverse=True
        )
        max_dist_sq = np.maximum.reduceat(dist_sq, offsets)[segment_ids]
        farthest = np.flatnonzero(
            (dist_sq == max_dist_sq) & (max_dist_sq > tolerance**2)
        )
        keep_mask[
            pending[farthest[np.unique(segment_ids[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[(max_dist_sq > tolerance**2) & ~keep_mask[pending]]
    return keep_mask
