"""Distributed union-find over similar texts within candidate groups.

Groups are partitioned into *tiles* of bounded size. Each task compares the texts in a tile, unions
the similar ones and returns only a spanning forest. The forests are merged by graph contraction.
The cost for a group of duplicates is therefore linear rather than quadratic in its size, and
connectivity is preserved.

Chance collisions become more common as the corpus grows. Candidates are therefore prefiltered using
compact bitmaps of their sets, and a text is shuffled only to the tiles where it could gain an edge.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    shiftright,
    zeroifnull,
)

from tideglass.llm.kernels.arrays import (
    list_sums,
    parent_indices,
    run_offsets,
    split_by_weight,
)
from tideglass.llm.kernels.set_bitmaps import candidate_row_mask, set_bitmaps
from tideglass.llm.kernels.text import split_batches_by_text_size, string_bytes
from tideglass.llm.kernels.tiles import PairFilter, TileSets
from tideglass.llm.prefix_filter import prefix_groups
from tideglass.llm.scratch import ScratchDirectory, releasing_shuffles
from tideglass.operators.core.arrow import (
    pack_bytes,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.core.components import connected_components
from tideglass.operators.core.crowds import (
    TILE_COLUMNS,
    explode_slices,
    assign_slice,
    tiles_across_components,
)
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.staging import (
    materialize,
    materialize_coalesced,
    materialize_with_size,
    spread,
)
from tideglass.session import BROADCAST_BYTES, ROWS_PER_SLICE, tuning

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 1 << 17
_TILE_KEYS = ["pivot", *TILE_COLUMNS]
_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "node", "component"]
_WEIGHT_COLUMNS = ["weight", "bitmap_weight"]

# At this many slices, pairwise bitmap comparison costs about as much per node as prefix generation.
_MAX_PAIRWISE_SLICES = 16


class Similarity(Protocol):
    """Defines texts as similar if their sets have a Jaccard similarity >= ``threshold``."""

    threshold: float

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-free IDs for each text's set elements, and the per-text offsets."""

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`elements`, but return 64-bit hashes that are stable across batches."""

    def screen(self, rows: pa.RecordBatch, sets: TileSets) -> PairFilter:
        """Return a cheap filter that prunes row pairs before exact set comparison."""


def find_similarity_components(
    groups: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that is similar to another node in the same group.

    ``groups`` is the output of :func:`~tideglass.llm.candidates.candidate_groups`. ``with_texts``
    adds ``text``, and any columns that :meth:`Similarity.screen` needs, to a DataFrame of nodes.

    First, each slice of a large group is linked independently, together with the group's most
    central member. This resolves large groups of duplicates. Members whose bitmaps rule out further
    edges are then pruned, which resolves large groups of dissimilar texts. A group that is still
    fragmented, as can happen with templated pages, is replaced by its :func:`prefix_groups`, which
    are linked the same way. Slices are compared pairwise only if a group still has multiple
    components after that, skipping pairs where both slices belong to its largest component.
    """
    groups = materialize_coalesced(groups)
    nodes = groups.groupBy("node").agg(F.sum("shared").alias("centrality"))
    # A fixed per-row overhead limits each slice to ``rowsPerSlice`` / 20 rows.
    row_overhead = _SLICE_BYTES // max(
        2, tuning(groups.sparkSession, ROWS_PER_SLICE) // 20
    )
    weight = octet_length("text").cast("long") + row_overhead
    texts = _with_bitmaps(with_texts(nodes).withColumn("weight", weight), similarity)
    # A slice holds up to 16 times as many bitmaps as texts.
    bitmap_weight = greatest(octet_length("bitmap"), lit(row_overhead // 16)).cast(
        "long"
    )
    linker = _SimilarityLinker(
        scratch.table(texts.withColumn("bitmap_weight", bitmap_weight)), similarity
    )

    unresolved = linker.link_slices(groups, centre=max_by("node", "centrality"))
    if unresolved is None:
        return linker.components
    oversized, size_bytes = materialize_with_size(
        _find_oversized_groups(unresolved, "weight", slices=1)
    )
    if size_bytes:
        to_regroup = size_aware_join(
            unresolved, oversized, size_bytes, ["pivot"], "semi"
        )
        unresolved = size_aware_join(
            unresolved, oversized, size_bytes, ["pivot"], "anti"
        )
        regrouped = linker.regroup(
            to_regroup.select("node", "component").distinct(), scratch
        )
        remaining = linker.link_slices(regrouped, centre=bitwise_not("pivot"))
        unresolved = materialize_coalesced(
            unresolved if remaining is None else unresolved.unionByName(remaining)
        )
    linker.link_across_slices(unresolved)
    return linker.components


def node_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` onto wide rows, one per ``node``, without shuffling unmatched rows.

    Node IDs are mostly consecutive, so when the lookup is too large to broadcast, a bitset of its
    nodes can usually still be broadcast to prefilter the rows.
    """
    lookup, size_bytes = materialize_with_size(lookup)
    if size_bytes > tuning(rows.sparkSession, BROADCAST_BYTES):
        word_idx = shiftright("node", 6)
        bit_mask = expr("shiftleft(1L, int(node & 63))")
        bitset = lookup.groupBy(word_idx.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        joined = lookup_join(
            rows.withColumn("_word", word_idx), bitset, ["_word"], identifying=True
        )
        rows = joined.filter(bit_mask.bitwiseAND(col("_bits")) != 0).drop(
            "_word", "_bits"
        )
    return size_aware_join(rows, lookup, size_bytes, ["node"], identifying=True)


class _SimilarityLinker:
    """Accumulates similarity edges between candidate texts and tracks their ``components``."""

    def __init__(self, texts: DataFrame, similarity: Similarity):
        self._texts, self._similarity = texts, similarity
        self._links = self.components = None

    def link_slices(self, groups: DataFrame, centre: Column) -> DataFrame | None:
        """Link similar texts within each slice.

        Return the unresolved members of multi-slice groups, or None if there are no such groups.
        """
        members = materialize_coalesced(
            groups.join(
                self._texts.select("node", "centrality", *_WEIGHT_COLUMNS), "node"
            )
        )
        n_slices = ceil(F.sum(_cap_weight()) / _SLICE_BYTES).alias("slices")
        group_stats = members.groupBy("pivot").agg(n_slices, centre.alias("centre"))
        large_groups, size_bytes = materialize_with_size(
            group_stats.filter(col("slices") > 1)
        )
        assignments = size_aware_join(
            members, large_groups, size_bytes, ["pivot"], "left"
        ).select(
            "pivot",
            "node",
            zeroifnull(assign_slice(["pivot"], col("slices"))).alias("low"),
        )
        centre_assignments = large_groups.select(
            "pivot", "centre", explode_slices(col("slices"))
        )
        self._link(
            self._labelled(
                assignments.union(centre_assignments).withColumn("high", col("low"))
            )
        )
        if not size_bytes:
            return None
        sliced_members = size_aware_join(
            members, large_groups, size_bytes, ["pivot"], "semi"
        )
        return self._unsettled(
            self._labelled(sliced_members.select("pivot", "node", *_WEIGHT_COLUMNS))
        )

    def regroup(self, nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return the nodes' prefix groups, with pivots bitwise-inverted to avoid key collisions."""
        texts = node_join(self._texts.select("node", "text"), nodes)
        groups = prefix_groups(
            texts,
            self._similarity.hashes,
            _threshold_fraction(self._similarity),
            scratch,
        )
        return groups.withColumn("pivot", bitwise_not("pivot"))

    def link_across_slices(self, members: DataFrame) -> None:
        """Compare members of each group that are still in different components."""
        tiles = tiles_across_components(members, ["pivot"], _cap_weight(), _SLICE_BYTES)
        assignments, size_bytes = materialize_with_size(
            tiles.select(*_ASSIGNMENT_COLUMNS)
        )
        if size_bytes:
            self._link(assignments)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members that may match a node of another component in any slice of their group.

        Groups that are too fragmented even for pairwise bitmap comparison are returned unfiltered.
        """
        members = materialize_coalesced(members)
        oversized, size_bytes = materialize_with_size(
            _find_oversized_groups(members, "bitmap_weight", _MAX_PAIRWISE_SLICES)
        )
        oversized_members = size_aware_join(
            members, oversized, size_bytes, ["pivot"], "semi"
        )
        pairwise_members = size_aware_join(
            members, oversized, size_bytes, ["pivot"], "anti"
        )
        capped_weight = _cap_weight("bitmap_weight")
        tiles = tiles_across_components(
            pairwise_members, ["pivot"], capped_weight, _SLICE_BYTES
        )
        candidates = self._hopeful(tiles).drop(*TILE_COLUMNS).distinct()
        return materialize_coalesced(candidates.unionByName(oversized_members))

    def _hopeful(self, assignments: DataFrame) -> DataFrame:
        bitmaps = self._texts.select("node", "size", "bitmap")
        return _filter_assignments_by_bitmap(
            node_join(bitmaps, assignments), _threshold_fraction(self._similarity)
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        if self.components is None:
            return rows.withColumn("component", col("node"))
        joined = lookup_join(rows, self.components, ["node"], "left")
        return joined.withColumn("component", coalesce("component", "node"))

    def _link(self, assignments: DataFrame) -> None:
        assigned_texts = node_join(
            self._texts.drop("size", "bitmap"), self._hopeful(assignments)
        )
        edges = _forests(assigned_texts, self._similarity)
        self._links = edges if self._links is None else self._links.union(edges)
        self.components = materialize(connected_components(self._links))


def _find_oversized_groups(
    members: DataFrame, weight_col: str, slices: int
) -> DataFrame:
    """Return groups that fill more than ``slices`` slices, excluding their largest component."""
    components = members.groupBy("pivot", "component").agg(
        F.sum(_cap_weight(weight_col)).alias("weight")
    )
    residuals = components.groupBy("pivot").agg(
        (F.sum("weight") - F.max("weight")).alias("weight")
    )
    return residuals.filter(col("weight") > slices * _SLICE_BYTES).select("pivot")


def _threshold_fraction(similarity: Similarity) -> Fraction:
    return Fraction(similarity.threshold).limit_denominator(1_000_000)


def _cap_weight(weight_col: str = "weight") -> Column:
    return least(weight_col, lit(_SLICE_BYTES // 2))


def _with_bitmaps(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the ``size`` and the parity ``bitmap`` of each text's set."""

    def compute_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            sizes, words, offsets = set_bitmaps(
                *similarity.hashes(batch.column("text"))
            )
            bitmaps = pack_bytes(words.view(np.uint8), 8 * offsets)
            yield append_columns(batch, size=sizes, bitmap=bitmaps)

    schema = f"{texts.schema.toNullable().toDDL()}, size bigint, bitmap binary"
    return texts.mapInArrow(compute_bitmaps, schema)


def _filter_assignments_by_bitmap(seated: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep rows whose ``size`` and ``bitmap`` allow an edge to another component in their tile."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            tile_ids = parent_indices(run_offsets(*values(batch, *_TILE_KEYS)))
            words = string_bytes(batch.column("bitmap"))[0].view(np.uint64)
            mask = candidate_row_mask(
                tile_ids, *values(batch, "component", "size"), words, threshold
            )
            yield batch.drop_columns(["size", "bitmap"]).filter(mask)

    tiles = spread(seated, *_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return tiles.mapInArrow(
        filter_batches, seated.drop("size", "bitmap").schema.toNullable()
    )


def _forests(seated: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``a``, ``b``) that merge components containing similar texts within a tile."""
    threshold = _threshold_fraction(similarity)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            tile_offsets = run_offsets(*values(batch, *_TILE_KEYS))
            weights = list_sums(*values(batch, "weight"), tile_offsets)
            for start, stop in split_by_weight(weights, 2 * _SLICE_BYTES):
                rows = batch.slice(
                    tile_offsets[start], tile_offsets[stop] - tile_offsets[start]
                )
                elements = similarity.elements(rows.column("text"))
                sets = TileSets(
                    *elements, tile_offsets[start : stop + 1] - tile_offsets[start]
                )
                (labels,) = values(rows, "component")
                roots = labels[
                    sets.roots(labels, similarity.screen(rows, sets), threshold)
                ]
                yield pa.record_batch(
                    {"a": labels[labels != roots], "b": roots[labels != roots]}
                )

    tiles = spread(seated, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("centrality")
    )
    with releasing_shuffles(seated.sparkSession):
        return materialize_coalesced(tiles.mapInArrow(find_edges, "a bigint, b bigint"))
