"""Exact Jaccard matching and union-find within tiles (small groups of potentially similar sets)."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from tideglass.llm.kernels.arrays import (
    factorize_keys,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_keys,
    argsort_rows,
    run_starts,
)
from tideglass.operators.core.components import min_component_labels

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TileSets:
    """Deduplicated per-row element sets for consecutive tiles, with disjoint element ids per tile."""

    def __init__(
        self, elements: np.ndarray, offsets: np.ndarray, tile_offsets: np.ndarray
    ):
        self.tile_offsets = tile_offsets
        self.tile = parent_indices(tile_offsets)
        order = argsort_rows([elements])
        elements = elements.take(order)
        rows = parent_indices(offsets).astype(np.int32).take(order)
        sorted_ids = np.cumsum(
            run_starts(elements, self.tile.take(rows)), dtype=np.int32
        )
        element_ids = np.empty_like(sorted_ids)
        element_ids[order] = sorted_ids * run_starts(elements, rows)
        distinct_idx = np.flatnonzero(element_ids != 0)
        self.elements = element_ids.take(distinct_idx)
        self.offsets = np.searchsorted(distinct_idx, offsets)
        self.sizes = np.diff(self.offsets)
        self._marked = np.zeros(len(order) + 1, bool)

    def _of(self, rows: np.ndarray) -> np.ndarray:
        return self.elements.take(concat_ranges(self.offsets[rows], self.sizes[rows]))

    def alike(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the Jaccard threshold.

        All pairs in a tile must share the same left row.
        """
        left_elements = self._of(left[run_starts(left)])
        self._marked[left_elements] = True
        offsets = lengths_to_offsets(self.sizes[right])
        intersection_sizes = list_sums(self._marked.take(self._of(right)), offsets)
        self._marked[left_elements] = False
        union_sizes = self.sizes[left] + self.sizes[right] - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def roots(
        self, component_ids: np.ndarray, prefilter: PairFilter, threshold: Fraction
    ) -> np.ndarray:
        """Return the root row of each row's connected component within its tile.

        Rows with equal ``component_ids`` are already connected. Tiles are processed in lockstep: at
        step k, each tile's k-th row is paired with the later rows it isn't yet connected to. Only
        pairs that pass ``prefilter`` are compared exactly, and a tile is skipped once it forms a
        single component.
        """
        representatives, group_ids = factorize_keys(
            row_keys([self.tile, factorize_keys(component_ids)[1]])
        )
        root = representatives[group_ids]
        starts = self.tile_offsets[:-1]
        stops = self.tile_offsets[1:]
        active_tiles = np.arange(len(starts))
        for step in range(int((stops - starts).max())):
            n_components = np.bincount(self.tile[root == np.arange(len(root))])
            active_tiles = active_tiles[
                (starts[active_tiles] + step + 1 < stops[active_tiles])
                & (n_components[active_tiles] > 1)
            ]
            if not len(active_tiles):
                break
            probe_rows = starts[active_tiles] + step
            n_pairs = stops[active_tiles] - probe_rows - 1
            left = np.repeat(probe_rows, n_pairs)
            right = concat_ranges(probe_rows + 1, n_pairs)
            candidates = np.flatnonzero(root[left] != root[right])
            candidates = candidates[prefilter(left[candidates], right[candidates])]
            matches = candidates[
                self.alike(left[candidates], right[candidates], threshold)
            ]
            root = min_component_labels(
                len(root), root[left[matches]], root[right[matches]]
            )[root]
        return root
