"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tideglass.llm.candidates import candidate_groups
from tideglass.llm.corpus import document_key, earliest, valid_utf8_text
from tideglass.llm.kernels.arrays import mix64, parent_indices
from tideglass.llm.kernels.minhash import (
    LshBanding,
    matrix_to_binary_array,
    hamming_distances,
    one_permutation_signatures,
    parity_bitmaps,
    shingle_hashes,
    shingle_ids,
)
from tideglass.llm.kernels.text import split_batches_by_text_size, code_points
from tideglass.llm.kernels.tiles import PairFilter, TileSets
from tideglass.llm.linking import find_similarity_components, node_join
from tideglass.llm.scratch import ScratchDirectory
from tideglass.operators.core.arrow import append_columns
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import with_columns_evaluated_once

# Small enough for a batch's hashes to stay in the CPU cache while signatures are computed.
_BATCH_BYTES = 1 << 17
_BITMAP_BITS = 512
_BITMAP_PAIR_THRESHOLD = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose character shingle sets meet a Jaccard similarity ``threshold``.

    Leading and trailing ASCII whitespace and ASCII case are ignored. A line shorter than
    ``shingle_chars`` is a single shingle. LSH banding misses a pair exactly at the threshold with
    probability at most ``miss_chance``, and more similar pairs far less often. There are no false
    positives.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    samples: int = 144
    miss_chance: float = 1e-3

    @cached_property
    def banding(self) -> LshBanding:
        return LshBanding.strictest(self.samples, self.threshold, self.miss_chance)

    def bands(self, lines: pa.Array) -> pa.Array:
        """Compute the LSH band keys for each line."""
        hashes, offsets = shingle_hashes(
            *_normalized_code_points(lines), self.shingle_chars
        )
        signatures = one_permutation_signatures(hashes, offsets, self.samples)
        return matrix_to_binary_array(self.banding.keys(signatures))

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_ids(*_normalized_code_points(texts), self.shingle_chars)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codepoints, offsets = _normalized_code_points(texts)
        return shingle_hashes(
            codepoints.astype(np.uint64) + 1, offsets, self.shingle_chars
        )

    def screen(self, rows: pa.RecordBatch, sets: TileSets) -> PairFilter:
        """Return a filter that prunes pairs by the Hamming distance of their parity bitmaps.

        The distance is a lower bound on the size of the full sets' symmetric difference. Bitmaps
        are only worth computing when pairs greatly outnumber lines.
        """
        if np.square(np.diff(sets.tile_offsets)).sum() <= _BITMAP_PAIR_THRESHOLD * len(
            rows
        ):
            return lambda left, right: np.ones(len(left), bool)
        bitmaps = parity_bitmaps(
            parent_indices(sets.offsets), mix64(sets.elements), len(rows), _BITMAP_BITS
        )
        slack = sets.sizes * (1 - self.threshold) / (1 + self.threshold) + 1e-6
        return (
            lambda left, right: hamming_distances(bitmaps, left, right)
            <= slack[left] + slack[right]
        )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row's doc_id, ``text`` with duplicate lines removed, n_lines and n_removed.

    Text is split on line feeds. For each connected component of similar lines, the first line in
    the document with the smallest ID is kept; null IDs sort last. Blank lines are always kept.
    Null or empty text counts as one blank line and is returned as an empty string. Duplicate rows
    count as one document and produce identical output. Lines are never truncated. Other columns
    are ignored regardless of name, and empty input returns no rows.

    Exact duplicates are removed first, within each task and then across tasks, so even a line that
    appears in every document is MinHashed and compared only once.
    """
    lines = split(valid_utf8_text(), "\n")

    def compute_band_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            yield append_columns(
                batch.select(["node"]), bands=similarity.bands(batch.column("text"))
            )

    with ScratchDirectory(docs.sparkSession, "line-dedup") as scratch:
        unique_lines = scratch.table(
            with_columns_evaluated_once(
                docs.select("doc_id", "text"), key=document_key()
            )
            .select("key", posexplode(lines).alias("line_no", "text"))
            .filter(_is_non_blank(col("text")))
            .groupBy("text")
            .agg(earliest("key", "line_no").alias("first"))
            .select(
                monotonically_increasing_id().alias("node"),
                "first.key",
                "first.line_no",
                "text",
            )
        )
        texts = unique_lines.select("node", "text")
        band_keys = texts.mapInArrow(compute_band_keys, "node bigint, bands binary")
        groups = candidate_groups(
            band_keys, unique_lines.count() * similarity.banding.bands, scratch
        )
        components = find_similarity_components(
            groups, partial(node_join, texts), similarity, scratch
        )

        positions = lookup_join(
            unique_lines.drop("text"), components, ["node"], "left", identifying=True
        )
        singletons = positions.filter(col("component").isNull()).select(
            "key", "line_no"
        )
        by_component = positions.filter(col("component").isNotNull()).groupBy(
            "component"
        )
        representatives = by_component.agg(earliest("key", "line_no").alias("first"))
        retained_lines = singletons.union(
            representatives.select("first.key", "first.line_no")
        )
        retained_by_doc = retained_lines.groupBy("key.text_hash", "key.doc_id").agg(
            collect_list("line_no").alias("staying")
        )
        annotated_docs = lookup_join(
            docs.select(document_key().alias("key"), lines.alias("lines")),
            retained_by_doc.select(
                struct("doc_id", "text_hash").alias("key"), "staying"
            ),
            ["key"],
            "left",
            identifying=True,
        )

    line_indices = sequence(lit(0), size("lines") - 1)
    blank_indices = F.filter(
        line_indices, lambda idx: ~_is_non_blank(get("lines", idx))
    )
    retained_indices = sort_array(concat(coalesce("staying", array()), blank_indices))
    return annotated_docs.withColumn("kept", retained_indices).select(
        "key.doc_id",
        concat_ws("\n", transform("kept", lambda idx: get("lines", idx))).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_removed"),
    )


def _normalized_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return code_points(pc.ascii_lower(pc.ascii_trim_whitespace(lines)))


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) != ""
