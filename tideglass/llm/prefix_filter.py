"""Prefix filtering: regroup large candidate groups by their rarest elements to skip boilerplate.

Under a global element ordering, two similar sets must share an element in their prefixes, and each
set's suffix length from that element bounds the size of the other (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection"). Any ordering finds every pair. With rare
elements first, pages built from one template become candidates only through their own content.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from tideglass.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    argsort_rows,
    run_starts,
)
from tideglass.llm.kernels.text import split_batches_by_text_size
from tideglass.llm.scratch import ScratchDirectory
from tideglass.operators.core.arrow import append_columns
from tideglass.operators.core.joins import lookup_join

HashFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Number of hashed counters used to estimate frequencies. They take 8 MB regardless of corpus size.
_NUM_COUNTERS = 1 << 20
_NUM_BLOCKS = 256
_BATCH_BYTES = 1 << 18
_ENTRY_SCHEMA = (
    "node bigint, component bigint, element bigint, size bigint, most bigint"
)


def prefix_groups(
    texts: DataFrame,
    hash_fn: HashFunction,
    threshold: Fraction,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Group ``node`` ids by ``pivot`` so that any two similar texts share at least one group.

    Texts already in the same ``component`` need not share a group. A group's pivot is its smallest
    set that could be the smaller side of a similar pair. If a group shares only boilerplate, all
    its members are similar to the pivot.
    """
    counts = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequencies(texts, hash_fn)
    )
    numerator = threshold.numerator
    denominator = threshold.denominator

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            elements, offsets = hash_fn(batch.column("text"))
            rows = parent_indices(offsets)
            frequency = counts.value[_counter_index(elements)]
            order = np.argsort(elements)
            order = order[argsort_rows([rows[order], frequency[order]])]
            order = order[run_starts(rows[order], elements[order])]
            elements = elements[order]
            rows = rows[order]
            frequency = frequency[order]
            sizes = np.bincount(rows)
            suffix_length = lengths_to_offsets(sizes)[rows + 1] - np.arange(len(rows))
            size = sizes[rows]
            max_match_size = (
                suffix_length * (numerator + denominator) // numerator - size
            )
            mask = (suffix_length * denominator >= size * numerator) & (frequency > 1)
            columns = {
                "element": elements.view(np.int64),
                "size": size,
                "most": max_match_size,
            }
            nodes = batch.select(["node", "component"]).take(rows[mask])
            yield append_columns(
                nodes, **{name: column[mask] for name, column in columns.items()}
            )

    # If ``element`` is the first one two similar sets share, neither set's size exceeds the other's
    # upper bound, ``most``.
    inputs = texts.select("node", "component", "text")
    entries = scratch.table(inputs.mapInArrow(extract_prefixes, _ENTRY_SCHEMA))
    size = col("size")
    max_match_size = col("most")
    buckets = entries.groupBy("element").agg(
        F.min(when(size <= max_match_size, struct("size", "node"))).alias("smallest"),
        F.max(max_match_size).alias("largest"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    active_buckets = buckets.filter(col("divided") & isnotnull("smallest")).drop(
        "divided"
    )
    members = lookup_join(entries, active_buckets, ["element"])
    candidates = members.filter(
        (max_match_size >= col("smallest.size")) & (size <= col("largest"))
    )
    return candidates.select(col("smallest.node").alias("pivot"), "node").distinct()


def _counter_index(elements: np.ndarray) -> np.ndarray:
    return (mix64(elements) % np.uint64(_NUM_COUNTERS)).view(np.int64)


def _estimate_frequencies(texts: DataFrame, hash_fn: HashFunction) -> np.ndarray:
    """Count element occurrences per hashed counter. A unique element with no collisions gets 1."""

    def count_elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            np.add.at(local_counts, _counter_index(hash_fn(batch.column("text"))[0]), 1)
        for block, counts in enumerate(local_counts.reshape(_NUM_BLOCKS, -1)):
            if counts.any():
                yield pa.record_batch({"block": [block], "counts": [counts.tobytes()]})

    def merge_counts(blocks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(counts.as_buffer(), np.int64) for counts in blocks["counts"]
        )
        return pa.table({"block": blocks["block"][:1], "counts": [total.tobytes()]})

    schema = "block bigint, counts binary"
    partials = texts.select("text").mapInArrow(count_elements, schema)
    totals = np.zeros(_NUM_COUNTERS, np.int64)
    for block, counts in (
        partials.groupBy("block").applyInArrow(merge_counts, schema).collect()
    ):
        totals.reshape(_NUM_BLOCKS, -1)[block] = np.frombuffer(counts, np.int64)
    return totals
