"""Connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tideglass.operators.core.arrow import values
from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.staging import (
    materialize_with_count,
    materialize_with_size,
)
from tideglass.session import EDGES_PER_TASK, tuning


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the bigint edges (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    member of its neighbourhood with the smallest hash, which shrinks the graph by a constant factor
    regardless of its diameter (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions"). Once the remaining
    edge count is within the per-task limit, a single task solves the rest.
    """
    max_edges = tuning(edges.sparkSession, EDGES_PER_TASK)
    edges, num_edges = _distinct_edges(edges)
    contractions: list[DataFrame] = []
    while num_edges > max_edges:
        mapping, mapping_bytes = materialize_with_size(
            _contract(edges, seed=len(contractions))
        )
        contractions.append(mapping)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, mapping, mapping_bytes)
        edges, num_edges = _distinct_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        _solve_components_locally, "node bigint, component bigint"
    )
    for mapping in reversed(contractions):
        labels = _relabel(mapping, "component", *materialize_with_size(labels))
    return labels


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_with_count(ordered.filter(col("a") != col("b")).distinct())


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    a_hash, b_hash, leader_hash = (
        xxhash64(name, lit(seed)) for name in ("a", "b", "leader")
    )
    return (
        edges.withColumn("leader", when(a_hash <= b_hash, col("a")).otherwise(col("b")))
        .select(explode(array("a", "b")).alias("node"), "leader")
        .groupBy("node")
        .agg(min_by("leader", leader_hash).alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, label_bytes: int
) -> DataFrame:
    """Replace node ids in ``column`` with their components, leaving unmatched nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = size_aware_join(df, mapping, label_bytes, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack(values(batch, "a", "b")) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = min_component_labels(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component, in memory."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return labels
