"""Candidate grouping by LSH band key, without enumerating the pairs in each bucket."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tideglass.llm.kernels.arrays import mix64, argsort_rows, run_offsets
from tideglass.llm.kernels.text import string_bytes
from tideglass.llm.scratch import ScratchDirectory
from tideglass.operators.core.arrow import pack_bytes, values
from tideglass.operators.core.joins import lookup_join
from tideglass.session import shuffle_partitions

_KEYS_PER_SHARD = 2_000_000
_SHUFFLE_BATCH_BYTES = 8 << 20
_HOT_KEY_THRESHOLD = 8
_PREFILTER_BITS = 21

# Each entry packs 40 key bits above the low bits of a node id. The packet's shard and base
# columns identify the rest of the key and node id.
_NODE_BITS = 24
_NODE_MASK = (1 << _NODE_BITS) - 1
_PACKET_SCHEMA = (
    "route bigint, shard bigint, base bigint, crowded boolean, entries binary"
)


def candidate_groups(
    signatures: DataFrame, n_keys: int, scratch: ScratchDirectory
) -> DataFrame:
    """Group nodes that share a band key into candidates for comparison.

    ``signatures`` holds the ``bands`` of each ``node``, with ``n_keys`` keys in total. Nodes that
    share a key form a bucket, whose ``pivot`` is its minimum node id. Buckets with the same pivot
    are merged into one group, so near-duplicates are compared once rather than once per band. The
    result has one row per ``pivot`` and ``node``, with their common bucket count in ``shared``.

    Nearly all keys are unique. To filter them out cheaply, keys are shuffled as eight-byte entries
    in binary packets rather than as rows. Packing is most efficient with consecutive node ids.
    """
    shards = max(shuffle_partitions(signatures.sparkSession), n_keys // _KEYS_PER_SHARD)
    packets = signatures.select("node", "bands").mapInArrow(
        partial(_emit_packets, shards=shards), _PACKET_SCHEMA
    )
    bucket_members = scratch.table(
        packets.groupBy("route").applyInArrow(
            _find_duplicate_keys,
            "bucket bigint, crowded boolean, pivot bigint, node bigint",
        )
    )
    hot_buckets = bucket_members.filter("crowded").select("bucket").distinct()
    pivots = (
        lookup_join(bucket_members, hot_buckets, ["bucket"], "semi")
        .groupBy("bucket")
        .agg(F.min("node").alias("least"))
    )
    return (
        lookup_join(bucket_members, pivots, ["bucket"], "left")
        .groupBy(coalesce("least", "pivot").alias("pivot"), "node")
        .agg(count("*").alias("shared"))
    )


def _emit_packets(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        (nodes,) = values(batch, "node")
        keys = (
            string_bytes(batch.column("bands"))[0]
            .view(np.int64)
            .reshape(len(nodes), -1)
        )
        offsets = run_offsets(nodes >> _NODE_BITS)
        for start, stop in zip(offsets, offsets[1:]):
            yield from _build_packets(nodes[start:stop], keys[start:stop], shards)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _SHUFFLE_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_packets(
    nodes: np.ndarray, keys: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries into packets by their key's shard, salting hot keys to avoid skew.

    A key that is hot in this batch sends only one entry to its own shard, to match occurrences from
    batches where it isn't hot. All of its entries go to a route salted per batch, so that no single
    task receives an entire oversized bucket.
    """
    order = argsort_rows([(keys.ravel() >> 32) + (1 << 31)])
    sorted_keys = keys.take(order)
    entries = sorted_keys << _NODE_BITS | (nodes & _NODE_MASK).take(
        order // keys.shape[1]
    )
    shard_ids = ((sorted_keys >> 32) + (1 << 31)) * shards >> 32
    key_offsets = run_offsets(sorted_keys)
    hot_mask = np.repeat(
        np.diff(key_offsets) >= _HOT_KEY_THRESHOLD, np.diff(key_offsets)
    )
    unsalted_mask = ~hot_mask
    unsalted_mask[key_offsets[:-1]] = True
    for mask, is_hot in ((unsalted_mask, False), (hot_mask, True)):
        shard_offsets = run_offsets(shard_ids[mask])
        packet_shards = shard_ids[mask][shard_offsets[:-1]]
        salt = int(mix64(nodes[:1])[0]) % shards if is_hot else 0
        yield pa.record_batch(
            {
                "route": (packet_shards + salt) % shards,
                "shard": packet_shards,
                "base": np.full(len(packet_shards), nodes[0] & ~_NODE_MASK),
                "crowded": np.full(len(packet_shards), is_hot),
                "entries": pack_bytes(entries[mask].view(np.uint8), 8 * shard_offsets),
            }
        )


def _find_duplicate_keys(packets: pa.Table) -> pa.Table:
    """Return the entries with duplicate keys. Pivots are provisional for hot buckets."""
    tables = []
    for is_hot in (False, True):
        selected_packets = packets.filter(np.asarray(packets["crowded"]) == is_hot)
        data, offsets = string_bytes(selected_packets["entries"].combine_chunks())
        entries = data.view(np.int64)
        candidate_indices = _find_duplicate_candidates(entries >> _NODE_BITS)
        order = candidate_indices[np.argsort(entries[candidate_indices])]
        run_lengths = np.diff(run_offsets(entries[order] >> _NODE_BITS))
        duplicate_indices = order[np.repeat(run_lengths > 1, run_lengths)]
        run_lengths = run_lengths[run_lengths > 1]
        packet_indices = np.searchsorted(offsets // 8, duplicate_indices, "right") - 1
        shard_ids, node_bases = (
            column[packet_indices]
            for column in values(selected_packets, "shard", "base")
        )
        nodes = node_bases | entries[duplicate_indices] & _NODE_MASK
        pivots = np.minimum.reduceat(nodes, np.cumsum(run_lengths) - run_lengths)
        columns = {
            "bucket": (entries[duplicate_indices] & ~_NODE_MASK) + shard_ids,
            "crowded": np.full(len(nodes), is_hot),
            "pivot": np.repeat(pivots, run_lengths),
            "node": nodes,
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate keys, possibly with a few false positives.

    Only the low 32 bits of each key are sorted, which keeps this prefilter fast.
    """
    low_bits = np.sort(keys.astype(np.uint32))
    bitmap = np.zeros(1 << _PREFILTER_BITS, bool)
    mask = (1 << _PREFILTER_BITS) - 1
    bitmap[low_bits[1:][low_bits[1:] == low_bits[:-1]] & mask] = True
    return np.flatnonzero(bitmap.take(keys & mask))
