"""Helpers for converting between Arrow batches and numpy arrays inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def values(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as numpy arrays. The columns must not contain nulls."""
    return [np.asarray(batch.column(name)) for name in names]


def append_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray | Sequence
) -> pa.RecordBatch:
    """Return a batch with the given columns appended."""
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into non-empty batches of about ``target_rows`` rows."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= target_rows:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending_rows:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Return unused Arrow and numpy memory to the OS. Reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unpack_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened items and zero-based offsets, including the end offset."""
    offsets = np.asarray(lists.offsets)
    return np.asarray(lists.flatten()), offsets - offsets[0]


def pack_lists(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat items and offsets; the inverse of :func:`unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def pack_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from unsigned bytes and offsets, like :func:`pack_lists`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a list column with one flattened array per row."""
    offsets = np.cumsum([0, *(array.size for array in arrays)])
    return pack_lists(np.concatenate(arrays, axis=None), offsets)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of rows whose keys differ from the previous row's. Keys must be non-null."""
    starts = np.zeros(batch.num_rows, dtype=bool)
    starts[:1] = True
    for key in keys:
        column = batch.column(key)
        starts[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
    return starts


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans two batches. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_starts(batch, keys))[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending
