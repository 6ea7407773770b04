"""Vectorized splitting of text batches into words and characters, with no per-item Python objects."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tideglass.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    split_by_weight,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# LOW_BYTE_MASKS[n] selects the n lowest bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_ROW_BYTES = 16
_SHORT_STRING_BYTES = 48


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column("text"))) + _ROW_BYTES
        for start, stop in split_by_weight(sizes, target_bytes):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks and would otherwise retain the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`string_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ASCII-lowercased words, returning the words and per-text offsets.

    ``separators`` must be ASCII characters and include the space.
    """
    data, offsets = string_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    in_word = data != ord(" ")
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    before_boundary = np.concatenate([~in_word, [True]])
    before_boundary[offsets] = True
    starts = np.flatnonzero(in_word & after_boundary[:-1])
    stops = np.flatnonzero(in_word & before_boundary[1:]) + 1
    words = binary_array(np.compress(in_word, data), lengths_to_offsets(stops - starts))
    return words, np.searchsorted(starts, offsets)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts, and the per-text offsets."""
    joined = string_bytes(texts)[0].tobytes().decode()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(np.asarray(pc.utf8_length(texts)))


def dictionary_encode_strings(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode strings, returning the indices and the dictionary."""
    encoded = strings.dictionary_encode()
    return np.asarray(encoded.indices), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Short strings are hashed in vectorized 8-byte steps."""
    data, offsets = string_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    positions = offsets[:-1]
    remaining = np.diff(offsets)
    hashes = remaining.astype(np.uint64) * GOLDEN_GAMMA
    active = np.arange(len(remaining))
    for _ in range(_SHORT_STRING_BYTES // 8):
        chunks = windows[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        hashes[active] = mix64(hashes[active] ^ chunks)
        unfinished = np.flatnonzero(remaining > 8)
        active = active[unfinished]
        positions = positions[unfinished] + 8
        remaining = remaining[unfinished] - 8
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[offsets[index] : offsets[index + 1]]
        )
    return hashes
