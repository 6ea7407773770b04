"""Contiguous bit packing of unsigned integers at a fixed width of 1 to 32 bits, LSB first."""

import numpy as np

# 64 values fill a whole number of 64-bit words at any bit width, so each lane has a fixed shift.
_LANES = 64


def pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Pack the values into a bit stream, zero-padded to a byte boundary."""
    if len(values) and int(values.max()) >> bits:
        raise ValueError(f"{values.max()} doesn't fit into {bits} bits")
    groups = np.pad(values, (0, -len(values) % _LANES)).reshape(-1, _LANES)
    words = np.zeros((bits, len(groups)), "<u8")
    for lane_index, lane in enumerate(np.ascontiguousarray(groups.T, np.uint64)):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()[: -(-len(values) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` values written by :func:`pack_bits` as little-endian 32-bit integers."""
    n_groups = -(-count // _LANES)
    stream = np.frombuffer(packed.ljust(n_groups * bits * 8, b"\0"), "<u8")
    words = np.ascontiguousarray(stream.reshape(n_groups, bits).T)
    lanes = np.empty((_LANES, n_groups), "<u4")
    for lane_index in range(_LANES):
        word_index, shift = divmod(lane_index * bits, 64)
        lane = words[word_index] >> shift
        if shift + bits > 64:
            lane |= words[word_index + 1] << (64 - shift)
        lanes[lane_index] = lane & ((1 << bits) - 1)
    return lanes.T.ravel()[:count]
