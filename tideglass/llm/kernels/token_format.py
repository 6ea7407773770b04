"""The token file format. All numbers are little-endian.

======== ==========================================================================================
header   ``TGTOKEN1``; bits per token, tokens per block (uint32); document and token counts (uint64)
index    document ids (int64), followed by a null flag for each id (one byte)
starts   token offset of each document, plus the end offset of the last one (uint64)
offsets  file offset of each block, plus the end offset of the last one (uint64)
blocks   bit-packed token ids, least significant bit first; each block is padded to a whole byte
======== ==========================================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from tideglass.llm.kernels.arrays import lengths_to_offsets
from tideglass.llm.kernels.bit_packing import pack_bits, unpack_bits

_MAGIC = b"TGTOKEN1"
_HEADER = "<8sIIQQ"


def write_token_file(
    stream: pa.NativeFile,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    bit_width: int,
    block_size: int,
) -> None:
    """Write a token file from the documents' concatenated ``token_ids``."""
    blocks = [
        pack_bits(token_ids[start : start + block_size], bit_width)
        for start in range(0, len(token_ids), block_size)
    ]
    metadata = [
        struct.pack(
            _HEADER, _MAGIC, bit_width, block_size, len(doc_ids), len(token_ids)
        ),
        np.asarray(doc_ids.fill_null(0), "<i8").tobytes(),
        np.asarray(doc_ids.is_null()).tobytes(),
        lengths_to_offsets(lengths).astype("<u8").tobytes(),
    ]
    data_offset = sum(map(len, metadata)) + 8 * (len(blocks) + 1)
    offsets = data_offset + lengths_to_offsets([len(block) for block in blocks])
    stream.writelines([*metadata, offsets.astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Token file reader exposing ``doc_ids``, their ``starts`` and random access to token ids."""

    def __init__(self, file: pa.NativeFile):
        magic, self.bits, self._block_ids, n_docs, self.n_ids = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("Not a token file")
        doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
        self.doc_ids = pa.array(doc_ids, mask=np.frombuffer(file.read(n_docs), bool))
        self.starts = np.frombuffer(file.read(8 * (n_docs + 1)), "<i8")
        n_blocks = -(-self.n_ids // self._block_ids)
        self._offsets = np.frombuffer(file.read(8 * (n_blocks + 1)), "<i8").tolist()
        if len(self._offsets) <= n_blocks or self._offsets[-1] != file.size():
            raise ValueError("The token file is incomplete")
        self._file = file

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the required blocks."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        start, stop = self._offsets[block_idx : block_idx + 2]
        count = min(self._block_ids, self.n_ids - block_idx * self._block_ids)
        return unpack_bits(self._file.read_at(stop - start, start), self.bits, count)
