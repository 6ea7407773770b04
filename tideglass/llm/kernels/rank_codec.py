"""Byte-level BPE using tiktoken, with merge ranks loaded from a local file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

from tideglass.functions.text import WHITE_SPACE

# Pre-tokenization pattern for GPT-2-style vocabularies. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 1 << 15

# The pattern's lookahead leaves the last character of a whitespace run for the next match.
# It also makes tiktoken backtrack, which overflows on a million-character match. Splitting the
# text before that character has the same effect without a lookahead.
_LINEAR_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
_WHITESPACE_RUN_END = re.compile(f"[{WHITE_SPACE}][{WHITE_SPACE}][^{WHITE_SPACE}]")

# Positions that are always match boundaries, regardless of the surrounding text.
_SAFE_BOUNDARY = re.compile(
    rf"(?<=[^{WHITE_SPACE}])[ \t\r\n]|(?<=[A-Za-z0-9])[!-/:-@\[-`{{-~]"
)


class RankCodec:
    """BPE codec that ships a rank file's content with tasks and builds the encoder on the workers.

    Only tiktoken classifies letters and digits, so token ids don't depend on a text's length.
    """

    def __init__(self, rank_file: str, section_chars: int = CHUNK_CHARS):
        self._rank_lines = Path(rank_file).read_bytes()
        self._section_chars = section_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode a full text to token ids, treating special tokens as ordinary text."""
        return np.concatenate(
            [self._section_ids(section) for section in self._sections(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        return self._encoding.decode_bytes(ids.tolist())

    def spellings(self) -> list[bytes]:
        """Return the token bytes for each id up to the highest rank; empty for missing ids."""
        tokens = {rank: token for token, rank in self._ranks().items()}
        return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]

    def _ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self._rank_lines.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local",
            pat_str=_LINEAR_PATTERN,
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )

    def _sections(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._section_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _section_ids(self, section: str) -> np.ndarray:
        ids, start = [], 0
        for match in _WHITESPACE_RUN_END.finditer(section):
            ids += self._encoding.encode_ordinary(section[start : match.start() + 1])
            start = match.start() + 1
        return np.array(ids + self._encoding.encode_ordinary(section[start:]), np.int32)
