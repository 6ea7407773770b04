"""Batch tokenization with the tokenizers library, encoding each distinct word once."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tideglass.llm.kernels.arrays import lengths_to_offsets, split_by_weight
from tideglass.llm.kernels.text import (
    binary_array,
    dictionary_encode_strings,
    string_bytes,
)
from tideglass.operators.core.arrow import list_column, pack_lists

_BYTES_PER_CALL = 1 << 12

# Byte class lookup tables. In UTF-8, non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
_BYTE_VALUES = np.arange(256)
_PRINTABLE = (_BYTE_VALUES > 0x20) & (_BYTE_VALUES < 0x7F)
_BEGINS_NON_SPACE = _PRINTABLE | (
    (_BYTE_VALUES > 0xC2) & ~np.isin(_BYTE_VALUES, (0xE1, 0xE2, 0xE3))
)
_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
_SPACE_OR_NEWLINE = np.isin(_BYTE_VALUES, tuple(b" \n"))
_PUNCTUATION = _PRINTABLE & ~_ALPHANUMERIC


class BatchTokenizer:
    """Wrapper that ships a tokenizer file's content with tasks and builds the tokenizer on workers.

    No special tokens are added, any in the input are treated as text, and nothing is truncated.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cuts_words = _cuts_words(json.loads(self._definition))
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each full text to a list of token ids."""
        if not self._cuts_words:
            return list_column([self._ids([text]) for text in texts.to_pylist()])
        data, offsets = string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1] = _word_boundary_mask(data, offsets)
        is_boundary[1:-1] |= (
            _byte_class_mask(data, _ALPHANUMERIC)[:-1]
            & _byte_class_mask(data, _PUNCTUATION)[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        indices, pieces = dictionary_encode_strings(binary_array(data, boundaries))
        ids = self._piece_ids(pieces).take(indices)
        return pack_lists(
            ids.values, np.asarray(ids.offsets)[np.searchsorted(boundaries, offsets)]
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        Pieces that start at a word boundary are concatenated for encoding, and the resulting ids
        are split back by byte length.
        """
        data, offsets = string_bytes(pieces)
        needs_split = ~_word_boundary_mask(data, offsets)[offsets[:-1]]
        id_chunks = [np.zeros(0, np.uint32)]
        for start, stop in split_by_weight(np.diff(offsets), _BYTES_PER_CALL):
            boundaries = offsets[start : stop + 1][
                np.r_[True, needs_split[start + 1 : stop], True]
            ]
            id_chunks.append(
                self._ids(
                    binary_array(data, boundaries).view(pa.large_string()).to_pylist()
                )
            )
        ids = np.concatenate(id_chunks)
        return pack_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, texts: list[str]) -> np.ndarray:
        """Encode each text separately and return the concatenated token ids."""
        encodings = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encodings[0].ids, np.uint32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(self.largest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _cuts_words(config: dict) -> bool:
    """Check for a complete byte-level model that gets unmodified text split by the standard regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and sum(len(token) == 1 for token in model.get("vocab", ())) == 256
    )


def _byte_class_mask(data: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines before non-whitespace, where the regex always splits."""
    begins_non_space = np.append(_byte_class_mask(data, _BEGINS_NON_SPACE), False)
    begins_non_space[offsets] = False
    return _byte_class_mask(data, _SPACE_OR_NEWLINE) & begins_non_space[1:]
