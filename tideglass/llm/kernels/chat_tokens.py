"""Assemble chats from separately encoded segments and special tokens, and parse them back."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tideglass.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from tideglass.llm.kernels.rank_codec import RankCodec
from tideglass.llm.kernels.text import (
    binary_array,
    dictionary_encode_strings,
    string_bytes,
)
from tideglass.operators.core.arrow import list_column, pack_lists, unpack_lists, values

# Special tokens, whose ids follow the vocabulary ids in this order.
BEGIN_CHAT, BEGIN_TURN, BEGIN_TEXT, END_TURN, END_CHAT = range(5)

_TEXT_SEGMENT = 4


class ChatTokenizer:
    """A tokenizer that extends a vocabulary with five special tokens that text never encodes to."""

    def __init__(self, rank_file: str, markers: Sequence[str]):
        self._codec = RankCodec(rank_file)
        self._markers = [marker.encode() for marker in markers]
        self.first_marker = len(self._codec.spellings())

    def assemble(
        self, turns: pa.RecordBatch, start_rows: np.ndarray, train_on_end: bool
    ) -> dict[str, pa.Array]:
        """Build ``ids`` and ``loss_mask`` for the groups of turns that begin at ``start_rows``.

        Each turn has a role, a text, and flags for whether it ``opens`` or ``closes`` its chat and
        whether it is ``trained`` on.
        """
        opens_chat, closes_chat, is_trained = values(
            turns, "opens", "closes", "trained"
        )
        ones = np.ones(turns.num_rows, np.int64)
        segments = [
            (self.first_marker + BEGIN_CHAT, ones * opens_chat),
            (self.first_marker + BEGIN_TURN, ones),
            self._encoded(turns.column("role")),
            (self.first_marker + BEGIN_TEXT, ones),
            self._encoded(turns.column("text")),
            (self.first_marker + END_TURN, ones),
            (self.first_marker + END_CHAT, ones * closes_chat),
        ]
        segment_offsets = lengths_to_offsets(
            np.column_stack([lengths for _, lengths in segments]).ravel()
        )
        starts = segment_offsets[:-1].reshape(-1, len(segments))
        n_tokens = segment_offsets[-1]
        ids = np.empty(n_tokens, np.int32)
        for (segment_ids, lengths), start in zip(segments, starts.T):
            ids[concat_ranges(start, lengths)] = segment_ids

        mask_deltas = np.zeros(n_tokens + 1, np.int8)
        mask_deltas[starts[is_trained, _TEXT_SEGMENT]] += 1
        mask_deltas[starts[is_trained, _TEXT_SEGMENT + 1] + train_on_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
        offsets = np.append(starts[start_rows, 0], n_tokens)
        return {"ids": pack_lists(ids, offsets), "loss_mask": pack_lists(mask, offsets)}

    def parse(self, chats: pa.RecordBatch) -> dict[str, pa.Array]:
        """Decode ``roles``, ``texts``, ``loss_text`` and ``formatted`` from the ids and loss mask.

        All outputs are still escaped. Only ``formatted``, the full chat, includes special tokens.
        """
        ids, offsets = unpack_lists(chats.column("ids"))
        mask, _ = unpack_lists(chats.column("loss_mask"))
        turn_starts, text_starts, turn_ends = (
            np.flatnonzero(ids == self.first_marker + marker)
            for marker in (BEGIN_TURN, BEGIN_TEXT, END_TURN)
        )

        def decode_between(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            lengths = ends - starts - 1
            decoded = self._spelled(
                ids[concat_ranges(starts + 1, lengths)], lengths_to_offsets(lengths)
            )
            return pack_lists(decoded, np.searchsorted(turn_starts, offsets))

        loss_indices = np.flatnonzero(mask & (ids < self.first_marker))
        return {
            "roles": decode_between(turn_starts, text_starts),
            "texts": decode_between(text_starts, turn_ends),
            "loss_text": self._spelled(
                ids[loss_indices], np.searchsorted(loss_indices, offsets)
            ),
            "formatted": self._spelled(ids, offsets),
        }

    def _encoded(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each string separately and return the flattened ids and per-string lengths."""
        indices, dictionary = dictionary_encode_strings(strings)
        encoded = list_column(
            [self._codec.encode(string) for string in dictionary.to_pylist()]
        )
        ids, offsets = unpack_lists(encoded.take(indices))
        return ids, np.diff(offsets)

    def _spelled(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = string_bytes(self._spellings.take(ids))
        return binary_array(data, byte_offsets[offsets]).cast(pa.string())

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self._codec.spellings() + self._markers, pa.large_binary())
