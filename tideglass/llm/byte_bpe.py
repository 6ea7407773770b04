"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Each input row produces one output row, including duplicates and rows with null ids, so empty input
produces empty output. Only the required columns are read; extra columns may have any name.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tideglass.llm.corpus import valid_utf8_text
from tideglass.llm.kernels.rank_codec import CHUNK_CHARS, RankCodec
from tideglass.llm.kernels.text import split_batches_by_text_size
from tideglass.operators.core.arrow import list_column, unpack_lists, append_columns

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def encode(
    docs: DataFrame, rank_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` (empty for null or empty text).

    Special token strings are encoded as ordinary text. Long texts are encoded in chunks of about
    ``chunk_chars`` characters, split at boundaries that don't affect tokenization. The rank file is
    only needed on the machine that submits the job. No shuffle is required.
    """
    codec = RankCodec(rank_file, chunk_chars)
    return _texts(docs).mapInArrow(
        lambda batches: _encoded(codec, batches), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and ``decoded`` bytes (empty for null ids).

    The output is binary because a truncated token sequence can end inside a multibyte character.
    """
    codec = RankCodec(rank_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode_batches(codec, batches), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single ``mapInArrow`` pass."""
    codec = RankCodec(rank_file)
    return _texts(docs).mapInArrow(
        lambda batches: _decode_batches(codec, _encoded(codec, batches)),
        _DECODED_SCHEMA,
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", valid_utf8_text().alias("text"))


def _encoded(
    codec: RankCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        ids = [codec.encode(text) for text in batch.column("text").to_pylist()]
        yield append_columns(batch.select(["doc_id"]), ids=list_column(ids))


def _decode_batches(
    codec: RankCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = unpack_lists(batch.column("ids"))
        decoded_bytes = (
            codec.decode(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        )
        yield append_columns(batch, decoded=pa.array(decoded_bytes, pa.binary()))
