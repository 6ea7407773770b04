"""Test both tokenizers against whole-text reference encodings, and round-trip the token files."""

import base64
import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
)
from tideglass.llm.byte_bpe import decode, encode, round_trip
from tideglass.llm.corpus import tokenizer_file
from tideglass.llm.kernels.bit_packing import pack_bits, unpack_bits
from tideglass.llm.kernels.rank_codec import SPLIT_PATTERN, RankCodec
from tideglass.llm.kernels.token_format import TokenFile
from tideglass.llm.kernels.tokenizing import BatchTokenizer
from tideglass.llm.queries import RANK_FILE, TOKENIZER_FILE
from tideglass.llm.token_files import TokenStream

# Fragments that exercise edge cases in the pre-tokenization split pattern.
FRAGMENTS = [*" \n\t\r'.,!7é漢🙂  　\x85\x1c", "  ", "'s", "'ll", "word", " The", "42"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(9)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)]


def reference_token_ids(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def rows():
    return [
        *EDGE_CASE_ROWS,
        *enumerate([TextGenerator(7).prose(30_000), *generate_edge_case_texts(400)]),
    ]


@pytest.fixture(scope="module")
def whole() -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(tokenizer_file(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "all", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("length", [1000, 140_000])
def test_newer_unicode_letter_matches_tiktoken_in_short_and_long_texts(whole, length):
    text = "中文，" * (length // 3) + "中\u0558's"
    assert RankCodec(tokenizer_file(RANK_FILE)).encode(
        text
    ).tolist() == whole.encode_ordinary(text)


def test_whitespace_handling_matches_tiktoken_for_all_bmp_characters(whole):
    characters = (chr(code) for code in range(1 << 16) if not 0xD800 <= code < 0xE000)
    text = "".join(f"a{char} {char}{char} \n{char}'s" for char in characters)
    codec = RankCodec(tokenizer_file(RANK_FILE), section_chars=1)
    assert codec.encode(text).tolist() == whole.encode_ordinary(text)


@pytest.mark.parametrize("section_chars", [1, 5, 1 << 15])
def test_chunked_encoding_preserves_token_ids(spark, rows, whole, section_chars):
    path = tokenizer_file(RANK_FILE)
    actual = encode(
        with_conflicting_columns(frame(spark, rows)), path, section_chars
    ).collect()
    assert to_multiset((row.doc_id, *row.ids) for row in actual) == to_multiset(
        (doc_id, *whole.encode_ordinary(text or "")) for doc_id, text in rows
    )


def test_round_trip_preserves_bytes_including_long_character_runs(spark, rows):
    rows = [*rows, (-1, "a" * 1_100_000), (-2, "\n" * 1_100_000 + "x")]
    actual = round_trip(frame(spark, rows), tokenizer_file(RANK_FILE)).select(
        "doc_id", "decoded"
    )
    assert to_multiset(actual.collect()) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decode_handles_partial_character_null_ids_and_empty_input(spark):
    path = tokenizer_file(RANK_FILE)
    truncated_ids = encode(frame(spark, [(1, "🙂")]), path).first().ids[:1]
    ids_df = spark.createDataFrame(
        [(1, truncated_ids), (2, None)], "doc_id long, ids array<int>"
    )
    decoded_partial, decoded_null = (
        row.decoded for row in decode(ids_df, path).orderBy("doc_id").collect()
    )
    assert (
        0 < len(decoded_partial) < 4
        and "🙂".encode().startswith(decoded_partial)
        and decoded_null == b""
    )
    assert round_trip(frame(spark, []), path).count() == 0


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoding_distinct_words_preserves_token_ids(name):
    tokenizer = BatchTokenizer(tokenizer_file(name))
    for texts in (
        [*generate_edge_case_texts(5000), "a <|endoftext|> b"],
        [""],
        [" "],
        ["", "a", " ", "b"],
    ):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            name, texts
        )


@settings(deadline=None, database=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=200))
def test_pack_bits_produces_contiguous_bit_stream(bits, values):
    values = [value >> (32 - bits) for value in values]
    stream = sum(value << bits * i for i, value in enumerate(values))
    packed = pack_bits(np.array(values, np.uint32), bits)
    assert packed == stream.to_bytes(-(-len(values) * bits // 8), "little")
    assert unpack_bits(packed, bits, len(values)).tolist() == values


@pytest.mark.parametrize("end_id, bits", [(0, 16), (70_000, 17)])
def test_token_files_store_documents_in_order(spark, rows, tmp_path, end_id, bits):
    stream = TokenStream(spark, str(tmp_path))
    docs = with_conflicting_columns(frame(spark, rows))
    stream.write(
        docs,
        tokenizer_file(TOKENIZER_FILE),
        end_id,
        ids_per_file=2000,
        ids_per_block=300,
    )
    files = sorted(tmp_path.glob("*/*.tokens"))
    assert len(files) > 3 and TokenFile(pa.OSFile(str(files[0]))).bits == bits
    shutil.copy(files[0], files[0].with_name("left-by-a-failed-task.tokens"))

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
    expected, all_ids = [], []
    for (doc_id, _), ids in zip(
        sorted_rows,
        reference_token_ids(TOKENIZER_FILE, [r[1] or "" for r in sorted_rows]),
    ):
        ids_with_eos = np.array([*ids, end_id], "<u4")
        expected.append(
            (doc_id, len(all_ids), len(ids_with_eos), ids_with_eos.tobytes())
        )
        all_ids += ids_with_eos.tolist()
    assert to_multiset(stream.read().collect()) == to_multiset(expected)
    for start, stop in [(0, 1), (299, 901), (len(all_ids) - 5000, len(all_ids) + 9)]:
        assert stream.read_span(start, stop).tolist() == all_ids[start:stop]
    with pytest.raises(ValueError, match="incomplete"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[:-1]))


def test_token_files_handle_empty_input(spark, tmp_path):
    stream = TokenStream(spark, str(tmp_path))
    stream.write(frame(spark, []), tokenizer_file(TOKENIZER_FILE))
    assert stream.read().count() == 0 and not len(stream.read_span(0, 5))
