"""Licence detection using an exact set-containment join of text blocks and licence templates.

Candidates are pruned with the filters from Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
Near Duplicate Detection". None of the filters produce false negatives.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideglass.llm.corpus import text_or_empty
from tideglass.llm.kernels.arrays import (
    find,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from tideglass.llm.kernels.text import (
    NOT_ALPHANUMERIC,
    split_batches_by_text_size,
    split_words,
)
from tideglass.llm.license_texts import PHRASES, TEMPLATES, VARIANTS
from tideglass.operators.core.arrow import pack_lists, values, append_columns

_MIN_STRIDE = 8
_SCHEMA = """doc_id bigint, n_words bigint, phrases array<struct<label string, word bigint>>,
    matches array<struct<label string, word bigint, containment double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    word_pairs: bool = True,
    variants: Mapping[str, str] = VARIANTS,
) -> DataFrame:
    """Return each row's doc_id, n_words, and licence ``phrases`` and ``matches`` in text order.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Positions are
    zero-based. ``phrases`` holds the label and starting ``word`` of each exact phrase match.
    ``matches`` holds the label, starting ``word`` and ``containment`` of each block that contains
    at least ``threshold`` of a template's distinct tokens. With ``word_pairs``, tokens are bigrams,
    which avoids false positives on prose that uses the same words in another order. Otherwise they
    are unigrams. A match is dropped if an overlapping block matches one of its ``variants``.

    Blocks are sliding windows that start every *stride* words and span two strides. The stride is
    the template length rounded up to a power of two, with a minimum of 8, so some block fully
    contains a notice regardless of its position or line wrapping. Null or empty text gives zero
    words and empty lists. Text is never truncated, duplicate rows each produce an output row, other
    columns are ignored regardless of name, and empty input returns no rows.

    The first pass counts template tokens across all documents and the second performs the join.
    Templates are shipped in the task closure, so no text is shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_words = [
        (label, _tokenize(text)) for label in templates for text in templates[label]
    ]
    phrase_words = [(label, _tokenize(text)) for text, label in phrases.items()]
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    vocabulary = sorted(
        {word for _, words in (*template_words, *phrase_words) for word in words}
    )
    word_ids = {word: idx for idx, word in enumerate(vocabulary)}
    encoded_phrases = [
        (label, [word_ids[word] for word in words]) for label, words in phrase_words
    ]

    code_sets = [
        _codes([word_ids[word] for word in words], word_pairs)
        for _, words in template_words
    ]
    codes = np.array(sorted(set().union(*code_sets)), np.int64)

    def to_template_hits(hits: _TokenHits) -> _TokenHits:
        return _filter_hits(_to_bigram_hits(hits) if word_pairs else hits, codes)

    ranks = _rank_tokens_by_frequency(
        texts,
        lambda batch: to_template_hits(_find_token_hits(batch, vocabulary)).token,
        len(codes),
    )
    by_stride: dict[int, list[tuple[str, list[int]]]] = {}
    for (label, words), code_set in zip(template_words, code_sets):
        stride = max(_MIN_STRIDE, 1 << (len(words) - 1).bit_length())
        by_stride.setdefault(stride, []).append(
            (label, sorted(ranks[find(codes, list(code_set))]))
        )
    indexes = [
        _TemplateIndex(stride, sets, threshold) for stride, sets in by_stride.items()
    ]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            hits = _find_token_hits(batch, vocabulary)
            phrase_matches = [
                _find_phrase_matches(hits, *phrase) for phrase in encoded_phrases
            ]
            template_hits = to_template_hits(hits)
            ranked_hits = template_hits._replace(token=ranks[template_hits.token])
            matches = [
                _keep_most_specific_matches(
                    [index.matches(ranked_hits) for index in indexes], variants
                )
            ]
            yield append_columns(
                batch.select(["doc_id"]),
                n_words=hits.n_words,
                phrases=_group_by_document(
                    phrase_matches, batch.num_rows, "label", "word"
                ),
                matches=_group_by_document(
                    matches, batch.num_rows, "label", "word", "containment"
                ),
            )

    return texts.mapInArrow(scan_batches, _SCHEMA)


class _TokenHits(NamedTuple):
    """Occurrences of vocabulary tokens in a batch, in text order, and per-document word counts."""

    token: np.ndarray
    document: np.ndarray
    word: np.ndarray
    n_words: np.ndarray


def _tokenize(text: str) -> list[bytes]:
    words = split_words(pa.array([text]), NOT_ALPHANUMERIC)[0].to_pylist()
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _find_token_hits(batch: pa.RecordBatch, vocabulary: list[bytes]) -> _TokenHits:
    words, offsets = split_words(batch.column("text"), NOT_ALPHANUMERIC)
    tokens = np.asarray(
        pc.index_in(words, pa.array(vocabulary, words.type)).fill_null(-1)
    )
    positions = np.flatnonzero(tokens >= 0)
    document = np.searchsorted(offsets, positions, "right") - 1
    return _TokenHits(
        tokens[positions], document, positions - offsets[document], np.diff(offsets)
    )


def _codes(words: list[int], word_pairs: bool) -> set[int]:
    if word_pairs and len(words) < 2:
        raise ValueError("A template of a single word has no word pairs")
    return (
        {first << 32 | second for first, second in pairwise(words)}
        if word_pairs
        else set(words)
    )


def _to_bigram_hits(hits: _TokenHits) -> _TokenHits:
    """Combine adjacent hits within a document into bigrams, positioned at their first word."""
    starts = np.flatnonzero((np.diff(hits.word) == 1) & (np.diff(hits.document) == 0))
    codes = hits.token[starts].astype(np.int64) << 32 | hits.token[starts + 1]
    return _TokenHits(codes, hits.document[starts], hits.word[starts], hits.n_words)


def _filter_hits(hits: _TokenHits, codes: np.ndarray) -> _TokenHits:
    """Keep hits whose token is in the sorted ``codes``, replacing each token with its index."""
    indices = find(codes, hits.token)
    is_known = indices >= 0
    return _TokenHits(
        indices[is_known], hits.document[is_known], hits.word[is_known], hits.n_words
    )


def _rank_tokens_by_frequency(
    texts: DataFrame, tokens: Callable[[pa.RecordBatch], np.ndarray], n_tokens: int
) -> np.ndarray:
    """Return each token's rank by ascending corpus frequency."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_tokens, np.int64)
        for batch in split_batches_by_text_size(batches):
            counts += np.bincount(tokens(batch), minlength=len(counts))
        yield pa.record_batch({"token": np.arange(len(counts)), "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, count bigint"
    )
    totals = dict(partial_counts.groupBy("token").agg(F.sum("count")).collect())
    return np.argsort(
        np.argsort([totals.get(token, 0) for token in range(n_tokens)], kind="stable")
    )


def _build_match_table(document, label, word, containment, length: int = 0) -> pa.Table:
    schema = {
        "document": "int64",
        "label": "string",
        "word": "int64",
        "containment": "double",
    }
    matches = pa.table([document, label, word, containment], schema=pa.schema(schema))
    return matches.append_column("length", pa.repeat(length, len(matches)))


def _keep_most_specific_matches(
    tables: list[pa.Table], variants: Mapping[str, str]
) -> pa.Table:
    """Drop base licence matches whose block overlaps a match for one of the licence's variants."""
    matches = pa.concat_tables([_build_match_table([], [], [], []), *tables])
    document, label, word, length = values(
        matches, "document", "label", "word", "length"
    )
    starts = (document << 40) + word
    is_suppressed = np.zeros(len(matches), bool)
    for variant, base_label in variants.items():
        is_variant = label == variant
        n_started = np.searchsorted(np.sort(starts[is_variant]), starts + length)
        n_ended = np.searchsorted(
            np.sort((starts + length)[is_variant]), starts, "right"
        )
        is_suppressed |= (label == base_label) & (n_started > n_ended)
    return matches.filter(~is_suppressed)


def _find_phrase_matches(hits: _TokenHits, label: str, tokens: list[int]) -> pa.Table:
    starts = np.flatnonzero(
        hits.token[: max(0, len(hits.token) - len(tokens) + 1)] == tokens[0]
    )
    for offset, token in enumerate(tokens[1:], 1):
        is_consecutive = hits.word[starts + offset] == hits.word[starts] + offset
        same_document = hits.document[starts + offset] == hits.document[starts]
        starts = starts[
            is_consecutive & same_document & (hits.token[starts + offset] == token)
        ]
    labels = [label] * len(starts)
    return _build_match_table(
        hits.document[starts], labels, hits.word[starts], np.ones(len(starts))
    )


def _group_by_document(
    tables: list[pa.Table], n_documents: int, *fields: str
) -> pa.ListArray:
    sort_keys = [
        (name, "ascending") for name in ("document", "word", "label", "containment")
    ]
    matches = pa.concat_tables([_build_match_table([], [], [], []), *tables]).sort_by(
        sort_keys
    )
    offsets = np.searchsorted(
        matches["document"].to_numpy(), np.arange(n_documents + 1)
    )
    columns = [matches[name].combine_chunks() for name in fields]
    return pack_lists(pa.StructArray.from_arrays(columns, fields), offsets)


class _TemplateIndex:
    """Sorted token sets of templates that share a stride, with an inverted index of their prefixes.

    Token IDs are ordered by ascending frequency. A block that shares no token with a template's
    prefix cannot meet the threshold, so only the prefixes need to be indexed.
    """

    def __init__(
        self, stride: int, templates: list[tuple[str, list[int]]], threshold: float
    ):
        labels, token_sets = zip(*templates)
        self.stride = stride
        self.labels = np.array(labels, object)
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        self.tokens, self.starts = (
            np.concatenate(token_sets),
            lengths_to_offsets(self.sizes)[:-1],
        )
        self.needed = np.array(
            [math.ceil(round(threshold * size, 9)) for size in self.sizes]
        )
        postings = sorted(
            (token, template, position)
            for template, tokens in enumerate(token_sets)
            for position, token in enumerate(
                tokens[: len(tokens) - self.needed[template] + 1]
            )
        )
        self.prefix_token, self.prefix_template, self.prefix_place = np.array(
            postings
        ).T

    def matches(self, hits: _TokenHits) -> pa.Table:
        """Return all (block, template) pairs that meet the containment threshold."""
        block_offsets = lengths_to_offsets(
            np.maximum(1, -(-hits.n_words // self.stride) - 1)
        )
        entries = self._block_sets(hits, block_offsets)
        block, template = self._candidates(entries, block_offsets[-1])

        sizes = self.sizes[template]
        lookup_keys = (
            np.repeat(block, sizes) << 32
            | self.tokens[concat_ranges(self.starts[template], sizes)]
        )
        overlap = list_sums(find(entries, lookup_keys) >= 0, lengths_to_offsets(sizes))
        is_match = overlap >= self.needed[template]
        block = block[is_match]
        template = template[is_match]
        containment = (overlap / sizes)[is_match]
        document = np.searchsorted(block_offsets, block, "right") - 1
        word = (block - block_offsets[document]) * self.stride
        return _build_match_table(
            document, self.labels[template], word, containment, 2 * self.stride
        )

    def _block_sets(self, hits: _TokenHits, block_offsets: np.ndarray) -> np.ndarray:
        """Return sorted, distinct ``block << 32 | token`` entries, up to two blocks per word."""
        first = block_offsets[hits.document]
        last = block_offsets[hits.document + 1] - 1
        right_block = first + hits.word // self.stride
        blocks = np.concatenate(
            [np.minimum(right_block, last), np.maximum(right_block - 1, first)]
        )
        return sorted_distinct(blocks << 32 | np.tile(hits.token, 2))

    def _candidates(
        self, entries: np.ndarray, n_blocks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (block, template) pairs that pass the prefix, length and positional filters."""
        token = entries & 0xFFFFFFFF
        probes = np.flatnonzero(np.isin(token, self.prefix_token))
        posting_starts = np.searchsorted(self.prefix_token, token[probes])
        counts = (
            np.searchsorted(self.prefix_token, token[probes], "right") - posting_starts
        )
        entry_idx = np.repeat(probes, counts)
        posting_idx = concat_ranges(posting_starts, counts)
        block = entries[entry_idx] >> 32
        template = self.prefix_template[posting_idx]

        block_sizes = np.bincount(entries >> 32, minlength=n_blocks)
        length_mask = block_sizes[block] >= self.needed[template]
        # Overlap is bounded by the shorter suffix starting at the pair's rarest shared token.
        block_suffix_len = np.cumsum(block_sizes)[block] - entry_idx
        template_suffix_len = self.sizes[template] - self.prefix_place[posting_idx]
        positional_mask = (
            np.minimum(block_suffix_len, template_suffix_len) >= self.needed[template]
        )
        pairs = sorted_distinct((block << 32 | template)[length_mask & positional_mask])
        return pairs >> 32, pairs & 0xFFFFFFFF
