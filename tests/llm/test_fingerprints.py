"""Test I-Match fingerprints against the term sets they represent."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
)
from tests.support import session_settings
from tideglass.llm.fingerprints import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tideglass.session import BROADCAST_BYTES


def terms(text: str | None) -> frozenset[str]:
    return frozenset(re.findall(r"[^\W_]+", (text or "").lower()))


def similarity_to_first(spark, lexicon, texts: list[str]) -> list[float]:
    fingerprints = compute_fingerprints(frame(spark, list(enumerate(texts))), lexicon)
    baseline = lit(fingerprints.filter("doc_id = 0").first().fingerprint)
    scores = fingerprints.select(
        "doc_id", fingerprint_similarity(baseline, col("fingerprint"))
    ).collect()
    return [similarity for _, similarity in sorted(scores)[1:]]


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(6, vocabulary=20_000)
    texts = [generator.prose(generator.randint(100, 400)) for _ in range(200)]
    texts += [
        " ; ".join(reversed(texts[0].upper().split())),
        f"{texts[1]} typo{generator.random()}",
    ]
    texts += [f"{texts[2]} {generator.vocabulary[0]}", texts[3] * 500]
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, rows, as_if_huge):
    docs = with_conflicting_columns(frame(spark, rows))
    lexicon = build_lexicon(docs, min_idf=1.5, max_idf=4.5)
    doc_freqs = Counter(term for _, text in rows for term in terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(rows) / count) <= 4.5
    }
    assert lexicon.terms.count() == len(lexicon_terms)

    actual = compute_fingerprints(docs, lexicon, ["doc_id", "text"]).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    pairs = {
        (
            (
                matched_terms
                if len(matched_terms := terms(text) & lexicon_terms) >= 3
                else text or ""
            ),
            fingerprint,
        )
        for _, text, fingerprint in actual
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    by_id = {row.doc_id: row.fingerprint for row in actual}
    assert [by_id[200 + doc_id] for doc_id in range(4)] == [
        by_id[doc_id] for doc_id in range(4)
    ]


def test_similarity_decreases_with_edit_count(spark, rows):
    lexicon = build_lexicon(frame(spark, rows))
    generator = TextGenerator(6, vocabulary=20_000)
    texts = [text for _, text in rows[len(EDGE_CASE_ROWS) :][:60]]
    variants = [texts, [generator.edited(text, 3) for text in texts]]
    variants += [[generator.edited(text, 40) for text in texts], texts[1:] + texts[:1]]
    labelled = [
        (*row, str(kind))
        for kind, variant in enumerate(variants)
        for row in enumerate(variant)
    ]
    fingerprints = compute_fingerprints(
        frame(spark, labelled, "kind"), lexicon, ["doc_id", "kind"]
    )
    originals = fingerprints.filter("kind = '0'").select(
        "doc_id", col("fingerprint").alias("original")
    )
    avg_similarity = avg(fingerprint_similarity(col("original"), col("fingerprint")))
    means = (
        fingerprints.join(originals, "doc_id")
        .groupBy("kind")
        .agg(avg_similarity)
        .orderBy("kind")
        .collect()
    )
    identical, light_edit, heavy_edit, unrelated = (mean for _, mean in means)
    assert identical == 1 and 1 > light_edit > 0.4 > heavy_edit > 0.05 > unrelated


@pytest.mark.parametrize("edits", [0, 1, 20])
def test_duplicates_stay_similar_when_a_third_of_corpus(spark, rows, edits):
    generator = TextGenerator(6, vocabulary=20_000)
    texts = [text for _, text in rows[len(EDGE_CASE_ROWS) :]]
    original = max(texts[4:200], key=len)
    duplicates = [generator.edited(original, edits) for _ in range(len(rows) // 2)]
    lexicon = build_lexicon(
        frame(spark, [*rows, *((None, text) for text in duplicates)])
    )
    stop_word = xxhash64(lit(generator.vocabulary[0]))
    assert lexicon.terms.filter(col("term") == stop_word).isEmpty()

    unrelated = [text for text in texts[4:44] if text != original]
    splice_len = len(original) // 4
    spliced = [original[:-splice_len] + text[:splice_len] for text in unrelated]
    similarities = similarity_to_first(
        spark, lexicon, [original, *duplicates, *spliced, *unrelated]
    )
    assert min(similarities[: len(duplicates)]) > 0.15
    assert mean(similarities[len(duplicates) : -len(unrelated)]) > 0.1
    assert mean(similarities[-len(unrelated) :]) < 0.05


def test_out_of_lexicon_text_falls_back_to_its_own_terms(spark, rows, as_if_huge):
    lexicon = build_lexicon(frame(spark, rows))
    # Synthetic words that do not appear in the corpus.
    words = [f"rare{number}" for number in range(400)]
    variants = [words[:200], words[199::-1], words[1:201], words[50:250], words[200:]]
    reordered, light_edit, heavy_edit, unrelated = similarity_to_first(
        spark, lexicon, [*map(" ".join, variants)]
    )
    assert 1 == reordered > light_edit > 0.5 > heavy_edit > unrelated == 0

    prose = rows[len(EDGE_CASE_ROWS)][1]
    assert similarity_to_first(spark, lexicon, [prose, " ".join([*words, prose])]) == [
        1
    ]


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, [])
    assert compute_fingerprints(docs, build_lexicon(docs)).count() == 0


def spark_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def reference_fingerprint(text: str | None, lexicon_terms: set[str]) -> str:
    def to_int64(data: bytes) -> int:
        return int.from_bytes(data, "little", signed=True)

    def hash_terms(words: set[str]) -> list[bytes]:
        return sorted(
            (spark_hash(w.encode()).to_bytes(8, "little") for w in words), key=to_int64
        )

    def encode_entry(term_hash: bytes) -> bytes:
        draws = (
            spark_hash(term_hash, n.to_bytes(4, "little"), bytes(4)) >> 32
            for n in range(32)
        )
        subset_mask = sum((draw < 0.8**n * 2**32) << n for n, draw in enumerate(draws))
        return subset_mask.to_bytes(4, "little") + term_hash[:4]

    doc_terms = terms(text) or {text or ""}
    num_fallback = max(
        0,
        len(doc_terms - lexicon_terms)
        - 10 * max(0, len(doc_terms & lexicon_terms) - 3),
    )
    entries = sorted(
        map(
            encode_entry,
            hash_terms(doc_terms & lexicon_terms)
            + hash_terms(doc_terms - lexicon_terms)[:num_fallback],
        ),
        key=to_int64,
    )
    subsets = (
        [entry for entry in entries if to_int64(entry) >> n & 1] for n in range(32)
    )
    return "-".join(f"{spark_hash(*subset):X}" if subset else "" for subset in subsets)


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20], ids=["joined", "inline"])
def test_subset_hashes_and_similarity_match_reference(spark, rows, broadcast_bytes):
    doc_freqs = Counter(term for _, text in rows for term in terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 2.5 <= math.log(len(rows) / count) <= 3.2
    }
    common_terms = {
        term for term, count in doc_freqs.items() if math.log(len(rows) / count) < 2.5
    }
    term_sets = (terms(text) for _, text in rows)
    low_idf_docs = [
        doc_terms
        for doc_terms in term_sets
        if doc_terms and len(doc_terms & common_terms) >= 0.75 * len(doc_terms)
    ]
    for term, num_docs in Counter(
        term for doc_terms in low_idf_docs for term in doc_terms & common_terms
    ).items():
        if num_docs > 1 and doc_freqs[term] - num_docs <= (
            len(rows) - len(low_idf_docs)
        ) * math.exp(-2.5):
            lexicon_terms.add(term)
    baseline = reference_fingerprint(rows[-1][1], lexicon_terms)
    with session_settings(spark, {BROADCAST_BYTES: str(broadcast_bytes)}):
        lexicon = build_lexicon(frame(spark, rows), min_idf=2.5, max_idf=3.2)
        fingerprints = compute_fingerprints(frame(spark, rows), lexicon, ["text"])
        actual = fingerprints.select(
            "*", fingerprint_similarity(lit(baseline), col("fingerprint"))
        ).collect()
    assert len(actual) == len(rows) and (lexicon.table.buckets is None) == (
        broadcast_bytes == 0
    )
    for text, fingerprint, similarity in actual:
        assert fingerprint == reference_fingerprint(text, lexicon_terms), text
        pairs = [
            pair
            for pair in zip(baseline.split("-"), fingerprint.split("-"))
            if any(pair)
        ]
        assert similarity == pytest.approx(mean(left == right for left, right in pairs))


def test_similarity_is_robust_to_single_word_changes(spark, rows):
    lexicon = build_lexicon(frame(spark, rows))
    corpus_words = sorted(terms(rows[-1][1]), key=len)[-6:]
    # Synthetic words that do not appear in the corpus.
    rare_words, other_words = (
        [f"{stem}{number}" for number in range(300)] for stem in ("rare", "other")
    )
    texts = [rare_words + corpus_words[:count] for count in (3, 2, 4, 0, 6)] + [
        other_words + corpus_words[:3]
    ]
    *variant_scores, unrelated_score = similarity_to_first(
        spark, lexicon, [*map(" ".join, texts)]
    )
    assert (
        0.2 < min(variant_scores) <= max(variant_scores) < 1 and unrelated_score < 0.2
    )
    assert similarity_to_first(
        spark, lexicon, ["Hello big world", "hello, big world"]
    ) == [1]
