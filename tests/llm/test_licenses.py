"""Test licence scanning against a brute-force comparison of every block with every template."""

from fractions import Fraction
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
    extract_words,
)
from tideglass.llm.license_texts import PHRASES, TEMPLATES, VARIANTS
from tideglass.llm.licenses import scan_licenses

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_scan(text: str | None, threshold: str, word_pairs: bool) -> tuple:
    def to_tokens(words: list[str]) -> list:
        return list(pairwise(words)) if word_pairs else words

    words = extract_words(text, WORD_PATTERN)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    matches = []
    for label, template in (
        (name, extract_words(t, WORD_PATTERN))
        for name in TEMPLATES
        for t in TEMPLATES[name]
    ):
        stride = next(2**power for power in range(3, 20) if 2**power >= len(template))
        for start in range(0, max(1, len(words) - stride), stride):
            template_tokens, stop = set(to_tokens(template)), start + 2 * stride
            overlap = template_tokens & set(to_tokens(words)[start:stop])
            if Fraction(len(overlap), len(template_tokens)) >= Fraction(threshold):
                matches.append(
                    (start, stop, label, len(overlap) / len(template_tokens))
                )
    unsuppressed_matches = [
        (start, label, containment)
        for start, stop, label, containment in matches
        if not any(
            VARIANTS.get(m[2]) == label and m[0] < stop and start < m[1]
            for m in matches
        )
    ]
    return (
        len(words),
        tuple(sorted(phrase_matches)),
        tuple(sorted(unsuppressed_matches)),
    )


def collect_scan_results(docs, **options) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            tuple((phrase.word, phrase.label) for phrase in row.phrases),
            tuple(
                (match.word, match.label, match.containment) for match in row.matches
            ),
        )
        for row in scan_licenses(docs, **options).collect()
    ]


@pytest.mark.parametrize("word_pairs", [False, True])
@pytest.mark.parametrize("threshold", ["0.5", "0.9", "1"])
def test_prefilters_drop_no_matching_blocks(spark, threshold, word_pairs):
    generator = TextGenerator(1)
    notices = [text for texts in TEMPLATES.values() for text in texts] + list(PHRASES)
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        sampled_words = [
            word
            for word in generator.choice(notices).split()
            if generator.random() > doc_id / 400
        ]
        wrapped = "".join(
            word + generator.choice([" ", " ", "\n * "]) for word in sampled_words
        )
        rows.append(
            (
                doc_id,
                generator.prose(doc_id % 70)
                + wrapped * (1 + doc_id % 2)
                + generator.prose(9),
            )
        )
    docs = with_conflicting_columns(frame(spark, rows))
    actual = collect_scan_results(
        docs, threshold=float(threshold), word_pairs=word_pairs
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_scan(text, threshold, word_pairs)) for doc_id, text in rows
    )
    assert sum(bool(row[3]) for row in actual) > 30


def test_phrases_ignore_case_and_punctuation_but_never_span_documents(spark):
    rows = [
        (1, "see the MIT"),
        (2, "license: CC-BY, or cc_by; not accby, cc éby or mit license"),
    ]
    actual = {
        row[0]: row[2]
        for row in collect_scan_results(
            frame(spark, rows).coalesce(1).orderBy("doc_id")
        )
    }
    assert actual == {1: (), 2: ((1, "cc-by"), (4, "cc-by"))}


def test_detects_notice_at_end_of_long_text(spark):
    ((_, n_words, _, matches),) = collect_scan_results(
        frame(spark, [(1, "x " * 700_000 + TEMPLATES["bsd"][0])])
    )
    assert n_words == 700_021 and {label for _, label, _ in matches} == {"bsd"}


def test_handles_custom_templates_and_empty_input(spark):
    docs = frame(spark, [(1, "for staff eyes only")])
    actual = collect_scan_results(
        docs, templates={"internal": ["only for staff"]}, phrases={}, word_pairs=False
    )
    assert actual == [(1, 4, (), ((0, "internal", 1.0),))]
    assert collect_scan_results(frame(spark, [])) == []


def test_ignores_scattered_words_and_prefers_variant_over_parent_license(spark):
    # Synthetic sentences mapped to their expected labels.
    expected = {
        "All seats are reserved for the human rights delegation.": set(),
        "Sent by Ann to Bob, cc Raleigh NC office": set(),
        TEMPLATES["gpl"][0].replace("GNU", "GNU Lesser"): {"lgpl"},
        "Licensed under Creative Commons Attribution-NonCommercial 4.0": {"cc-by-nc"},
        f"{TEMPLATES['gpl'][0]} {'and ' * 200} CC BY-SA. All rights reserved.": {
            "gpl",
            "cc-by-sa",
            "proprietary",
        },
    }
    actual = sorted(collect_scan_results(frame(spark, list(enumerate(expected)))))
    assert [{match[1] for match in row[3]} for row in actual] == list(expected.values())
