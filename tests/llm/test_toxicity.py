"""Test toxicity scoring on held-out data and the normalization of its language models."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    frame,
    with_conflicting_columns,
)
from tideglass.llm.kernels.kneser_ney import (
    NgramLevel,
    estimate,
    log_probabilities,
    marginalize_counts,
    word_ngrams,
    word_log_likelihoods,
)
from tideglass.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

# Stems of the synthetic insults used in these tests.
STEMS = ["grux", "zhlob", "kafimo"]


def texts(generator: TextGenerator, doc_ids: range) -> list[tuple[int, str]]:
    """Generate documents, making every fifth one toxic by adding insults with random suffixes."""
    rows = []
    for doc_id in doc_ids:
        words = generator.words(generator.randint(40, 200))
        for _ in range(len(words) // 20 * (doc_id % 5 == 0)):
            insult = generator.choice(STEMS) + generator.choice(generator.vocabulary)
            words.insert(generator.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def rows():
    return texts(TextGenerator(2), range(900))


@pytest.fixture(scope="module")
def training(spark, rows):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [
        (None, 1),
        (7, None),
        (5, 0),
        (5, 1),
        (9001, 0),
        (9003, 0),
        (-7, 0),
        (10**9, 1),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows + EDGE_CASE_ROWS))
    return docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_held_out_documents(spark, rows, model):
    scores = frame(spark, rows[600:]).select("doc_id", model.score()).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        np.mean([(score >= THRESHOLD) == (doc_id % 5 == 0) for doc_id, score in scores])
        >= 0.99
    )


def test_drop_toxic_keeps_edge_cases_and_scores_long_documents_in_full(spark, model):
    clean_text = TextGenerator(2).line(150_000)
    rows = [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[4:7],
        (1, clean_text),
        (2, clean_text + " gruxba" * 8000),
    ]
    docs_df = with_conflicting_columns(frame(spark, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text").collect()) == to_multiset(
        rows[:-1]
    )


def test_sample_bytes_limits_model_size(training, as_if_huge):
    small_model = fit_toxicity(*training, order=8, sample_bytes=20_000)
    assert 0 < len(NgramLevel(*small_model.levels.value[-1]).grams) <= 20_000


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels):
    docs_df = frame(spark, [(1, "some words")] * len(labels))
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), toxic_prior=0.2
    )
    scores = frame(spark, EDGE_CASE_ROWS).select(model.score()).collect()
    assert [score for (score,) in scores] == pytest.approx([0.2] * len(EDGE_CASE_ROWS))
    assert drop_toxic(frame(spark, []), model).count() == 0


@pytest.mark.parametrize("order", [1, 3, 8])
def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(order):
    ngrams = np.unique(word_ngrams(pa.array(TextGenerator(5).words(500)), order)[0])
    counts = np.random.default_rng(0).integers([0, 1], 4, (len(ngrams), 2))
    levels = estimate(ngrams, counts, order, 5)
    for ngram in [*ngrams[::40], *word_ngrams(pa.array(["baxqdo"]), order)[0]]:
        continuations = ngram >> np.uint64(8) << np.uint64(8) | np.arange(
            256, dtype=np.uint64
        )
        assert np.exp(log_probabilities(levels, continuations)).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_word_ngrams_are_independent_of_batch_size():
    small_batch, large_batch = (
        word_ngrams(pa.array(["grux"] * count), 7)[0] for count in (1, 100_000)
    )
    assert large_batch[: len(small_batch)].tobytes() == small_batch.tobytes()


def test_trains_on_long_documents_that_fit_the_sample_budget(spark):
    docs_df = frame(
        spark, [(1, "calm words"), (2, "zhlob " * 1500), (3, "kafimo " * 1500)]
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], LABELS_SCHEMA)
    ngrams = NgramLevel(
        *fit_toxicity(docs_df, labels_df, 7, sample_bytes=80_000).levels.value[-1]
    ).grams
    is_learned = [
        np.isin(word_ngrams(pa.array([stem]), 7)[0], ngrams).all() for stem in STEMS
    ]
    assert is_learned == [False, True, False]


def interpolated(
    counts: Counter, ngram: bytes, backoff_prob: float, strength: float = 0
) -> float:
    """Apply one step of interpolated absolute discounting to the given n-gram counts."""
    n1, n2 = (1 + sum(count == n for count in counts.values()) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1] and count
    ]
    if not successor_counts:
        return backoff_prob
    weight = discount * len(successor_counts) + strength
    return (max(counts[ngram] - discount, 0) + weight * backoff_prob) / (
        sum(successor_counts) + strength
    )


def kneser_ney(counts: Counter, ngram: bytes) -> float:
    if not ngram:
        return 1 / 256
    continuation_counts = Counter(other[1:] for other in counts)
    return interpolated(counts, ngram, kneser_ney(continuation_counts, ngram[1:]))


@pytest.mark.parametrize("order", [1, 4, 7])
def test_class_models_match_reference_kneser_ney_over_pooled_counts(order):
    def extract_ngrams(words: list[str]) -> list[bytes]:
        padded = [b" " * (order - 1) + word.encode() + b" " for word in words]
        return [
            word[i : i + order] for word in padded for i in range(len(word) - order + 1)
        ]

    generator = TextGenerator(5)
    class_counts = [
        Counter(extract_ngrams(generator.words(150) + extra))
        for extra in ([], STEMS * 3)
    ]
    ngrams = sorted(pooled_counts := class_counts[0] + class_counts[1])
    packed_ngrams = np.array([int.from_bytes(ngram) for ngram in ngrams], np.uint64)
    counts = np.array(
        [[counter[ngram] for counter in class_counts] for ngram in ngrams]
    )
    levels = estimate(packed_ngrams, counts, order, 5)

    words = [*generator.words(8), "gruxdo", "xq"]
    expected = [
        [
            interpolated(counter, ngram, kneser_ney(pooled_counts, ngram), 5)
            for counter in class_counts
        ]
        for ngram in extract_ngrams(words)
    ]
    actual = np.exp(log_probabilities(levels, word_ngrams(pa.array(words), order)[0]))
    assert actual == pytest.approx(np.array(expected), rel=1e-9)


def test_selects_lowest_loss_hyperparameters_regardless_of_partitioning(
    training, model
):
    losses = [trial.loss for trial in model.trials.values()]
    assert model.trials[model.tuning].loss == min(losses) < max(losses)
    assert len(model.levels.value) == model.tuning.order
    refit_model = fit_toxicity(*(df.repartition(5) for df in training))
    assert refit_model.tuning == model.tuning
    assert refit_model.trials[refit_model.tuning] == pytest.approx(
        model.trials[model.tuning]
    )


def test_trials_do_not_beat_chance_on_uninformative_labels(spark):
    """Each document has a unique word, so leakage into the training set would reveal its label."""
    generator = TextGenerator(3)
    rows = [(n, " ".join([f"{generator.getrandbits(48):x}"] * 20)) for n in range(400)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    trials = fit_toxicity(frame(spark, rows), labels_df, toxic_prior=0.5).trials
    assert min(trial.loss for trial in trials.values()) > 0.95 * np.log(2)


def test_score_is_calibrated_sum_of_penalized_log_likelihood_ratios(spark, rows, model):
    calibration = model.trials[model.tuning]
    for text, score in (
        frame(spark, rows[600:620]).select("text", model.score()).collect()
    ):
        clean_ll, toxic_ll = word_log_likelihoods(
            model.levels.value, pa.array(text.split())
        )
        gain = sum(
            max(0, log_ratio - model.tuning.price) for log_ratio in toxic_ll - clean_ll
        )
        odds = np.exp(
            calibration.intercept
            + calibration.slope * (gain / (len(toxic_ll) + 30)) ** 0.5
        )
        assert score == pytest.approx(odds / (1 + odds), abs=1e-6)


def test_marginalized_counts_and_multi_strength_estimate_match_separate_fits():
    words = pa.array(TextGenerator(5).words(300))

    def count_ngrams(order: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams, inverse = np.unique(word_ngrams(words, order)[0], return_inverse=True)
        return ngrams, np.stack(
            [np.bincount(inverse[n::2], minlength=len(ngrams)) for n in (0, 1)], 1
        )

    queries = word_ngrams(pa.array(STEMS), 4)[0]
    combined = log_probabilities(
        estimate(*marginalize_counts(*count_ngrams(7), 4), 4, 5, 50), queries
    )
    separate = [
        log_probabilities(estimate(*count_ngrams(4), 4, strength), queries)
        for strength in (5, 50)
    ]
    assert combined == pytest.approx(np.hstack(separate))
