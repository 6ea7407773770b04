"""Toxicity scoring with a toxic and a non-toxic Kneser-Ney language model.

Most words in a toxic text are non-toxic, and small differences between the models on those words
would outweigh the few that matter. A text's non-toxic log-likelihood is therefore compared with the
best log-likelihood achievable when any word may use the toxic model instead, at a fixed penalty.
The per-word difference is calibrated to a probability. The models use byte-level n-grams, so a
known insult generalizes to inflections and misspellings that were never labelled.

The n-gram order, smoothing and penalty are selected by cross-validation on the training
texts.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    lit,
    octet_length,
    row_number,
    sequence,
    sqrt,
    struct,
)

from tideglass.llm.corpus import document_key, text_or_empty
from tideglass.llm.kernels.arrays import list_sums, parent_indices, sorted_distinct
from tideglass.llm.kernels.kneser_ney import (
    NgramLevel,
    estimate,
    marginalize_counts,
    word_ngrams,
    word_log_likelihoods,
)
from tideglass.llm.kernels.text import (
    NOT_ALPHANUMERIC,
    split_batches_by_text_size,
    dictionary_encode_strings,
    split_words,
)
from tideglass.operators.core.arrow import pack_lists, unpack_lists, values
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize

log = logging.getLogger(__name__)

THRESHOLD = 0.7
SAMPLE_BYTES = 16 << 20

_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"count_{fold}_{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
]
_NGRAM_ORDERS = 3, 5, 7
_SHARED_COUNT_WEIGHTS = 5.0, 50.0, 500.0
_TOXIC_WORD_PENALTIES = 0.5, 1.0, 2.0, 4.0
_LOSS_DECIMALS = 3
_LENGTH_SMOOTHING_WORDS = 30
_SAMPLE_FRACTIONS = 7 / 8, 1 / 8
_MIN_SAMPLE_BYTES = 256
_BATCH_BYTES = 1 << 20


class Hyperparameters(NamedTuple):
    """N-gram order, shared-count weight (``sharing``) and toxic-word penalty in nats (``price``)."""

    order: int
    sharing: float
    price: float


class Calibration(NamedTuple):
    """A logistic fit on the square root of the log-likelihood ratio, and its held-out log loss."""

    loss: float
    slope: float
    intercept: float


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, their hyperparameters (``tuning``) and cross-validation ``trials``."""

    levels: Broadcast
    tuning: Hyperparameters
    trials: dict[Hyperparameters, Calibration]

    def score(self) -> Column:
        """Return the probability that the full text is toxic. Texts without words score lowest."""
        levels = self.levels
        penalties = [self.tuning.price]
        calibration = self.trials[self.tuning]

        @arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            return pa.array(
                _log_likelihood_ratios(levels.value, penalties, texts)[:, 0]
            )

        return 1 / (
            1
            + exp(
                -(
                    calibration.intercept
                    + calibration.slope * sqrt(log_ratio(text_or_empty()))
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int | None = None,
    sample_bytes: int = SAMPLE_BYTES,
    toxic_prior: float = 0.25,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Training uses a deterministic pseudo-random sample of complete, distinct texts totalling at most
    ``sample_bytes``, with an eighth reserved for toxic texts. The model has at most one n-gram of
    each order per sampled byte, which bounds the data collected and broadcast. Four-fold
    cross-validation on the sample selects the :class:`Hyperparameters` with the lowest log loss,
    using ``order`` if given, and calibrates scores to a toxic class prior of ``toxic_prior``. When
    losses tie to three decimals, the highest penalty is chosen because it is the least likely to
    misclassify unseen spellings as toxic.

    Null labels and ids are ignored, and a text with conflicting labels is treated as toxic. If
    either class has no examples, every text scores ``toxic_prior``.
    """
    if order is not None and not 1 <= order <= 8:
        raise ValueError("The order must be from 1 to 8")
    orders = [order] if order else _NGRAM_ORDERS
    num_partitions = 1 + sample_bytes // _BATCH_BYTES
    sample = materialize(_sample_training_texts(docs, labels, sample_bytes)).coalesce(
        num_partitions
    )
    ngrams, counts = _count_ngrams(sample, max(orders))
    trials = _cross_validate(sample, ngrams, counts, orders, toxic_prior)
    best = min(
        trials, key=lambda params: (trials[params].loss, -params.price, -params.sharing)
    )
    if trials[best].slope:
        log.info("Chose %s, with a log loss of %.4f", best, trials[best].loss)
    else:
        log.warning(
            "The labels don't tell two classes apart, so all texts get the same score"
        )

    levels = estimate(
        *marginalize_counts(ngrams, counts.sum(axis=1), best.order),
        best.order,
        best.sharing,
    )
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        [tuple(level) for level in levels]
    )
    return ToxicityModel(broadcast_levels, best, trials)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below the threshold, with all columns and without a shuffle.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are kept or dropped
    together, other columns may have any name, and empty input produces empty output.
    """
    return docs.filter(model.score() < threshold)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample texts in hash order within the byte budget; return ``text``, ``toxic`` and ``fold``."""
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    size = greatest(octet_length(text_or_empty()) + 1, lit(_MIN_SAMPLE_BYTES)).alias(
        "size"
    )
    labelled = lookup_join(
        docs.select("doc_id", document_key().alias("key"), size),
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")),
        ["doc_id"],
    )
    texts = materialize(
        labelled.groupBy("key.text_hash").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
            F.max("toxic").alias("toxic"),
        )
    )

    def sample_class(label: int, byte_budget: int) -> DataFrame:
        def fill_budget(table: pa.Table) -> pa.Table:
            table = table.sort_by("text_hash")
            remaining_bytes = byte_budget
            keep_mask = []
            for size in table["size"].to_pylist():
                keep_mask.append(size <= remaining_bytes)
                remaining_bytes -= size * keep_mask[-1]
            return table.filter(keep_mask)

        eligible = texts.filter((col("toxic") == label) & (col("size") <= byte_budget))
        candidates = eligible.orderBy("text_hash").limit(
            byte_budget // _MIN_SAMPLE_BYTES
        )
        return candidates.groupBy("toxic").applyInArrow(
            fill_budget, candidates.schema.toNullable()
        )

    non_toxic, toxic = (
        sample_class(label, int(fraction * sample_bytes))
        for label, fraction in enumerate(_SAMPLE_FRACTIONS)
    )
    fold = (
        row_number().over(Window.partitionBy("toxic").orderBy("text_hash")) % _NUM_FOLDS
    )
    sampled = non_toxic.union(toxic).select(
        struct("doc_id", "text_hash").alias("key"), "toxic", fold.alias("fold")
    )
    keyed = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    return (
        keyed.join(broadcast(sampled), "key").select("text", "toxic", "fold").distinct()
    )


def _count_ngrams(sample: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams and their counts by fold and class. Each word counts once per text."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
            words, offsets = split_words(batch.column("text"), NOT_ALPHANUMERIC)
            word_ids, vocabulary = dictionary_encode_strings(words)
            doc_word_pairs = sorted_distinct(parent_indices(offsets) << 32 | word_ids)
            fold, toxic = values(batch, "fold", "toxic")
            column_ids = (2 * fold + toxic)[doc_word_pairs >> 32]
            pair_word_ids = doc_word_pairs & 0xFFFFFFFF
            ngrams, ngram_offsets = word_ngrams(vocabulary, order)
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            counts = {}
            for column_id, name in enumerate(_COUNT_COLUMNS):
                word_counts = np.bincount(
                    pair_word_ids[column_ids == column_id], minlength=len(vocabulary)
                )
                ngram_weights = np.repeat(word_counts, np.diff(ngram_offsets))
                counts[name] = np.bincount(inverse, ngram_weights).astype(np.int32)
            yield pa.record_batch({"gram": unique_ngrams.view(np.int64), **counts})

    schema = ", ".join(["gram bigint", *(f"{name} int" for name in _COUNT_COLUMNS)])
    sums = [F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS]
    table = (
        sample.mapInArrow(count_partition, schema).groupBy("gram").agg(*sums).toArrow()
    )
    ngrams = np.asarray(table["gram"]).view(np.uint64)
    sort_indices = np.argsort(ngrams)
    return ngrams[sort_indices], np.stack(values(table, *_COUNT_COLUMNS), 1)[
        sort_indices
    ].reshape(-1, _NUM_FOLDS, 2)


def _cross_validate(
    sample: DataFrame,
    ngrams: np.ndarray,
    counts: np.ndarray,
    orders: Sequence[int],
    prior: float,
) -> dict[Hyperparameters, Calibration]:
    """Evaluate each hyperparameter combination on held-out texts.

    One task runs per order and fold. It estimates the models from the other folds' counts and
    scores its held-out texts for all shared-count weights and penalties in one pass.
    """
    broadcast_counts = sample.sparkSession.sparkContext.broadcast((ngrams, counts))

    def score_fold(texts: pa.Table) -> pa.Table:
        order_index, fold = divmod(texts["task"][0].as_py(), _NUM_FOLDS)
        order, (max_order_ngrams, by_fold) = orders[order_index], broadcast_counts.value
        train_counts = marginalize_counts(
            max_order_ngrams,
            by_fold.sum(axis=1, dtype=np.int32) - by_fold[:, fold],
            order,
        )
        levels = estimate(*train_counts, order, *_SHARED_COUNT_WEIGHTS)
        ratios = _log_likelihood_ratios(
            levels, _TOXIC_WORD_PENALTIES, texts["text"].combine_chunks()
        )
        packed = pack_lists(ratios.ravel(), np.arange(len(texts) + 1) * ratios.shape[1])
        return pa.table(
            {"order": [order] * len(texts), "toxic": texts["toxic"], "ratios": packed}
        )

    num_tasks = len(orders) * _NUM_FOLDS
    task_id = explode(sequence("fold", lit(num_tasks - 1), lit(_NUM_FOLDS)))
    by_task = (
        sample.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task")
    )
    scored = by_task.applyInArrow(
        score_fold, "order bigint, toxic int, ratios array<double>"
    ).toArrow()
    broadcast_counts.destroy(blocking=True)

    trials = {}
    param_grid = list(product(_SHARED_COUNT_WEIGHTS, _TOXIC_WORD_PENALTIES))
    for order in orders:
        order_scores = scored.filter(np.asarray(scored["order"]) == order)
        ratios = unpack_lists(order_scores["ratios"].combine_chunks())[0].reshape(
            -1, len(param_grid)
        )
        for params, features in zip(param_grid, np.sqrt(ratios).T):
            trials[Hyperparameters(order, *params)] = _fit_calibration(
                features, *values(order_scores, "toxic"), prior
            )
    return trials


def _log_likelihood_ratios(
    levels: list, penalties: Sequence[float], texts: pa.Array
) -> np.ndarray:
    """Compute toxic minus non-toxic log-likelihood per word, smoothed for short texts.

    The result has one row per text and one column per (model pair, penalty), in that order.
    """
    chunks = [
        np.zeros(
            (0, NgramLevel(*levels[-1]).log_probability.shape[1] // 2 * len(penalties))
        )
    ]
    for batch in split_batches_by_text_size(
        [pa.record_batch({"text": texts})], _BATCH_BYTES
    ):
        words, offsets = split_words(batch.column("text"), NOT_ALPHANUMERIC)
        word_ids, vocabulary = dictionary_encode_strings(words)
        likelihoods = word_log_likelihoods(levels, vocabulary)
        ratio_sums = [
            list_sums(np.maximum(word_ratios - penalty, 0)[word_ids], offsets)
            for word_ratios, penalty in product(
                likelihoods[1::2] - likelihoods[::2], penalties
            )
        ]
        chunks.append(
            (np.array(ratio_sums) / (np.diff(offsets) + _LENGTH_SMOOTHING_WORDS)).T
        )
    return np.concatenate(chunks)


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, prior: float
) -> Calibration:
    """Fit Platt scaling with smoothed targets; fall back to the prior if the slope isn't positive."""
    baseline = Calibration(np.inf, 0.0, float(np.log(prior / (1 - prior))))
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return baseline
    # Sort so that floating-point sums, and therefore hyperparameter selection, are deterministic.
    sort_indices = np.lexsort((labels, features))
    features = features[sort_indices]
    labels = labels[sort_indices]
    targets = np.array([1 / (class_counts[0] + 2), 1 - 1 / (class_counts[1] + 2)])[
        labels
    ]
    weights = (np.array([1 - prior, prior]) * len(labels) / class_counts)[labels]
    design = np.stack([features, np.ones(len(labels))], 1)
    ridge = np.diag([1e-3, 1e-9])
    coefficients = np.array([baseline.slope, baseline.intercept])
    for _ in range(200):
        predicted = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        gradient = design.T @ (weights * (predicted - targets)) + ridge @ coefficients
        curvature = weights * np.maximum(predicted * (1 - predicted), 1e-3)
        step = np.linalg.solve((design.T * curvature) @ design + ridge, gradient)
        coefficients -= step
        if np.abs(step).max() < 1e-7:
            break
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients))
    loss = round(float(np.average(losses, weights=weights)), _LOSS_DECIMALS)
    return (
        Calibration(loss, *coefficients.tolist()) if coefficients[0] > 0 else baseline
    )
