"""Fit a Katz backoff model as partitioned tables and use it to score documents."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    zip_with,
)
from pyspark.sql.types import StructType

from tideglass.llm.corpus import text_or_empty
from tideglass.llm.katz import blocks, shards
from tideglass.llm.katz.blocks import Block
from tideglass.llm.katz.orders import SMALL_COUNTS, NgramOrder
from tideglass.llm.scratch import ScratchDirectory, read_bucketed, write_bucketed
from tideglass.operators.core.arrow import release_memory
from tideglass.operators.core.staging import materialize
from tideglass.session import shuffle_partitions

SHARD_SIZE = 1_000_000

_PARTS_PER_SHARD = 8
_ROWS_PER_BUCKET = 8


@dataclass
class KatzModel:
    """A Katz backoff model stored as one table per order, plus a summary that is written last."""

    spark: SparkSession
    folder: str
    tokens: int
    words: int = 0
    orders: list[NgramOrder] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        summary = json.loads(spark.read.text(f"{folder}/summary").first().value)
        orders = [NgramOrder(**order) for order in summary.pop("orders")]
        return cls(spark, folder, orders=orders, **summary)

    def table(self, order: NgramOrder) -> DataFrame:
        """Read the table for one n-gram order, bucketed by shard."""
        schema = shards.table_schema(order)
        return read_bucketed(
            self.spark, self._path(order), schema, "shard", order.buckets
        )

    def score(self, docs: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each input row.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
        empty text has only the end token. ``n_known`` counts the tokens seen in training. ``score``
        is the text's log10 probability, with all unknown words mapped to a single token.
        ``base_score`` is the same metric under a unigram baseline with add-one smoothing. Document
        ids are only passed through, so they may be null or duplicated.
        """
        with ScratchDirectory(self.spark, "katz") as scratch:
            corpus = _Corpus(docs, lit(False), len(self.orders), shard_size, scratch)
            for order in self.orders:
                corpus.advance(self, order)
            return corpus.scores()

    def _path(self, order: NgramOrder) -> str:
        return f"{self.folder}/order-{order.n}"

    def _add_words(self, corpus: "_Corpus", order: NgramOrder) -> None:
        packets = corpus.packets(
            partial(Block.word_packets, unigrams=order), shards.WORD_PACKETS_SCHEMA
        )
        word_counts = _group_by_shard(packets, order).applyInArrow(
            lambda group: _run_and_release_memory(shards.counted_words, group),
            shards.WORDS_SCHEMA,
        )
        table = write_bucketed(word_counts, self._path(order), "shard", order.buckets)
        self.words, *frequencies = _totals(table, col("n_words"), *_frequency_columns())
        self.orders.append(order.discounted(frequencies))
        corpus.advance(self, self.orders[-1])

    def _add_grams(self, corpus: "_Corpus", order: NgramOrder) -> None:
        """Count the n-grams of one order, then compute their backoff weights.

        This takes two passes because the discounts depend on the global counts.
        """
        lower_order = self.orders[-1]
        packets = corpus.packets(
            partial(Block.count_packets, order=order, tokens=self.tokens),
            shards.count_packets_schema(order),
        )
        counts = _group_by_shard(packets, order).applyInArrow(
            lambda group: _run_and_release_memory(
                shards.counted_grams, group, order, lower_order
            ),
            shards.counted_schema(order),
        )
        with ScratchDirectory(self.spark, "katz-counts") as scratch:
            counts = write_bucketed(counts, scratch.new_path(), "shard", order.buckets)
            fitted_order = order.discounted(_totals(counts, *_frequency_columns()))
            cogrouped = counts.groupBy("shard").cogroup(
                _aggregate_split_contexts(counts, fitted_order).groupBy("shard")
            )
            weighted = cogrouped.applyInArrow(
                lambda group, totals: _run_and_release_memory(
                    shards.weighted_grams, group, totals, fitted_order
                ),
                shards.table_schema(fitted_order),
            )
            write_bucketed(
                weighted, self._path(fitted_order), "shard", fitted_order.buckets
            )
            self.orders.append(fitted_order)
            corpus.advance(
                self, fitted_order, senders=counts.select("shard", inline("senders"))
            )

    def _write_summary(self) -> None:
        summary = {
            "tokens": self.tokens,
            "words": self.words,
            "orders": list(map(asdict, self.orders)),
        }
        summary_df = self.spark.range(0, 1, numPartitions=1).select(
            lit(json.dumps(summary))
        )
        summary_df.write.text(f"{self.folder}/summary")


def fit_and_score(
    docs: DataFrame,
    folder: str,
    training: Column | None = None,
    order: int = 3,
    shard_size: int = SHARD_SIZE,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model in a new folder and return it with the scores from :meth:`KatzModel.score`.

    Trains on all rows, including duplicates, or only on rows where ``training`` is true. With no
    training rows, all tokens are unknown and every score is 0. Each order is fitted on the corpus
    as scored by the lower orders, so scoring adds almost no cost. Words are identified by 64-bit
    hashes. ``shard_size`` limits the number of n-grams a task holds in memory and does not affect
    results. Null text is treated as empty, and long text is never truncated. Extra columns may
    have any name, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more")
    spark = docs.sparkSession
    part_tokens = max(1, shard_size // _PARTS_PER_SHARD)
    with ScratchDirectory(spark, "katz") as scratch:
        is_training = lit(True) if training is None else training.eqNullSafe(True)
        corpus = _Corpus(docs, is_training, order, shard_size, scratch)
        train_counts = zip_with(
            "n_tokens", "train", lambda count, train: count * train.cast("int")
        )
        block_tokens = aggregate(
            train_counts, lit(0).cast("long"), lambda acc, count: acc + count
        )
        total_tokens, total_block_words = _totals(
            corpus.blocks, block_tokens, col("n_distinct")
        )
        model = KatzModel(spark, folder, total_tokens)
        for n in range(1, order + 1):
            n_shards = 1 + (total_block_words if n == 1 else total_tokens) // shard_size
            fit_order = model._add_words if n == 1 else model._add_grams
            fit_order(
                corpus,
                NgramOrder(
                    n, n_shards, _choose_bucket_count(spark, n_shards), part_tokens
                ),
            )
        model._write_summary()
        return model, corpus.scores()


class _Corpus:
    """Documents stored as a bucketed table of blocks, rewritten after scoring with each order."""

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        orders: int,
        shard_size: int,
        scratch: ScratchDirectory,
    ):
        self._orders = orders
        self._scratch = scratch
        self._path = None
        self._buckets = shuffle_partitions(docs.sparkSession)
        texts = docs.select(
            "doc_id", training.alias("train"), text_or_empty().alias("text")
        )
        build_blocks = partial(blocks.hashed_blocks, block_tokens=3 * shard_size // 2)
        self._store(texts.mapInArrow(build_blocks, blocks.HASHED_SCHEMA))
        self._buckets = _choose_bucket_count(docs.sparkSession, self.blocks.count())

    def packets(
        self, build_packets: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``build_packets`` to each block.

        Grouping by block needs no shuffle and passes one block to Python at a time. A batch of rows
        would hold an entire bucket in memory, both in Python and in the JVM's off-heap buffers.
        """

        def process_block(block: pa.Table) -> pa.Table:
            return build_packets(Block(block))

        return self.blocks.groupBy("block").applyInArrow(
            lambda group: _run_and_release_memory(process_block, group), schema
        )

    def advance(
        self, model: KatzModel, order: NgramOrder, senders: DataFrame | None = None
    ) -> None:
        """Score the corpus with the next order's table.

        N-grams recorded in ``senders`` were located during counting and need no lookup request.
        """
        table = model.table(order)
        is_last_order = order.n == self._orders
        if order.n == 1:
            requests = self.packets(
                partial(Block.word_packets, unigrams=order), shards.WORD_PACKETS_SCHEMA
            )
            lookup, response_schema = (
                partial(shards.word_answers, unigrams=order),
                shards.WORD_RESPONSES_SCHEMA,
            )
            update = partial(
                Block.with_words, unigrams=order, tokens=model.tokens, words=model.words
            )
        else:
            build_requests = partial(Block.question_packets, order=order)
            requests = self.packets(build_requests, shards.requests_schema(order))
            lookup, response_schema = (
                partial(shards.gram_answers, order=order),
                shards.RESPONSES_SCHEMA,
            )
            lower_order = model.orders[order.n - 2]
            update = partial(
                Block.with_answers, order=order, lower=lower_order, tokens=model.tokens
            )

        responses = (
            requests.groupBy("shard")
            .cogroup(table.groupBy("shard"))
            .applyInArrow(
                lambda group, table: (
                    _run_and_release_memory(lookup, group, table)
                    if group
                    else pa.table({})
                ),
                response_schema,
            )
        )
        if senders is not None:
            sender_groups = senders.groupBy("shard").cogroup(
                table.select("shard", "codes").groupBy("shard")
            )
            responses = responses.union(
                sender_groups.applyInArrow(shards.counted_answers, response_schema)
            )
        schema = StructType.fromDDL(
            blocks.SCORED_SCHEMA if is_last_order else blocks.numbered_schema(order.n)
        )

        def update_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return update(Block(block), block_responses.sort_by("shard")).select(
                schema.names
            )

        block_groups = self.blocks.groupBy("block").cogroup(responses.groupBy("block"))
        self._store(
            block_groups.applyInArrow(
                lambda block, group: _run_and_release_memory(
                    update_block, block, group
                ),
                schema,
            )
        )

    def scores(self) -> DataFrame:
        """Return one row of scores per document, materialized independently of the blocks."""
        columns = arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "score")
        return materialize(self.blocks.select(inline(columns)))

    def _store(self, df: DataFrame) -> None:
        previous_path, self._path = self._path, self._scratch.new_path()
        self.blocks = write_bucketed(df, self._path, "block", self._buckets)
        if previous_path:
            self._scratch.discard(previous_path)


def _run_and_release_memory(func: Callable[..., pa.Table], *args: object) -> pa.Table:
    """Run ``func`` on one block or shard, then release memory before the next step allocates."""
    result = func(*args)
    release_memory()
    return result


def _choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a bucket count that uses all cores, with enough blocks or shards to justify a task."""
    n_buckets = max(
        min(n_rows, 2 * spark.sparkContext.defaultParallelism),
        1 + n_rows // _ROWS_PER_BUCKET,
    )
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _group_by_shard(packets: DataFrame, order: NgramOrder) -> GroupedData:
    """Group packets by shard, repartitioning so that each task writes exactly one bucket."""
    return packets.repartition(order.buckets, "shard").groupBy("shard")


def _frequency_columns() -> list[Column]:
    return [get("frequencies", count - 1) for count in SMALL_COUNTS]


def _totals(df: DataFrame, *columns: Column) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _aggregate_split_contexts(counts: DataFrame, order: NgramOrder) -> DataFrame:
    """Sum each split context's partial aggregates and replicate them to every shard it may use."""
    total_discount = sum(
        F.sum(frequency) * order.freed[count]
        for count, frequency in zip(SMALL_COUNTS, _frequency_columns())
    )
    context_totals = (
        counts.select(inline("parts"))
        .groupBy("context", "first_shard")
        .agg(
            total_discount.alias("freed"),
            *(F.sum(name).alias(name) for name in ("total", "lower_mass")),
        )
    )
    last_part = least(
        expr(f"(total - 1) div {order.part_tokens}"), lit(order.shards - 1)
    )
    shard = (col("first_shard") + col("part")) % order.shards
    return context_totals.withColumn(
        "part", explode(sequence(lit(0), last_part))
    ).withColumn("shard", shard)
