"""Exact per-language counts of all short phrases (word n-grams) in a corpus.

Each task counts its phrases in a HAT-trie and spills the subtrees as sorted runs. Subtrees are
partitioned by first word, and the runs are merged within each partition. To limit skew, the subtree
of a very frequent word is partitioned by the second word, and that of a very frequent bigram by the
third.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    url_decode,
    url_encode,
)

from tideglass.llm.corpus import valid_utf8_text
from tideglass.llm.kernels.phrase_runs import PhraseCounter, SortedRun
from tideglass.llm.scratch import releasing_shuffles
from tideglass.operators.core.staging import materialize_coalesced, spread

UNKNOWN_LANGUAGE = "und"
MAX_PHRASE_WORDS = 5

_MAX_HEAVY_PREFIXES = 1 << 20
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class CountingPlan:
    """Partitioning and spill settings for phrase counting. They do not affect the counts.

    Each partition merges the phrases from about ``partition_bytes`` of text. A run is split at most
    ``fan_out`` ways to keep its chunks large; higher partition counts take multiple passes. Heavy
    prefixes are detected by sampling a ``sampled_share`` fraction of the documents.
    """

    partition_bytes: int = 4 << 20
    fan_out: int = 1024
    sampled_share: float = 1 / 64
    block_words: int = PhraseCounter.block_words
    spill_entries: int = PhraseCounter.spill_entries


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent ``phrases`` (lang, phrase, count) and per-language word ``totals`` (lang, n)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 1,
    plan: CountingPlan = CountingPlan(),
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words, keeping those seen at least ``min_count`` times.

    A-Z is lowercased. Words are split on spaces and tabs, and phrases never span a line break or
    any of ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. Null text is
    treated as empty, a null lang becomes 'und', and text is never truncated. Other columns are
    ignored. Empty input returns no phrases.
    """
    if not 2 <= max_words <= MAX_PHRASE_WORDS:
        raise ValueError(f"max_words must be between 2 and {MAX_PHRASE_WORDS}")
    language = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        url_encode(language).alias("tag"), valid_utf8_text().alias("text")
    )
    counter = PhraseCounter(max_words, plan.block_words, plan.spill_entries)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    heavy_prefixes = docs.sparkSession.sparkContext.broadcast(
        _find_heavy_prefixes(texts, counter, plan)
    )
    runs = _runs_by_partition(
        texts,
        counter,
        heavy_prefixes,
        math.ceil(text_bytes / plan.partition_bytes),
        plan,
    )

    def merge_and_filter(packets: pa.Table) -> pa.Table:
        return SortedRun.merged(packets).frequent(min_count)

    merged = spread(runs, "partition").groupBy("partition")
    merged = merged.applyInArrow(
        merge_and_filter, "tag string, phrase string, count bigint"
    )
    with releasing_shuffles(docs.sparkSession):
        counts = materialize_coalesced(
            merged.select(url_decode("tag").alias("lang"), "phrase", "count")
        )
    is_total = col("phrase") == ""
    totals = counts.filter(is_total).groupBy("lang").agg(F.sum("count").alias("n"))
    return PhraseCounts(counts.filter(~is_total), totals)


def _find_heavy_prefixes(
    texts: DataFrame, counter: PhraseCounter, plan: CountingPlan
) -> np.ndarray:
    """Return sorted hashes (at most 8 MB) of prefixes that would fill a quarter of a partition."""
    sampled = texts.sample(float(plan.sampled_share), seed=0)
    counts = sampled.mapInArrow(counter.prefix_counts, "prefix bigint, count bigint")
    totals = counts.groupBy("prefix").agg(F.sum("count").alias("count"))
    threshold = plan.sampled_share * plan.partition_bytes / _BYTES_PER_WORD / 4
    heavy_prefixes = (
        totals.filter(col("count") > threshold)
        .orderBy(desc("count"))
        .limit(_MAX_HEAVY_PREFIXES)
    )
    return np.sort(np.asarray(heavy_prefixes.toArrow()["prefix"]).view(np.uint64))


def _runs_by_partition(
    texts: DataFrame,
    counter: PhraseCounter,
    heavy_prefixes: Broadcast,
    num_partitions: int,
    plan: CountingPlan,
) -> DataFrame:
    """Return serialized sorted runs, each belonging to a single partition.

    Before the final pass, a run spans a range of ``width`` partitions. The runs in that range are
    merged in ``width`` salted groups (the ``lot`` column), so each merge handles about one
    partition's worth of data.
    """
    schema = f"{SortedRun.packet_schema(counter.max_words)}, lot bigint"
    widths = [1]
    while (num_ranges := math.ceil(num_partitions / widths[0])) > plan.fan_out:
        widths.insert(
            0, widths[0] * min(plan.fan_out, math.ceil(num_ranges / plan.fan_out))
        )

    def split_run(run: SortedRun, width: int, salt: int) -> pa.RecordBatch:
        partition_ids = (
            run.routes(heavy_prefixes.value) % np.uint64(num_partitions)
        ).view(np.int64)
        packets = run.packets(partition_ids // width)
        return pa.record_batch(
            packets | {"lot": pa.repeat(salt, len(packets["partition"]))}
        )

    def spill_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_partition_id = TaskContext.get().partitionId()
        return map(
            lambda run: split_run(run, widths[0], input_partition_id),
            counter.runs(batches),
        )

    def repartition_runs(runs: DataFrame, prev_width: int, width: int) -> DataFrame:
        def merge_and_split(packets: pa.Table) -> pa.Table:
            return pa.table(
                split_run(SortedRun.merged(packets), width, packets["lot"][0].as_py())
            )

        salted = spread(
            runs.withColumn("lot", col("lot") % prev_width), "partition", "lot"
        )
        return salted.groupBy("partition", "lot").applyInArrow(merge_and_split, schema)

    runs = texts.mapInArrow(spill_runs, schema)
    for prev_width, width in zip(widths, widths[1:]):
        runs = repartition_runs(runs, prev_width, width)
    return runs
