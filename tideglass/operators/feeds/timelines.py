"""Estimate the age of a consumer's oldest unread record and the time it needs to catch up.

Offset lag depends on throughput: a thousand records can span a second in one partition and a day in
another. To convert it to time lag without rereading old records, each partition keeps a *timeline*
of its offsets and one of each group's commits. A timeline has one summary per minute for the current
and previous hour, one per hour for today and yesterday, and one per day before that. These buckets
nest, so a timeline is independent of row arrival order. Times are epoch microseconds.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, unix_micros

from tideglass.functions.times import DAY, HOUR, MINUTE, micros, slot

PARTITION_KEY = ("topic", "partition_no")

_MINUTE, _HOUR, _DAY = map(micros, (MINUTE, HOUR, DAY))
_RATE_MINUTES = 60


class OffsetSummary(NamedTuple):
    """A time bucket's latest timestamp and offset, and its offset range.

    ``group_id`` is None for summaries of produced records.
    """

    group_id: str | None
    at: int
    offset: int
    lowest: int
    highest: int

    SCHEMA = "group_id string, at bigint, offset bigint, lowest bigint, highest bigint"

    def joined(self, other: Self) -> Self:
        return max(
            self, other, key=lambda summary: (summary.at, summary.offset)
        )._replace(
            lowest=min(self.lowest, other.lowest),
            highest=max(self.highest, other.highest),
        )


class ConsumerLag(NamedTuple):
    """A group's lag in a partition as of ``checked_at``, the partition's latest record or commit time.

    ``unread_since`` is the start of the bucket containing the oldest unread record, so
    ``delay_minutes`` is an upper bound. ``produced`` and ``consumed`` are offset deltas over the
    last 60 minutes; a rewind makes the latter negative. ``catch_up_minutes`` assumes that both
    rates stay constant, and is null if the lag isn't shrinking.
    """

    group_id: str
    checked_at: int
    lag_records: int
    unread_since: int | None
    delay_minutes: float
    produced: int
    consumed: int
    catch_up_minutes: float | None

    SCHEMA = (
        "group_id string, checked_at bigint, lag_records bigint, unread_since bigint,"
        " delay_minutes double, produced bigint, consumed bigint, catch_up_minutes double"
    )


def summarize_offsets_by_minute(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate records and commits into per-minute :class:`OffsetSummary` rows by ``PARTITION_KEY``.

    Accepts batch or streaming input. Aggregation is map-side, so a hot partition's rows are never
    shuffled to a single task. Commits without an offset are ignored.
    """
    timeline_key = [*PARTITION_KEY, "group_id"]
    aggregations = [
        ("at", "max"),
        ("offset", "last"),
        ("offset", "min"),
        ("offset", "max"),
    ]

    def select_offsets(df: DataFrame, time_col: str, offset_col: str) -> DataFrame:
        columns = slot(col(time_col), MINUTE), unix_micros(time_col), offset_col
        return df.select(*timeline_key, *columns).toDF(
            *timeline_key, "minute", "at", "offset"
        )

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = pa.table(batch).sort_by(
                [("at", "ascending"), ("offset", "ascending")]
            )
            summaries = ordered.group_by(
                [*timeline_key, "minute"], use_threads=False
            ).aggregate(aggregations)
            summaries = summaries.select([*timeline_key, *map("_".join, aggregations)])
            yield from summaries.rename_columns(
                [*PARTITION_KEY, *OffsetSummary._fields]
            ).to_batches()

    null_group_records = records.withColumn("group_id", lit(None).cast("string"))
    produced = select_offsets(null_group_records, "received_at", "record_offset")
    consumed = select_offsets(commits, "committed_at", "committed_offset")
    all_offsets = produced.union(consumed.filter(isnotnull("offset")))
    return all_offsets.mapInArrow(
        aggregate_batches, f"topic string, partition_no bigint, {OffsetSummary.SCHEMA}"
    )


def compact_offset_summaries(summaries: list[OffsetSummary]) -> list[OffsetSummary]:
    """Merge a partition's summaries into one per timeline and time bucket, sorted by time."""
    as_of = max(summary.at for summary in summaries)
    buckets = {}
    for summary in sorted(summaries, key=lambda summary: summary.at):
        bucket_key = summary.group_id, _bucket_start(summary.at, as_of)
        buckets[bucket_key] = summary.joined(buckets.get(bucket_key, summary))
    return sorted(buckets.values(), key=lambda summary: summary.at)


def compute_consumer_lags(
    summaries: list[OffsetSummary], required_groups: Iterable[str] = ()
) -> list[ConsumerLag]:
    """Compute the lag of each group that appears in ``summaries`` or ``required_groups``.

    Expects the output of :func:`compact_offset_summaries`. A group that never committed defaults to
    offset 0. Returns an empty list for a partition without records.
    """
    timelines = {group: [] for group in required_groups}
    for summary in summaries:
        timelines.setdefault(summary.group_id, []).append(summary)
    records = timelines.pop(None, None)
    if not records:
        return []
    return [
        _compute_group_lag(group, records, commits, summaries[-1].at)
        for group, commits in timelines.items()
    ]


def _compute_group_lag(
    group: str, records: list[OffsetSummary], commits: list[OffsetSummary], as_of: int
) -> ConsumerLag:
    start = min(summary.lowest for summary in records)
    end = max(summary.highest for summary in records) + 1
    committed = commits[-1].offset if commits else 0

    window_start = (as_of // _MINUTE + 1 - _RATE_MINUTES) * _MINUTE
    prior_end = max(
        (summary.highest + 1 for summary in records if summary.at < window_start),
        default=start,
    )
    prior_offsets = [
        min(start, committed),
        *(commit.offset for commit in commits if commit.at < window_start),
    ]
    produced = end - prior_end
    consumed = committed - prior_offsets[-1]

    lag = end - committed
    if lag <= 0:
        return ConsumerLag(group, as_of, lag, None, 0.0, produced, consumed, 0.0)
    unread_since = _bucket_start(
        next(summary.at for summary in records if summary.highest >= committed), as_of
    )
    delay_minutes = (as_of - unread_since) / _MINUTE
    catch_up_minutes = (
        lag * _RATE_MINUTES / (consumed - produced) if consumed > produced else None
    )
    return ConsumerLag(
        group,
        as_of,
        lag,
        unread_since,
        delay_minutes,
        produced,
        consumed,
        catch_up_minutes,
    )


def _bucket_start(timestamp: int, as_of: int) -> int:
    for width in (_DAY, _HOUR):
        if timestamp // width < as_of // width - 1:
            return timestamp - timestamp % width
    return timestamp - timestamp % _MINUTE
