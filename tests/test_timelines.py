"""Tests for time-based consumer lag: offset summary compaction and incremental lag checks."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, timestamp_millis

from tests.rows import NOW, add_rows, topic_record
from tests.support import assert_matches_sql_spec, records, to_sorted_tuples
from tideglass.functions.times import DAY, HOUR, MINUTE, micros
from tideglass.operators.feeds.timelines import (
    OffsetSummary,
    compute_consumer_lags,
    summarize_offsets_by_minute,
    compact_offset_summaries,
)
from tideglass.plans.feeds.queries import consumer_lag_report
from tideglass.sources.schemas import TABLES, to_ddl, create_empty_df
from tideglass.sources.tables import stream_table
from tideglass.streaming.offsets import maintain_consumer_delays


def mark(group: str | None, minute: int, offset: int) -> OffsetSummary:
    return OffsetSummary(group, micros(minute * MINUTE), offset, offset, offset)


MARKS = st.builds(
    mark, st.sampled_from([None, "a", "b"]), st.integers(0, 6000), st.integers(0, 30)
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(MARKS, min_size=1, max_size=8), min_size=1, max_size=8))
def test_compaction_is_order_independent_and_never_underestimates_lag(batches):
    compacted = []
    all_summaries = [summary for batch in batches for summary in batch]
    for batch in batches:
        compacted = compact_offset_summaries(compacted + batch)
    assert set(compacted) == set(compact_offset_summaries(all_summaries))
    for lag in compute_consumer_lags(compacted):
        commits = [
            (summary.at, summary.offset)
            for summary in all_summaries
            if summary.group_id == lag.group_id
        ]
        _, committed_offset = max(commits)
        unread_times = [
            summary.at
            for summary in all_summaries
            if not summary.group_id and summary.offset >= committed_offset
        ]
        if unread_times:
            error = min(unread_times) - lag.unread_since
            actual_delay = lag.checked_at - min(unread_times)
            assert 0 <= error <= actual_delay
        else:
            assert lag.unread_since is None and lag.lag_records <= 0


def test_compacted_timeline_grows_by_one_summary_per_day():
    compacted, sizes = [], []
    for day in range(30):
        compacted = compact_offset_summaries(
            compacted + [mark(None, n, n) for n in range(1440 * day, 1440 * (day + 1))]
        )
        sizes.append(len(compacted))
    assert sizes[1:] == [120 + 46 + day for day in range(29)]


def test_hot_partition_is_aggregated_to_one_summary_per_task_and_minute(spark):
    records_df = spark.range(6000, numPartitions=2).select(
        lit("ais.vessels").alias("topic"),
        lit(0).cast("bigint").alias("partition_no"),
        col("id").alias("record_offset"),
        timestamp_millis(col("id") * 20).alias("received_at"),
    )
    summaries_df = summarize_offsets_by_minute(
        records_df, create_empty_df(spark, to_ddl(TABLES["offset_commits"]))
    )
    assert to_sorted_tuples(summaries_df, "lowest", "highest") == [
        (0, 2999),
        (3000, 5999),
    ]


def test_lag_checks_are_incremental_as_consumer_advances_catches_up_and_rewinds(
    spark, tmp_path
):
    def make_commit(offset: int | None, elapsed: timedelta) -> dict:
        commit_key = {
            "group_id": "vessel-consumer-group",
            "topic": "ais.vessels",
            "partition_no": 0,
        }
        return {**commit_key, "committed_offset": offset, "committed_at": NOW + elapsed}

    def run_lag_check(**tables: list[dict]) -> tuple:
        data_dir = add_rows(tmp_path, **tables)
        streams = (
            stream_table(spark, data_dir, name)
            for name in ("topic_records", "offset_commits")
        )
        job = maintain_consumer_delays(*streams, f"{data_dir}/delays")
        assert_matches_sql_spec(
            result_df := job.result(), "stream_consumer_delay", data_dir
        )
        (row,), (report_row,) = records(result_df), records(
            consumer_lag_report(spark, data_dir)
        )
        assert row["lag_records"] == report_row["lag_records"]
        rows_read = sum(batch.rows_read for batch in job.reporter.batches)
        return rows_read, row["delay_minutes"], row["consumed"], row["catch_up_minutes"]

    # One record per minute for three days. In the last hour, the consumer read two per minute.
    topic_records = [topic_record(n, NOW - 3 * DAY + n * MINUTE) for n in range(4321)]
    commits = [
        make_commit(4171, -HOUR),
        make_commit(4291, 0 * HOUR),
        make_commit(None, HOUR),
    ]
    assert run_lag_check(topic_records=topic_records, offset_commits=commits)[1:] == (
        29,
        120,
        30,
    )
    assert run_lag_check(offset_commits=[make_commit(4321, MINUTE)]) == (1, 0, 150, 0)
    assert run_lag_check(offset_commits=[make_commit(171, 2 * MINUTE)]) == (
        1,
        3 * 1440 + 2,
        -4000,
        None,
    )
