"""Streaming deduplication of producer retries, keeping state only for recent payloads."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    zeroifnull,
)

from tideglass.functions.text import parse_json_strict
from tideglass.functions.times import HOUR, micros, parse_zoned_time, slot, slot_start
from tideglass.operators.core.rejects import (
    REJECT_REASON,
    filter_accepted,
    with_reject_reason,
    rejected,
)
from tideglass.operators.core.staging import materialize, materialize_with_totals
from tideglass.sources.schemas import TOPIC_RECORDS, to_ddl
from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.reach import ScanScope
from tideglass.streaming.running import Job, start_with_state
from tideglass.streaming.sinks import AppendTable, UpsertTable

TIMING_ERRORS = ("too_late", "too_early", "untimed")
OUTCOMES = ("passed", "repeats", *TIMING_ERRORS)

_DEDUP_KEY = ["topic", "event_time", "digest"]
_HOURLY_KEY = ["topic", "hour_start"]
_HOURLY_COUNT_COLUMNS = {
    "topic": "string",
    "hour_start": "timestamp",
    **dict.fromkeys(OUTCOMES, "bigint"),
}


def check_timing(records: DataFrame, max_delay: timedelta = HOUR) -> DataFrame:
    """Parse ``event_time``; reject records where it is missing or too far from ``received_at``."""
    parsed = records.withColumn(
        "_fields", parse_json_strict("payload", "struct<timestamp: string>")
    )
    timestamped = parsed.select(
        *TOPIC_RECORDS, parse_zoned_time("_fields.timestamp").alias("event_time")
    )
    delay = unix_micros("received_at") - unix_micros("event_time")
    limit = micros(max_delay)
    return with_reject_reason(
        timestamped,
        dict(zip(TIMING_ERRORS, (delay > limit, delay < -limit, delay.isNull()))),
    )


@dataclass(frozen=True)
class RetryDeduplicator:
    """Keeps the first on-time record per topic and payload, and counts all records by outcome.

    The state store holds a digest of each payload until the watermark rules out any further on-time
    duplicate. This covers records processed in arrival order. Records behind the watermark, such as
    a replayed backlog, are not dropped but checked against the stored output for the same hours.
    """

    table_dir: str
    reject_dir: str
    max_delay: timedelta = HOUR

    @property
    def passed(self) -> AppendTable:
        """The table of deduplicated records, stored unmodified."""
        return AppendTable(self.table_dir, to_ddl(TOPIC_RECORDS))

    @property
    def rejects(self) -> AppendTable:
        """The table of records that failed the timing check, with the reject reason."""
        return AppendTable(
            self.reject_dir, to_ddl({**TOPIC_RECORDS, REJECT_REASON: "string"})
        )

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return ``OUTCOMES`` counts per topic and event hour, falling back to the arrival hour."""
        return self._tallies.read(spark).select(*_HOURLY_COUNT_COLUMNS)

    def start(
        self, records: DataFrame, trigger_config: TriggerConfig = TriggerConfig()
    ) -> Job:
        """Start or resume deduplication. Reading the job returns :meth:`outcomes`."""
        digest = unhex(sha2("payload", 256))
        checked = check_timing(records, self.max_delay).withColumn("digest", digest)
        dedup_keys = filter_accepted(checked).select(*_DEDUP_KEY)
        new_keys = (
            dedup_keys.mapInArrow(_deduplicate_within_partition, dedup_keys.schema)
            .withWatermark("event_time", f"{self._memory_ms} milliseconds")
            .dropDuplicates()
        )
        combined = checked.unionByName(new_keys, allowMissingColumns=True)
        job = start_with_state(
            combined, self._handle, self.passed, trigger_config, "append"
        )
        return replace(job, read=lambda: self.outcomes(records.sparkSession))

    @property
    def _tallies(self) -> UpsertTable:
        return UpsertTable(
            f"{self.table_dir}/_outcomes",
            f"{to_ddl(_HOURLY_COUNT_COLUMNS)}, newest bigint",
            _HOURLY_KEY,
        )

    @property
    def _memory_ms(self) -> int:
        """The watermark delay: an event may be ``max_delay`` early and a duplicate equally late."""
        return 2 * micros(self.max_delay) // 1000 + 1

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of all input records plus one null-offset row per new payload."""
        rows = materialize(batch_df)
        is_record = isnotnull("record_offset")
        records = rows.filter(is_record)
        new_keys = rows.filter(~is_record)
        stored_counts = self._tallies.read(batch_df.sparkSession, before=batch_id)
        max_event_time = (
            stored_counts.agg(F.max("newest")).first()[0] if batch_id else None
        )
        payloads = self._judged(
            filter_accepted(records), new_keys, max_event_time, batch_id
        )
        self.rejects.append(rejected(records), batch_id)
        self.passed.append(payloads.filter("unseen"), batch_id)
        self._tallies.upsert(
            _merge_hourly_counts(payloads, rejected(records), stored_counts), batch_id
        )

    def _judged(
        self,
        accepted: DataFrame,
        new_keys: DataFrame,
        max_event_time: int | None,
        batch_id: int,
    ) -> DataFrame:
        """Return the batch's first record per payload, with a ``copies`` count and ``unseen`` flag."""
        record = struct("received_at", "partition_no", "record_offset", "payload")
        payloads = (
            accepted.groupBy(*_DEDUP_KEY)
            .agg(F.min(record).alias("first"), count("*").alias("copies"))
            .join(
                new_keys.select(*_DEDUP_KEY, lit(True).alias("unseen")),
                _DEDUP_KEY,
                "left",
            )
            .select(
                *_DEDUP_KEY, "first.*", "copies", isnotnull("unseen").alias("unseen")
            )
        )
        behind_watermark = (
            unix_micros("event_time") <= lit(max_event_time) - self._memory_ms * 1000
        )
        payloads, totals = materialize_with_totals(
            payloads, stragglers=count_if(behind_watermark)
        )
        if not totals["stragglers"]:
            return payloads
        late_payloads = payloads.filter(behind_watermark).drop("unseen")
        scope = ScanScope.around(late_payloads, "event_time", self.max_delay)
        stored = self.passed.read(accepted.sparkSession, scope, before=batch_id)
        stored = stored.select("topic", "payload", lit(False).alias("unseen"))
        resolved = late_payloads.join(stored, ["topic", "payload"], "left").fillna(
            True, "unseen"
        )
        return materialize(payloads.filter(~behind_watermark).unionByName(resolved))


def _deduplicate_within_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, as streaming deduplication has no map-side step."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def _merge_hourly_counts(
    payloads: DataFrame, rejects: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return updated outcome counts for the topics and hours affected by a batch."""

    def truncate_to_hour(timestamp: Column) -> Column:
        return slot_start(slot(timestamp, HOUR), HOUR).alias("hour_start")

    passed = col("unseen").cast("bigint")
    accepted_counts = payloads.select(
        "topic",
        truncate_to_hour(col("event_time")),
        passed.alias("passed"),
        (col("copies") - passed).alias("repeats"),
        unix_micros("event_time").alias("newest"),
    )
    error_flags = [
        (col(REJECT_REASON) == reason).cast("bigint").alias(reason)
        for reason in TIMING_ERRORS
    ]
    rejected_counts = rejects.select(
        "topic", truncate_to_hour(coalesce("event_time", "received_at")), *error_flags
    )
    batch_counts = accepted_counts.unionByName(
        rejected_counts, allowMissingColumns=True
    ).withColumn("touched", lit(True))
    sums = [zeroifnull(F.sum(name)).alias(name) for name in OUTCOMES]
    return (
        batch_counts.unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*_HOURLY_KEY)
        .agg(*sums, F.max("newest").alias("newest"), F.max("touched").alias("touched"))
        .filter("touched")
        .drop("touched")
    )
