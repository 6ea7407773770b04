"""Committed offsets of a topic consumer, recorded for lag monitoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, lit

from tideglass.operators.core.rejects import REJECT_REASON
from tideglass.operators.feeds.records import TrackKind
from tideglass.sources.schemas import OFFSET_COMMITS, to_ddl
from tideglass.streaming.sinks import UpsertTable

OUTCOMES = ("stored_records", "rejected_records")

_COLUMNS = {**OFFSET_COMMITS, **dict.fromkeys(OUTCOMES, "bigint")}


@dataclass(frozen=True)
class OffsetCommitLog:
    """Offset commits of the consumer that writes a track table, stored in a sibling directory.

    Rows follow the ``offset_commits`` schema, plus cumulative ``OUTCOMES`` counts per partition.
    """

    kind: TrackKind
    table_dir: str

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            f"{self.table_dir.rstrip('/')}_commits", to_ddl(_COLUMNS), ["partition_no"]
        )

    def commit(self, records: DataFrame, batch_id: int) -> None:
        """Commit a batch once all rows are stored or rejected. Late rows never rewind offsets."""
        consumed = records.select(
            "partition_no",
            (col("record_offset") + 1).alias("committed_offset"),
            isnull(REJECT_REASON).cast("bigint").alias("stored_records"),
            isnotnull(REJECT_REASON).cast("bigint").alias("rejected_records"),
        )
        previous_totals = self._table.read(
            records.sparkSession, before=batch_id
        ).select(*consumed.columns)
        totals = (
            consumed.union(previous_totals)
            .groupBy("partition_no")
            .agg(
                F.max("committed_offset").alias("committed_offset"),
                *[F.sum(name).alias(name) for name in OUTCOMES],
                lit(self.kind.consumer_group).alias("group_id"),
                lit(self.kind.topic).alias("topic"),
                current_timestamp().alias("committed_at"),
            )
        )
        self._table.upsert(totals.select(*_COLUMNS), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest commit for each partition."""
        return self._table.read(spark)
