"""Idempotent table sinks for micro-batches.

Batch handlers pass their batch ID as ``before`` to read only earlier batches, so a replayed batch
does not see the output of its own previous attempt.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct
from pyspark.sql.types import StructType

from tideglass.functions.times import utc_date
from tideglass.operators.core.ranking import last_per_key
from tideglass.sources.folders import Folder, replace_partitions
from tideglass.sources.schemas import RECEIVED_DATE, create_empty_df
from tideglass.streaming.reach import ScanScope

BATCH_ID_COLUMN = "batch_id"

_DELETED_COLUMN = "_deleted"
_BATCHES_PER_EPOCH = 64
_COMPACTIONS_DIR = "_folds"
_FOLDS_PER_CLOSED_DAY = 4
_SMALL_PAGE_OPTIONS = {"format": "parquet", "parquet.page.row.count.limit": "500"}


def schema_of(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string with all fields nullable."""
    return rows.schema.toNullable().toDDL()


@dataclass(frozen=True)
class AppendTable:
    """An append-only file table, partitioned by the UTC date of ``time`` and then by batch ID.

    A replayed batch has the same rows, so it overwrites exactly the partitions it wrote before.
    """

    path: str
    schema: str
    time: str = "received_at"
    day: str = RECEIVED_DATE
    options: Mapping[str, str] = field(default_factory=lambda: {"format": "parquet"})

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows."""
        partition_cols = {self.day: utc_date(self.time), BATCH_ID_COLUMN: lit(batch_id)}
        rows = rows.select(*StructType.fromDDL(self.schema).names).withColumns(
            partition_cols
        )
        replace_partitions(
            self._arranged(rows, *partition_cols),
            self.path,
            *partition_cols,
            **self.options,
        )

    def read(
        self,
        spark: SparkSession,
        reach: ScanScope = ScanScope(),
        before: int | None = None,
    ) -> DataFrame:
        """Read rows in scope, with ``BATCH_ID_COLUMN``. Other days are pruned before file listing."""
        rows = self._load(spark, self._days(spark, reach))
        return _filter_before_batch(
            rows.filter(reach.condition(self.time, None)), before
        )

    def _arranged(self, rows: DataFrame, *folders: str) -> DataFrame:
        return rows

    def _days(self, spark: SparkSession, reach: ScanScope) -> list[str]:
        partitions = Folder(spark, self.path).find(f"{self.day}=*")
        return [
            name
            for name in partitions
            if reach.includes(date.fromisoformat(name.split("=")[1]))
        ]

    def _load(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {self.day} date, {BATCH_ID_COLUMN} bigint"
        reader = spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            reader.load(paths, **self.options)
            if paths
            else create_empty_df(spark, schema)
        ).drop(self.day)


@dataclass(frozen=True)
class FoldedTable(AppendTable):
    """An :class:`AppendTable` with compaction, for frequent lookups by the stream that writes it.

    Rows are sorted by ``sender`` (if set) and time, in small Parquet pages that filters can skip.
    After each epoch, its batch partitions are copied into one compacted directory per day. Once a
    day stops receiving data, its compactions are merged into one. Readers use the compactions with
    the widest batch ranges, plus any later batches.
    """

    options: Mapping[str, str] = field(default_factory=_SMALL_PAGE_OPTIONS.copy)
    sender: str | None = None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        super().append(rows, batch_id)
        if (batch_id + 1) % _BATCHES_PER_EPOCH == 0:
            self._fold(rows.sparkSession, batch_id)

    def read(
        self,
        spark: SparkSession,
        reach: ScanScope = ScanScope(),
        before: int | None = None,
    ) -> DataFrame:
        dirs_per_day = [
            self._pieces(spark, day, before) for day in self._days(spark, reach)
        ]
        compactions, batches = (
            [name for day_dirs in dirs_per_day for name in day_dirs[index]]
            for index in (0, 1)
        )
        return self._combined(spark, compactions, batches).filter(
            reach.condition(self.time, self.sender)
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the directories no longer needed by :meth:`read` or by a replay.

        All were compacted at least two epochs ago, which gives in-flight readers time to finish.
        """
        folder = Folder(spark, self.path)
        last_batch_ids = {
            name: _parse_partition_value(name)
            for name in folder.find(f"{self.day}=*/{BATCH_ID_COLUMN}=*")
        }
        for name in folder.find(f"{_COMPACTIONS_DIR}/*/*"):
            last_batch_ids[name] = int(name.split("/")[2].split("-")[1])
        cutoff = max(last_batch_ids.values(), default=0) + 1 - 2 * _BATCHES_PER_EPOCH
        dirs_per_day = (
            self._pieces(spark, day, cutoff) for day in self._days(spark, ScanScope())
        )
        needed = {
            name
            for compactions, batches in dirs_per_day
            for name in compactions + batches
        }
        obsolete = (
            name
            for name, batch_id in last_batch_ids.items()
            if batch_id < cutoff and name not in needed
        )
        return [f"{self.path}/{name}" for name in obsolete]

    def _arranged(self, rows: DataFrame, *folders: str) -> DataFrame:
        return rows.sortWithinPartitions(
            *folders, *filter(None, [self.sender, self.time])
        )

    def _days(self, spark: SparkSession, reach: ScanScope) -> list[str]:
        """List day partitions in scope, including compacted days whose batches have all expired."""
        compacted_days = AppendTable(
            f"{self.path}/{_COMPACTIONS_DIR}", self.schema, day=self.day
        )._days(spark, reach)
        return sorted({*super()._days(spark, reach), *compacted_days})

    def _pieces(
        self, spark: SparkSession, day: str, before: int | None
    ) -> tuple[list[str], list[str]]:
        """Return the compacted and batch directories that cover a day prior to batch ``before``."""
        folder, before = Folder(spark, self.path), (
            math.inf if before is None else before
        )
        committed = (
            name.split("/")[2]
            for name in folder.find(f"{_COMPACTIONS_DIR}/{day}/*/_FINISHED")
        )
        batch_ranges = [(*map(int, name.split("-")[:2]), name) for name in committed]
        compactions, last_compacted = [], -1
        for first, last, name in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if last_compacted < first and last < before:
                compactions.append(f"{_COMPACTIONS_DIR}/{day}/{name}")
                last_compacted = last
        batches = folder.find(f"{day}/{BATCH_ID_COLUMN}=*")
        return compactions, [
            name
            for name in batches
            if last_compacted < _parse_partition_value(name) < before
        ]

    def _combined(
        self, spark: SparkSession, folds: list[str], batches: list[str]
    ) -> DataFrame:
        rows = self._load(spark, batches)
        if not folds:
            return rows
        paths = [f"{self.path}/{compaction_dir}" for compaction_dir in folds]
        return rows.union(spark.read.schema(rows.schema).parquet(*paths))

    def _fold(self, spark: SparkSession, last: int) -> None:
        """Compact the days written in the last two epochs, committing each with a marker file."""
        folder = Folder(spark, self.path)
        recent_batch_ids = ",".join(
            map(str, range(max(0, last + 1 - 2 * _BATCHES_PER_EPOCH), last + 1))
        )
        for day in {
            name.split("/")[0]
            for name in folder.find(
                f"{self.day}=*/{BATCH_ID_COLUMN}={{{recent_batch_ids}}}"
            )
        }:
            compactions, batches = self._pieces(spark, day, last + 1)
            if batches:
                rows = self._combined(spark, [], batches)
                first = min(map(_parse_partition_value, batches))
            elif len(compactions) > _FOLDS_PER_CLOSED_DAY:
                rows = self._combined(spark, compactions, [])
                first = 0
            else:
                continue
            compaction_dir = (
                f"{_COMPACTIONS_DIR}/{day}/{first}-{last}-{uuid.uuid4().hex[:8]}"
            )
            ordered = rows.orderBy(*filter(None, [self.sender, self.time]))
            ordered.write.save(f"{self.path}/{compaction_dir}", **self.options)
            folder.mark(f"{compaction_dir}/_FINISHED")


@dataclass(frozen=True)
class ChangelogTable:
    """A table stored as a changelog partitioned by day, so late pings can update or delete rows.

    The latest entry per key wins. The key must include ``time`` so that its entries share a day
    partition and a batch only needs to read the days it affects.
    """

    path: str
    schema: str
    keys: Sequence[str]
    time: str
    sender: str

    @property
    def _log(self) -> FoldedTable:
        schema = f"{self.schema}, {_DELETED_COLUMN} boolean"
        return FoldedTable(self.path, schema, self.time, "day", sender=self.sender)

    def read(
        self,
        spark: SparkSession,
        reach: ScanScope = ScanScope(),
        before: int | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in scope, excluding deleted keys."""
        latest = last_per_key(
            self._log.read(spark, reach, before), self.keys, [BATCH_ID_COLUMN]
        )
        return latest.filter(~col(_DELETED_COLUMN)).select(
            *StructType.fromDDL(self.schema).names
        )

    def revise(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``, logging only the differences."""
        old_keyed, new_keyed = (
            rows.select(*self.keys, struct(*old_rows.columns).alias(name))
            for name, rows in (("_old", old_rows), ("_new", new_rows))
        )
        changes = (
            old_keyed.join(new_keyed, list(self.keys), "full")
            .filter(~equal_null("_old", "_new"))
            .select(
                coalesce("_new", "_old").alias("_row"),
                isnull("_new").alias(_DELETED_COLUMN),
            )
        )
        self._log.append(changes.select("_row.*", _DELETED_COLUMN), batch_id)

    def record(self, changes: DataFrame, is_deleted: Column, batch_id: int) -> None:
        """Append precomputed changes, at most one per key, without reading the table."""
        self._log.append(changes.withColumn(_DELETED_COLUMN, is_deleted), batch_id)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the changelog's obsolete directories. See :meth:`FoldedTable.superseded`."""
        return self._log.superseded(spark)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table in which the row from the latest batch wins.

    Batches write only changed rows. The first batch of each epoch writes a full snapshot, so a
    reader never needs more than one epoch. A row with the ``removed`` flag set is a tombstone: it
    deletes its key and is dropped from the next epoch's snapshot.
    """

    path: str
    schema: str
    keys: Sequence[str]
    removed: str | None = None

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's changed rows."""
        epoch, epoch_offset = divmod(batch_id, _BATCHES_PER_EPOCH)
        if epoch and not epoch_offset:
            previous_entries = self._entries(rows.sparkSession, epoch - 1)
            entries = previous_entries.unionByName(
                rows.withColumn(BATCH_ID_COLUMN, lit(batch_id))
            )
            rows = last_per_key(entries, self.keys, [BATCH_ID_COLUMN])
            if self.removed:
                # Keep this batch's tombstones: readers would miss the new epoch if it were empty.
                rows = rows.filter(
                    ~col(self.removed) | (col(BATCH_ID_COLUMN) == batch_id)
                )
        partition_cols = {"epoch": lit(epoch), BATCH_ID_COLUMN: lit(batch_id)}
        replace_partitions(rows.withColumns(partition_cols), self.path, *partition_cols)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        if before is None:
            partitions = Folder(spark, self.path).find(f"epoch=*/{BATCH_ID_COLUMN}=*")
            epoch = max(
                (int(name.split("/")[0].removeprefix("epoch=")) for name in partitions),
                default=0,
            )
        else:
            epoch = (before - 1) // _BATCHES_PER_EPOCH
        entries = _filter_before_batch(self._entries(spark, epoch), before)
        rows = last_per_key(entries, self.keys, [BATCH_ID_COLUMN]).drop(BATCH_ID_COLUMN)
        return (
            rows.filter(~col(self.removed)).drop(self.removed) if self.removed else rows
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the epoch directories no longer needed by readers or replays: all but the last two."""
        epochs = sorted(
            Folder(spark, self.path).find("epoch=*"), key=_parse_partition_value
        )
        return [f"{self.path}/{name}" for name in epochs[:-2]]

    def _entries(self, spark: SparkSession, epoch: int) -> DataFrame:
        schema = f"{self.schema}, {BATCH_ID_COLUMN} bigint"
        if not Folder(spark, self.path).holds(f"epoch={epoch}"):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(f"{self.path}/epoch={epoch}")


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_before_batch(rows: DataFrame, batch_id: int | None) -> DataFrame:
    return rows if batch_id is None else rows.filter(col(BATCH_ID_COLUMN) < batch_id)
