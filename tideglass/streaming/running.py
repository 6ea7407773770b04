"""Helpers for starting streaming queries and awaiting their results."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideglass.sources.tables import TriggerConfig
from tideglass.streaming.reporting import BatchReporter
from tideglass.streaming.sinks import (
    BATCH_ID_COLUMN,
    AppendTable,
    ChangelogTable,
    UpsertTable,
)

Table = AppendTable | ChangelogTable | UpsertTable
BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_START_LOCK = threading.RLock()


@dataclass(frozen=True)
class Job:
    """A running streaming query, a function that reads its output so far, and an optional reporter."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    reporter: BatchReporter | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        if self.reporter:
            self.reporter.wait()
        return self.read()

    def showing(self, transform: Callable[[DataFrame], DataFrame]) -> "Job":
        """Return a copy of this job that applies ``transform`` on read to hide internal details."""
        return replace(self, read=lambda: transform(self.read()))


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    table: Table,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    reported: bool = False,
) -> Job:
    """Start a query that maintains a table by running ``batch_handler`` on every micro-batch.

    The checkpoint is stored inside the table directory so the two stay in sync: restarting the job
    on the same table resumes it. Batch reporting is enabled by ``reported``, and is always on with
    a processing-time trigger.
    """

    def read_output() -> DataFrame:
        return table.read(stream.sparkSession).drop(BATCH_ID_COLUMN)

    return start_in_folder(
        table.path,
        stream,
        batch_handler,
        read_output,
        trigger_config,
        output_mode,
        reported,
    )


def start_in_folder(
    output_dir: str,
    stream: DataFrame,
    batch_handler: BatchHandler,
    read_output: Callable[[], DataFrame],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    reported: bool = False,
) -> Job:
    """Like :func:`start`, but for a query that writes arbitrary output to a directory."""
    spark = stream.sparkSession
    if trigger_config.interval_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {
            "processingTime": f"{int(trigger_config.interval_seconds * 1000)} milliseconds"
        }
    writer = (
        stream.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    writer = writer.queryName(output_dir).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    reporter = (
        BatchReporter(spark, output_dir)
        if reported or "processingTime" in trigger
        else None
    )
    try:
        with _START_LOCK:
            query = writer.start()
    except Exception:
        if reporter:
            reporter.close()
        raise
    return Job(query, read_output, reporter)


def start_with_state(
    stream: DataFrame,
    batch_handler: BatchHandler,
    table: Table,
    trigger_config: TriggerConfig,
    output_mode: str = "update",
) -> Job:
    """Like :func:`start`, with batch reporting and RocksDB to keep state off the executor heap.

    A query copies the session config at startup, so the overrides are reverted once it has started.
    """
    conf = stream.sparkSession.conf
    with _START_LOCK:
        original_conf = {name: conf.get(name, None) for name in _ROCKSDB_CONF}
        try:
            for name, value in _ROCKSDB_CONF.items():
                conf.set(name, value)
            return start(
                stream, batch_handler, table, trigger_config, output_mode, reported=True
            )
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
