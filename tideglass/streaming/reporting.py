"""Input and state metrics for each micro-batch, taken from Spark's query progress events."""

import json
import logging
import threading
from collections import deque
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

log = logging.getLogger(__name__)

_MAX_RETAINED_BATCHES = 1000
_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one batch. ``backlog`` counts unread records, for sources that report them."""

    batch_id: int
    rows_read: int
    state_rows: int
    backlog: dict[tuple[str, int], int]


def compute_source_backlog(
    end_offset_json: str | None, latest_offset_json: str | None
) -> dict[tuple[str, int], int]:
    """Return the unread record count per topic and partition, using only a source's offsets.

    Kafka offsets are JSON of the form ``{"topic": {"0": 17}}``. Other formats are ignored.
    """

    def parse_offsets(offset_json: str | None) -> dict[tuple[str, int], int]:
        topics = (
            json.loads(offset_json)
            if offset_json and offset_json.startswith("{")
            else {}
        )
        return {
            (topic, int(partition)): offset
            for topic, partitions in topics.items()
            if isinstance(partitions, dict)
            for partition, offset in partitions.items()
        }

    end_offsets = parse_offsets(end_offset_json)
    return {
        key: latest - end_offsets.get(key, 0)
        for key, latest in parse_offsets(latest_offset_json).items()
    }


class BatchReporter(listener.StreamingQueryListener):
    """Logs every batch of the named query and unregisters itself when the query terminates."""

    def __init__(self, spark: SparkSession, query_name: str):
        self.batches: deque[BatchReport] = deque(maxlen=_MAX_RETAINED_BATCHES)
        self._streams = spark.streams
        self._name = query_name
        self._run = None
        self._ended = threading.Event()
        self._streams.addListener(self)

    def wait(self) -> None:
        """Wait for the final progress events of a terminated query."""
        self._ended.wait(_TIMEOUT_SECONDS)

    def close(self) -> None:
        """Unregister the listener."""
        self._streams.removeListener(self)
        self._ended.set()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run:
            return
        backlog = {}
        for source in progress.sources:
            backlog |= compute_source_backlog(source.endOffset, source.latestOffset)
        state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
        metrics = progress.batchId, progress.numInputRows, state_rows
        self.batches.append(BatchReport(*metrics, backlog))
        log.info("%s, batch %d: read %d rows; the state holds %d", self._name, *metrics)
        if any(backlog.values()):
            log.info(
                "%s is %d records behind its sources", self._name, sum(backlog.values())
            )

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        if event.runId == self._run:
            log.info("%s: nothing is new, so 0 rows were read", self._name)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self.close()
