"""Streaming ingestion from feeds into topics and track tables. Bad messages never fail a job."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, shiftleft

from tideglass.operators.core.rejects import REJECT_REASON, filter_accepted, rejected
from tideglass.operators.core.spatial import split_by_boxes
from tideglass.operators.core.staging import observe_totals
from tideglass.operators.feeds.records import TrackKind, conform_to_schema
from tideglass.sources.folders import Folder
from tideglass.sources.tables import TriggerConfig
from tideglass.sources.topics import TOPIC_FORMAT
from tideglass.streaming.progress import OffsetCommitLog
from tideglass.streaming.running import Job, start
from tideglass.streaming.sinks import AppendTable, schema_of

log = logging.getLogger(__name__)

AreaReader = Callable[[SparkSession], DataFrame]

# Columns that identify a record's source: a feed message, or a topic partition and offset.
_LINEAGE_COLUMNS = ("message_id", "state_no", "partition_no", "record_offset")
_MINOR_ID_BITS = 20


def _get_lineage_columns(records: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in records.columns]


def _derive_ping_id(lineage_columns: list[str]) -> Column:
    """Derive a deterministic ID from the lineage columns, so a replay produces the same ID."""
    if len(lineage_columns) == 1:
        return col(lineage_columns[0])
    major, minor = (
        lineage_columns
        if "message_id" in lineage_columns
        else reversed(lineage_columns)
    )
    return shiftleft(major, _MINOR_ID_BITS).bitwiseXOR(col(minor))


def _ingest(
    records: DataFrame,
    table: AppendTable,
    reject_dir: str,
    trigger: TriggerConfig,
    areas: AreaReader | None = None,
    progress: OffsetCommitLog | None = None,
) -> Job:
    """Append accepted records to ``table`` and quarantine the rest with their payload."""
    reject_columns = [
        *_get_lineage_columns(records),
        "received_at",
        "payload",
        REJECT_REASON,
    ]
    reject_table = AppendTable(reject_dir, schema_of(records.select(*reject_columns)))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Downstream queries track files by name, so a completed batch must not be rewritten.
        commit_markers = Folder(batch.sparkSession, f"{table.path}/_finished")
        if commit_markers.holds(str(batch_id)):
            return
        parsed = batch.persist()
        try:
            valid, invalid = filter_accepted(parsed), rejected(parsed)
            if areas:
                valid, outside = split_by_boxes(valid, areas(batch.sparkSession))
                invalid = invalid.unionByName(
                    outside.withColumn(REJECT_REASON, lit("outside_areas"))
                )
            valid, get_totals = observe_totals(valid, records=count("*"))
            reject_table.append(invalid, batch_id)
            table.append(valid, batch_id)
            if progress:
                progress.commit(parsed, batch_id)
            commit_markers.mark(str(batch_id))
        finally:
            parsed.unpersist()
        log.info(
            "Batch %d: published %d records to %s",
            batch_id,
            get_totals()["records"],
            table.path,
        )

    return start(records, process_batch, table, trigger)


def publish(
    records: DataFrame,
    topic_dir: str,
    reject_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> Job:
    """Append each accepted record of a parsed feed to a topic directory as one line of JSON."""
    schema = schema_of(records.drop("payload", REJECT_REASON))
    return _ingest(
        records,
        AppendTable(topic_dir, schema, options=TOPIC_FORMAT),
        reject_dir,
        trigger,
    )


def store_tracks(
    records: DataFrame,
    kind: TrackKind,
    table_dir: str,
    reject_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
    areas: AreaReader | None = None,
    progress: OffsetCommitLog | None = None,
) -> Job:
    """Append the valid records of a parsed feed or topic to a track table.

    If ``areas`` is given, only records inside an area's bounding box are stored. It is called for
    every batch so that new areas take effect. Every input record is either stored or rejected.
    Offsets are committed to ``progress`` once both outputs of a batch are written.
    """
    lineage_columns = _get_lineage_columns(records)
    conformed = conform_to_schema(records, kind).withColumns(
        {"id": _derive_ping_id(lineage_columns), "created_at": current_timestamp()}
    )
    table = AppendTable(
        table_dir, schema_of(conformed.select(*lineage_columns, *kind.table))
    )
    return _ingest(conformed, table, reject_dir, trigger, areas, progress)
