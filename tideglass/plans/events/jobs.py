"""Jobs that load event files into a warehouse table.

Jobs read the files under ``event_dir``, falling back to those listed in ``imagery_files`` if it is
not given. A table that doesn't exist yet is initialized from ``anomaly_events``. Each load writes
its rejected records to ``rejects`` in the table version that it publishes.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, isnull, lit

from tideglass.functions.times import as_utc
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.merging import init_merge_target, is_upserted, merge_newer
from tideglass.operators.core.ranking import last_per_key
from tideglass.operators.core.rejects import (
    filter_accepted,
    with_reject_reason,
    rejected,
)
from tideglass.operators.core.staging import materialize, materialize_with_count, spread
from tideglass.operators.events import loading
from tideglass.operators.events.loading import (
    EVENT_COLUMNS,
    FILE_ORDER,
    OUTCOMES,
    PATCH_KEY,
)
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF
from tideglass.sources import ledger
from tideglass.sources.event_files import (
    list_event_files,
    read_event_files,
    with_aoi_id,
)
from tideglass.sources.folders import (
    ROWS,
    Folder,
    Versions,
    report,
    store,
    store_with_totals,
)
from tideglass.sources.listing import with_file_text
from tideglass.sources.tables import read_table
from tideglass.sources.warehouse import EventWarehouse

log = logging.getLogger(__name__)


def _load_event_files(
    spark: SparkSession, data_dir: str, event_dir: str | None
) -> DataFrame:
    if event_dir:
        listing = read_event_files(spark, event_dir, read_table(spark, data_dir, "aoi"))
    else:
        listing = read_table(spark, data_dir, "imagery_files")
    return materialize(loading.parse_event_files(listing))


def _open_warehouse(
    spark: SparkSession, data_dir: str, table_dir: str | None
) -> EventWarehouse:
    warehouse = EventWarehouse(
        spark, resolve_output_dir(spark, table_dir, "anomaly_events")
    )
    warehouse.create_if_missing(_read_initial_events(spark, data_dir))
    return warehouse


def _read_initial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomaly_events", missing_ok=True)


def _load(warehouse: EventWarehouse, parsed: DataFrame, version_dir: str) -> DataFrame:
    events = filter_accepted(parsed)
    store(rejected(parsed), f"{version_dir}/rejects")
    return warehouse.add(
        loading.find_new_events(events, warehouse.probe(events)), version_dir
    )


def _store_counts(counts: DataFrame, path: str) -> DataFrame:
    stored, totals = store_with_totals(
        counts, path, **{name: F.sum(name) for name in OUTCOMES}
    )
    log.info(
        "Loaded %d events, skipped %d and rejected %d; see %s", *totals.values(), path
    )
    return stored


def anomaly_event_load(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    event_dir: str | None = None,
) -> DataFrame:
    """Load event files, skipping patches already in the table, and return the inserted rows.

    The published version includes per-file ``counts`` of loaded and skipped events.
    """
    warehouse = _open_warehouse(spark, data_dir, table_dir)
    parsed = _load_event_files(spark, data_dir, event_dir)
    with warehouse.publishing() as version_dir:
        loaded = _load(warehouse, parsed, version_dir)
        _store_counts(loading.load_counts(parsed, loaded), f"{version_dir}/counts")
    return loaded.select(*EVENT_COLUMNS)


def load_changed_event_files(
    spark: SparkSession, data_dir: str, event_dir: str, table_dir: str
) -> DataFrame:
    """Load event files created or modified since the last load and return their ledger entries.

    This is the incremental form of ``anomaly_event_load``. The table's ledger tracks files by path,
    modification time and size, so an unchanged file is never read again.
    """
    warehouse = _open_warehouse(spark, data_dir, table_dir)
    source_uri = Folder(spark, event_dir).uri()
    load_ledger = ledger.LoadLedger(warehouse)
    areas = read_table(spark, data_dir, "aoi", missing_ok=True)
    load_no = load_ledger.next_load_no()
    changed_files = with_aoi_id(
        load_ledger.unopened(list_event_files(spark, event_dir), source_uri), areas
    )
    changed_files, file_count = materialize_with_count(
        spread(changed_files, "file_path")
    )
    log.info("Load %d opens %d files under %s", load_no, file_count, event_dir)
    if file_count:
        parsed = materialize(
            loading.parse_event_files(with_file_text(changed_files, event_dir))
        )
        with warehouse.publishing(load_ledger.label(load_no)) as version_dir:
            entries = loading.element_counts(
                changed_files, parsed, _load(warehouse, parsed, version_dir)
            )
            entries = entries.withColumns(
                {"load_no": lit(load_no), "folder": lit(source_uri)}
            )
            _store_counts(
                entries.select(*ledger.COLUMNS), f"{version_dir}/{ledger.LEDGER_SUBDIR}"
            )
    else:
        load_ledger.note_idle(load_no)
    return (
        load_ledger.read()
        .filter(col("load_no") == load_no)
        .select(*ledger.ENTRY_COLUMNS)
    )


def stored_patch_probe(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    event_dir: str | None = None,
) -> DataFrame:
    """Check whether each patch in the event files exists in the table, without loading any."""
    warehouse = _open_warehouse(spark, data_dir, table_dir)
    patches = filter_accepted(_load_event_files(spark, data_dir, event_dir))
    return loading.lookup_stored_patches(patches, warehouse.probe(patches))


def anomaly_event_daily_append(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    event_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append the events from all files without deduplication, once per ``as_of`` date.

    Returns that day's rows, with ``copies`` counting the rows now in the table for the same patch.
    A persistent table requires ``as_of``, the only way to tell the next day's run from a retry.
    """
    if table_dir and not as_of:
        raise ValueError(
            "Give as_of, the time of this run, to append to a lasting table"
        )
    as_of = as_of or DEFAULT_AS_OF
    warehouse = _open_warehouse(spark, data_dir, table_dir)
    label = f"-daily-{as_utc(as_of):%Y%m%d}"
    if warehouse.published(label):
        log.warning("The events of %s have been appended already", as_utc(as_of).date())
    else:
        parsed = _load_event_files(spark, data_dir, event_dir)
        with warehouse.publishing(label) as version_dir:
            added = warehouse.add(filter_accepted(parsed), version_dir)
            store(rejected(parsed), f"{version_dir}/rejects")
        log.info("Appended %d events as %s", added.count(), version_dir)
    appended = spark.read.parquet(f"{warehouse.published(label)[0]}/{ROWS}")
    patch_counts = warehouse.read().groupBy(*PATCH_KEY).agg(count("*").alias("copies"))
    return lookup_join(appended, patch_counts, PATCH_KEY).select(
        *FILE_ORDER, *EVENT_COLUMNS, "copies"
    )


def rescored_event_merge(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    event_dir: str | None = None,
) -> DataFrame:
    """Upsert event files into a table with one row per patch, keeping the latest scores.

    The table is left unchanged if there is nothing to insert or update. Rejected records are
    written to its ``_rejects`` subdirectory.
    """

    def get_latest_per_patch(events: DataFrame, *tiebreakers: str) -> DataFrame:
        order_by = ["detected_at", *tiebreakers]
        return last_per_key(filter_accepted(events), PATCH_KEY, order_by).select(
            *EVENT_COLUMNS
        )

    has_null_key = array_contains(array(*map(isnull, PATCH_KEY)), True)
    initial = with_reject_reason(
        _read_initial_events(spark, data_dir), {"null_in_key": has_null_key}
    )
    parsed = _load_event_files(spark, data_dir, event_dir)
    table = Versions(spark, resolve_output_dir(spark, table_dir, "patch_scores"))
    target = table.latest_or_start(
        init_merge_target(get_latest_per_patch(initial, "id"))
    )
    rejects = rejected(parsed).unionByName(rejected(initial), allowMissingColumns=True)
    report(rejects, f"{table.path}/_rejects", "Rejected files and rows")
    merged = merge_newer(
        target, get_latest_per_patch(parsed, *FILE_ORDER), PATCH_KEY, "detected_at"
    )
    return table.replace_if_any(merged, is_upserted())
