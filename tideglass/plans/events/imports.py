"""Import of events exported by other systems."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
    struct,
)

from tideglass.session import resolve_output_dir
from tideglass.sources.exports import ABSENT, read_exports
from tideglass.sources.folders import ROWS, Versions, store, store_with_totals
from tideglass.sources.schemas import ANOMALY_EVENTS, UNREADABLE

log = logging.getLogger(__name__)

TYPED_EVENT_COLUMNS = {
    name: "date" if name in ("date_old", "date_new") else data_type
    for name, data_type in ANOMALY_EVENTS.items()
    if name != "loaded_at"
}


def import_event_exports(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Import event exports into one table, normalizing column name case and data types.

    ``data_dir`` is the directory of exports. Missing columns and unparseable values become null,
    and ``bad_values`` counts the unparseable values in each row. The published version also
    contains per-column ``quality`` metrics and a list of ``bad_files``.
    """
    exports = read_exports(spark, data_dir, TYPED_EVENT_COLUMNS)
    table = Versions(spark, resolve_output_dir(spark, table_dir, "imported_events"))
    with table.publishing() as version_dir:
        events = store(exports.rows, f"{version_dir}/{ROWS}")
        quality = store(compute_column_quality(events), f"{version_dir}/quality")
        _, bad_file_totals = store_with_totals(
            exports.bad_files, f"{version_dir}/bad_files", files=count("*")
        )
    for column_stats in quality.filter(greatest(UNREADABLE, ABSENT) > 0).collect():
        log.warning(
            "Column %s: %d values are unreadable, and it is absent for %d rows",
            *column_stats,
        )
    if bad_file_totals["files"]:
        log.warning(
            "%d files aren't readable exports; see %s",
            bad_file_totals["files"],
            version_dir,
        )
    return events.select(*TYPED_EVENT_COLUMNS, size(UNREADABLE).alias("bad_values"))


def compute_column_quality(events: DataFrame) -> DataFrame:
    """For each column, count the rows where it was unparseable and those where it was missing."""
    issue_types = (UNREADABLE, ABSENT)
    column_stats = [
        struct(
            lit(name).alias("column"),
            *[
                count_if(array_contains(issue, name)).alias(issue)
                for issue in issue_types
            ],
        )
        for name in TYPED_EVENT_COLUMNS
    ]
    return events.agg(array(*column_stats).alias("columns")).select(inline("columns"))
