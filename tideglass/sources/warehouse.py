"""The warehouse table of change events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    xxhash64,
)

from tideglass.sources.folders import (
    ROWS,
    Folder,
    Versions,
    read_folders,
    store_with_totals,
)
from tideglass.sources.schemas import ANOMALY_EVENTS, to_ddl

MAX_PROBES = 4096

_HIGHEST_ID = "_HIGHEST_ID="
_BLOOM_FILTER_MARKER = "_BLOOM_FILTERS"

# Hash columns stored with each event, most selective first: the patch key, then the scene pair key.
_HASH_KEY_COLUMNS = {
    "patch_hash": ("aoi_id", "date_old", "date_new", "row_px", "col_px"),
    "pair_hash": ("aoi_id", "date_old", "date_new"),
}

# Filters are sized per row group, with an FPP so low that thousands of probes rarely give a false positive.
_BLOOM_FILTERS = {
    "parquet.block.row.count.limit": "131072",
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{
        f"parquet.{option}#{name}": value
        for name in _HASH_KEY_COLUMNS
        for option, value in (
            ("bloom.filter.enabled", "true"),
            ("bloom.filter.fpp", "1e-7"),
            ("bloom.filter.candidates.number", "8"),
            ("enable.dictionary", "false"),
        )
    },
}


class EventWarehouse(Versions):
    """An append-only table. Each load is committed atomically as one version."""

    def read(self) -> DataFrame:
        """Read all events with the ``anomaly_events`` schema."""
        return self.read_all(ROWS, to_ddl(ANOMALY_EVENTS))

    def probe(self, patches: DataFrame) -> DataFrame:
        """Return a superset of the stored events for these patches. Callers must verify each match.

        Patch hashes are checked against each row group's Parquet Bloom filter, so new patches need
        no row reads. Above ``MAX_PROBES`` patches, scene pair hashes are used instead. If those also
        exceed the limit, this falls back to a full scan, which is more efficient for a bulk load.
        """
        indexed_versions = {
            marker.split("/")[0] for marker in self.find(f"v*/{_BLOOM_FILTER_MARKER}")
        }
        indexed_paths = []
        unindexed_paths = []
        schema = to_ddl(ANOMALY_EVENTS)
        for version in self.published():
            (
                indexed_paths
                if self.name_of(version) in indexed_versions
                else unindexed_paths
            ).append(f"{version}/{ROWS}")
        for name, hash_expr in _build_hash_columns().items():
            probes = patches.select(hash_expr).distinct().take(MAX_PROBES + 1)
            if len(probes) <= MAX_PROBES:
                predicate = f"{name} IN ({', '.join(f'{probe}L' for (probe,) in probes) or 'NULL'})"
                candidates = read_folders(
                    self.spark, indexed_paths, f"{schema}, {name} bigint"
                ).filter(predicate)
                return candidates.drop(name).union(
                    read_folders(self.spark, unindexed_paths, schema)
                )
        return self.read()

    def create_if_missing(self, events: DataFrame) -> None:
        """Initialize the table with a copy of ``events`` if it doesn't exist yet."""
        if self.is_empty():
            with self.publishing() as version:
                self._store(events.select(*ANOMALY_EVENTS), version, 0)

    def add(self, events: DataFrame, version: str) -> DataFrame:
        """Write events to a version that is being published, assigning new ids and a load timestamp."""
        max_id = self._highest_id()
        generated_columns = {
            "id": monotonically_increasing_id() + (max_id + 1),
            "loaded_at": current_timestamp(),
        }
        return self._store(events.withColumns(generated_columns), version, max_id)

    def _store(self, events: DataFrame, version: str, highest: int) -> DataFrame:
        """Write events sorted by date to enable data skipping, and record the maximum id in a marker."""
        sorted_events = events.withColumns(_build_hash_columns()).sortWithinPartitions(
            "date_new", "aoi_id"
        )
        stored, totals = store_with_totals(
            sorted_events, f"{version}/{ROWS}", _BLOOM_FILTERS, highest=F.max("id")
        )
        for marker in (
            _BLOOM_FILTER_MARKER,
            f"{_HIGHEST_ID}{max(highest, totals['highest'])}",
        ):
            Folder(self.spark, f"{version}/{marker}").create()
        return stored.drop(*_HASH_KEY_COLUMNS)

    def _highest_id(self) -> int:
        """Return the maximum id from the latest version's marker, or scan the table if it is missing."""
        markers = self.find(f"{self.name_of(self.latest())}/{_HIGHEST_ID}*")
        if markers:
            return int(markers[0].rpartition("=")[2])
        return self.read().agg(F.max("id")).first()[0] or 0


def _build_hash_columns() -> dict[str, Column]:
    return {
        name: xxhash64(
            *[col(column).cast(ANOMALY_EVENTS[column]) for column in columns]
        )
        for name, columns in _HASH_KEY_COLUMNS.items()
    }
