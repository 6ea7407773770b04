"""Ledger of the event files processed by each load of a watched folder, with per-file record counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tideglass.operators.core.ranking import last_per_key
from tideglass.sources.listing import FILE_METADATA_COLUMNS
from tideglass.sources.schemas import to_ddl
from tideglass.sources.warehouse import EventWarehouse

LEDGER_SUBDIR = "ledger"
ENTRY_COLUMNS = {
    "load_no": "int",
    "file_path": "string",
    "aoi_id": "bigint",
    "readable": "boolean",
    "loaded": "bigint",
    "skipped": "bigint",
    "rejected": "bigint",
}
COLUMNS = {**ENTRY_COLUMNS, "folder": "string", **FILE_METADATA_COLUMNS}

_VERSION_LABEL = "-watch-"
_IDLE_LOADS_DIR = "_idle_loads"


@dataclass(frozen=True)
class LoadLedger:
    """Tracks processed files, storing each load's entries in the same warehouse version as its rows.

    Both are committed atomically, so a file is marked processed if and only if its events are loaded.
    """

    warehouse: EventWarehouse

    def read(self) -> DataFrame:
        """Read the ledger entries of all loads."""
        return self.warehouse.read_all(
            LEDGER_SUBDIR, to_ddl(COLUMNS), f"{_VERSION_LABEL}*"
        )

    def unopened(self, files: DataFrame, folder: str) -> DataFrame:
        """Filter a folder listing to files that are new or modified since they were last processed."""
        processed = (
            self.read()
            .filter(col("folder") == folder)
            .select("load_no", *FILE_METADATA_COLUMNS)
        )
        last_seen = last_per_key(processed, ["file_path"], ["load_no"])
        return files.join(last_seen, list(FILE_METADATA_COLUMNS), "left_anti")

    def next_load_no(self) -> int:
        """Return the next load number, starting at 1. Idle loads use up a number; failed loads don't."""
        markers = self.warehouse.find(f"v*/*{_VERSION_LABEL}*") + self.warehouse.find(
            f"{_IDLE_LOADS_DIR}/*"
        )
        return 1 + max(
            (int(marker.rpartition("-")[2]) for marker in markers), default=0
        )

    @staticmethod
    def label(load_no: int) -> str:
        """Return the label under which a load's version is published."""
        return f"{_VERSION_LABEL}{load_no}"

    def note_idle(self, load_no: int) -> None:
        """Record a load that processed no files, without adding a version for readers to scan."""
        self.warehouse.mark(f"{_IDLE_LOADS_DIR}/load-{load_no}")
