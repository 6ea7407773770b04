"""Spatially partitioned track tables, so that a regional query can skip data outside its region.

Pings are sorted along a Hilbert curve. A query lists only the region partitions that it overlaps,
and Parquet statistics then prune row groups and pages within their files. The folders are plain
Parquet, so any other reader can use them as well.

Each appended version records its id range and latest timestamp, so neither appending new pings nor
querying the last few hours reads older versions, however much history is stored. Small versions from
the same day are compacted into a new one, which records the versions that it replaces.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tideglass.functions.times import DAY, epoch_micros, micros
from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.places import (
    PLACE,
    cell_number,
    cell_range,
    with_hilbert_key,
)
from tideglass.operators.core.ranges import Range, in_ranges
from tideglass.operators.core.staging import materialize_with_size
from tideglass.sources.folders import Folder, Versions, read_folders
from tideglass.sources.schemas import AIRCRAFT_TRACKS, VESSEL_TRACKS, Columns, to_ddl

PINGS_PER_REGION = 20_000_000

_HOLDS, _REPLACES = "_HOLDS_", "_REPLACES_"
_WORTH_MERGING = 8
_PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.row.count.limit": 500}


class PingStats(NamedTuple):
    """Row count, id range and latest timestamp (in epoch microseconds) of a set of pings."""

    pings: int
    first_id: int
    last_id: int
    latest: int


@dataclass(frozen=True)
class SpatialTrackTable(Versions):
    """A table of pings for one asset kind. Each append is committed atomically as one version."""

    columns: Columns

    def add(self, pings: DataFrame) -> int:
        """Append the pings whose id isn't already stored, and return the number appended."""
        new_stats = _compute_ping_stats(pings)
        overlapping = [
            version
            for version, stats in self.extents().items()
            if stats.first_id <= new_stats.last_id
            and new_stats.first_id <= stats.last_id
        ]
        if overlapping:
            existing_ids = self._read(overlapping).select("id")
            new_pings = pings.select("id", "received_at").join(
                existing_ids, "id", "left_anti"
            )
            new_pings, size_bytes = materialize_with_size(new_pings)
            pings = size_aware_join(
                pings,
                new_pings.select("id"),
                size_bytes,
                ["id"],
                "semi",
                identifying=True,
            )
            new_stats = _compute_ping_stats(new_pings)
        if new_stats.pings:
            self._write(with_hilbert_key(pings.select(*self.columns)), new_stats)
        return new_stats.pings

    def extents(self) -> dict[str, PingStats]:
        """Return the stats of each active version, keyed by version name, without opening any file."""
        stats_markers, replacements = self._notes(_HOLDS, _REPLACES)
        replaced = {old for _, old in replacements}
        return {
            version: PingStats(*map(int, encoded_stats.split("_")))
            for version, encoded_stats in stats_markers
            if version not in replaced
        }

    def compact(self) -> int:
        """Compact small versions that end on the same UTC day, and return the number compacted.

        Compaction at least doubles the size of the version containing a ping, so both the versions
        per day and the write amplification grow only logarithmically with the day's ping count.
        """
        stats_by_version = self.extents()
        sizes_by_day = defaultdict(dict)
        for version, stats in stats_by_version.items():
            sizes_by_day[stats.latest // micros(DAY)][version] = stats.pings
        groups = [
            group
            for group in map(_select_compaction_candidates, sizes_by_day.values())
            if len(group) >= _WORTH_MERGING
        ]
        for versions in groups:
            counts, first_ids, last_ids, end_times = zip(
                *map(stats_by_version.get, versions)
            )
            merged_stats = PingStats(
                sum(counts), min(first_ids), max(last_ids), max(end_times)
            )
            (replacements,) = self._notes(_REPLACES)
            previously_replaced = [
                old for version, old in replacements if version in versions
            ]
            self._write(
                self._read(versions), merged_stats, [*versions, *previously_replaced]
            )
        return sum(map(len, groups))

    def superseded(self) -> list[str]:
        """Return the paths of versions replaced by compaction. They may be expired in any order."""
        stats_markers, replacements = self._notes(_HOLDS, _REPLACES)
        replaced = {old for _, old in replacements}
        return [
            f"{self.path}/{version}"
            for version, _ in stats_markers
            if version in replaced
        ]

    def count(self) -> int:
        """Return the number of stored pings."""
        return sum(stats.pings for stats in self.extents().values())

    def read(
        self, ranges: Sequence[Range] | None = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the pings whose Hilbert key is in one of the sorted ``ranges``, or all pings if None.

        Versions that end before ``since`` are skipped. Rows in the remaining versions are not
        filtered by time.
        """
        start = -math.inf if since is None else epoch_micros(since)
        recent_versions = [
            version
            for version, stats in self.extents().items()
            if stats.latest >= start
        ]
        return self._read(recent_versions, ranges).drop(PLACE)

    def coverage(self, level: int) -> DataFrame:
        """Return the ping count, bounding box and time range per cell, on a grid of 4^``level`` cells.

        Cells are numbered along the Hilbert curve. Invalid positions are assigned to cell -1.
        """
        pings = self._read(list(self.extents()))
        return pings.groupBy(cell_number(PLACE, level).alias("cell")).agg(
            F.count("*").alias("pings"),
            *(F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat")),
            *(F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon")),
            *(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
            ),
        )

    def _notes(self, *prefixes: str) -> list[list[list[str]]]:
        """For each marker prefix, return ``[version, value]`` pairs from currently published versions."""
        published = set(map(self.name_of, self.published()))
        marker_groups = (
            [path.split(f"/{prefix}") for path in self.find(f"v*/{prefix}*")]
            for prefix in prefixes
        )
        return [
            [marker for marker in markers if marker[0] in published]
            for markers in marker_groups
        ]

    def _read(
        self, versions: Sequence[str], ranges: Sequence[Range] | None = None
    ) -> DataFrame:
        def overlaps_ranges(region: str) -> bool:
            first, last = cell_range(
                *(int(part.split("=")[1]) for part in region.split("/")[-2:])
            )
            return ranges is None or any(
                low <= last and first <= high for low, high in ranges
            )

        regions = (
            path for name in versions for path in self.find(f"{name}/level=*/region=*")
        )
        folders = [
            f"{self.path}/{region}" for region in regions if overlaps_ranges(region)
        ]
        df = read_folders(
            self.spark, folders, f"{to_ddl(self.columns)}, {PLACE} bigint"
        )
        return df if ranges is None else df.filter(in_ranges(col(PLACE), ranges))

    def _write(
        self, keyed_pings: DataFrame, stats: PingStats, replaced: Iterable[str] = ()
    ) -> None:
        """Publish a version. Including the id in the range sort splits even one hot key across files."""
        level = max(1, math.ceil(math.log(stats.pings / PINGS_PER_REGION, 4)))
        keyed_pings = keyed_pings.withColumn("region", cell_number(PLACE, level))
        markers = [
            _HOLDS + "_".join(map(str, stats)),
            *(_REPLACES + old for old in replaced),
        ]
        with self.publishing() as version:
            writer = keyed_pings.orderBy("region", PLACE, "id").write.options(
                **_PARQUET_OPTIONS
            )
            writer.parquet(f"{version}/level={level}", partitionBy="region")
            for marker in markers:
                Folder(self.spark, f"{version}/{marker}").create()


def _select_compaction_candidates(sizes: Mapping[str, int]) -> list[str]:
    """Select as many of the smallest versions as possible, with none exceeding half their total size."""
    sorted_versions = sorted(sizes, key=sizes.get)
    running_totals = zip(sorted_versions, accumulate(map(sizes.get, sorted_versions)))
    balanced_counts = (
        count
        for count, (largest, total) in enumerate(running_totals, 1)
        if 2 * sizes[largest] <= total
    )
    return sorted_versions[: max(balanced_counts, default=0)]


def _compute_ping_stats(pings: DataFrame) -> PingStats:
    stats_df = pings.agg(
        F.count("*"), F.min("id"), F.max("id"), unix_micros(F.max("received_at"))
    )
    return PingStats(*(value or 0 for value in stats_df.first()))


class TrackStore:
    """The vessel and aircraft track tables, stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.vessels = SpatialTrackTable(spark, f"{path}/vessels", VESSEL_TRACKS)
        self.aircraft = SpatialTrackTable(spark, f"{path}/aircraft", AIRCRAFT_TRACKS)

    def read(
        self, ranges: Sequence[Range] | None = None, since: datetime | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the vessel and aircraft pings. See :meth:`SpatialTrackTable.read`."""
        return self.vessels.read(ranges, since), self.aircraft.read(ranges, since)

    def is_empty(self) -> bool:
        """Return whether both track tables are empty."""
        return self.vessels.is_empty() and self.aircraft.is_empty()

    def coverage(self, level: int = 8) -> DataFrame:
        """Return spatial and temporal coverage per ``kind``. See :meth:`SpatialTrackTable.coverage`."""
        vessels, aircraft = (
            table.coverage(level).select(lit(kind).alias("kind"), "*")
            for kind, table in (("vessel", self.vessels), ("aircraft", self.aircraft))
        )
        return vessels.union(aircraft)

    def share_read(self, ranges: Sequence[Range]) -> float:
        """Return the fraction of all pings that Parquet decodes for these ranges, from scan metrics."""
        num_scanned = sum(
            count_scanned_rows(pings.select("id")) for pings in self.read(ranges)
        )
        return num_scanned / max(self.vessels.count() + self.aircraft.count(), 1)


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows output by its scans."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )
