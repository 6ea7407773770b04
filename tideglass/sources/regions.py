"""The geographic scope of a query, with spatial pruning of ping reads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideglass.functions.geo import BBOX_COLUMNS, circle_bbox
from tideglass.functions.geodesic import MIN_GEODESIC_RATIO
from tideglass.operators.core.places import key_ranges
from tideglass.sources.tables import read_table, read_tables
from tideglass.sources.track_store import TrackStore

TRACK_TABLES = ("vessel_tracks", "aircraft_tracks")


@dataclass(frozen=True)
class Region:
    """The areas of interest selected by ``aoi_ids``, or all areas if none are given.

    If ``store_dir`` is set, pings are read from that track store instead of the track tables, and
    files and pages outside the region are skipped. Results are identical if the store is up to date.
    """

    aoi_ids: tuple[int, ...] = ()
    store_dir: str | None = None

    def areas(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the region's rows from ``aoi``. Unknown ids are ignored."""
        areas = read_table(spark, data_dir, "aoi")
        return (
            areas.filter(col("aoi_id").isin(*self.aoi_ids)) if self.aoi_ids else areas
        )

    def pings_in(
        self,
        data_dir: str,
        tables: Sequence[str],
        bboxes: DataFrame,
        since: datetime | None = None,
    ) -> list[DataFrame]:
        """For each track table, read a superset of the pings within ``bboxes`` from ``since`` on."""
        spark = bboxes.sparkSession
        if not self.store_dir:
            return read_tables(spark, data_dir, *tables)
        store = TrackStore(spark, self.store_dir)
        if store.is_empty():
            raise FileNotFoundError(f"No pings have been stored under {self.store_dir}")
        pings_by_table = dict(
            zip(
                TRACK_TABLES,
                store.read(key_ranges(bboxes.select(*BBOX_COLUMNS)), since),
            )
        )
        return [pings_by_table[name] for name in tables]

    def pings_around(
        self,
        data_dir: str,
        tables: Sequence[str],
        centres: DataFrame,
        radius_km: float,
        since: datetime | None = None,
    ) -> list[DataFrame]:
        """Call :meth:`pings_in` for circles around each ``lat``/``lon``, on a sphere or ellipsoid."""
        bbox = circle_bbox("lat", "lon", radius_km / MIN_GEODESIC_RATIO)
        return self.pings_in(data_dir, tables, centres.select(*bbox), since)
