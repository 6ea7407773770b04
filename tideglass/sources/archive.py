"""Versioned archive of processed rasters."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    format_string,
    isnull,
    lit,
    size,
    when,
)

from tideglass.functions.times import parse_compact_date
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.imagery.scenes import RASTER_KEYS
from tideglass.sources.folders import Folder, Versions, store_with_totals
from tideglass.sources.schemas import BAND_TILES, to_ddl, create_empty_df

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("scene_date", "band", "upload")
_BLOCKS_SCHEMA = to_ddl({**BAND_TILES, "pixel_count": "int", "upload": "string"})
_RECEIPTS_SCHEMA = (
    "aoi_id bigint, scene_date string, band string, upload string, failure string"
)


class TileArchive(Folder):
    """Raster blocks partitioned by scene date, band and upload, with an upload receipt per raster.

    To replace a raster, upload it again: readers use its latest successful receipt. Each upload
    therefore writes only its own data, never modifies other rasters, and commits atomically.
    """

    @property
    def _uploads(self) -> Versions:
        return Versions(self.spark, f"{self.path}/_uploads")

    def is_empty(self) -> bool:
        """Return True if no upload has been committed."""
        return self._uploads.is_empty()

    def upload(self, tiles: DataFrame, scene_date: str | None = None) -> DataFrame:
        """Write rasters, optionally filtered by ``scene_date``, and return their receipts.

        A raster that fails validation gets a ``failure`` on its receipt and is skipped by ``read``.
        """
        if scene_date:
            tiles = tiles.filter(col("scene_date") == scene_date)
        with self._uploads.publishing() as version_dir:
            upload_id = Versions.name_of(version_dir)
            self._write_blocks(tiles, upload_id)
            receipts = _check(
                self._blocks(scene_date).filter(col("upload") == upload_id)
            )
            count_exprs = {"failed": count("failure"), "rasters": count("*")}
            receipts, totals = store_with_totals(
                receipts, f"{version_dir}/receipts", **count_exprs
            )
        level = logging.WARNING if totals["failed"] else logging.INFO
        log.log(
            level,
            "%d of %d rasters failed; receipts are in %s",
            *totals.values(),
            version_dir,
        )
        return receipts

    def read(self, scene_date: str | None = None, band: str | None = None) -> DataFrame:
        """Read current rasters in the ``band_tiles`` schema, pruning by date and band if given."""
        blocks, receipts = self._blocks(scene_date), self._uploads.read_all(
            "receipts", _RECEIPTS_SCHEMA
        )
        for column, value in (("scene_date", scene_date), ("band", band)):
            if value:
                blocks, receipts = (
                    df.filter(col(column) == value) for df in (blocks, receipts)
                )
        latest_uploads = (
            receipts.filter(isnull("failure"))
            .groupBy(*RASTER_KEYS)
            .agg(F.max("upload").alias("upload"))
        )
        return lookup_join(
            blocks, latest_uploads, latest_uploads.columns, "left_semi"
        ).select(*BAND_TILES)

    def added_since_start(self) -> DataFrame:
        """Return the distinct keys of rasters successfully uploaded after the initial load."""
        first_upload_id = Versions.name_of(self._uploads.published()[0])
        receipts = self._uploads.read_all("receipts", _RECEIPTS_SCHEMA)
        return (
            receipts.filter(isnull("failure") & (col("upload") > first_upload_id))
            .select(*RASTER_KEYS)
            .distinct()
        )

    def read_last_upload(self) -> DataFrame:
        """Read the blocks written by the latest upload."""
        upload_id = Versions.name_of(self._uploads.latest())
        return self._blocks(None).filter(col("upload") == upload_id).select(*BAND_TILES)

    def _write_blocks(self, tiles: DataFrame, upload_id: str) -> None:
        (
            tiles.select(*BAND_TILES)
            .withColumns({"pixel_count": size("pixels"), "upload": lit(upload_id)})
            .hint("rebalance", *_PARTITION_COLUMNS)
            .sortWithinPartitions(*_PARTITION_COLUMNS, "aoi_id", "row_off", "col_off")
            .write.partitionBy(*_PARTITION_COLUMNS)
            .parquet(self.path, mode="append")
        )

    def _blocks(self, scene_date: str | None) -> DataFrame:
        subdir = f"scene_date={scene_date}" if scene_date else "."
        if not self.holds(subdir):
            return create_empty_df(self.spark, _BLOCKS_SCHEMA)
        return (
            self.spark.read.schema(_BLOCKS_SCHEMA)
            .option("basePath", self.path)
            .parquet(f"{self.path}/{subdir}")
        )


def _check(blocks: DataFrame) -> DataFrame:
    expected_pixels = F.max(col("height").cast("bigint") * col("width"))
    is_complete = (F.sum("pixel_count") == expected_pixels) & (
        count_distinct("row_off", "col_off") == count("*")
    )
    failure = when(parse_compact_date("scene_date").isNull(), "bad_date").when(
        ~is_complete.eqNullSafe(True), "blocks_missing_or_repeated"
    )
    return blocks.groupBy(*RASTER_KEYS, "upload").agg(failure.alias("failure"))


def object_key(suffix: Column) -> Column:
    """Build a raster's object key, inserting ``suffix`` before the file extension."""
    return format_string(
        "%1$s/%2$s_%1$s_%3$s%4$s.tif", "scene_date", "aoi_name", "band", suffix
    )


def build_raster_inventory(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the object key, grid, pixel count and pixel sum for each raster in a known area."""
    grid_columns = ["height", "width", "x0", "y0", "dx", "dy"]
    block_sum = aggregate("pixels", lit(0).cast("bigint"), lambda acc, x: acc + x)
    raster_stats = tiles.groupBy(*RASTER_KEYS, *grid_columns).agg(
        F.sum(size("pixels")).alias("pixel_count"), F.sum(block_sum).alias("pixel_sum")
    )
    return raster_stats.join(areas.select("aoi_id", "aoi_name"), "aoi_id").select(
        *RASTER_KEYS,
        object_key(lit("")).alias("object_key"),
        *grid_columns,
        "pixel_count",
        "pixel_sum",
    )
