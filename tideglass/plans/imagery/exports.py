"""Jobs that export the archive as images for viewing and for GIS tools."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery import composites, contrast, mosaics, previews
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF
from tideglass.sources.folders import Versions
from tideglass.sources.geotiff import export_geotiffs
from tideglass.sources.tables import read_table, read_tiles


def raster_previews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    longest_side: int = 32,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write a greyscale preview of every raster. Use ``longest_side=900`` for full-size scenes."""
    images = previews.build_grey_previews(
        read_tiles(spark, data_dir, archive_dir), longest_side
    )
    return (
        Versions(spark, resolve_output_dir(spark, output_dir, "previews"))
        .replace(images)
        .drop("levels")
    )


def false_colour_composites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Write every complete scene as false-colour image blocks and return a summary per image."""
    blocks = contrast.build_false_colour_blocks(
        read_tiles(spark, data_dir, archive_dir)
    )
    stored = Versions(
        spark, resolve_output_dir(spark, output_dir, "false_colour")
    ).replace(blocks)
    return contrast.summarize_false_colour(stored)


def three_band_composites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each download's bands as colour composite blocks and return a summary per image."""
    blocks = composites.build_composite_blocks(
        read_table(spark, data_dir, "download_blocks")
    )
    stored = Versions(
        spark, resolve_output_dir(spark, output_dir, "composites")
    ).replace(blocks)
    return composites.summarize_composites(stored)


def cloud_free_mosaics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write a cloud-free, gap-filled mosaic of each area's scenes and return its blocks."""
    blocks = materialize(
        mosaics.build_mosaic_blocks(read_tiles(spark, data_dir, archive_dir))
    )
    Versions(spark, resolve_output_dir(spark, output_dir, "mosaics")).replace(
        mosaics.mosaics_to_tiles(blocks, as_of)
    )
    return blocks.select(
        "aoi_id",
        "row_off",
        "col_off",
        "block_width",
        "grid_date",
        "red",
        "nir",
        "clear_counts",
    )


def geotiff_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_side: int = 4096,
    archive_dir: str | None = None,
) -> DataFrame:
    """Export every known area's rasters as GeoTIFFs by area and date, and return the file list."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    areas = read_table(spark, data_dir, "aoi")
    return export_geotiffs(
        tiles, areas, resolve_output_dir(spark, output_dir, "geotiffs"), sheet_side
    )
