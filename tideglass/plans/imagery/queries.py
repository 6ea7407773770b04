"""Queries over imagery downloads and rasters.

Rasters are read from the tile archive at ``archive_dir``, or from ``band_tiles`` if it is unset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideglass.operators.imagery import (
    alignment,
    catalog,
    change,
    contrast,
    land_cover,
    listing,
    network,
    quality,
    regions,
    scenes,
    vegetation,
)
from tideglass.settings import ChangeRule
from tideglass.sources.tables import read_table, read_tables, read_tiles


def download_band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band images to process from each area's latest download, with scene dates."""
    members = catalog.list_archive_members(
        read_table(spark, data_dir, "download_blocks")
    )
    return catalog.select_band_members(members).select(
        "aoi_id",
        "band",
        "scene_date",
        "download_id",
        "member_no",
        "member_name",
        "epsg",
        "pixel_m",
    )


def raster_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raster files in the imagery directories."""
    return listing.list_raster_files(read_table(spark, data_dir, "imagery_files")).drop(
        "named_dates"
    )


def before_after_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after raster files to display for each compared date pair."""
    return listing.select_before_after_files(
        *read_tables(spark, data_dir, "imagery_files", "anomaly_events")
    )


def scene_date_pairs(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return each area's archived dates and whether its two latest scenes are comparable."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    areas = read_table(spark, data_dir, "aoi")
    return scenes.get_pair_status_by_area(scenes.get_latest_pairs(tiles), areas)


def ndvi_rasters(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compute the NDVI raster for every complete scene."""
    return vegetation.compute_ndvi_blocks(read_tiles(spark, data_dir, archive_dir))


def aoi_ndvi_series(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compute the NDVI time series within each area's polygon."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    return vegetation.compute_ndvi_series(tiles, read_table(spark, data_dir, "aoi"))


def ndvi_grid_alignment(
    spark: SparkSession,
    data_dir: str,
    date_pair: tuple[str, str] | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Resample the newer NDVI raster onto the older grid where their dimensions differ."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    return alignment.align_ndvi(
        tiles, scenes.filter_comparable_pairs(scenes.get_latest_pairs(tiles, date_pair))
    )


def cloud_screened_change(
    spark: SparkSession,
    data_dir: str,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Classify each changed patch as real change or a false positive from cloud or nodata."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    ready_pairs = scenes.get_latest_pairs(tiles, rule.date_pair).filter(
        col("status") == "ready"
    )
    blocks = alignment.compare_scenes(
        tiles, scenes.filter_comparable_pairs(ready_pairs), ["deltas", "clear"]
    )
    return change.screen_for_cloud(blocks, rule)


def change_regions(
    spark: SparkSession,
    data_dir: str,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Find connected components of changed pixels across patch and block boundaries."""
    blocks = alignment.compute_latest_deltas(
        read_tiles(spark, data_dir, archive_dir), rule.date_pair
    )
    return regions.find_changed_regions(blocks, rule.threshold)


def patch_training_set(
    spark: SparkSession,
    data_dir: str,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Build a training set of labelled change patches, with class counts."""
    return change.build_training_set(
        alignment.compute_latest_deltas(
            read_tiles(spark, data_dir, archive_dir), rule.date_pair
        ),
        rule,
    )


def patch_network_scores(
    spark: SparkSession,
    data_dir: str,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Score every patch with the saved CNN, including patches not flagged as changed."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    weights = read_table(spark, data_dir, "model_weights")
    patches = change.patch_deltas(
        alignment.compute_latest_deltas(tiles, rule.date_pair), rule.patch_size
    )
    scored = network.with_network_score(
        patches, network.load_network(weights), rule.patch_size
    )
    return scored.select(*change.PATCH_KEYS, "mean_delta", "cnn_score")


def patch_quality_diagnostics(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Check each event's before and after patches for nodata, cloud and raster edge proximity."""
    events = read_table(spark, data_dir, "anomaly_events")
    return quality.compute_patch_quality(
        events, read_tiles(spark, data_dir, archive_dir)
    )


def event_patch_crops(
    spark: SparkSession,
    data_dir: str,
    longest_side: int = quality.CROP_SIDE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Return each event's before and after patches as contrast-stretched greyscale pixel rows."""
    events = read_table(spark, data_dir, "anomaly_events")
    return quality.build_patch_crop_rows(
        events, read_tiles(spark, data_dir, archive_dir), longest_side
    )


def approx_stretch_limits(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Compute contrast stretch limits per area and band across all dates."""
    return contrast.compute_shared_stretch_limits(
        read_tiles(spark, data_dir, archive_dir)
    )


def land_cover_clusters(
    spark: SparkSession, data_dir: str, classes: int = 4, archive_dir: str | None = None
) -> DataFrame:
    """Cluster all pixels into land cover classes and count the pixels per class in each scene."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    return land_cover.count_pixels_by_class(
        tiles, land_cover.fit_cluster_centres(tiles, classes)
    )
