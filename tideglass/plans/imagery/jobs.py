"""Standalone imagery jobs.

Jobs that compare scenes read the tile archive at ``archive_dir``, or ``band_tiles`` if it is unset.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery import catalog, change, network, reprojection, scenes
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF, ChangeRule
from tideglass.sources.archive import TileArchive, build_raster_inventory
from tideglass.sources.event_files import write_event_files
from tideglass.sources.folders import Versions, report
from tideglass.sources.tables import read_table, read_tables, read_tiles


def scene_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: float = 30.0,
    least_cloudy: bool = False,
) -> DataFrame:
    """Find the five latest products for each area and select the top-ranked one.

    Selected products are written to ``to_fetch``, and areas with no match to ``unmatched``.
    """
    products, areas = read_tables(spark, data_dir, "scene_catalog", "aoi")
    base_dir = resolve_output_dir(spark, output_dir, "scene_search")
    matches = materialize(
        catalog.search_scenes(
            products, areas, as_of, days_back, least_cloudy=least_cloudy
        )
    )
    Versions(spark, f"{base_dir}/to_fetch").replace(matches.filter("selected"))
    unmatched = areas.select("aoi_id", "aoi_name").join(matches, "aoi_id", "left_anti")
    report(unmatched, f"{base_dir}/unmatched", "Areas without a matching product")
    return matches


def scene_band_processing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reproject and clip the two bands of each area's latest download into a tile archive.

    Returns one row per raster written, with statistics computed from its stored pixels.
    """
    blocks, areas = read_tables(spark, data_dir, "download_blocks", "aoi")
    base_dir = resolve_output_dir(spark, output_dir, "processed")
    members = catalog.list_archive_members(blocks)
    areas_without_download = areas.select("aoi_id", "aoi_name").join(
        members.select("aoi_id").distinct(), "aoi_id", "left_anti"
    )
    report(
        areas_without_download,
        f"{base_dir}/without_download",
        "Areas without a download",
    )

    grids = reprojection.plan_grids(catalog.select_band_members(members), areas)
    archive = TileArchive(spark, f"{base_dir}/rasters")
    archive.upload(reprojection.reproject(blocks, grids, as_of))
    moments = reprojection.compute_raster_moments(archive.read_last_upload())
    metadata_columns = [
        "aoi_id",
        "band",
        "scene_date",
        "download_id",
        "member_no",
        "height",
        "width",
        "step",
    ]
    return grids.join(moments, list(scenes.RASTER_KEYS)).select(
        *metadata_columns, "mean_value", "mean_row", "mean_col"
    )


def upload_tiles(
    spark: SparkSession, data_dir: str, archive_dir: str, scene_date: str | None = None
) -> DataFrame:
    """Archive the rasters of known areas, optionally for one date; return the upload receipts."""
    tiles, areas = read_tables(spark, data_dir, "band_tiles", "aoi")
    matched_tiles = lookup_join(tiles, areas.select("aoi_id"), ["aoi_id"], "left_semi")
    return TileArchive(spark, archive_dir).upload(matched_tiles, scene_date)


def tile_archive_upload(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Populate an archive, re-upload its latest date, and return the raster inventory."""
    tiles, areas = read_tables(spark, data_dir, "band_tiles", "aoi")
    archive_dir = resolve_output_dir(spark, archive_dir, "tile_archive")
    upload_tiles(spark, data_dir, archive_dir)
    upload_tiles(
        spark,
        data_dir,
        archive_dir,
        scene_date=tiles.agg(F.max("scene_date")).first()[0],
    )
    return build_raster_inventory(TileArchive(spark, archive_dir).read(), areas)


def ndvi_change_detection(
    spark: SparkSession,
    data_dir: str,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Flag patches whose NDVI changed, and report the areas that were skipped."""
    tiles = read_tiles(spark, data_dir, archive_dir)
    pairs = materialize(scenes.get_latest_pairs(tiles, rule.date_pair))
    report(
        scenes.skipped(pairs),
        resolve_output_dir(spark, report_dir, "skipped_areas"),
        "Skipped areas",
    )
    return change.find_changed_patches(
        tiles, scenes.filter_comparable_pairs(pairs), rule
    )


def anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    event_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rule: ChangeRule = ChangeRule(),
    archive_dir: str | None = None,
) -> DataFrame:
    """Score each changed patch with the saved CNN and write each area's ranked event file."""
    weights = network.load_network(read_table(spark, data_dir, "model_weights"))
    tiles = read_tiles(spark, data_dir, archive_dir)
    pairs = materialize(
        scenes.filter_comparable_pairs(scenes.get_latest_pairs(tiles, rule.date_pair))
    )
    changed_patches = change.compute_changed_patch_deltas(tiles, pairs, rule)
    events = materialize(
        network.score_events(changed_patches, weights, rule.patch_size, as_of)
    )
    write_event_files(
        events, pairs, resolve_output_dir(spark, event_dir, "event_files")
    )
    return events
