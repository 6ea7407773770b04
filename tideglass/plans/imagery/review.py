"""Before and after views of the events detected by the weekly imagery pipeline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, struct

from tideglass.operators.core.joins import lookup_join, pruning_join
from tideglass.operators.core.ranking import first_per_key
from tideglass.operators.core.rejects import filter_accepted
from tideglass.operators.core.staging import materialize
from tideglass.operators.events.loading import FILE_ORDER, PATCH_KEY, parse_event_files
from tideglass.operators.imagery import previews, quality, scenes
from tideglass.operators.imagery.scenes import PAIR_KEYS, RASTER_KEYS
from tideglass.plans.imagery.weekly import (
    ARCHIVE_SUBDIR,
    EVENT_FILES_SUBDIR,
    weekly_imagery_run,
)
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF, ChangeRule
from tideglass.sources.archive import TileArchive
from tideglass.sources.event_files import read_event_files
from tideglass.sources.folders import ROWS, Versions, store
from tideglass.sources.tables import read_table

_MIN_BOX_SIDE = 2
_VIEW_KEYS = ["id", "side"]


def weekly_event_review(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rule: ChangeRule = ChangeRule(),
    preview_side: int = 32,
) -> DataFrame:
    """Run the weekly imagery pipeline, then write its event views under ``review``."""
    work_dir = resolve_output_dir(spark, work_dir, "weekly_imagery")
    weekly_imagery_run(spark, data_dir, as_of, work_dir, rule)
    subdirs = (
        f"{work_dir}/{name}" for name in (ARCHIVE_SUBDIR, EVENT_FILES_SUBDIR, "review")
    )
    return stored_event_review(spark, data_dir, *subdirs, rule.date_pair, preview_side)


def stored_event_review(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    event_dir: str,
    output_dir: str,
    date_pair: tuple[str, str] | None = None,
    preview_side: int = 32,
    crop_side: int = quality.CROP_SIDE,
) -> DataFrame:
    """Build before and after views from the event files for each area's latest comparison.

    Returns, per event and side, the patch's bounding box on the scene preview plus crop and quality
    metrics. These are published with the ``previews`` and ``crops``, replacing the prior version.
    """
    archive = TileArchive(spark, archive_dir)
    tiles = archive.read()
    parsed = parse_event_files(
        read_event_files(spark, event_dir, read_table(spark, data_dir, "aoi"))
    )
    pairs = scenes.filter_comparable_pairs(
        scenes.get_latest_pairs(tiles, date_pair)
    ).select(*PAIR_KEYS)
    latest = first_per_key(
        lookup_join(filter_accepted(parsed), pairs, PAIR_KEYS), PATCH_KEY, FILE_ORDER
    )
    events = materialize(latest.withColumn("id", struct("aoi_id", "row_px", "col_px")))

    windows = materialize(
        quality.compute_event_windows(events, tiles).select(*_VIEW_KEYS, *RASTER_KEYS)
    )
    preview_tiles = pruning_join(
        tiles, windows.select(*RASTER_KEYS).distinct(), RASTER_KEYS, "scene_date"
    )
    new_rasters = archive.added_since_start().withColumn("added", lit(True))
    with Versions(spark, output_dir).publishing() as version_dir:
        images = store(
            previews.build_grey_previews(preview_tiles, preview_side),
            f"{version_dir}/previews",
        )
        crops = store(
            quality.build_crop_images(events, tiles, crop_side), f"{version_dir}/crops"
        )
        rasters = (
            images.select(*RASTER_KEYS, "preview_height", "preview_width")
            .join(scenes.rasters(preview_tiles), list(RASTER_KEYS))
            .join(new_rasters, list(RASTER_KEYS), "left")
        )
        views = (
            lookup_join(windows, rasters, RASTER_KEYS)
            .join(events.select("id", "patch_size", "confidence"), "id")
            .join(crops, _VIEW_KEYS)
            .join(quality.compute_patch_quality(events, tiles), _VIEW_KEYS)
        )
        return store(_summarize_views(views), f"{version_dir}/{ROWS}")


def _summarize_views(views: DataFrame) -> DataFrame:
    def scale_to_preview(pixel_column: str, dimension: str) -> Column:
        return floor(
            col(pixel_column).cast("bigint")
            * col(f"preview_{dimension}")
            / col(dimension)
        ).cast("int")

    return views.select(
        "id.*",
        "side",
        "scene_date",
        "confidence",
        isnotnull("added").alias("newly_stored"),
        "preview_height",
        "preview_width",
        scale_to_preview("id.col_px", "width").alias("box_x"),
        scale_to_preview("id.row_px", "height").alias("box_y"),
        greatest(scale_to_preview("patch_size", "width"), lit(_MIN_BOX_SIDE)).alias(
            "box_w"
        ),
        greatest(scale_to_preview("patch_size", "height"), lit(_MIN_BOX_SIDE)).alias(
            "box_h"
        ),
        "crop_h",
        "crop_w",
        "mean_level",
        "nodata_fraction",
        "bright_fraction",
        "near_edge",
        "high_nodata",
        "brightness",
    )
