"""The weekly imagery pipeline: search, process, upload, detect and score."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tideglass.functions.times import as_utc
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery import catalog, change, network, reprojection, scenes
from tideglass.session import resolve_output_dir
from tideglass.settings import DEFAULT_AS_OF, ChangeRule
from tideglass.sources.archive import TileArchive
from tideglass.sources.event_files import write_event_files
from tideglass.sources.folders import Versions, report
from tideglass.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_RETRIES = 2
ARCHIVE_SUBDIR = "archive"
EVENT_FILES_SUBDIR = "event_files"


@dataclass(frozen=True)
class WeeklyRun:
    """A single pipeline run. Each stage reads the persisted output of the previous stage.

    Under ``work_dir``, all runs share ``archive`` and ``event_files``. Each run writes its own
    stage outputs and reports to ``runs/<as-of time>``.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    as_of: datetime
    rule: ChangeRule
    retry_seconds: float

    @property
    def run_dir(self) -> str:
        """The output directory specific to this run."""
        return f"{self.work_dir}/runs/{as_utc(self.as_of):%Y%m%dT%H%M%S}"

    @property
    def archive(self) -> TileArchive:
        """The tile archive shared and updated by all runs."""
        return TileArchive(self.spark, f"{self.work_dir}/{ARCHIVE_SUBDIR}")

    def run(self) -> DataFrame:
        """Run any incomplete stages and return the scored events."""
        products = self._stage(self.search)
        processed_tiles = self._stage(self.process, products)
        self._stage(self.upload, processed_tiles)
        changed_patches = self._stage(self.detect, label=self.rule.label)
        return self._stage(self.score, changed_patches, label=self.rule.label)

    def search(self) -> DataFrame:
        """Return the latest product for each area."""
        matches = catalog.search_scenes(
            self._table("scene_catalog"), self._table("aoi"), self.as_of
        )
        return matches.filter("selected")

    def process(self, products: DataFrame) -> DataFrame:
        """Reproject the bands of the downloaded products."""
        blocks = self._table("download_blocks")
        areas = self._table("aoi")
        members = catalog.join_members_to_products(
            catalog.list_archive_members(blocks), products
        )
        reason = when(isnull("product_id"), "no_product").otherwise("no_download")
        skipped_areas = (
            areas.join(members.select("aoi_id").distinct(), "aoi_id", "left_anti")
            .join(products, "aoi_id", "left")
            .select("aoi_id", reason.alias("reason"), "product_name")
        )
        report(
            skipped_areas,
            f"{self.run_dir}/not_updated",
            "Areas without a product or its download",
        )
        grids = reprojection.plan_grids(catalog.select_band_members(members), areas)
        return reprojection.reproject(blocks, grids, self.as_of)

    def upload(self, processed_tiles: DataFrame) -> DataFrame:
        """Upload new rasters and return the receipts. Seed an empty archive from ``band_tiles``."""
        if self.archive.is_empty():
            self.archive.upload(
                read_table(self.spark, self.data_dir, "band_tiles", missing_ok=True)
            )
        return self.archive.upload(processed_tiles)

    def detect(self) -> DataFrame:
        """Return the changed patches with their deltas, so scoring can avoid rereading scenes."""
        tiles = self.archive.read()
        pairs = materialize(scenes.get_latest_pairs(tiles, self.rule.date_pair))
        skipped_areas = scenes.skipped(
            scenes.get_pair_status_by_area(pairs, self._table("aoi"))
        )
        report(
            skipped_areas,
            f"{self.run_dir}/not_compared",
            "Areas without a usable date pair",
        )
        return change.compute_changed_patch_deltas(
            tiles, scenes.filter_comparable_pairs(pairs), self.rule
        )

    def score(self, changed_patches: DataFrame) -> DataFrame:
        """Score the changed patches, write the event files and return the events."""
        weights = network.load_network(self._table("model_weights"))
        events = materialize(
            network.score_events(
                changed_patches, weights, self.rule.patch_size, self.as_of
            )
        )
        pairs = scenes.filter_comparable_pairs(
            scenes.get_latest_pairs(self.archive.read(), self.rule.date_pair)
        )
        write_event_files(events, pairs, f"{self.work_dir}/{EVENT_FILES_SUBDIR}")
        return events

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _stage(
        self, stage_fn: Callable[..., DataFrame], *inputs: DataFrame, label: str = ""
    ) -> DataFrame:
        """Reuse a stage's latest output if it has this label, or run the stage with retries."""
        output = Versions(self.spark, f"{self.run_dir}/{stage_fn.__name__}")
        if not output.is_empty() and output.latest() in output.published(label):
            return output.read_latest()
        for attempt in range(1, MAX_RETRIES + 1):
            try:
                return output.replace(stage_fn(*inputs), label)
            except Exception:
                log.exception(
                    "Attempt %d of stage %s failed; retrying",
                    attempt,
                    stage_fn.__name__,
                )
                time.sleep(self.retry_seconds)
        return output.replace(stage_fn(*inputs), label)


def weekly_imagery_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    work_dir: str | None = None,
    rule: ChangeRule = ChangeRule(),
    retry_seconds: float = 10.0,
) -> DataFrame:
    """Update the archive for all areas and score the detected changes.

    A failed stage is retried twice before the run fails. Rerunning with the same ``as_of`` and
    ``work_dir`` resumes from the first incomplete stage. Changing ``rule`` causes detection and
    scoring to run again.
    """
    work_dir = resolve_output_dir(spark, work_dir, "weekly_imagery")
    return WeeklyRun(spark, data_dir, work_dir, as_of, rule, retry_seconds).run()
