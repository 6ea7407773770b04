"""Change detection backfill over the whole archive."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.ranking import last_per_key
from tideglass.operators.core.staging import materialize
from tideglass.operators.imagery import change, scenes
from tideglass.session import resolve_output_dir
from tideglass.settings import ChangeRule
from tideglass.sources.folders import ROWS, Versions, store
from tideglass.sources.tables import read_tiles

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "aoi_id bigint, date_old string, date_new string"
_MANIFEST_SCHEMA = f"{_PAIR_SCHEMA}, basis bigint, wave string"
_PATCH_SCHEMA = f"{_PAIR_SCHEMA}, row_px int, col_px int, mean_delta double, max_delta double, wave string"


def change_detection_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patch_size: int = ChangeRule.patch_size,
    threshold: float = ChangeRule.threshold,
    archive_dir: str | None = None,
    pixels_per_wave: int = 10**11,
) -> DataFrame:
    """Detect changed patches between consecutive scenes and write them partitioned by date pair.

    Dates are processed in batches (the ``wave`` column), each published with a manifest of its
    pairs. A rerun processes only pairs that are in no manifest, were last compared under a
    different rule, or have had a raster reprocessed since.
    """
    rule = ChangeRule(patch_size, threshold)
    table_dir = resolve_output_dir(spark, output_dir, "backfill")
    manifests = Versions(spark, f"{table_dir}/_waves")
    manifests.create()
    tiles = read_tiles(spark, data_dir, archive_dir)
    pairs = materialize(
        _with_input_hash(scenes.get_consecutive_pairs(tiles), tiles, rule)
    )
    join_keys = [*scenes.PAIR_KEYS, "basis"]

    def read_latest_manifest_entries() -> DataFrame:
        return last_per_key(
            manifests.read_all(ROWS, _MANIFEST_SCHEMA), scenes.PAIR_KEYS, ["wave"]
        )

    pending_pairs = pairs.join(read_latest_manifest_entries(), join_keys, "left_anti")
    for dates in _batch_dates(pending_pairs, pixels_per_wave):
        batch_pairs = pending_pairs.filter(col("date_new").isin(dates))
        with manifests.publishing() as version_dir:
            batch_id = lit(manifests.name_of(version_dir)).alias("wave")
            (
                change.find_changed_patches(tiles, batch_pairs, rule)
                .select("*", batch_id)
                .hint("rebalance", "date_old", "date_new")
                .write.partitionBy("date_old", "date_new")
                .parquet(table_dir, mode="append")
            )
            store(batch_pairs.select(*join_keys, batch_id), f"{version_dir}/{ROWS}")
        log.info(
            "Compared the scenes of %s to %s with those before them",
            dates[0],
            dates[-1],
        )

    # Exclude interrupted and superseded batches, and pairs that are no longer consecutive.
    valid_entries = (
        read_latest_manifest_entries()
        .join(pairs, join_keys, "left_semi")
        .select(*scenes.PAIR_KEYS, "wave")
    )
    current_patches = lookup_join(
        spark.read.schema(_PATCH_SCHEMA).parquet(table_dir),
        valid_entries,
        valid_entries.columns,
        "left_semi",
    )
    return current_patches.select(*change.PATCH_KEYS, "mean_delta", "max_delta")


def _with_input_hash(pairs: DataFrame, tiles: DataFrame, rule: ChangeRule) -> DataFrame:
    """Add a hash of each comparison's inputs: the rule, the grids and the processing times."""
    scene_versions = scenes.rasters(tiles, "processed_at").groupBy(*scenes.SCENE_KEYS)
    scene_versions = scene_versions.agg(bit_xor(xxhash64("band", "processed_at")))
    for side in ("old", "new"):
        join_keys = ["aoi_id", f"date_{side}"]
        pairs = pairs.join(
            scene_versions.toDF(*join_keys, f"version_{side}"), join_keys
        )
    input_hash = xxhash64(lit(rule.label), "old", "new", "version_old", "version_new")
    return pairs.select(*scenes.PAIR_KEYS, "old", "new", input_hash.alias("basis"))


def _batch_dates(pairs: DataFrame, pixels_per_wave: int) -> Iterator[list[str]]:
    """Yield sorted batches of ``date_new`` values, ending each once it reaches ``pixels_per_wave``."""
    pixel_sum = F.sum(col("old.height").cast("bigint") * col("old.width"))
    dates, batch_pixels = [], 0
    for date, pixel_count in sorted(pairs.groupBy("date_new").agg(pixel_sum).collect()):
        dates.append(date)
        batch_pixels += pixel_count
        if batch_pixels >= pixels_per_wave:
            yield dates
            dates, batch_pixels = [], 0
    if dates:
        yield dates
