"""Session defaults, tuning settings and the shared scratch directory."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tideglass.broadcastBytes"
ROWS_PER_SLICE = "spark.tideglass.rowsPerSlice"
EDGES_PER_TASK = "spark.tideglass.edgesPerTask"

# These settings control how work is distributed across tasks and never affect query results.
TUNING_DEFAULTS = {
    BROADCAST_BYTES: 64 << 20,
    ROWS_PER_SLICE: 5_000,
    EDGES_PER_TASK: 250_000,
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` to use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tideglass")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def tuning(spark: SparkSession, key: str) -> int:
    """Return a tuning setting from the session config, falling back to ``TUNING_DEFAULTS``."""
    return int(spark.conf.get(key, str(TUNING_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tideglass-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
