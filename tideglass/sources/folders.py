"""Directory utilities and atomic, versioned writes on any file system configured for Spark."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from tideglass.operators.core.staging import materialize_with_totals, observe_totals
from tideglass.sources.schemas import create_empty_df

log = logging.getLogger(__name__)

ROWS = "rows"

_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def locate(self, name: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for a file or subdirectory."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves identically on every node."""
        file_system, hadoop_path = self.locate(".")
        return file_system.makeQualified(hadoop_path).toString().rstrip("/")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        file_system, hadoop_path = self.locate(".")
        file_system.mkdirs(hadoop_path)

    def holds(self, name: str) -> bool:
        """Return True if the file or subdirectory exists."""
        file_system, hadoop_path = self.locate(name)
        return file_system.exists(hadoop_path)

    def size(self) -> int:
        """Return the total bytes of all files at or under the path, or 0 if it does not exist."""
        file_system, hadoop_path = self.locate(".")
        return (
            file_system.getContentSummary(hadoop_path).getLength()
            if self.holds(".")
            else 0
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        file_system, hadoop_path = self.locate(name)
        file_system.createNewFile(hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        file_system, hadoop_path = self.locate(pattern)
        depth = pattern.count("/") + 1
        statuses = file_system.globStatus(hadoop_path)
        if not statuses:
            return []
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths in one Py4J call; one call per path would take seconds for a day's batches.
        matches = (
            self.spark._jvm.scala.Predef.genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)


class Versions(Folder):
    """Numbered version directories, each visible to readers only once its commit marker exists.

    Readers therefore never see partial output from a failed job, and data is never overwritten
    while being read. Snapshot tables use the latest version; append-only tables use the union of
    all versions. Concurrent writers are not supported.
    """

    def published(self, label: str = "*") -> list[str]:
        """List published version paths, oldest first, optionally filtered by ``label``."""
        return [
            f"{self.path}/{marker.split('/')[0]}"
            for marker in self.find(f"v*/{_MARKER}{label}")
        ]

    def is_empty(self) -> bool:
        """Return True if no version has been published."""
        return not self.published()

    @staticmethod
    def name_of(version_dir: str) -> str:
        """Return a version directory's base name. Names sort in creation order."""
        return version_dir.rsplit("/", 1)[1]

    def latest(self) -> str:
        """Return the path of the latest published version."""
        version_dirs = self.published()
        if not version_dirs:
            raise FileNotFoundError(f"Nothing has been published under {self.path}")
        return version_dirs[-1]

    @contextmanager
    def publishing(self, label: str = "") -> Iterator[str]:
        """Yield a new version directory, and publish it if the block exits without an error."""
        version_numbers = [
            int(name[1:]) for name in self.find("v[0-9]*") if name[1:].isdigit()
        ]
        name = f"v{max(version_numbers, default=0) + 1:08d}"
        Folder(self.spark, f"{self.path}/{name}").create()
        yield f"{self.path}/{name}"
        self.mark(f"{name}/{_MARKER}{label}")

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Publish ``rows`` as the latest version and read them back."""
        with self.publishing(label) as version_dir:
            return store(rows, f"{version_dir}/{ROWS}")

    def replace_if_any(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Call :meth:`replace` if any row matches. Returns the latest version's rows either way."""
        rows, totals = materialize_with_totals(rows, matching=count_if(condition))
        return self.replace(rows) if totals["matching"] else self.read_latest()

    def read_latest(self, subdir: str = ROWS) -> DataFrame:
        """Read ``subdir`` from the latest published version."""
        return self.spark.read.parquet(f"{self.latest()}/{subdir}")

    def latest_or_start(self, initial_rows: DataFrame) -> DataFrame:
        """Read the latest version, publishing ``initial_rows`` first if none exists."""
        return self.replace(initial_rows) if self.is_empty() else self.read_latest()

    def read_all(
        self, subdir: str, schema: StructType | str, label: str = "*"
    ) -> DataFrame:
        """Read ``subdir`` from all published versions, optionally filtered by ``label``."""
        paths = [f"{version_dir}/{subdir}" for version_dir in self.published(label)]
        return read_folders(self.spark, paths, schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def store(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_totals(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    **totals: Column,
) -> tuple[DataFrame, dict[str, int]]:
    """Call :func:`store`, collecting the named counts as observed metrics during the write."""
    observed_rows, get_totals = observe_totals(rows, **totals)
    return store(observed_rows, path, options), get_totals()


def report(rows: DataFrame, path: str, description: str) -> DataFrame:
    """Publish a potentially large report of rows that need attention, and log the row count."""
    with Versions(rows.sparkSession, path).publishing() as version_dir:
        stored_rows, totals = store_with_totals(
            rows, f"{version_dir}/{ROWS}", found=count("*")
        )
    level = logging.WARNING if totals["found"] else logging.INFO
    log.log(level, "%s: %d, listed in %s", description, totals["found"], version_dir)
    return stored_rows


def replace_partitions(
    rows: DataFrame, path: str, *partitions: str, **options: str
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.partitionBy(*partitions).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(path, mode="overwrite", **{"format": "parquet", **options})
