"""Write files with exact names, for tools that can't read Spark's part files."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tideglass.operators.core.arrow import group_starts, pack_lists
from tideglass.sources.folders import Folder


def write_named_files(
    chunks: DataFrame,
    folder: str,
    order: Sequence[Column | str],
    header: bytes = b"",
    separator: bytes = b"",
    footer: bytes = b"",
) -> int:
    """Write one file per relative ``file_path`` from its ``content`` chunks; return the file count.

    Executors stream each file to a hidden temporary path and then move it into place. A retried task
    or a rerun therefore replaces whole files, and no file has to fit in memory. A file whose only
    chunk is null isn't created, but if it exists it is rewritten with just the header and footer.
    """
    root = Folder(chunks.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = open_file_system(root)
        file_parts = (
            part
            for batch in batches
            for part in _concat_chunks_by_file(batch, separator)
        )
        num_files = 0
        for file_path, parts in groupby(file_parts, itemgetter(0)):
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path} would lie outside {root}")
            target = f"{base}/{file_path}"
            _, first_content = next(parts)
            if first_content is None and not file_system.get_file_info(target).is_file:
                continue
            temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.tmp"
            file_system.create_dir(posixpath.dirname(target))
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                stream.write(header + (first_content or b""))
                for _, content in parts:
                    stream.write(separator + content)
                stream.write(footer)
            file_system.move(temp_path, target)
            num_files += 1
        yield pa.record_batch({"files": [num_files]})

    file_counts = (
        chunks.repartition("file_path")
        .sortWithinPartitions("file_path", *order)
        .select("file_path", col("content").cast("binary"))
        .mapInArrow(write_partition, "files bigint")
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _concat_chunks_by_file(
    batch: pa.RecordBatch, separator: bytes
) -> Iterator[tuple[str, bytes | None]]:
    """Concatenate each file's chunks within the batch and return ``(path, content)`` pairs."""
    start_indices = np.flatnonzero(group_starts(batch, ["file_path"]))
    chunks = pack_lists(
        batch.column("content"), np.append(start_indices, batch.num_rows)
    )
    joined = pc.binary_join(chunks, pa.scalar(separator, chunks.type.value_type))
    return zip(
        batch.column("file_path").take(start_indices).to_pylist(), joined.to_pylist()
    )


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from :meth:`Folder.uri` to an Arrow file system and path."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
