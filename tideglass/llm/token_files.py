"""Store a corpus as one stream of bit-packed token ids, in seekable files for training."""

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tideglass.llm.corpus import valid_utf8_text
from tideglass.llm.kernels.arrays import split_by_weight
from tideglass.llm.kernels.text import split_batches_by_text_size
from tideglass.llm.kernels.token_format import TokenFile, write_token_file
from tideglass.llm.kernels.tokenizing import BatchTokenizer
from tideglass.operators.core.arrow import pack_bytes, unpack_lists
from tideglass.operators.core.staging import materialize, spread
from tideglass.session import shuffle_partitions
from tideglass.sources.folders import Folder, Versions
from tideglass.sources.named_files import open_file_system

_MANIFEST = "manifest"
_BATCH_BYTES = 24 << 20
_IDS_PER_READ = 1 << 20


class TokenStream(Versions):
    """A folder of token files (see :mod:`~tideglass.llm.kernels.token_format`) and their manifest.

    Each write creates a new version. Only files listed in its manifest are read, so orphan files
    from failed or retried tasks are ignored.
    """

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int = 0,
        ids_per_file: int = 1 << 23,
        ids_per_block: int = 1 << 16,
    ) -> None:
        """Tokenize all texts and write them in ascending doc_id order, each followed by ``eos_id``.

        Token ids use the minimum bit width that fits the vocabulary and ``eos_id``. Files roll over
        at a document boundary once they reach ``ids_per_file``. A null or empty text is stored as
        just ``eos_id``. Null doc_ids sort last, ties are broken by text, and duplicates are kept.
        Texts are never truncated, other columns are ignored regardless of name, and empty input
        produces an empty stream. The only shuffle is a range sort.
        """
        tokenizer = BatchTokenizer(tokenizer_file)
        bits = max(tokenizer.largest_id, eos_id, 1).bit_length()
        sort_keys = asc_nulls_last("doc_id"), col("text")
        sorted_docs = (
            docs.select("doc_id", valid_utf8_text().alias("text"))
            .repartitionByRange(shuffle_partitions(self.spark), sort_keys[0])
            .sortWithinPartitions(*sort_keys)
        )
        with self.publishing() as version:
            root = Folder(self.spark, version).uri()

            def write_files(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                file_system, base_path = open_file_system(root)
                contents = _iter_file_contents(batches, tokenizer, eos_id, ids_per_file)
                for file_index, (doc_ids, lengths, ids) in enumerate(contents):
                    partition_id = TaskContext.get().partitionId()
                    name = f"{partition_id:08d}-{file_index:08d}-{uuid.uuid4().hex[:8]}.tokens"
                    with file_system.open_output_stream(
                        f"{base_path}/{name}"
                    ) as stream:
                        write_token_file(
                            stream, doc_ids, lengths, ids, bits, ids_per_block
                        )
                    entry = {
                        "file": [name],
                        "n_documents": [len(doc_ids)],
                        "n_ids": [len(ids)],
                    }
                    yield pa.record_batch(entry)

            files = sorted_docs.mapInArrow(
                write_files, "file string, n_documents bigint, n_ids bigint"
            )
            start = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
            materialize(files).withColumn("start", start).write.parquet(
                f"{version}/{_MANIFEST}"
            )

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its n_documents, n_ids and ``start`` offset in the stream."""
        return self.read_latest(_MANIFEST)

    def read(self) -> DataFrame:
        """Read all documents as doc_id, ``start`` offset in the stream, n_tokens and ``ids``.

        ``ids`` is binary, with four little-endian bytes per token, ready for ``numpy.frombuffer``.
        """
        root = Folder(self.spark, self.latest()).uri()

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = open_file_system(root)
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{base_path}/{entry['file']}"
                ) as file:
                    yield from _read_documents(TokenFile(file), entry["start"])

        return spread(self.manifest()).mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def read_span(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``, such as one training sequence."""
        file_system, base_path = open_file_system(
            Folder(self.spark, self.latest()).uri()
        )
        overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
        chunks = [np.zeros(0, "<u4")]
        for entry in self.manifest().filter(overlaps).orderBy("start").collect():
            with file_system.open_input_file(f"{base_path}/{entry.file}") as file:
                span = max(0, start - entry.start), min(entry.n_ids, stop - entry.start)
                chunks.append(TokenFile(file).ids(*span))
        return np.concatenate(chunks)


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    eos_id: int,
    ids_per_file: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        ids, offsets = unpack_lists(tokenizer.encode(batch.column("text")))
        lengths = np.diff(offsets) + 1
        for start, stop in split_by_weight(lengths, ids_per_file):
            end_offsets = offsets[start + 1 : stop + 1] - offsets[start]
            ids_with_eos = np.insert(
                ids[offsets[start] : offsets[stop]], end_offsets, eos_id
            )
            yield batch.column("doc_id")[start:stop], lengths[start:stop], ids_with_eos


def _read_documents(file: TokenFile, file_offset: int) -> Iterator[pa.RecordBatch]:
    for start, stop in split_by_weight(np.diff(file.starts), _IDS_PER_READ):
        offsets = file.starts[start : stop + 1]
        ids = file.ids(int(offsets[0]), int(offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:stop],
                "start": file_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_bytes(
                    ids.view(np.uint8), ids.itemsize * (offsets - offsets[0])
                ),
            }
        )
