"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

In an odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches"), each MinHash sample flips one bit of a small bitmap. Matching samples cancel in the XOR
of two sketches, so its popcount measures only the difference between two highly similar documents.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from tideglass.llm.candidates import candidate_groups
from tideglass.llm.corpus import (
    document_key,
    earliest,
    keyed_rows,
    deduplicate_by_key,
    text_or_empty,
)
from tideglass.llm.kernels.arrays import mix64, generate_seeds, sorted_distinct
from tideglass.llm.kernels.minhash import (
    LshBanding,
    matrix_to_binary_array,
    hamming_distances,
    minhash_signatures,
    parity_bitmaps,
    shingle_hashes,
    shingle_ids,
)
from tideglass.llm.kernels.text import (
    split_batches_by_text_size,
    hash_strings,
    dictionary_encode_strings,
    split_words,
    string_bytes,
)
from tideglass.llm.kernels.tiles import PairFilter, TileSets
from tideglass.llm.linking import find_similarity_components
from tideglass.llm.scratch import ScratchDirectory
from tideglass.operators.core.arrow import append_columns
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.core.staging import materialize


@dataclass(frozen=True)
class DocumentSimilarity:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. LSH banding and the sketch filter each miss a
    pair exactly at the threshold with probability at most ``miss_chance``. There are no false
    positives.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_words: int = 8
    miss_chance: float = 1e-7

    @cached_property
    def banding(self) -> LshBanding:
        return LshBanding.strictest(self.samples, self.threshold, self.miss_chance)

    @cached_property
    def least_estimate(self) -> float:
        """Lower bound on a match's estimate, as each mismatched sample flips at most two bits."""
        tail_prob, p_match = 0.0, self.threshold
        for mismatches in range(self.samples, -1, -1):
            combinations = math.comb(self.samples, mismatches)
            tail_prob += (
                combinations
                * (1 - p_match) ** mismatches
                * p_match ** (self.samples - mismatches)
            )
            if tail_prob > self.miss_chance:
                break
        return float(self.estimate(np.array(2 * mismatches)))

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        bits = 64 * self.sketch_words
        parity_bias = np.maximum(1 - 2 * distances / bits, 1e-12)
        return np.maximum(0, 1 + bits / (4 * self.samples) * np.log(parity_bias))

    def signatures(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the size, 128-bit digest, odd sketch and band keys of each text's shingle set."""
        hashes, offsets = self.hashes(texts)
        shingle_sets = [
            sorted_distinct(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        samples = minhash_signatures(hashes, offsets, self.samples)
        bit_hashes = mix64(samples + generate_seeds(self.samples, 2)[:, None])
        sketches = parity_bitmaps(
            np.arange(len(texts)), bit_hashes, len(texts), 64 * self.sketch_words
        )
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "sketch": matrix_to_binary_array(sketches),
            "bands": matrix_to_binary_array(self.banding.keys(samples)),
        }

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        return shingle_ids(
            dictionary_encode_strings(words)[0], offsets, self.shingle_words
        )

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(texts)
        return shingle_hashes(hash_strings(words), offsets, self.shingle_words)

    def screen(self, batch: pa.RecordBatch, sets: TileSets) -> PairFilter:
        sketches = (
            string_bytes(batch.column("sketch"))[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        is_candidate = (
            self.estimate(np.arange(64 * self.sketch_words + 1)) >= self.least_estimate
        )
        return lambda left, right: is_candidate[
            hamming_distances(sketches, left, right)
        ]


def near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    A text that is null or has no words has no shingles and no matches. A null id is kept only if
    its component has no other id. Different texts with the same id are separate documents, and
    duplicate rows get the same result. Text is never truncated. Other columns are ignored
    regardless of name. Empty input returns no rows.

    Documents with identical shingle sets are collapsed up front, and only candidates' texts are
    shuffled.
    """
    return _judged(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        col("winner.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("winner.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`near_duplicates`."""
    is_canonical = (col("key") == col("winner")).alias("kept")
    key_counts = (
        _judged(docs, similarity)
        .groupBy("key", is_canonical)
        .agg(count("*").alias("n_rows"))
    )
    return deduplicate_by_key(keyed_rows(docs, document_key()), key_counts).select(
        "row.*"
    )


def _judged(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``winner`` (its component's canonical key)."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield append_columns(
                batch.select(["key"]), **similarity.signatures(batch.column("text"))
            )

    schema = """key struct<doc_id bigint, text_hash bigint>, n_shingles bigint,
        digest binary, sketch binary, bands binary"""
    with ScratchDirectory(docs.sparkSession, "near-dedup") as scratch:
        signatures = scratch.table(texts.mapInArrow(compute_signatures, schema))
        distinct_sets = (
            signatures.filter(col("n_shingles") > 0)
            .groupBy("digest", "sketch", "bands")
            .agg(earliest("key")["key"].alias("key"), count("*").alias("n_rows"))
        )
        sets = scratch.table(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        def join_texts(nodes: DataFrame) -> DataFrame:
            candidates = nodes.join(sets.select("node", "key", "sketch"), "node")
            return lookup_join(texts, candidates, ["key"]).drop("key").distinct()

        groups = candidate_groups(
            sets, sets.count() * similarity.banding.bands, scratch
        )
        components = find_similarity_components(groups, join_texts, similarity, scratch)
        duplicates = materialize(
            sets.join(components, "node", "left")
            .filter(col("component").isNotNull() | (col("n_rows") > 1))
            .select("digest", "key", coalesce("component", "node").alias("component"))
        )
        canonical_keys = duplicates.groupBy("component").agg(
            earliest("key")["key"].alias("winner")
        )
        digest_lookup = lookup_join(duplicates, canonical_keys, ["component"]).select(
            "digest", "winner"
        )
        assignments = lookup_join(
            signatures.select("key", "n_shingles", "digest"),
            digest_lookup,
            ["digest"],
            "left",
        )
        return materialize(
            assignments.select(
                "key", "n_shingles", coalesce("winner", "key").alias("winner")
            )
        )
