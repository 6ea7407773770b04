"""Product quantisation: encode each subvector as one byte, using codebooks trained on all rows.

All arithmetic uses integers, so codes and codebooks don't depend on how the rows are partitioned.
Each subvector's assigned centroid and exact distance are kept between iterations, so the next
iteration can skip centroids that didn't move. Saved codebooks encode new vectors consistently.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    size,
    struct,
    transform,
    unhex,
)

from tideglass.llm.kernels.lloyd import update_assignments
from tideglass.llm.kernels.text import string_bytes
from tideglass.llm.scratch import ScratchDirectory, write_table
from tideglass.operators.core.arrow import (
    split_batches,
    pack_lists,
    unpack_lists,
    values,
)
from tideglass.operators.core.staging import materialize_coalesced

_VECTORS_PER_BATCH = 1024
_CODEBOOK_SCHEMA = "scale bigint, shape array<int>, components array<bigint>"


@dataclass(frozen=True)
class Quantiser:
    """Settings: ``parts`` subvectors, ``entries`` centroids per codebook, ``rounds`` iterations.

    A component x is stored as floor(``scale``·x). ``dimensions`` is the vector length. It
    defaults to the most common length divisible by ``parts``, preferring the shortest on ties.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256
    dimensions: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256:
            raise ValueError("A codebook has 1 to 256 entries")
        if self.parts < 1 or (self.dimensions or 0) % self.parts:
            raise ValueError("The parts must divide the dimensions")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroid components, indexed by subvector, centroid and position in the subvector."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by :meth:`save`."""
        scale, shape, components = (
            spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        )
        return cls(np.array(components, np.int64).reshape(shape), scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet directory as a single row."""
        row = self.scale, list(self.entries.shape), self.entries.ravel().tolist()
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).repartition(1).write.parquet(
            path
        )

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Encode vectors with these codebooks in one pass, without a shuffle.

        The codebooks are not updated, so ``df`` may be a streaming DataFrame. The output schema and
        the handling of invalid rows match :func:`compress_vectors`.
        """
        num_subvectors, num_centroids, subvector_dim = self.entries.shape
        if not num_centroids:
            raise ValueError(
                "The codebooks are empty, as they were trained on no vector"
            )
        state = _init_assignment_state(
            _filter_valid_vectors(df, carried),
            num_subvectors,
            num_subvectors * subvector_dim,
            self.scale,
        )
        return _select_codes(
            _assign_to_centroids(
                state, self.entries, np.ones((num_subvectors, num_centroids), bool)
            ),
            carried,
        )

    def decode(self, code: Column | str = "code") -> Column:
        """Reconstruct a vector from its code; null if it is null or invalid for these codebooks."""
        centroids = self.entries / self.scale
        num_subvectors, num_centroids, subvector_dim = centroids.shape

        @arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            has_valid_length = pc.equal(
                pc.binary_length(codes), num_subvectors
            ).fill_null(False)
            indices = string_bytes(codes.filter(has_valid_length))[0].reshape(
                -1, num_subvectors
            )
            is_valid = np.array(has_valid_length)
            is_valid[is_valid] = in_range = (indices < num_centroids).all(axis=1)
            selected = centroids[np.arange(num_subvectors), indices[in_range]]
            vectors = pack_lists(
                selected.ravel(),
                np.arange(len(selected) + 1) * num_subvectors * subvector_dim,
            )
            return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return decoded(code)


def compress_vectors(
    df: DataFrame, quantiser: Quantiser = Quantiser(), carried: Sequence[str] = ()
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on ``embedding``; return them and each row's vec_id, ``code`` and ``error``.

    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by
    vector), so codebooks are smaller if there are too few vectors. Each iteration moves a centroid
    to the floored mean of its subvectors, or leaves it unchanged if it has none. Each subvector is
    assigned to its nearest centroid, with ties going to the lowest index. ``error`` is the sum of
    squared distances, and ``comparisons`` is the number of distances computed.

    A row is dropped if its vector is null, has a null or non-finite component, or has the wrong
    length. Components large enough to overflow a 64-bit error are clipped. Duplicate rows are all
    used for training and returned, and empty input produces empty codebooks. Columns listed in
    ``carried`` are passed through in a struct of that name, and all others are ignored.
    """
    valid_df = _filter_valid_vectors(df, carried)
    dimensions = quantiser.dimensions or _most_common_length(valid_df, quantiser.parts)
    state = _init_assignment_state(
        valid_df, quantiser.parts, dimensions, quantiser.scale
    )
    centroids = _init_centroids(state, quantiser, dimensions)
    moved = np.ones(centroids.shape[:2], bool)
    with ScratchDirectory(df.sparkSession, "vector-codes") as scratch:
        paths = []
        while len(paths) < quantiser.rounds and moved.any():
            paths.append(scratch.new_path())
            state = write_table(
                _assign_to_centroids(state, centroids, moved), paths[-1]
            )
            if paths[:-1]:
                scratch.discard(paths[-2])
            previous_centroids, centroids = centroids, _update_centroids(
                state, centroids
            )
            moved = (centroids != previous_centroids).any(axis=2)
        encoded_df = _select_codes(
            _assign_to_centroids(state, centroids, moved), carried
        )
        return Codebooks(centroids, quantiser.scale), materialize_coalesced(encoded_df)


def _filter_valid_vectors(df: DataFrame, carried: Sequence[str]) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    return df.select("embedding", struct("vec_id", *carried).alias("carried")).filter(
        is_finite
    )


def _init_assignment_state(
    valid_df: DataFrame, num_subvectors: int, dimensions: int, scale: int
) -> DataFrame:
    """Build the initial assignment state for the vectors of length ``dimensions``."""
    limit = math.isqrt((2**63 - 1) // dimensions) // 2

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return floor(least(greatest(scaled, lit(-limit)), lit(limit))).cast("int")

    return valid_df.filter(size("embedding") == dimensions).select(
        "carried",
        transform("embedding", to_fixed_point).alias("components"),
        array_repeat(lit(0).cast("smallint"), num_subvectors).alias("codes"),
        array_repeat(lit(0).cast("bigint"), num_subvectors).alias("distances"),
        lit(0).cast("bigint").alias("comparisons"),
    )


def _select_codes(state: DataFrame, carried: Sequence[str]) -> DataFrame:
    hex_codes = transform("codes", lambda code: lpad(F.hex(code), 2, "0"))
    return state.select(
        "carried.vec_id",
        unhex(array_join(hex_codes, "")).alias("code"),
        expr("aggregate(distances, 0L, (sum, distance) -> sum + distance)").alias(
            "error"
        ),
        "comparisons",
        *(["carried"] if carried else []),
    )


def _most_common_length(valid_df: DataFrame, num_subvectors: int) -> int:
    lengths = valid_df.groupBy(size("embedding").alias("length")).count()
    candidates = lengths.filter(
        (col("length") > 0) & (col("length") % num_subvectors == 0)
    )
    most_common = candidates.orderBy(desc("count"), "length").first()
    return most_common["length"] if most_common else num_subvectors


def _init_centroids(
    state: DataFrame, quantiser: Quantiser, dimensions: int
) -> np.ndarray:
    seeds = state.select("carried.vec_id", "components")
    seeds = seeds.orderBy(asc_nulls_last("vec_id"), "components").limit(
        quantiser.entries
    )
    vectors = np.array([row.components for row in seeds.collect()], np.int64)
    return vectors.reshape(-1, quantiser.parts, dimensions // quantiser.parts).swapaxes(
        0, 1
    )


def _assign_to_centroids(
    state: DataFrame, centroids: np.ndarray, moved: np.ndarray
) -> DataFrame:
    """Assign each subvector to its nearest centroid; ``moved`` flags the centroids that changed."""
    num_subvectors, _, subvector_dim = centroids.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _VECTORS_PER_BATCH):
            points, codes, distances = (
                unpack_lists(batch.column(name))[0].copy()
                for name in ("components", "codes", "distances")
            )
            points = points.astype(np.int64).reshape(-1, num_subvectors, subvector_dim)
            comparisons = np.array(batch.column("comparisons"))
            for i in range(num_subvectors):
                assignments = codes[i::num_subvectors], distances[i::num_subvectors]
                comparisons += update_assignments(
                    points[:, i], centroids[i], moved[i], *assignments
                )
            offsets = np.arange(batch.num_rows + 1) * num_subvectors
            updated = (
                pack_lists(codes, offsets),
                pack_lists(distances, offsets),
                comparisons,
            )
            yield pa.record_batch([*batch.columns[:2], *updated], batch.schema.names)

    return state.mapInArrow(assign, state.schema.toNullable())


def _update_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute centroids as cluster means. Each task shuffles one sum per centroid component."""
    subvector_dim = centroids.shape[2]
    centroid_id = get("codes", expr(f"int(position div {subvector_dim})")).alias(
        "entry"
    )
    components = state.select(
        "codes", posexplode("components").alias("position", "value")
    )
    sums = components.groupBy("position", centroid_id).agg(
        F.sum("value").alias("sum"), F.count("*").alias("count")
    )
    position, index, total, count = values(
        sums.toArrow(), "position", "entry", "sum", "count"
    )
    means = centroids.copy()
    means[position // subvector_dim, index, position % subvector_dim] = total // count
    return means
