"""Look up each row's terms in a term table without using Python UDFs."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tideglass.operators.core.joins import size_aware_join
from tideglass.operators.core.staging import (
    materialize_with_size,
    with_columns_evaluated_once,
)
from tideglass.session import BROADCAST_BYTES, tuning

# An inlined table is copied more often than a broadcast one, so it must be smaller by this factor.
_INLINE_MARGIN = 16
_TERMS_PER_BUCKET = 4


@dataclass(frozen=True)
class TermTable:
    """A lookup table that maps each bigint ``term`` to a bigint ``entry``.

    A small table is inlined into the query plan as a literal, so lookups need no shuffle. A larger
    table is joined to the exploded terms, which are then aggregated back into arrays.
    """

    rows: DataFrame
    size_in_bytes: int
    buckets: tuple[Column, Column, int] | None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a table by eagerly materializing ``df`` and measuring its size."""
        df, size = materialize_with_size(df.select("term", "entry"))
        if size * _INLINE_MARGIN > tuning(df.sparkSession, BROADCAST_BYTES):
            return cls(df, size, None)
        columns = df.toArrow().to_pydict()
        num_buckets = len(columns["term"]) // _TERMS_PER_BUCKET + 1
        terms = [[] for _ in range(num_buckets)]
        entries = [[] for _ in range(num_buckets)]
        for term, entry in zip(columns["term"], columns["entry"]):
            terms[term % num_buckets].append(term)
            entries[term % num_buckets].append(entry)
        return cls(
            df, size, (_array_literal(terms), _array_literal(entries), num_buckets)
        )

    def with_entries(self, df: DataFrame) -> DataFrame:
        """Add an ``entries`` array with the entry for each of ``terms``, or null if not found."""
        if self.buckets:
            return with_columns_evaluated_once(
                df, entries=transform("terms", self._entry)
            )
        keyed = df.withColumn("_key", xxhash64("terms"))
        terms = keyed.select("_key", posexplode("terms").alias("place", "term"))
        matches = size_aware_join(
            terms, self.rows, self.size_in_bytes, ["term"], "left"
        )
        entries = sort_array(collect_set(struct("place", "entry")))["entry"]
        joined = keyed.join(
            matches.groupBy("_key").agg(entries.alias("entries")), "_key", "left"
        )
        return joined.select(*df.columns, coalesce("entries", array()).alias("entries"))

    def _entry(self, term: Column) -> Column:
        terms, entries, num_buckets = self.buckets
        bucket = pmod(term, lit(num_buckets)).cast("int")
        index = array_position(get(terms, bucket), term).cast("int") - 1
        return get(get(entries, bucket), index)


def _array_literal(lists: list[list[int]]) -> Column:
    """Build a constant-folded array from one JSON string, avoiding a literal per element."""
    return from_json(
        lit(json.dumps(lists, separators=(",", ":"))), "array<array<bigint>>"
    )
