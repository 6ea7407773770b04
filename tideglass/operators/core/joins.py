"""Equi-joins of a large, possibly skewed table with a smaller one of unknown size."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tideglass.operators.core.staging import (
    materialize_with_size,
    materialize_with_totals,
    size_in_bytes,
    spread,
)
from tideglass.session import (
    BROADCAST_BYTES,
    ROWS_PER_SLICE,
    shuffle_partitions,
    tuning,
)

MAX_HEAVY_KEYS = 50_000

_SALTS_PER_PARTITION = 8
_STREAM_SALTS = 16
_DECOMPRESSION_MARGIN = 100
_SALTED_CHARS = 64
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def heavy_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, along with their ``count``.

    The result is limited to the top ``MAX_HEAVY_KEYS`` keys so that it can be broadcast. Any key
    beyond that limit has under 1/``MAX_HEAVY_KEYS`` of the rows and is processed without splitting.
    """
    return _top_heavy_keys(df.groupBy(*keys).count(), keys, threshold)


def _top_heavy_keys(
    counts: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    heavy_df = counts.filter(col("count") > threshold)
    return heavy_df.orderBy(desc("count"), *keys).limit(MAX_HEAVY_KEYS)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    identifying: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` with a broadcast join if the lookup is small, else a salted join.

    Spark can't reliably estimate the size of a derived table, and by the time adaptive query
    execution (AQE) knows it, the large side has already been shuffled. Measuring first avoids that
    shuffle. ``how`` is any join type that adds no rows for unmatched lookup keys: inner, left, semi
    or anti. ``identifying`` keys need no salting; see :func:`size_aware_join`.
    """
    if _is_tiny_scan(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    lookup, lookup_bytes = materialize_with_size(lookup)
    return size_aware_join(df, lookup, lookup_bytes, keys, how, identifying=identifying)


def _is_tiny_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan small enough to broadcast without measuring."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    max_bytes = tuning(df.sparkSession, BROADCAST_BYTES) // _DECOMPRESSION_MARGIN
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().sizeInBytes() < max_bytes
    )


def pruning_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Run an inner :func:`lookup_join`, pushing the lookup's dates down to the scan of ``df``.

    ``date_col`` must be a join key. If the table is partitioned by date, other dates are pruned.
    """
    lookup, metrics = materialize_with_totals(
        lookup, size=size_in_bytes(lookup), dates=collect_set(date_col)
    )
    return size_aware_join(
        df.filter(col(date_col).isin(metrics["dates"] or [])),
        lookup,
        metrics["size"],
        keys,
    )


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    many: bool = False,
    identifying: bool = False,
) -> DataFrame:
    """Run a :func:`lookup_join` for a lookup whose size is known to be at most ``lookup_bytes``.

    Rows match if their join keys are equal and the optional ``condition`` holds. Set ``many`` if
    the lookup has many rows per key, so that skew is measured in joined pairs, not input rows. Set
    ``identifying`` if only duplicate rows share a key. Salting can't separate duplicates, so such
    keys aren't counted and AQE is left to split any skewed partitions.
    """
    if lookup_bytes <= tuning(df.sparkSession, BROADCAST_BYTES):
        return _join(df, broadcast(lookup), keys, how, condition)
    if identifying:
        return _join(df, lookup.hint("merge"), keys, how, condition)
    salted, replicated = _salt(df, lookup, list(keys), many)
    if many:
        salted = spread(salted, *keys, "_salt")
    return _join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return df.join(lookup, list(keys), how)
    key_aliases = {key: f"_other{key}" for key in keys}
    key_conditions = [col(key) == col(key_aliases[key]) for key in keys]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def _heavy_join_keys(
    df: DataFrame, lookup: DataFrame, keys: list[str], threshold: int
) -> DataFrame:
    """Compute the join's :func:`heavy_keys` from per-key counts, without running the full join."""
    left, right = (
        side.groupBy(*keys).agg(count("*").cast("double").alias(name))
        for side, name in ((df, "_left"), (lookup, "_right"))
    )
    pairs = left.join(right, keys).select(
        *keys, (col("_left") * col("_right")).alias("count")
    )
    return _top_heavy_keys(pairs, keys, threshold)


def _hashable_fields(column: Column, data_type: DataType) -> Iterator[Column]:
    """Yield the parts of a column that are cheap to hash, skipping arrays, maps and variants."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _hashable_fields(column[field.name], field.dataType)
    elif isinstance(data_type, (StringType, BinaryType)):
        yield from (octet_length(column), substring(column, 1, _SALTED_CHARS))
    elif isinstance(data_type, _FIXED_WIDTH_TYPES):
        yield column


def _salt(
    df: DataFrame, lookup: DataFrame, keys: list[str], many: bool
) -> tuple[DataFrame, DataFrame]:
    """Salt the heavy keys of ``df`` and replicate their lookup rows once per salt value.

    Keys in a stream can't be counted, so they all get the same number of salts. The salt is a hash
    of the row's content, which keeps it deterministic across task retries.
    """
    hash_inputs = (
        _hashable_fields(col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    row_hash = xxhash64(*keys, *(expr for exprs in hash_inputs for expr in exprs))
    if df.isStreaming:
        num_salts = lit(_STREAM_SALTS)
    else:
        spark = df.sparkSession
        rows_per_salt = tuning(spark, ROWS_PER_SLICE)
        # Heavy keys share a few salts per partition, which limits replication of lookup rows.
        key_fraction = col("count") / F.sum("count").over(Window.partitionBy())
        max_salts = key_fraction * (_SALTS_PER_PARTITION * shuffle_partitions(spark))
        salts_per_key = ceil(least(col("count") / rows_per_salt, max_salts))
        if many:
            heavy_df = _heavy_join_keys(df, lookup, keys, rows_per_salt)
        else:
            heavy_df = heavy_keys(df, keys, rows_per_salt)
        heavy_df = broadcast(heavy_df.select(*keys, salts_per_key.alias("_ways")))
        df, lookup = df.join(heavy_df, keys, "left"), lookup.join(
            heavy_df, keys, "left"
        )
        num_salts = coalesce("_ways", lit(1))
    salted = df.withColumn("_salt", pmod(row_hash, num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.drop("_ways"), replicated.drop("_ways")
