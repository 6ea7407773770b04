"""Helpers for materializing, measuring and repartitioning intermediate DataFrames."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tideglass.session import get_shared_dir, shuffle_partitions

_FIELD_BYTES = 8
_BYTES_PER_TASK = 16 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_totals(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return an observed DataFrame and a function that reads its metrics after an action."""
    observation = Observation()
    observed = rows.observe(
        observation, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return observed, lambda: {name: observation.get.get(name) or 0 for name in aggs}


def materialize_with_totals(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute named aggregates in the same pass. Null results become 0."""
    observed, get_metrics = observe_totals(rows, **aggs)
    return materialize(observed), get_metrics()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and count them."""
    materialized, metrics = materialize_with_totals(rows, count=count("*"))
    return materialized, metrics["count"]


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows and measure their :func:`size_in_bytes`.

    The result is coalesced according to its size, regardless of how many tasks wrote it.
    """
    materialized, metrics = materialize_with_totals(rows, size=size_in_bytes(rows))
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        metrics["size"] // _BYTES_PER_TASK,
    )
    return materialized.coalesce(num_partitions), metrics["size"]


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize_with_size` and return only the coalesced DataFrame."""
    return materialize_with_size(rows)[0]


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the rows' in-memory size, including strings and arrays."""
    sizes = [_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema]
    return F.expr(f"sum({_FIELD_BYTES}L + {' + '.join(sizes)})")


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"coalesce(octet_length({expr}), 0)"
    elif isinstance(data_type, ArrayType):
        element_size = _size_sql("item", data_type.elementType)
        variable_size = (
            f"aggregate({expr}, 0L, (bytes, item) -> bytes + {element_size})"
        )
        fixed_size = f"bigint(array_size({expr})) * ({element_size})"
        payload_size = (
            f"coalesce({variable_size if 'item' in element_size else fixed_size}, 0)"
        )
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    else:
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + {payload_size}"


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of compute-heavy work.

    AQE coalesces partitions by byte size and would otherwise run the work in only a few tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may inline a regular column's expression into a later filter, or into the body of
    an array function where it would run once per element. Wrapping it in a generator prevents this.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
