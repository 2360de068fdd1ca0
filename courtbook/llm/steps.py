"""Helpers shared by corpus operators: materialized intermediate tables and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.workspace import (
    materialize,
    materialize_measured,
    get_shuffle_partitions,
    switched_on,
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHARDS_PER_PARTITION = 8


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    with switched_on(df.sparkSession, SHUFFLE_CLEANUP_SETTING):
        return materialize(df)


def materialize_with_sum(df: DataFrame, value_expr: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame like `store`, and also return the sum of ``value_expr`` over its rows."""
    with switched_on(df.sparkSession, SHUFFLE_CLEANUP_SETTING):
        materialized, metrics = materialize_measured(df, total=f"sum({value_expr})")
    return materialized, metrics.get("total") or 0


def shard_count(spark: SparkSession) -> int:
    """Return the number of shards used to spread a group across all shuffle partitions."""
    return SHARDS_PER_PARTITION * get_shuffle_partitions(spark)


def shard_id_expr(spark: SparkSession, draw: str) -> str:
    """Build a SQL expression that maps the 64-bit hash ``draw`` to an order-preserving shard id."""
    return f"shiftright({draw}, {64 - shard_count(spark).bit_length()})"


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_expr: str = "1",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value_expr`` over the preceding rows in a group of any size.

    The input must have non-null keys and a ``shard`` column that is non-decreasing in ``order_by`` order.
    Each shard is summed independently, and only the shard totals are combined. The totals are computed
    from ``outline`` if given, a DataFrame of the same rows that is cheaper to evaluate.
    """
    partition_by = ", ".join(group_cols)
    shard_keys = [*group_cols, "shard"]
    shard_totals = (
        (df if outline is None else outline)
        .groupBy(*shard_keys)
        .agg(*named_exprs(total=f"sum({value_expr})"))
    )
    shard_offsets = shard_totals.selectExpr(
        *shard_keys,
        f"sum(total) OVER (PARTITION BY {partition_by} ORDER BY shard) - total AS base",
    )
    window_spec = f"PARTITION BY {partition_by}, shard ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    local_running_totals = with_exprs(
        df, before=f"sum({value_expr}) OVER ({window_spec}) - {value_expr}"
    )
    return with_exprs(
        local_running_totals.join(shard_offsets, shard_keys), before="base + before"
    ).drop("base", "shard")
