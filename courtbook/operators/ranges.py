"""Partition ordered rows into ranges of roughly equal size, regardless of the value distribution."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from courtbook.functions.dates import epoch_micros


def compute_split_points(
    df: DataFrame, order_by: Sequence[str], n_ranges: int
) -> list[list[int]]:
    """Return up to ``n_ranges - 1`` ascending split points that divide the rows evenly.

    Each split point has one value per integer expression in ``order_by``.
    """
    if n_ranges < 2:
        return []
    sort_keys = df.selectExpr(f"{_sort_key_sql(order_by)} AS position")
    lower_bounds = (
        sort_keys.repartitionByRange(n_ranges, "position")
        .groupBy(spark_partition_id())
        .agg(F.min("position").alias("position"))
    )
    return sorted(row.position for row in lower_bounds.collect())[1:]


def range_index_sql(
    order_by: Sequence[str], split_points: Sequence[Sequence[int]]
) -> str:
    """Build SQL that counts the split points at or before a row, using binary search.

    The split points are inlined as literals, so range assignment is deterministic across task retries.
    """
    if not split_points:
        return "0"
    bounds = f"from_json('{json.dumps(split_points)}', 'array<array<bigint>>')"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(split_points).bit_length()))
    )
    bound_condition = (
        f"try_element_at({bounds}, passed + stride) <= {_sort_key_sql(order_by)}"
    )
    return f"aggregate(array({strides}), 0, (passed, stride) -> passed + if({bound_condition}, stride, 0))"


def block_index_sql(df: DataFrame, order_by: Sequence[str], n_blocks: int) -> str:
    """Build SQL that assigns rows to evenly sized blocks, ordered by integer or timestamp columns."""
    dtypes = dict(df.dtypes)
    sort_exprs = [
        epoch_micros(name) if dtypes[name] == "timestamp_ntz" else name
        for name in order_by
    ]
    return range_index_sql(sort_exprs, compute_split_points(df, sort_exprs, n_blocks))


def _sort_key_sql(order_by: Sequence[str]) -> str:
    return f"cast(array({', '.join(order_by)}) AS ARRAY<BIGINT>)"
