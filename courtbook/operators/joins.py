"""A join that keeps tasks balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs


def skew_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and the downstream
    operator does not rely on the join's partitioning. This rules out the cases that need it most: joining
    to an aggregate on the same key, or grouping by that key afterwards. Adding a hash of the key to the
    join keys forces a dedicated shuffle on each side. A small side is still broadcast.
    """
    key = [key] if isinstance(key, str) else list(key)
    key_hash = f"hash({', '.join(key)})"
    return (
        with_exprs(left, _digest=key_hash)
        .join(with_exprs(right, _digest=key_hash), [*key, "_digest"], how)
        .drop("_digest")
    )
