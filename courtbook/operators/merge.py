"""Key-based merge operations, implemented as pure functions of two DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from courtbook.functions.expressions import with_exprs

# Number of hash buckets for batch keys. Bounds the broadcast size regardless of the batch size.
HASH_SLOTS = 1 << 21


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update or insert one row per key in the batch.

    Batch values overwrite target values, even when null. Columns missing from the batch keep
    their existing values in updated rows and are null in inserted rows.
    """
    key = list(key)
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    unchanged = target.join(batch.select(key), key, "left_anti")
    if target_only_columns:
        batch = batch.join(target.select(*key, *target_only_columns), key, "left")
    return unchanged.select(target.columns).unionByName(batch.select(target.columns))


def insert_missing(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert batch rows whose key is not in the target, leaving existing rows unchanged."""
    new_rows = batch.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True).select(target.columns)


def drop_stale_rows(
    batch: DataFrame, target: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Drop batch rows for which the target has a newer row with the same key."""
    target_versions = target.selectExpr(
        *(f"{name} AS _{name}" for name in (*key, time_column))
    )
    stale_condition = " AND ".join(
        [*(f"{name} = _{name}" for name in key), f"{time_column} < _{time_column}"]
    )
    return batch.join(target_versions, expr(stale_condition), "left_anti")


def replace_groups(
    target: DataFrame, group_keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Delete target rows that match ``group_keys`` using null-safe equality, then append ``replacements``."""
    aliased_keys = group_keys.toDF(*(f"_{name}" for name in group_keys.columns))
    join_condition = expr(
        " AND ".join(f"{name} <=> _{name}" for name in group_keys.columns)
    )
    return target.join(aliased_keys, join_condition, "left_anti").unionByName(
        replacements.select(target.columns)
    )


def merge_with_pruning(
    target: DataFrame,
    batch: DataFrame,
    key_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` only to target rows that may match the batch on an integer key column.

    All other rows pass through without a shuffle or sort. Keys are matched by hash bucket, so
    ``merge_fn`` also receives false positives that are not in the batch, and must preserve them.
    """
    bucket = f"(xxhash64(bigint({key_column})) & {HASH_SLOTS - 1})"
    batch_buckets = broadcast(batch.selectExpr(f"{bucket} AS _slot").distinct())
    candidates, unchanged = (
        target.join(batch_buckets, expr(f"{bucket} = _slot"), how)
        for how in ("left_semi", "left_anti")
    )
    return unchanged.unionByName(merge_fn(candidates))


def get_first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the given ``ORDER BY`` expressions.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return with_exprs(df, _place=row_number_expr).filter("_place = 1").drop("_place")
