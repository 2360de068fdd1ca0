"""Validate rows against a table's type, key and length constraints without failing the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, labels_where, named_exprs
from courtbook.operators.joins import skew_join
from courtbook.schemas import Table

IS_VALID = "size(violations) = 0"
IS_INVALID = "size(violations) > 0"


def validate_rows(
    df: DataFrame,
    table: Table,
    batch_key: Sequence[str] | None = (),
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast rows to the table's schema and add ``violations``, the checks that each row fails.

    The violations are ``null_key``, ``duplicate_key`` (set on every row that shares its key within
    a batch), ``out_of_range`` (a value that does not fit its column type) and ``too_long``. Fractions
    in integer columns are truncated without a violation. Other columns pass through.

    Args:
        batch_key: Columns that identify a batch when several are validated at once. None skips
            the duplicate check, for rows that are already aggregated by their key.
        rules: Additional violation names, each mapped to the SQL condition that triggers it.
    """
    if batch_key is None:
        with_key_counts = with_exprs(df, _copies="1")
    else:
        key = [*batch_key, *table.key]
        duplicate_keys = (
            df.groupBy(key).agg(*named_exprs(_copies="count(*)")).filter("_copies > 1")
        )
        with_key_counts = skew_join(df, duplicate_keys, key, "left")
    casts = {
        name: f"try_cast({name} AS {table.columns[name]})"
        for name, dtype in df.dtypes
        if table.columns.get(name, dtype) != dtype
    }
    out_of_range_checks = [
        f"{name} IS NOT NULL AND {cast} IS NULL" for name, cast in casts.items()
    ]
    out_of_range_checks += [
        f"abs({casts.get(name, name)}) = double('infinity')"
        for name in df.columns
        if table.columns.get(name) == "double"
    ]
    conditions = {
        "null_key": " OR ".join(f"{name} IS NULL" for name in table.key),
        "duplicate_key": "_copies > 1",
        "out_of_range": " OR ".join(out_of_range_checks),
        "too_long": " OR ".join(
            f"length({name}) > {max_length}"
            for name, max_length in table.text_limits.items()
        ),
        **(rules or {}),
    }
    violations = labels_where(
        {reason: sql for reason, sql in conditions.items() if sql}
    )
    return with_key_counts.selectExpr(
        *(f"{casts.get(name, name)} AS {name}" for name in df.columns),
        f"{violations} AS violations",
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Return ``missing_id`` and ``n_rows`` for each non-null key absent from the single-column ``parent_ids``.

    Keys are aggregated before the join, so a hot key contributes only one row.
    """
    grouped = df.filter(f"{foreign_key} IS NOT NULL").groupBy(
        *named_exprs(missing_id=foreign_key)
    )
    key_counts = grouped.agg(*named_exprs(n_rows="count(*)"))
    return key_counts.join(parent_ids.toDF("missing_id"), "missing_id", "left_anti")
