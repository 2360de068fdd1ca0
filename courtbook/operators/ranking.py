"""Exact ranks and medians computed from value counts, so that no task has to sort a whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.operators.joins import skew_join


def with_rank(
    df: DataFrame,
    rank_col: str,
    key: Sequence[str],
    value: str,
    highest_first: bool = True,
) -> DataFrame:
    """Add each row's rank by ``value`` within its key, like SQL ``rank()``. Key and value must not be null.

    The window runs over distinct values only, which suits counts and ratios of counts.
    """
    partition = f"PARTITION BY {', '.join(key)}" if key else ""
    cumulative_count = f"sum(n) OVER ({partition} ORDER BY {value} {'DESC' if highest_first else 'ASC'})"
    value_counts = df.groupBy(*key, value).agg(*named_exprs(n="count(*)"))
    return skew_join(
        df,
        value_counts.selectExpr(
            *key, value, f"{cumulative_count} - n + 1 AS {rank_col}"
        ),
        [*key, value],
    )


def get_top_n_per_key(
    df: DataFrame, rank_col: str, key: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the rows ranked up to ``limit`` per key, including ties. Each task prunes before the shuffle."""
    rank_sql = f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return with_exprs(df, **{rank_col: rank_sql}).filter(f"{rank_col} <= {limit}")


def summarize_counts(
    counts: DataFrame, key: Sequence[str], value: str, **aggregates: str
) -> DataFrame:
    """Compute the ``median`` and any other aggregates per key from a frequency table with counts in ``n``.

    Null values are ignored. For an even count, the median is the mean of the two middle values.
    """
    partition = f"PARTITION BY {', '.join(key)}"
    non_null_count = f"if({value} IS NULL, 0, n)"
    cumulative_counts = with_exprs(
        counts,
        _through=f"sum({non_null_count}) OVER ({partition} ORDER BY {value})",
        _total=f"sum({non_null_count}) OVER ({partition})",
    )
    median_sql = (
        f"avg(if(_total BETWEEN 2 * (_through - n) AND 2 * _through, {value}, NULL))"
    )
    return cumulative_counts.groupBy(*key).agg(
        *named_exprs(median=median_sql, **aggregates)
    )
