"""Point-in-time joins and time slicing."""

import calendar
from datetime import MINYEAR, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtbook.functions.expressions import named_exprs


def join_point_in_time(
    facts: DataFrame,
    history: DataFrame,
    on: tuple[str, str],
    event_time: str,
    validity_cols: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every history row with the same key that was valid at its event time.

    Gaps in the history produce no match, and overlaps duplicate the fact. The equality key allows a
    hash or sort-merge join, so Spark can broadcast or split skewed partitions based on runtime sizes.

    Args:
        on: The join key columns of ``facts`` and ``history``; the latter is dropped.
        event_time: SQL expression for a fact's point in time.
        validity_cols: The history's valid-from and valid-to columns, both inclusive.
    """
    fact_key, history_key = on
    renamed_history = history.withColumnRenamed(history_key, "_history_key")
    join_condition = expr(
        f"{fact_key} = _history_key AND {event_time} BETWEEN {validity_cols[0]} AND {validity_cols[1]}"
    )
    return facts.join(renamed_history, join_condition, how).drop("_history_key")


def get_time_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the ``oldest`` and ``newest`` value of a column."""
    return df.agg(*named_exprs(oldest=f"min({column})", newest=f"max({column})"))


def compute_slice_bounds(
    min_time: datetime, max_time: datetime, years: int
) -> list[tuple[datetime | None, datetime]]:
    """Return ``(lower, upper]`` slices, stepping back from ``max_time`` until ``min_time`` is covered.

    Each boundary is derived from the previous one, so 29 February stays on the 28th once clamped.
    A slice that would start before ``MINYEAR`` has no lower bound.
    """
    if years < 1:
        raise ValueError("A slice must span at least one year")
    boundaries = [max_time]
    while boundaries[-1] >= min_time:
        upper = boundaries[-1]
        if upper.year - years < MINYEAR:
            return list(zip([*boundaries[1:], None], boundaries))
        last_day = calendar.monthrange(upper.year - years, upper.month)[1]
        boundaries.append(
            upper.replace(year=upper.year - years, day=min(upper.day, last_day))
        )
    return list(zip(boundaries[1:], boundaries))


def slice_index_sql(column: str, bounds: list[tuple[datetime | None, datetime]]) -> str:
    """Build SQL for the index in ``bounds`` of the slice containing a timestamp."""
    indicators = (
        f"cast({column} <= TIMESTAMP_NTZ '{lower}' AS INT)"
        for lower, _ in bounds
        if lower
    )
    return " + ".join(["0", *indicators])
