"""Helpers for using SQL expression strings with the DataFrame API."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape arbitrary text, such as a regular expression, as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for ``select`` or ``agg``: ``named_exprs(wins="count_if(won)")``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_exprs(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword. All expressions are evaluated against the input columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def struct_of(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving their order."""
    labels = ", ".join(
        f"if({sql}, '{label}', NULL)" for label, sql in conditions.items()
    )
    # Unlike array_compact, these functions support whole-stage code generation.
    return f"array_except(array({labels}), array(cast(NULL AS STRING)))"


def prevent_inlining(sql: str) -> str:
    """Wrap an expensive expression so Spark does not inline it into a downstream filter."""
    return f"explode(array({sql}))"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job manifest, without using Python workers."""
    rows_json = lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{ddl}>>"))
    )
