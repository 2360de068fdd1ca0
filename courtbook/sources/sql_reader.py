"""Parse the ``CREATE TABLE`` and ``INSERT`` statements rendered by `sql_writer`. No other SQL is supported."""

import re

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import (
    with_exprs,
    prevent_inlining,
    quoted,
    string_literal,
)
from courtbook.schemas import Table
from courtbook.sources.sql_writer import DEFAULT_SCHEMA, insert_prefix

# T-SQL to Spark type mapping. Unlisted types are read as strings.
SPARK_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "smallint": "smallint",
    "tinyint": "smallint",
    "bit": "boolean",
    "float": "double",
    "real": "float",
    "decimal": "decimal({size})",
    "numeric": "decimal({size})",
    "date": "date",
    "datetime": "timestamp_ntz",
    "datetime2": "timestamp_ntz",
    "datetimeoffset": "timestamp",
}

_NAME = r"\[((?:[^\]]|\]\])*)\]"
_CREATE = re.compile(rf"CREATE TABLE {_NAME}\.{_NAME} \((.*)\n\);", re.DOTALL)
_COLUMN = re.compile(
    rf"\n    {_NAME} {_NAME}(?:\(([^)]*)\))? (?:NOT )?NULL(?: IDENTITY\(1,1\))?,?"
)

_QUOTED = r"(?:'[^']*+')++"
_VALUE = rf"(?:{_QUOTED}|[^\s',()]++)"
_BRACKETED = r"\[(?:[^\]]++|\]\])*+\]"
_TARGET = rf"{_BRACKETED}\.{_BRACKETED}"
# A line that does not start a complete statement is matched alone, so parsing recovers at the next statement.
_STATEMENT = "|".join(
    [
        rf"INSERT INTO {_TARGET} VALUES \((?:[^'\n()]++|(?<=\(|, ){_QUOTED}(?=\)|, ))*+\);(?=\r?\n|\z)",
        rf"CREATE TABLE {_TARGET} \((?:\n    {_BRACKETED}[^\n]*+)++\n\);",
        r"\S[^\r\n]*+",
    ]
)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of SQL files into one row per ``statement``, with its source ``file``.

    String literals may contain newlines and SQL-like text, so files are not splittable. Each file
    is parsed whole by one task, and the dump limits the file size.
    """
    statement_expr = f"explode(regexp_extract_all(value, {string_literal(_STATEMENT)}, 0)) AS statement"
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file", statement_expr
    )


def parse_create_statement(statement: str) -> Table | None:
    """Parse a ``CREATE TABLE`` statement into a `Table`, or return None if it cannot be parsed."""
    match = _CREATE.fullmatch(statement)
    if not match or _COLUMN.sub("", match[3]):
        return None
    columns = {
        name.replace("]]", "]"): SPARK_TYPES.get(sql_type, "string").format(size=size)
        for name, sql_type, size in _COLUMN.findall(match[3])
    }
    return Table(match[2].replace("]]", "]"), columns)


def parse_insert_statements(
    statements_df: DataFrame, table: Table, schema_name: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Add ``row``, a struct of each statement's typed values, and ``fault``, its parse error if any."""
    prefix = insert_prefix(table.name, schema_name)
    is_table_insert = (
        f"startswith(statement, {string_literal(prefix)}) AND endswith(statement, ');')"
    )
    values_clause = (
        f"substr(statement, {len(prefix) + 1}, length(statement) - {len(prefix) + 2})"
    )
    df = with_exprs(
        statements_df, listed=f"if({is_table_insert}, {values_clause}, NULL)"
    )

    values_pattern = string_literal(rf"\A{_VALUE}(?:, {_VALUE})*+\z")
    literals_expr = rf"""CASE
        WHEN NOT contains(listed, '\'') THEN split(replace(listed, ', ', ','), ',')
        WHEN listed RLIKE {values_pattern} THEN regexp_extract_all(listed, {string_literal(_VALUE)}, 0) END"""
    df = with_exprs(df, literals=prevent_inlining(literals_expr))

    literals = {
        quoted(name): f"get(literals, {index})"
        for index, name in enumerate(table.columns)
    }
    fields = [
        f"{_parse_literal_sql(literals[quoted(name)], data_type)} AS {quoted(name)}"
        for name, data_type in table.columns.items()
    ]
    df = with_exprs(df, row=f"struct({', '.join(fields)})")
    cast_failures = ", ".join(
        f"row.{name} IS NULL AND {literal} != 'NULL'"
        for name, literal in literals.items()
    )
    error_expr = f"""CASE
        WHEN literals IS NULL THEN 'not_an_insert'
        WHEN size(literals) != {len(table.columns)} THEN 'wrong_value_count'
        WHEN array_contains(array({cast_failures}), true) THEN 'unreadable_value' END"""
    return with_exprs(df, fault=error_expr).drop("listed", "literals")


def _parse_literal_sql(literal: str, data_type: str) -> str:
    if data_type not in ("string", "date", "timestamp_ntz", "timestamp"):
        return f"try_cast(nullif({literal}, 'NULL') AS {data_type})"
    unquoted = rf"replace(substr({literal}, 2, length({literal}) - 2), '\'\'', '\'')"
    return (
        rf"try_cast(if(startswith({literal}, '\''), {unquoted}, NULL) AS {data_type})"
    )
