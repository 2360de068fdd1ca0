"""Compare results ignoring row order, and run the reference SQL queries on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.crosscheck import build_reference_sql
from courtbook.schemas import TABLES


def run_sql(folder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(folder) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder, query_name: str) -> pa.Table:
    return run_sql(folder, build_reference_sql(query_name))


def get_expected_loaded_rows(folder, table_name: str) -> list[dict]:
    """Return a stored table's expected rows after loading all pages in the folder, per the reference SQL."""
    return (
        run_reference_query(folder, f"load_{table_name}")
        .select(list(TABLES[table_name].columns))
        .to_pylist()
    )


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def index_by_key(result, *key: str) -> dict:
    """Index rows by key, asserting uniqueness. Single-column keys are not wrapped in a tuple."""
    rows = collect_rows(result)
    rows_by_key = {
        tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = _sort_rows(collect_rows(actual))
    expected = _sort_rows(collect_rows(expected))
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"got and wanted {mismatches} in {actual_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_values = [None if isinstance(value, float) else value for value in values]
        return repr(exact_values), [
            value for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def to_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return rows as tuples of the given columns (default: all), sorted with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_rows(result)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
