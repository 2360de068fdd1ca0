"""Test SQL dump, restore and database transfers."""

import sqlite3
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from courtbook.plans.backup import (
    restore_dump,
    sql_dump,
    list_table_folders,
    write_dump,
)
from courtbook.schemas import BASE_TABLES
from courtbook.sources.sql_reader import parse_create_statement
from courtbook.sources.sql_writer import (
    build_create_statements,
    flatten_catalog,
    build_insert_statements,
)
from courtbook.sources.tables import Dataset, read_table
from tests.building import (
    make_catalog_column,
    make_df,
    make_schedule_entry,
    page,
    make_table_df,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql, to_sorted_tuples


def test_values_are_formatted_as_sql_literals(spark):
    df = make_df(
        spark,
        "a string, b boolean, c double, d decimal(6,3), e date, f timestamp_ntz, g bigint",
        (
            "O'Neal\n\\",
            True,
            1.0,
            Decimal(48),
            date(1946, 11, 1),
            datetime(2024, 3, 10, 2, 30),
            -(2**40),
        ),
        (
            "NULL",
            False,
            float("nan"),
            None,
            None,
            datetime(2024, 1, 1, 0, 0, 0, 250_000),
            None,
        ),
        ("", None, float("-inf"), Decimal(0), None, None, 0),
    )
    assert [row.statement for row in build_insert_statements(df, "a]b").collect()] == [
        "INSERT INTO [dbo].[a]]b] VALUES ('O''Neal\n\\', 1, 1.0, 48.000, "
        "'1946-11-01', '2024-03-10 02:30:00', -1099511627776);",
        "INSERT INTO [dbo].[a]]b] VALUES ('NULL', 0, NULL, NULL, NULL, '2024-01-01 00:00:00.250000', NULL);",
        "INSERT INTO [dbo].[a]]b] VALUES ('', NULL, NULL, 0.000, NULL, NULL, 0);",
    ]


def test_create_statement_is_built_from_catalog_and_parsed_back(spark):
    catalog_rows = [
        make_catalog_column(1, "fees", 10, "fee [net]", "numeric"),
        make_catalog_column(
            1, "fees", 1, "id", "int", is_nullable=False, is_identity=True
        ),
        make_catalog_column(1, "fees", 2, "Role Code", "nchar", max_length=7),
        make_catalog_column(1, "fees", 3, "remarks", "varchar"),
        make_catalog_column(2, "a_view", 1, "id", "int", object_type="V"),
    ]
    [(statement,)] = to_sorted_tuples(
        build_create_statements(make_table_df(spark, "catalog_columns", catalog_rows)),
        "statement",
    )
    assert statement == (
        "CREATE TABLE [dbo].[fees] (\n    [id] [int] NOT NULL IDENTITY(1,1),\n    [Role Code] [nchar](3) NULL,"
        "\n    [remarks] [varchar](MAX) NULL,\n    [fee [net]]] [numeric](6,3) NULL\n);"
    )
    expected_columns = {
        "id": "int",
        "Role Code": "string",
        "remarks": "string",
        "fee [net]": "decimal(6,3)",
    }
    assert parse_create_statement(statement).columns == expected_columns
    assert parse_create_statement(statement.replace("NOT NULL", "NOT")) is None


def test_flatten_catalog_joins_system_tables(spark):
    objects_df = make_df(
        spark,
        "object_id int, schema_name string, name string, type string",
        (1, "dbo", "fees", "U "),
    )
    columns_df = make_df(
        spark,
        "object_id int, column_id int, name string, user_type_id int, max_length int, precision int, scale int, "
        "is_nullable boolean, is_identity boolean",
        (1, 1, "fee", 106, -1, 6, 3, True, False),
    )
    types_df = make_df(
        spark, "user_type_id int, name string", (106, "decimal"), (56, "int")
    )
    assert collect_rows(flatten_catalog(objects_df, columns_df, types_df)) == [
        make_catalog_column(1, "fees", 1, "fee", "decimal")
    ]


def test_dump_loads_into_sqlite(spark, odd, tiny, tmp_path):
    write_dump(spark, tiny, str(tmp_path))
    row_counts = to_sorted_tuples(
        sql_dump(spark, odd, str(tmp_path)).groupBy("table_name").count()
    )
    script = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("*/part-*"))
    ).decode()

    def to_sqlite_value(value):
        return (
            str(value)
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            "ATTACH ':memory:' AS dbo;" + script.replace("(MAX)", "")
        )
        for table in BASE_TABLES:
            expected_rows = [
                tuple(map(to_sqlite_value, row))
                for row in to_sorted_tuples(run_sql(odd, f"FROM {table.name}"))
            ]
            cursor = connection.execute(
                f"SELECT * FROM dbo.{table.name} ORDER BY {', '.join(table.columns)}"
            )
            assert cursor.fetchall() == expected_rows
            assert (table.name, len(expected_rows)) in row_counts


def test_restore_recovers_all_rows_and_quarantines_invalid_statements(
    spark, odd, tmp_path: Path
):
    write_dump(spark, odd, str(tmp_path / "dump"), file_bytes=300_000)
    # Synthetic corruption: all but the last of these statements are intentionally invalid.
    invalid_statements = {
        "INSERT INTO [dbo].[coaches] VALUES (70, 'cut off": "not_an_insert",
        "INSERT INTO [dbo].[coaches] VALUES (71, 'a', 'b');": "wrong_value_count",
        "INSERT INTO [dbo].[coaches] VALUES (72, 'a', 'b', '1990-02-30');": "unreadable_value",
        "INSERT INTO [dbo].[coaches] VALUES (x, NULL, NULL, NULL);": "unreadable_value",
        "DROP TABLE [dbo].[coaches];": "not_an_insert",
    }
    valid_statement = "INSERT INTO [dbo].[coaches] VALUES (73, 'a', '', NULL);"
    coaches_dir = list_table_folders(spark, str(tmp_path / "dump"))["coaches"]
    Path(coaches_dir, "part-extra.txt").write_text(
        "\n".join([*invalid_statements, valid_statement])
    )

    restored_tables = restore_dump(
        spark, str(tmp_path / "dump"), str(tmp_path / "restored")
    )
    extra_rows = {
        "coaches": [
            {"coach_id": 73, "first_name": "a", "last_name": "", "birth_date": None}
        ]
    }
    for table in BASE_TABLES:
        original_df = read_table(spark, odd, table.name)
        assert restored_tables[table.name].dtypes == original_df.dtypes
        assert_same_rows(
            restored_tables[table.name],
            collect_rows(original_df) + extra_rows.get(table.name, []),
            tolerance=0,
        )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "restored" / "quarantine.parquet")
    )
    assert (
        dict(to_sorted_tuples(quarantine_df, "statement", "fault"))
        == invalid_statements
    )


def test_failed_dump_raises_and_preserves_previous_dump(spark, odd, tmp_path):
    write_dump(spark, odd, str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        write_dump(
            spark,
            Dataset(odd, locations={"arenas": str(tmp_path / "missing")}),
            str(tmp_path),
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_dump_files_respect_size_limit(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        arenas=[{"arena_id": n, "notes": "'" * 3000} for n in range(40)],
    )
    write_dump(spark, source, str(tmp_path / "dump"), file_bytes=20_000)
    sizes = [
        path.stat().st_size for path in (tmp_path / "dump").glob("*_arenas/part-*")
    ]
    assert max(sizes) <= 20_000 and sum(sizes) > 40 * 6000


def test_dump_rejects_directory_with_unrelated_files(spark, empty, tmp_path):
    (tmp_path / "LICENSE").touch()
    with pytest.raises(FileExistsError):
        write_dump(spark, empty, str(tmp_path))
