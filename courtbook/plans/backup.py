"""Dump the base tables as SQL text, and restore such a dump.

A dump is a folder of numbered subfolders: ``00_schema``, then one per table. Concatenated in
name order, its files form a single SQL script.
"""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from courtbook.functions.expressions import (
    with_exprs,
    named_exprs,
    quoted,
    string_literal,
    union_all,
)
from courtbook.operators.profile import profile_columns
from courtbook.schemas import BASE_TABLES, Table
from courtbook.sources import sql_reader, sql_writer
from courtbook.sources.compression import compression_options
from courtbook.sources.folders import Location, replacing
from courtbook.sources.tables import (
    DatasetLike,
    snapshot_dataset,
    read_table,
    read_whole_table,
    list_table_names,
    write_result,
)
from courtbook.workspace import (
    map_concurrently,
    run_concurrently,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

SCHEMA_FOLDER = "00_schema"
# Files are read back whole, so only a single oversized statement may push one past this size.
TARGET_FILE_BYTES = 32 << 20
# Upper bound on the size of a numeric, date or time literal, including its separator.
MAX_LITERAL_BYTES = 44


def write_dump(
    spark: SparkSession,
    data: DatasetLike,
    output: str,
    file_bytes: int = TARGET_FILE_BYTES,
    shelf: Location | None = None,
) -> None:
    """Dump all columns of the base tables and of any other table in both the catalog and the source.

    Table definitions come from the catalog, or are inferred if its columns do not match the table's.
    """
    snapshot = snapshot_dataset(spark, data)
    catalog = read_table(spark, data, "catalog_columns")
    is_user_table = (catalog.object_type == sql_writer.USER_TABLE) & (
        catalog.schema_name == sql_writer.DEFAULT_SCHEMA
    )
    by_table = catalog.filter(
        is_user_table & catalog.object_name.isin(list_table_names(spark, snapshot))
    ).groupBy("object_name")
    ordered_columns = (
        "sort_array(collect_set(struct(column_no, column_name))).column_name"
    )
    catalog_columns = dict(
        by_table.agg(*named_exprs(column_names=ordered_columns)).collect()
    )
    names = list(
        dict.fromkeys(
            [*(table.name for table in BASE_TABLES), *sorted(catalog_columns)]
        )
    )
    tables = dict(
        zip(
            names,
            map_concurrently(spark, partial(read_whole_table, spark, snapshot), names),
        )
    )
    drifted_tables = {
        name: df
        for name, df in tables.items()
        if df.columns != catalog_columns.get(name)
    }
    valid_catalog = catalog.filter(
        ~(is_user_table & catalog.object_name.isin(list(drifted_tables)))
    )
    dump_tables(
        tables,
        valid_catalog.unionByName(sql_writer.infer_catalog(spark, drifted_tables)),
        output,
        file_bytes,
        shelf,
    )


def dump_tables(
    tables: Mapping[str, DataFrame],
    catalog: DataFrame,
    output: str,
    file_bytes: int = TARGET_FILE_BYTES,
    shelf: Location | None = None,
) -> None:
    """Stage a dump, then replace the previous one with it. A failed write raises and changes nothing."""
    spark = catalog.sparkSession
    options = compression_options()
    if unexpected := [
        name for name in Location(spark, output).names() if not re.match(r"\d+_", name)
    ]:
        raise FileExistsError(
            f"A dump takes a folder of its own, but {output} holds {unexpected[0]}"
        )

    def write_table(index: int, name: str) -> None:
        records_per_file = max(
            file_bytes // _estimate_max_statement_bytes(tables[name], name), 1
        )
        writer = sql_writer.build_insert_statements(tables[name], name).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.options(**options).text(f"{staging_dir}/{index:02d}_{name}")
        log.info("Dumped %s", name)

    def write_schema() -> None:
        definitions = sql_writer.build_create_statements(catalog).orderBy(
            "schema_name", "object_name"
        )
        definitions.select("statement").write.options(**options).text(
            f"{staging_dir}/{SCHEMA_FOLDER}"
        )

    with replacing(spark, output, shelf) as staging_dir:
        run_concurrently(
            spark,
            write_schema,
            *(partial(write_table, *entry) for entry in enumerate(tables, start=1)),
        )


def _estimate_max_statement_bytes(df: DataFrame, table_name: str) -> int:
    """Return an upper bound on the bytes per ``INSERT``, assuming every text character needs escaping."""
    length_exprs = [
        f"coalesce(octet_length({quoted(column)}), 0L)"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    text_bytes = (
        df.selectExpr(f"coalesce(max({' + '.join(length_exprs)}), 0)").first()[0]
        if length_exprs
        else 0
    )
    return (
        len(sql_writer.insert_prefix(table_name).encode())
        + MAX_LITERAL_BYTES * len(df.columns)
        + 2 * text_bytes
    )


def list_table_folders(spark: SparkSession, dump: str) -> dict[str, str]:
    """Map each table in a dump to its folder."""
    return {
        name.partition("_")[2]: f"{dump}/{name}"
        for name in Location(spark, dump).names()
        if name != SCHEMA_FOLDER
    }


def read_dump_statements(spark: SparkSession, dump: str) -> dict[str, DataFrame]:
    return {
        name: sql_reader.read_statements(spark, folder)
        for name, folder in list_table_folders(spark, dump).items()
    }


def restore_dump(
    spark: SparkSession, dump: str, output: str
) -> Mapping[str, DataFrame]:
    """Rebuild the dumped tables as ``<output>/<table>.parquet`` using only the dump's files.

    Invalid statements go to ``<output>/quarantine.parquet`` with their source file and error reason,
    or under ``<output>/_quarantine`` if a table is itself named ``quarantine``.
    """
    definitions = sql_reader.read_statements(spark, f"{dump}/{SCHEMA_FOLDER}")
    folders = list_table_folders(spark, dump)
    tables = _load_table_definitions(definitions, list(folders))
    invalid_dfs = [
        with_exprs(
            definitions.filter("NOT startswith(statement, 'CREATE TABLE ')"),
            fault="'not_a_definition'",
        )
    ]

    def restore_table(name: str) -> DataFrame | None:
        """Write one table and return its invalid statements, if any."""
        statements = sql_reader.read_statements(spark, folders[name])
        if name not in tables:
            return with_exprs(statements, fault="'undefined_table'")
        parsed_df = sql_reader.parse_insert_statements(statements, tables[name])
        observation = Observation()
        valid_df = parsed_df.observe(
            observation, *named_exprs(n_faults="count(fault)")
        ).filter("fault IS NULL")
        write_result(valid_df.select("row.*"), output, name)
        return (
            parsed_df.filter("fault IS NOT NULL").drop("row")
            if observation.get["n_faults"]
            else None
        )

    invalid_dfs += filter(None, map_concurrently(spark, restore_table, folders))
    write_result(
        union_all(invalid_dfs),
        f"{output}/_quarantine" if "quarantine" in tables else output,
        "quarantine",
    )
    return {
        name: spark.read.schema(table.ddl).parquet(f"{output}/{name}.parquet")
        for name, table in tables.items()
    }


def _load_table_definitions(
    definitions: DataFrame, names: list[str]
) -> dict[str, Table]:
    """Collect and parse only the named tables' definitions, since the catalog may hold many more."""
    prefixes = [f"CREATE TABLE {sql_writer.qualified_name(name)} (" for name in names]
    predicate = " OR ".join(
        [
            "false",
            *(
                f"startswith(statement, {string_literal(prefix)})"
                for prefix in prefixes
            ),
        ]
    )
    parsed_tables = (
        sql_reader.parse_create_statement(row.statement)
        for row in definitions.filter(predicate).collect()
    )
    return {table.name: table for table in parsed_tables if table}


def ddl_from_catalog(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return a ``CREATE TABLE`` statement for each user table in the database catalog."""
    return sql_writer.build_create_statements(
        read_table(spark, data, "catalog_columns")
    )


def sql_dump(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Write all base tables as SQL text and return the ``INSERT`` statements read back from the dump."""
    dump = output or create_scratch_folder(spark, "dump")
    write_dump(spark, data, dump)
    return union_all(
        statements.selectExpr(f"{string_literal(name)} AS table_name", "statement")
        for name, statements in read_dump_statements(spark, dump).items()
    )


def restore_sql_dump(
    spark: SparkSession,
    data: DatasetLike,
    dump: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Restore a dump and profile every restored column to verify that the backup is usable.

    Args:
        dump: Path to an existing dump. By default, a new one is created from ``data``.
    """
    if dump is None:
        dump = create_scratch_folder(spark, "dump")
        write_dump(spark, data, dump)
    return profile_columns(
        restore_dump(spark, dump, output or create_scratch_folder(spark, "restored"))
    )
