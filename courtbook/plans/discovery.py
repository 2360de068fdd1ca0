"""Discover a source's tables and publish them as CSV and SQL text, without predefined schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from courtbook.functions.expressions import with_exprs, create_literal_df, union_all
from courtbook.operators.profile import profile_columns
from courtbook.plans import backup
from courtbook.plans.publish import ExportError
from courtbook.sources.compression import GZIP, text_compression
from courtbook.sources.csv_files import read_csv, write_csv
from courtbook.sources.folders import Location, replacing
from courtbook.sources.sql_writer import infer_catalog
from courtbook.sources.tables import (
    DatasetLike,
    snapshot_dataset,
    read_whole_table,
    list_table_names,
)
from courtbook.workspace import try_map_concurrently, create_scratch_folder, switched_on

log = logging.getLogger(__name__)

# Data types that can be serialized to both CSV and SQL text.
TYPE_KINDS = {
    "integer": IntegralType,
    "decimal": DecimalType,
    "float": (FloatType, DoubleType),
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": (TimestampNTZType, TimestampType),
    "text": StringType,
}


def publish_discovered_tables(
    spark: SparkSession,
    data: DatasetLike,
    output: str | None = None,
    compression: str = GZIP,
) -> DataFrame:
    """Export every source table under ``csv`` and ``sql``, then read back and profile both copies.

    Both folders are fully overwritten, so tables dropped from the source are removed from them too.

    Args:
        compression: ``gzip``, or ``none`` for uncompressed files, which take several times the space.

    Raises:
        ExportError: Some tables are unreadable or have a nested or binary column. All others are written.
    """
    snapshot = snapshot_dataset(spark, data)
    folder = output or create_scratch_folder(spark, "tables")
    shelf = Location(spark, folder).shelf_beside()
    names = list_table_names(spark, snapshot)
    if not names:
        raise ExportError(f"{snapshot.source} holds no table")

    def export_table(name: str) -> DataFrame:
        df = read_whole_table(spark, snapshot, name)
        if unsupported_columns := [
            field.name for field in df.schema if not _get_type_kind(field)
        ]:
            raise TypeError(
                f"no text form for the columns {', '.join(unsupported_columns)}"
            )
        write_csv(df, f"{staging_dir}/{name}")
        return df

    with text_compression(compression):
        with replacing(spark, f"{folder}/csv", shelf) as staging_dir:
            futures = dict(zip(names, try_map_concurrently(spark, export_table, names)))
        tables = {
            name: future.result()
            for name, future in futures.items()
            if not future.exception()
        }
        backup.dump_tables(
            tables, infer_catalog(spark, tables), f"{folder}/sql", shelf=shelf
        )
    log.info("Published %d of %d tables", len(tables), len(names))
    if failures := [
        f"{name} ({futures[name].exception()})" for name in names if name not in tables
    ]:
        raise ExportError(f"Failed tables: {'; '.join(failures)}")
    return _profile_copies(spark, tables, folder)


def _get_type_kind(field: StructField) -> str | None:
    return next(
        (
            kind
            for kind, types in TYPE_KINDS.items()
            if isinstance(field.dataType, types)
        ),
        None,
    )


def _profile_copies(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> DataFrame:
    # zstd compresses long strings much better than Parquet's default codec.
    with switched_on(spark, "spark.sql.parquet.compression.codec", "zstd"):
        restored = backup.restore_dump(
            spark, f"{folder}/sql", create_scratch_folder(spark, "restored")
        )
    copies = {
        "csv": {
            name: read_csv(spark, f"{folder}/csv/{name}", df.schema)
            for name, df in tables.items()
        },
        "sql": restored,
    }
    columns = [
        {
            "table_name": name,
            "column_name": field.name,
            "column_no": position,
            "type_kind": _get_type_kind(field),
        }
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    metadata_df = create_literal_df(
        spark,
        columns,
        "table_name string, column_name string, column_no int, type_kind string",
    )
    profiles = union_all(
        with_exprs(profile_columns(copy), artifact=f"'{artifact}'")
        for artifact, copy in copies.items()
    )
    return profiles.join(metadata_df, ["table_name", "column_name"]).select(
        "artifact", *metadata_df.columns, "n_rows", "n_values", "n_distinct", "n_chars"
    )
