"""Resolve table paths, read tables with their declared schemas and write results."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import quoted
from courtbook.schemas import STORED_TABLES, TABLES, Table
from courtbook.sources.folders import Location, replacing
from courtbook.sources.versioned import RANGE_BYTES, Version, VersionedTable
from courtbook.workspace import create_scratch_folder


@dataclass(frozen=True)
class Dataset:
    """The locations of one set of box-score tables.

    Attributes:
        source: Read-only directory with a ``<table>.parquet`` for each table.
        warehouse: Directory for the refreshed tables, which take precedence over those in ``source``,
            and for the refresh's quarantine and run metadata.
        locations: Path overrides for individual tables outside ``source``.
        range_bytes: Target size in bytes of a refreshed table's range partitions.
        versions: Pinned versions of refreshed tables to read instead of the current ones.
    """

    source: str
    warehouse: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    range_bytes: int = RANGE_BYTES
    versions: Mapping[str, Version] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.source}/{name}.parquet")

    def stored(self, spark: SparkSession, table: Table) -> VersionedTable:
        """Return the warehouse table. If it has non-key columns, ``run_date`` tracks each row's last update."""
        if self.warehouse is None:
            raise ValueError("Stored tables need a warehouse folder")
        if table.columns.keys() != set(table.key):
            table = replace(table, columns={**table.columns, "run_date": "date"})
        table_dir = f"{self.warehouse}/{table.name}"
        return VersionedTable(
            spark, table, table_dir, self.path(table.name), self.range_bytes
        )


# Every job accepts either a Dataset or the path of its source directory.
DatasetLike = Dataset | str


def as_dataset(data: DatasetLike) -> Dataset:
    return data if isinstance(data, Dataset) else Dataset(str(data))


def ensure_writable(spark: SparkSession, data: DatasetLike) -> Dataset:
    """Return the dataset, adding a scratch warehouse for a trial run if none is configured."""
    dataset = as_dataset(data)
    return (
        dataset
        if dataset.warehouse
        else replace(dataset, warehouse=create_scratch_folder(spark, "warehouse"))
    )


def snapshot_dataset(spark: SparkSession, data: DatasetLike) -> Dataset:
    """Pin the current warehouse table versions so that repeated reads are consistent."""
    dataset = as_dataset(data)
    if dataset.warehouse is None or dataset.versions:
        return dataset
    return replace(
        dataset,
        versions={
            table.name: dataset.stored(spark, table).current()
            for table in STORED_TABLES
        },
    )


def read_table(spark: SparkSession, data: DatasetLike, name: str) -> DataFrame:
    """Read a table's current or pinned version. Later refreshes do not affect the returned DataFrame."""
    dataset, table = as_dataset(data), TABLES[name]
    if dataset.warehouse and table in STORED_TABLES:
        return (
            dataset.stored(spark, table)
            .read(dataset.versions.get(name))
            .drop("run_date")
        )
    return read_source(spark, dataset, name)


def read_source(spark: SparkSession, dataset: Dataset, name: str) -> DataFrame:
    """Read a table from its source files, ignoring any refreshes."""
    return spark.read.schema(TABLES[name].ddl).parquet(dataset.path(name))


def read_whole_table(spark: SparkSession, data: DatasetLike, name: str) -> DataFrame:
    """Read the current state of any source table, including columns outside its declared schema.

    A refresh never writes undeclared columns, so for refreshed tables they are joined from the source.
    """
    dataset = as_dataset(data)
    table = TABLES.get(name)
    source_df = spark.read.parquet(dataset.path(name), mergeSchema=True)
    if not dataset.warehouse or table not in STORED_TABLES:
        return source_df
    df = read_table(spark, dataset, name)
    if undeclared_columns := [
        quoted(column) for column in source_df.columns if column not in table.columns
    ]:
        df = df.join(
            source_df.select(*table.key, *undeclared_columns), list(table.key), "left"
        )
    return df.select(*map(quoted, dict.fromkeys([*source_df.columns, *table.columns])))


def list_table_names(spark: SparkSession, data: DatasetLike) -> list[str]:
    """List all source table names, including tables without a declared schema."""
    dataset = as_dataset(data)
    source = Location(spark, dataset.source)
    if not source.exists():
        raise FileNotFoundError(dataset.source)
    files = (name for name in source.names() if name.endswith(".parquet"))
    return sorted(
        {name.removesuffix(".parquet") for name in files} | dataset.locations.keys()
    )


def has_table(spark: SparkSession, data: DatasetLike, name: str) -> bool:
    return Location(spark, as_dataset(data).path(name)).exists()


def read_tables(
    spark: SparkSession, data: DatasetLike, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data, name) for name in names}


def write_parquet(df: DataFrame, path: str, *partition_by: str, **options) -> DataFrame:
    """Write a DataFrame as Parquet, replacing any existing output at ``path``, and read it back."""
    spark = df.sparkSession
    with replacing(spark, path) as staging_path:
        df.write.options(**options).partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def write_result(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a job's result to ``<output_dir>/<name>.parquet``, or to scratch space, and read it back."""
    return write_parquet(
        df,
        f"{output_dir or create_scratch_folder(df.sparkSession, 'result')}/{name}.parquet",
    )
