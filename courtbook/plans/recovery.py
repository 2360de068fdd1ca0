"""Simulate failure recovery: interrupt a refresh between two commits and rerun it."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import union_all
from courtbook.plans.refresh import STORED_NAMES, RefreshError, control_totals, refresh
from courtbook.schemas import TEAM_STATISTICS, Table
from courtbook.sources.tables import DatasetLike, Dataset, read_tables, ensure_writable
from courtbook.sources.versioned import Version, VersionedTable


class FailingTable(VersionedTable):
    """A table whose write tasks fail, simulating a storage outage."""

    def write(self, df: DataFrame, bounds: list[int], path: str) -> None:
        failing_predicate = f"raise_error(concat('Rehearsed outage at key ', {self.table.range_key})) IS NULL"
        super().write(df.filter(failing_predicate), bounds, path)

    def commit(self, version: Version | None) -> None:
        """Always raise, so that a run with no rows to write also fails."""
        raise OSError(f"Rehearsed outage of {self.folder}")


class DatasetWithOutage(Dataset):
    """A dataset whose team statistics cannot be written."""

    def stored(self, spark: SparkSession, table: Table) -> VersionedTable:
        original = super().stored(spark, table)
        if table != TEAM_STATISTICS:
            return original
        return FailingTable(
            spark, original.table, original.folder, original.seed, original.range_bytes
        )


def nightly_refresh_restart(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return control totals after a refresh fails at team statistics, and again after a normal rerun."""
    dataset = ensure_writable(spark, data)

    def read_control_totals(phase: str) -> DataFrame:
        return control_totals(read_tables(spark, dataset, *STORED_NAMES)).selectExpr(
            f"'{phase}' AS phase", "*"
        )

    try:
        refresh(spark, DatasetWithOutage(**asdict(dataset)))
    except RefreshError as error:
        if error.step != TEAM_STATISTICS.name:
            raise
    totals_after_failure = read_control_totals("stopped")
    refresh(spark, dataset)
    return union_all([totals_after_failure, read_control_totals("restarted")])
