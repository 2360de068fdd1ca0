"""Run the end-to-end nightly pipeline, from landed pages to published files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import create_literal_df, named_exprs, union_all
from courtbook.ingest.schedule import NIGHTLY_MODE
from courtbook.plans import backup, publish
from courtbook.plans.refresh import refresh
from courtbook.schemas import PLAYER_STATISTICS
from courtbook.sources.compression import GZIP, text_compression
from courtbook.sources.folders import Location
from courtbook.sources.sql_reader import parse_insert_statements
from courtbook.sources.tables import DatasetLike, snapshot_dataset, ensure_writable
from courtbook.workspace import create_scratch_folder


def refresh_then_publish(
    spark: SparkSession,
    data: DatasetLike,
    output: str | None = None,
    as_of: date | None = None,
    mode: str = NIGHTLY_MODE,
    compression: str = GZIP,
) -> DataFrame:
    """Refresh the tables, write the SQL dump and CSV exports, and return their row counts.

    A failed refresh raises before anything is published. The dump and exports read the same
    snapshot of the tables, even if another refresh commits concurrently.

    Args:
        compression: ``gzip``, or ``none`` for uncompressed files, which take several times the space.
    """
    dataset = ensure_writable(spark, data)
    folder = output or create_scratch_folder(spark, "release")
    with text_compression(compression):
        refresh(spark, dataset, as_of, mode)
        snapshot = snapshot_dataset(spark, dataset)
        shelf = Location(spark, folder).shelf_beside()
        backup.write_dump(spark, snapshot, f"{folder}/sql", shelf=shelf)
        manifest = publish.write_exports(spark, snapshot, f"{folder}/csv", shelf)
    publish.require_success(manifest)

    exports = {}
    for name, statements in backup.read_dump_statements(spark, f"{folder}/sql").items():
        if name == PLAYER_STATISTICS.name:
            statements = parse_insert_statements(statements, PLAYER_STATISTICS).select(
                "row.points"
            )
        exports["sql", name] = statements
    for name in (entry["export_name"] for entry in manifest):
        exports["csv", name] = publish.read_export(
            spark, snapshot, f"{folder}/csv", name
        )
    return _count_artifact_rows(spark, exports)


def _count_artifact_rows(
    spark: SparkSession, exports: dict[tuple[str, str], DataFrame]
) -> DataFrame:
    """Return ``n_rows`` per artifact and export, plus ``total_points`` for player statistics."""
    stats_table = PLAYER_STATISTICS.name
    export_keys = [
        {"artifact": artifact, "export_name": name} for artifact, name in exports
    ]
    count_inputs = [
        create_literal_df(spark, export_keys, "artifact string, export_name string")
    ]
    for (artifact, name), df in exports.items():
        labels = (f"'{artifact}' AS artifact", f"'{name}' AS export_name")
        count_inputs.append(
            df.selectExpr(
                *labels, "1 AS record", *(["points"] if name == stats_table else [])
            )
        )
    totals = named_exprs(
        n_rows="count(record)",
        total_points=f"if(export_name = '{stats_table}', coalesce(sum(points), 0), NULL)",
    )
    return union_all(count_inputs).groupBy("artifact", "export_name").agg(*totals)
