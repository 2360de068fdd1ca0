"""Incrementally refresh the five stored tables as pages arrive, replacing the nightly batch job.

Pages can arrive out of order. Rows are validated against others with the same run date, so each
micro-batch validates its games, players and teams against that run date's documents and upserts them,
unless a later run date has already written them.

A late-arriving lower attempt supersedes a document that is already loaded. Some of that document's
rows must then be retracted and the rows they overwrote restored. Every document is therefore retained,
and only those rows are rebuilt from other run dates or from the stream's initial snapshot. The result
depends only on which pages have arrived, so replaying a batch is idempotent.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.ingest.documents import NIGHTLY_PAGE_KEY, parse_documents
from courtbook.ingest.staging import (
    get_latest_accepted_rows,
    get_field_groups,
    build_quarantine_rows,
    build_staged_rows,
)
from courtbook.operators import merge
from courtbook.operators.validation import IS_VALID
from courtbook.plans.refresh import commit_in_order
from courtbook.schemas import (
    GAMES,
    PLAYER_STATISTICS,
    PLAYERS,
    STORED_TABLES,
    TABLES,
    TEAM_STATISTICS,
    TEAMS,
    Table,
)
from courtbook.sources.folders import Location
from courtbook.sources.tables import DatasetLike, Dataset, snapshot_dataset, read_table
from courtbook.sources.versioned import Version, VersionedTable
from courtbook.streaming.feeds import StreamJob, StreamOptions
from courtbook.workspace import (
    materialize,
    materialize_measured,
    map_concurrently,
    limit_codegen_method_size,
)

# Uniquely identifies a stored document, even among exact duplicates.
_ROW_POSITION_COLUMNS = {
    "file_no": "xxhash64(_metadata.file_path)",
    "row_no": "_metadata.row_index",
}


@dataclass(frozen=True)
class Scope:
    """The IDs in a document that determine which rows it can affect in a group of tables."""

    column: str
    ids: str
    tables: tuple[Table, ...]

    def mentions(self, documents: DataFrame) -> DataFrame:
        referenced_ids = documents.filter("is_complete").selectExpr(
            "game_id AS page_game_id",
            "run_date",
            f"explode({self.ids}) AS {self.column}",
        )
        return referenced_ids.filter(f"{self.column} IS NOT NULL")

    def documents_for(self, keys: DataFrame, documents: DataFrame) -> DataFrame:
        """Return documents that reference the given IDs or (ID, run date) pairs. The lookup uses only ID columns."""
        references = self.mentions(documents).join(keys, keys.columns, "left_semi")
        page_keys = references.selectExpr(
            "page_game_id AS game_id", "run_date"
        ).distinct()
        return documents.join(
            materialize(page_keys), list(NIGHTLY_PAGE_KEY), "left_semi"
        )


SCOPES = (
    Scope("person_id", "roster.person_id", (PLAYERS,)),
    Scope("team_id", "array(home_team_id, away_team_id)", (TEAMS,)),
    Scope(
        "game_id",
        "array(document_game_id)",
        (GAMES, TEAM_STATISTICS, PLAYER_STATISTICS),
    ),
)


@dataclass(frozen=True)
class StagedUpdate:
    """The (ID, run date) pairs a batch affects in one table (``touched``) and their staged rows."""

    scope: Scope
    touched: DataFrame
    staged: DataFrame


@dataclass(frozen=True)
class DocumentStore:
    """All ingested documents, partitioned by run date first so a batch can skip listing other dates."""

    folder: Location
    schema: StructType

    def add(self, documents: DataFrame, number: int) -> list[str]:
        """Write a batch, overwriting any earlier attempt, and return its run date partition names."""
        with self.folder.temporary_child() as temp_dir:
            staging_dir = temp_dir / "documents"
            with_exprs(documents, batch=str(number)).write.partitionBy(
                "run_date", "batch"
            ).parquet(staging_dir.path)
            partitions = staging_dir.names()
            for partition in partitions:
                (self.folder / partition).install(
                    f"batch={number}", staging_dir / partition
                )
        return partitions

    def read(self, partitions: Sequence[str] = ()) -> DataFrame:
        """Read the given run date partitions (default: all), including ``batch`` and row position columns."""
        root = self.folder.path
        paths = [f"{root}/{partition}" for partition in partitions] or [root]
        return with_exprs(
            self.folder.spark.read.schema(self.schema)
            .option("basePath", root)
            .parquet(*paths),
            **_ROW_POSITION_COLUMNS,
        )


def first_kept(documents: DataFrame) -> DataFrame:
    """Deduplicate stored documents to the earliest per game and run date. Only IDs are shuffled and sorted."""
    partition_by = ", ".join(NIGHTLY_PAGE_KEY)
    order_by = ", ".join(["attempt", "fetched_at", *_ROW_POSITION_COLUMNS])
    ranked = documents.selectExpr(
        *_ROW_POSITION_COLUMNS,
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS turn",
    )
    duplicates = materialize(ranked.filter("turn > 1").select(*_ROW_POSITION_COLUMNS))
    return documents.join(duplicates, list(_ROW_POSITION_COLUMNS), "left_anti").drop(
        *_ROW_POSITION_COLUMNS
    )


def stream_refresh(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Stream incoming pages into the stored tables and return the resulting per-game coverage."""
    job = StreamJob(spark, data, options)
    dataset = replace(
        job.dataset, warehouse=job.dataset.warehouse or f"{job.folder}/warehouse"
    )
    start = _get_initial_snapshot(spark, dataset, job.folder)
    documents = parse_documents(job.feed("game_pages"), *get_field_groups())
    with limit_codegen_method_size(spark):
        job.run(documents, partial(apply_documents, spark, dataset, start, job.folder))
    return game_coverage(spark, dataset)


def _get_initial_snapshot(
    spark: SparkSession, dataset: Dataset, folder: str
) -> Dataset:
    """Return the dataset pinned to the table versions recorded on the stream's first run."""
    snapshot_dir = Location(spark, f"{folder}/start")
    if not snapshot_dir.names():
        snapshot_dir.add_next_json(
            {
                name: asdict(version)
                for name, version in snapshot_dataset(spark, dataset).versions.items()
            }
        )
    return replace(
        dataset,
        versions={
            name: Version(**fields)
            for name, fields in snapshot_dir.read_latest_json().items()
        },
    )


def apply_documents(
    spark: SparkSession,
    dataset: Dataset,
    start: Dataset,
    folder: str,
    documents: DataFrame,
    number: int,
) -> None:
    """Store a micro-batch of documents, then validate and commit the affected rows of every table."""
    store = DocumentStore(Location(spark, f"{folder}/documents"), documents.schema)
    partitions = store.add(documents, number)
    if not partitions:
        return
    partition_docs = store.read(partitions)
    batch_docs = partition_docs.filter(f"batch = {number}")
    same_key_docs = partition_docs.join(batch_docs, list(NIGHTLY_PAGE_KEY), "left_semi")
    bios = read_table(spark, dataset, "player_bios")
    deduped_docs, deduped_batch_docs = map_concurrently(
        spark, first_kept, [partition_docs, batch_docs]
    )
    updates_by_scope = map_concurrently(
        spark,
        lambda scope: _stage_scope(scope, deduped_docs, same_key_docs, bios),
        SCOPES,
    )
    updates = {
        name: update
        for scope_updates in updates_by_scope
        for name, update in scope_updates.items()
    }

    quarantined = build_quarantine_rows(
        deduped_batch_docs, {name: update.staged for name, update in updates.items()}
    )
    commit_in_order(
        spark,
        {f"{folder}/quarantine/batch={number}": quarantined},
        [dataset.stored(spark, table) for table in STORED_TABLES],
        lambda target: _prepare_version(
            target, updates[target.table.name], start, store, bios
        ),
    )


def _stage_scope(
    scope: Scope, deduped_docs: DataFrame, same_key_docs: DataFrame, bios: DataFrame
) -> dict[str, StagedUpdate]:
    """Validate the rows for each (ID, run date) referenced by a new document or one with the same page key."""
    affected_keys = materialize(
        scope.mentions(same_key_docs).select(scope.column, "run_date").distinct()
    )
    affected_docs = scope.documents_for(affected_keys, deduped_docs)

    def stage_table(table: Table) -> tuple[str, StagedUpdate]:
        staged = build_staged_rows(table, affected_docs, bios).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        return table.name, StagedUpdate(scope, affected_keys, materialize(staged))

    return dict(map_concurrently(affected_keys.sparkSession, stage_table, scope.tables))


def _prepare_version(
    target: VersionedTable,
    update: StagedUpdate,
    start: Dataset,
    store: DocumentStore,
    bios: DataFrame,
) -> Version:
    """Prepare a table version that rolls back rows that are no longer valid, then upserts the validated rows."""
    table = TABLES[target.table.name]
    key = list(target.table.key)
    affected_keys = update.touched
    run_date_cols = ["run_date"] if "run_date" in target.table.columns else []
    affected_rows = target.read_around(affected_keys).join(
        affected_keys, [update.scope.column, *run_date_cols], "left_semi"
    )
    orphaned_rows = affected_rows.join(
        update.staged.filter(IS_VALID), [*key, *run_date_cols], "left_anti"
    )
    retracted_keys, metrics = materialize_measured(
        orphaned_rows.select(key), n="count(*)"
    )
    staged = update.staged
    if metrics["n"]:
        history = update.scope.documents_for(
            retracted_keys.select(update.scope.column), first_kept(store.read())
        )
        staged = staged.unionByName(
            materialize(
                build_staged_rows(table, history, bios).join(
                    retracted_keys, key, "left_semi"
                )
            )
        )
    accepted = get_latest_accepted_rows(staged, table).select(
        target.table.loaded_columns
    )

    def apply_changes(existing: DataFrame) -> DataFrame:
        if metrics["n"]:
            snapshot_rows = target.read_around(
                retracted_keys, start.versions[table.name]
            ).join(retracted_keys, key, "left_semi")
            existing = merge.replace_groups(existing, retracted_keys, snapshot_rows)
        return merge.upsert(
            existing,
            (
                merge.drop_stale_rows(accepted, existing, key, "run_date")
                if run_date_cols
                else accepted
            ),
            key,
        )

    return target.prepare(affected_keys, apply_changes)


def game_coverage(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each stored game with its team row, player row and known player counts and total player points."""
    known_players = read_table(spark, data, "players").selectExpr(
        "person_id", "1 AS known"
    )
    stat_lines = union_all(
        [
            read_table(spark, data, "player_statistics").join(
                known_players, "person_id", "left"
            ),
            read_table(spark, data, "team_statistics").selectExpr(
                "game_id", "1 AS team_line"
            ),
        ]
    )
    aggregations = {
        "team_rows": "count(team_line)",
        "player_rows": "count(person_id)",
        "known_players": "count(known)",
        "player_points": "sum(points)",
    }
    games = read_table(spark, data, "games").select(
        "game_id", "game_date", "home_score", "away_score", "arena_id"
    )
    return games.join(
        stat_lines.groupBy("game_id").agg(*named_exprs(**aggregations)),
        "game_id",
        "left",
    ).fillna(0, list(aggregations))
