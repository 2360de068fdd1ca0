"""Stage validated batches for the stored tables and quarantine rejected records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.ingest import flatten, people
from courtbook.ingest.documents import (
    GAME_FACTS,
    PLAYER_BOX_SCORES,
    ROSTERS,
    TEAM_BOX_SCORES,
    FieldGroup,
    parse_first_documents,
)
from courtbook.operators.merge import get_first_row_per_key
from courtbook.operators.validation import IS_VALID, IS_INVALID, validate_rows
from courtbook.schemas import PLAYER_STATISTICS, PLAYERS, STORED_TABLES, TEAMS, Table
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize, materialize_measured, map_concurrently

_FIELD_GROUP_BY_TABLE = {
    "players": ROSTERS,
    "games": GAME_FACTS,
    "team_statistics": TEAM_BOX_SCORES,
    "player_statistics": PLAYER_BOX_SCORES,
}
_FLATTENER_BY_TABLE = {
    "games": flatten.game_rows,
    "team_statistics": flatten.team_statistic_rows,
    "player_statistics": flatten.player_statistic_rows,
}


def get_field_groups(tables: Sequence[Table] = STORED_TABLES) -> list[FieldGroup]:
    """Return the field groups the given tables need in addition to the document header."""
    return [
        _FIELD_GROUP_BY_TABLE[table.name]
        for table in tables
        if table.name in _FIELD_GROUP_BY_TABLE
    ]


def build_staged_rows(
    table: Table, documents: DataFrame, bios: DataFrame | None = None
) -> DataFrame:
    """Build a table's rows from complete documents, with ``run_date`` and ``violations`` columns."""
    complete_documents = documents.filter("is_complete")
    if table == TEAMS:
        return with_exprs(
            flatten.team_rows(complete_documents),
            violations="cast(array() AS ARRAY<STRING>)",
        )
    if table == PLAYERS:
        players = people.player_rows(complete_documents, bios)
        return validate_rows(
            players, table, batch_key=None, rules={"unreadable": "unreadable"}
        )
    return validate_rows(
        _FLATTENER_BY_TABLE[table.name](complete_documents),
        table,
        batch_key=["run_date"],
    )


def get_latest_accepted_rows(staged_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate accepted rows for loading, keeping the latest run date per key."""
    return get_first_row_per_key(
        staged_df.filter(IS_VALID).drop("violations"), table.key, "run_date DESC"
    )


def build_quarantine_rows(
    documents: DataFrame, staged_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one row per rejected record and violation, with the record's content as JSON."""
    quarantine_dfs = [
        _format_quarantine_rows(
            documents.filter("NOT is_complete"), "documents", "'incomplete'", "game_id"
        )
    ]
    if PLAYER_STATISTICS.name in staged_dfs:
        missing_id_df = flatten.explode_players(
            documents.filter("is_complete"), "lines"
        ).filter("person_id IS NULL")
        quarantine_dfs.append(
            _format_quarantine_rows(
                missing_id_df, PLAYER_STATISTICS.name, "'no_person_id'", "game_id"
            )
        )
    for table in STORED_TABLES:
        if table.name in staged_dfs and table != TEAMS:
            rejected_df = staged_dfs[table.name].filter(IS_INVALID)
            game_id_expr = "game_id" if "game_id" in table.key else "NULL"
            member_id_expr = next(
                (name for name in table.key if name != "game_id"), "NULL"
            )
            quarantine_dfs.append(
                _format_quarantine_rows(
                    rejected_df,
                    table.name,
                    "explode(violations)",
                    game_id_expr,
                    member_id_expr,
                )
            )
    return union_all(quarantine_dfs)


def _format_quarantine_rows(
    df: DataFrame,
    table_name: str,
    violation_expr: str,
    game_id_expr: str,
    member_id_expr: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        "run_date",
        f"'{table_name}' AS table_name",
        f"{violation_expr} AS violation",
        f"cast({game_id_expr} AS BIGINT) AS game_id",
        f"cast({member_id_expr} AS BIGINT) AS member_id",
        "to_json(struct(*)) AS content",
    )


@dataclass(frozen=True)
class StagedTable:
    """A table's staged rows, accepted and rejected counts, and the run date range of the accepted rows."""

    table: Table
    rows: DataFrame
    n_accepted: int
    n_refused: int
    first_night: date | None
    last_night: date | None

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(IS_VALID)

    @property
    def latest(self) -> DataFrame:
        is_single_run_date = self.first_night == self.last_night
        return (
            self.accepted
            if is_single_run_date
            else get_latest_accepted_rows(self.rows, self.table)
        )


@dataclass(frozen=True)
class StagedBatch:
    """The earliest document per game and run date, and the tables staged from them, in commit order."""

    documents: DataFrame
    staged: Mapping[str, StagedTable]

    def quarantine(self) -> DataFrame:
        return build_quarantine_rows(
            self.documents,
            {name: staged_table.rows for name, staged_table in self.staged.items()},
        )


def stage_batch(
    pages: DataFrame, bios: DataFrame | None, tables: Sequence[Table] = STORED_TABLES
) -> StagedBatch:
    """Parse the pages once, then flatten and validate each table's rows and write them to scratch tables."""
    documents = materialize(parse_first_documents(pages, *get_field_groups(tables)))

    def stage_table(table: Table) -> StagedTable:
        accepted_date_expr = f"if({IS_VALID}, run_date, NULL)"
        staged_df, metrics = materialize_measured(
            build_staged_rows(table, documents, bios),
            n_accepted=f"count_if({IS_VALID})",
            n_refused=f"count_if({IS_INVALID})",
            first_night=f"min({accepted_date_expr})",
            last_night=f"max({accepted_date_expr})",
        )
        return StagedTable(table, staged_df, **metrics)

    staged_tables = map_concurrently(documents.sparkSession, stage_table, tables)
    return StagedBatch(
        documents,
        {staged_table.table.name: staged_table for staged_table in staged_tables},
    )


def validate_batch(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Report violations of the stored tables' key, type and length constraints for each run date."""
    documents = materialize(
        parse_first_documents(
            read_table(spark, data, "game_pages"), *get_field_groups()
        )
    )
    bios = read_table(spark, data, "player_bios")
    staged_dfs = {
        table.name: build_staged_rows(table, documents, bios) for table in STORED_TABLES
    }
    grouped_violations = build_quarantine_rows(documents, staged_dfs).groupBy(
        "run_date", "table_name", "violation", "game_id", "member_id"
    )
    return grouped_violations.agg(*named_exprs(n_rows="count(*)"))
