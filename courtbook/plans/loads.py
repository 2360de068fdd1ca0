"""Load one stored table from all landed pages, regardless of the schedule.

Each job validates its input, quarantines rejected records, and returns the committed table.
All jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import with_exprs
from courtbook.ingest.staging import stage_batch
from courtbook.plans.refresh import commit_batch
from courtbook.schemas import (
    GAMES,
    PLAYER_STATISTICS,
    PLAYERS,
    TEAM_STATISTICS,
    TEAMS,
    Table,
)
from courtbook.sources.tables import DatasetLike, read_table, ensure_writable


def load_table(spark: SparkSession, data: DatasetLike, table: Table) -> DataFrame:
    dataset = ensure_writable(spark, data)
    bios = read_table(spark, dataset, "player_bios") if table == PLAYERS else None
    commit_batch(
        dataset, stage_batch(read_table(spark, dataset, "game_pages"), bios, [table])
    )
    return read_table(spark, dataset, table.name)


def load_players(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Upsert every player in the landed rosters, using their biography when available."""
    return load_table(spark, data, PLAYERS)


def load_teams(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Insert new teams from the landed pages and flag them with ``is_new`` in the result."""
    existing_teams = with_exprs(read_table(spark, data, TEAMS.name), was_stored="true")
    teams = load_table(spark, data, TEAMS)
    return teams.join(existing_teams, "team_id", "left").selectExpr(
        "team_id", "was_stored IS NULL AS is_new"
    )


def load_games(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Upsert the landed games. Existing rows keep their arena, type and tournament stage."""
    return load_table(spark, data, GAMES)


def load_team_statistics(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Upsert both team stat lines of each landed game. Existing rows keep their coach."""
    return load_table(spark, data, TEAM_STATISTICS)


def load_player_statistics(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Upsert the landed player stat lines. Rows for players missing from a later page are retained."""
    return load_table(spark, data, PLAYER_STATISTICS)
