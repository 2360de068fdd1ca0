"""Preview the rows each nightly refresh would produce, without modifying any table.

The ``accepted`` column indicates whether a row passes validation.
"""

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import with_exprs
from courtbook.ingest.documents import landed_documents
from courtbook.ingest.flatten import team_rows
from courtbook.ingest.staging import get_field_groups, build_staged_rows
from courtbook.operators.validation import IS_VALID
from courtbook.schemas import GAMES, PLAYER_STATISTICS, PLAYERS, TEAM_STATISTICS, Table
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize


def preview_table(spark: SparkSession, data: DatasetLike, table: Table) -> DataFrame:
    bios = read_table(spark, data, "player_bios") if table == PLAYERS else None
    staged_df = build_staged_rows(
        table,
        materialize(landed_documents(spark, data, *get_field_groups([table]))),
        bios,
    )
    return with_exprs(staged_df, accepted=IS_VALID).drop("violations")


def flatten_games(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return one row per game and run date, with derived duration, winner and attendance."""
    return preview_table(spark, data, GAMES)


def flatten_team_stats(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return two team box score rows per game and run date, with quarter scores and chart measures."""
    return preview_table(spark, data, TEAM_STATISTICS)


def flatten_player_stats(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return one box score row per rostered player, game and run date."""
    return preview_table(spark, data, PLAYER_STATISTICS)


def enrich_players(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the rostered players for each run date, enriched with a valid biography where available."""
    return preview_table(spark, data, PLAYERS)


def distinct_teams(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the distinct teams in each run date's documents."""
    return team_rows(landed_documents(spark, data))
