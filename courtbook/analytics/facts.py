"""Definitions shared by all reports: seasons, decided games and appearances."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.dates import season_of
from courtbook.functions.expressions import with_exprs, struct_of
from courtbook.sources.tables import DatasetLike, read_table

REGULAR_SEASON = "game_type = 'Regular Season'"
PLAYOFFS = "game_type = 'Playoffs'"
GAME_ORDER = ("game_date", "game_id")


def dated_games(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return games with a non-null date, adding a ``season`` column."""
    return with_exprs(
        read_table(spark, data, "games").filter("game_date IS NOT NULL"),
        season=season_of("game_date"),
    )


def decided_games(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return dated games between distinct teams with unequal scores. ``home_margin`` is positive for a home win."""
    games = dated_games(spark, data).filter(
        "home_team_id != away_team_id AND home_score != away_score"
    )
    return with_exprs(games, home_margin="bigint(home_score) - away_score")


def team_results(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, one per team.

    Adds ``team_id``, ``opponent_id``, ``at_home``, ``scored``, ``allowed``, ``margin`` and ``won``.
    """

    def build_team_struct(side: str, opponent_side: str) -> str:
        return struct_of(
            team_id=f"{side}_team_id",
            opponent_id=f"{opponent_side}_team_id",
            at_home=str(side == "home"),
            scored=f"{side}_score",
            allowed=f"{opponent_side}_score",
        )

    team_games = games.selectExpr(
        "*",
        f"inline(array({build_team_struct('home', 'away')}, {build_team_struct('away', 'home')}))",
    )
    return with_exprs(
        team_games, margin="bigint(scored) - allowed", won="scored > allowed"
    )


def normalize_matchups(games: DataFrame) -> DataFrame:
    """Add ``team_a``, ``team_b``, ``score_a`` and ``score_b``, where team A has the lower team id."""
    is_team_a_home = "home_team_id < away_team_id"
    return with_exprs(
        games,
        team_a="least(home_team_id, away_team_id)",
        team_b="greatest(home_team_id, away_team_id)",
        score_a=f"if({is_team_a_home}, home_score, away_score)",
        score_b=f"if({is_team_a_home}, away_score, home_score)",
    )


def played_lines(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return player stat lines with playing time, including those with no matching game."""
    return read_table(spark, data, "player_statistics").filter("num_minutes > 0")


def appearances(
    spark: SparkSession, data: DatasetLike, games: DataFrame | None = None
) -> DataFrame:
    """Join stat lines with playing time to ``games``, which defaults to all dated games."""
    return played_lines(spark, data).join(
        dated_games(spark, data) if games is None else games, "game_id"
    )
