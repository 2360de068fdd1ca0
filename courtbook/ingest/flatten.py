"""Flatten complete documents into rows for teams, games and both statistics tables.

Every row includes its ``run_date``. Numeric values remain doubles until validation, which casts them
and rejects those that do not fit the target type. Only `team_rows` triggers a shuffle.
"""

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs, struct_of
from courtbook.functions.minutes import duration_minutes, parse_whole_minutes
from courtbook.operators.cleaning import recode_sentinels
from courtbook.schemas import GAMES, PLAYER_STATISTICS, QUARTER_POINTS, TEAM_STATISTICS

# Durations of at least this many minutes are treated as playing time summed across all five players.
SUMMED_MINUTES_THRESHOLD = 120
PLAYERS_ON_COURT = 5


def team_rows(documents: DataFrame) -> DataFrame:
    """Return the distinct home and away team IDs for each run date."""
    team_id_expr = "explode(array(home_team_id, away_team_id)) AS team_id"
    return documents.selectExpr("run_date", team_id_expr).distinct()


def game_rows(documents: DataFrame) -> DataFrame:
    """Return one game row per document. The away team wins ties, and zero attendance means unknown."""
    with_minutes_df = with_exprs(
        documents,
        minutes=duration_minutes("coalesce(nullif(home_minutes, ''), duration)"),
    )
    games = with_exprs(
        with_minutes_df,
        game_id="document_game_id",
        game_duration=f"minutes / if(minutes >= {SUMMED_MINUTES_THRESHOLD}, {PLAYERS_ON_COURT}, 1)",
        winner="if(home_score > away_score, home_team_id, away_team_id)",
    )
    return recode_sentinels(games, zero_is_unknown=["attendance"]).select(
        "run_date", *GAMES.loaded_columns
    )


def explode_teams(documents: DataFrame) -> DataFrame:
    """Explode each document into two rows, one per team box score. ``win`` is null on a tie."""

    def build_team_struct(side: str, opponent: str) -> str:
        return struct_of(
            team_id=f"{side}_team_id",
            is_home=str(side == "home"),
            win=f"if({side}_score = {opponent}_score, NULL, {side}_score > {opponent}_score)",
            box=side,
        )

    teams_expr = f"inline(array({build_team_struct('home', 'away')}, {build_team_struct('away', 'home')}))"
    team_stats = documents.selectExpr(
        "run_date", "document_game_id AS game_id", teams_expr
    )
    return team_stats.selectExpr(
        "run_date", "team_id", "game_id", "is_home AS home", "win", "box.*"
    )


def with_quarter_scores(team_stats: DataFrame) -> DataFrame:
    """Pivot ``periods`` into one column per quarter, keeping the last duplicate and excluding overtime."""
    quarter_exprs = {
        name: f"try_element_at(filter(periods, listed -> listed.period = {quarter}), -1).score"
        for quarter, name in enumerate(QUARTER_POINTS, start=1)
    }
    return with_exprs(team_stats, **quarter_exprs).drop("periods")


def team_statistic_rows(documents: DataFrame) -> DataFrame:
    """Return one row per team in each document. Minutes are the total across the team's players."""
    team_stats = with_exprs(
        with_quarter_scores(explode_teams(documents)),
        num_minutes=duration_minutes("minutes"),
    )
    return team_stats.select("run_date", *TEAM_STATISTICS.loaded_columns)


def explode_players(documents: DataFrame, array_column: str) -> DataFrame:
    """Explode ``roster`` or ``lines`` into numbered rows, home team first, including entries with no ID."""
    exploded_df = documents.selectExpr(
        "run_date",
        "game_id AS page_game_id",
        "document_game_id AS game_id",
        f"posexplode({array_column}) AS (entry_no, entry)",
    )
    return exploded_df.select(
        "run_date", "page_game_id", "game_id", "entry_no", "entry.*"
    )


def player_statistic_rows(documents: DataFrame) -> DataFrame:
    """Return one row per roster entry with a person ID. Players without statistics get null measures."""
    entries = explode_players(documents, "lines").filter("person_id IS NOT NULL")
    with_minutes_df = entries.select(
        "*", *named_exprs(num_minutes=parse_whole_minutes("minutes"))
    )
    return with_minutes_df.select("run_date", *PLAYER_STATISTICS.loaded_columns)
