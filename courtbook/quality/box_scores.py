"""Data quality checks for the stored box score statistics."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.league import REGULATION_MINUTES
from courtbook.functions.expressions import (
    with_exprs,
    labels_where,
    named_exprs,
    union_all,
)
from courtbook.operators.joins import skew_join
from courtbook.operators.sequences import Sequences
from courtbook.schemas import BOX_MEASURES, QUARTER_POINTS
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize

SHOTS = ("field_goals", "three_pointers", "free_throws")
# The source site reports percentages to three decimal places.
PERCENTAGE_TOLERANCE = 0.001

# Maps each rule to its violation predicate. Comparisons with null do not count as violations.
LINE_RULES = {
    "made_over_attempted": " OR ".join(
        f"{shot}_made > {shot}_attempted" for shot in SHOTS
    ),
    "threes_over_field_goals": "three_pointers_made > field_goals_made",
    "points_sum": "points != 2L * field_goals_made + coalesce(three_pointers_made, 0) + free_throws_made",
    "rebounds_sum": "rebounds_total != bigint(rebounds_offensive) + rebounds_defensive",
    "negative": f"least({', '.join(name for name in BOX_MEASURES if name != 'plus_minus_points')}) < 0",
    "percentage": " OR ".join(
        f"{shot}_attempted > 0 AND "
        f"abs({shot}_percentage - try_divide({shot}_made, {shot}_attempted)) > {PERCENTAGE_TOLERANCE}D"
        for shot in SHOTS
    ),
}


def stat_line_violations(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return one row per arithmetic rule violated by a player or team stat line."""
    violation_expr = f"explode({labels_where(LINE_RULES)}) AS violation"
    return union_all(
        read_table(spark, data, name).selectExpr(
            f"'{name}' AS table_name",
            "game_id",
            f"{id_column} AS member_id",
            violation_expr,
        )
        for name, id_column in (
            ("player_statistics", "person_id"),
            ("team_statistics", "team_id"),
        )
    )


def box_score_reconciliation(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find game-team pairs whose final score does not match the team, player or quarter point totals."""
    join_keys = ["game_id", "team_id"]
    games = read_table(spark, data, "games").filter(
        "(home_team_id = away_team_id) IS NOT TRUE"
    )
    scores = facts.team_results(games).filter(
        "team_id IS NOT NULL AND scored IS NOT NULL"
    )
    quarter_sum = " + ".join(f"bigint({name})" for name in QUARTER_POINTS)
    team_totals = read_table(spark, data, "team_statistics").select(
        *join_keys, *named_exprs(team_points="points", quarter_points=quarter_sum)
    )
    player_totals = (
        read_table(spark, data, "player_statistics")
        .groupBy(join_keys)
        .agg(*named_exprs(player_points="sum(points)"))
    )
    # Overtime points are not stored by period, so quarters must sum to the score only in regulation games.
    quarter_shortfall = (
        f"quarter_points < scored AND game_duration <= {REGULATION_MINUTES}"
    )
    flags = {
        "team_differs": "NOT team_points <=> scored",
        "players_differ": "NOT player_points <=> scored",
        "quarters_differ": f"(quarter_points > scored OR {quarter_shortfall}) IS TRUE",
    }
    flagged_df = with_exprs(
        scores.join(team_totals, join_keys, "left").join(
            player_totals, join_keys, "left"
        ),
        **flags,
    )
    point_columns = (
        "scored AS score",
        "team_points",
        "player_points",
        "quarter_points",
    )
    return flagged_df.filter(" OR ".join(flags)).selectExpr(
        *join_keys, *point_columns, *flags
    )


def season_record_audit(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find team stat lines whose reported season record differs from the running totals of stored games."""
    season_keys = ["team_id", "season"]
    results = facts.team_results(
        facts.decided_games(spark, data).filter(facts.REGULAR_SEASON)
    )
    totals = {"counted_wins": "int(won)", "counted_losses": "int(NOT won)"}
    columns = ["team_id", "game_id", "season", "season_wins", "season_losses", *totals]
    mismatches = materialize(
        Sequences(results, season_keys, facts.GAME_ORDER, ["won"])
        .look_back(totals=totals)
        .join(read_table(spark, data, "team_statistics"), ["team_id", "game_id"])
        .filter("season_wins != counted_wins OR season_losses != counted_losses")
        .select(*columns, "game_date")
    )
    first_mismatches = mismatches.groupBy(season_keys).agg(
        *named_exprs(first_game_id="min(struct(game_date, game_id)).game_id")
    )
    return skew_join(mismatches, first_mismatches, season_keys).selectExpr(
        *columns, "game_id = first_game_id AS is_first"
    )


def stat_coverage_by_season(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Profile the completeness and value range of each player measure by season."""
    player_stats = read_table(spark, data, "player_statistics").join(
        facts.dated_games(spark, data), "game_id", "left"
    )
    unpivoted_df = player_stats.selectExpr(
        "season", f"posexplode(array({', '.join(BOX_MEASURES)})) AS (place, value)"
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_filled": "count(value)",
        "n_zero": "count_if(value = 0)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
    }
    profiles = unpivoted_df.groupBy("season", "place").agg(*named_exprs(**agg_exprs))
    return profiles.selectExpr(
        "season", f"array{tuple(BOX_MEASURES)}[place] AS measure", *agg_exprs
    )
