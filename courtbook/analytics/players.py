"""Aggregate player reports: season stats, career totals, leaders, age curves and draft classes."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.teams import FREE_THROW_WEIGHT
from courtbook.functions.dates import completed_years
from courtbook.functions.expressions import (
    all_not_null,
    with_exprs,
    labels_where,
    named_exprs,
    struct_of,
)
from courtbook.operators.cleaning import POSITIONS
from courtbook.operators.joins import skew_join
from courtbook.operators.ranking import summarize_counts, get_top_n_per_key, with_rank
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize

MAIN_MEASURES = ("points", "rebounds_total", "assists")
HEADLINE_MEASURES = (*MAIN_MEASURES, "steals", "blocks")


def player_season_stats(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute each player's totals, scoring average, true shooting and double-doubles by season and game type."""
    double_digit_count_expr = " + ".join(
        f"int(({name} >= 10) IS TRUE)" for name in HEADLINE_MEASURES
    )
    shooting_filter = f"FILTER (WHERE {all_not_null(['points', 'field_goals_attempted', 'free_throws_attempted'])})"
    attempts_expr = f"sum(field_goals_attempted) {shooting_filter} + {FREE_THROW_WEIGHT} * sum(free_throws_attempted) {shooting_filter}"
    metric_exprs = named_exprs(
        n_games="count(*)",
        **{name: f"sum({name})" for name in ("num_minutes", *MAIN_MEASURES)},
        points_per_game="avg(points)",
        true_shooting=f"try_divide(sum(points) {shooting_filter}, 2 * double({attempts_expr}))",
        double_doubles=f"count_if({double_digit_count_expr} >= 2)",
        triple_doubles=f"count_if({double_digit_count_expr} >= 3)",
    )
    return (
        facts.appearances(spark, data)
        .groupBy("person_id", "season", "game_type")
        .agg(*metric_exprs)
    )


def player_career_totals(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the career totals, best game and all-time scoring rank of everyone in the players table."""
    best_game_sort_key = "if(points IS NULL, NULL, struct(-bigint(points) AS shortfall, game_date, game_id))"
    season_totals = (
        facts.appearances(spark, data)
        .groupBy("person_id", "season", "team_id")
        .agg(
            *named_exprs(
                n_games="count(*)", **{name: f"sum({name})" for name in MAIN_MEASURES}
            ),
            *named_exprs(
                first_game_date="min(game_date)",
                last_game_date="max(game_date)",
                best=f"min({best_game_sort_key})",
            ),
        )
    )
    total_exprs = {
        "n_games": "sum(n_games)",
        "n_seasons": "count(DISTINCT season)",
        "n_teams": "count(DISTINCT team_id)",
        **{name: f"sum({name})" for name in MAIN_MEASURES},
    }
    game_exprs = {
        "first_game_date": "min(first_game_date)",
        "last_game_date": "max(last_game_date)",
        "best_game_id": "min(best).game_id",
    }
    careers = season_totals.groupBy("person_id").agg(
        *named_exprs(**total_exprs, **game_exprs)
    )
    players = read_table(spark, data, "players").select(
        "person_id", "first_name", "last_name"
    )
    player_totals = materialize(
        players.join(careers, "person_id", "left").fillna(0, list(total_exprs))
    )
    return with_rank(player_totals, "points_rank", [], "points").select(
        *player_totals.columns, "points_rank"
    )


def season_leaders(
    spark: SparkSession, data: DatasetLike, places: int = 10, least_games: int = 10
) -> DataFrame:
    """Return each regular season's per-game leaders in the five headline measures. Ties share a rank."""
    measure_structs = ", ".join(
        struct_of(
            measure=f"'{name}'",
            n_games=f"count({name})",
            per_game=f"try_divide(sum({name}), count({name}))",
        )
        for name in HEADLINE_MEASURES
    )
    qualified = (
        facts.appearances(spark, data)
        .filter(facts.REGULAR_SEASON)
        .groupBy("season", "person_id")
        .agg(*named_exprs(tallies=f"array({measure_structs})"))
        .selectExpr("season", "person_id", "inline(tallies)")
        .filter(f"n_games >= {least_games}")
    )
    leaders = get_top_n_per_key(
        qualified, "leader_rank", ["season", "measure"], "per_game DESC", places
    )
    return leaders.join(read_table(spark, data, "players"), "person_id", "left").select(
        "season",
        "measure",
        "person_id",
        "last_name",
        "n_games",
        "per_game",
        "leader_rank",
    )


def age_curve(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute playing time and per-36-minute stats by age and position. Players count under each of their positions."""
    position_flags = {position: f"is_{position}" for position in POSITIONS}
    sum_exprs = named_exprs(
        **{name: f"sum({name})" for name in ("num_minutes", *MAIN_MEASURES)}
    )
    player_stats = facts.appearances(spark, data).filter(all_not_null(MAIN_MEASURES))
    player_age_totals = (
        skew_join(player_stats, read_table(spark, data, "players"), "person_id")
        .filter("birth_date <= cast(game_date AS DATE)")
        .groupBy(
            "person_id",
            *position_flags.values(),
            *named_exprs(age=completed_years("birth_date", "game_date")),
        )
        .agg(*named_exprs(n="count(*)"), *sum_exprs)
    )
    positions_expr = labels_where(
        {
            **position_flags,
            "unknown": f"({' OR '.join(position_flags.values())}) IS NOT TRUE",
        }
    )
    metric_exprs = named_exprs(
        n_players="count(*)",
        n_appearances="sum(n)",
        minutes_per_game="sum(num_minutes) / sum(n)",
        **{
            f"{name.removesuffix('_total')}_per_36": f"36 * sum({name}) / sum(num_minutes)"
            for name in MAIN_MEASURES
        },
    )
    return (
        with_exprs(player_age_totals, position_group=f"explode({positions_expr})")
        .groupBy("position_group", "age")
        .agg(*metric_exprs)
    )


def draft_class_output(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Aggregate career production by draft year and round, including undrafted players and those with no draft data."""
    draft_class_key = ["draft_year", "draft_round"]
    careers = (
        facts.played_lines(spark, data)
        .groupBy("person_id")
        .agg(*named_exprs(n_games="count(*)", points="sum(points)"))
    )
    points_histogram = (
        read_table(spark, data, "players")
        .join(careers, "person_id", "left")
        .fillna(0, ["n_games", "points"])
        .groupBy(*draft_class_key, "points")
        .agg(
            *named_exprs(
                n="count(*)",
                n_played="count_if(n_games > 0)",
                n_games="sum(n_games)",
                person_id="min(person_id)",
            )
        )
    )
    total_exprs = {
        "n_players": "sum(n)",
        "n_played": "sum(n_played)",
        "n_games": "sum(n_games)",
        "total_points": "sum(n * points)",
    }
    class_stats = summarize_counts(
        points_histogram,
        draft_class_key,
        "points",
        **total_exprs,
        best_person_id="max_by(person_id, points)",
    )
    return class_stats.selectExpr(
        *draft_class_key, *total_exprs, "median AS median_points", "best_person_id"
    )
