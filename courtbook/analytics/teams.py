"""Team reports: standings, streaks, head-to-head records, efficiency, franchise eras and coaches."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import all_not_null, with_exprs, named_exprs
from courtbook.operators.joins import skew_join
from courtbook.operators.merge import get_first_row_per_key
from courtbook.operators.ranking import with_rank
from courtbook.operators.sequences import Sequences
from courtbook.operators.temporal import join_point_in_time
from courtbook.schemas import TEAM_HISTORIES
from courtbook.sources.tables import DatasetLike, read_table

# Standard estimate of the fraction of free throws that end a possession.
FREE_THROW_WEIGHT = 0.44
_ACTIVE_YEAR_COLUMNS = ("year_founded", "year_active_till")


def season_standings(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each team's regular-season record and rank, using its name as of its last game that season."""
    results = facts.team_results(
        facts.decided_games(spark, data).filter(facts.REGULAR_SEASON)
    )
    metric_exprs = {
        "wins": "count_if(won)",
        "losses": "count_if(NOT won)",
        "home_wins": "count_if(won AND at_home)",
        "points_for": "sum(scored)",
        "points_against": "sum(allowed)",
        "win_share": "count_if(won) / count(*)",
    }
    season_records = results.groupBy("season", "team_id").agg(
        *named_exprs(**metric_exprs, last_year="year(max(game_date))")
    )
    ranked = with_rank(season_records, "season_rank", ["season"], "win_share")
    grouped_histories = read_table(spark, data, "team_histories").groupBy(
        "team_id", *_ACTIVE_YEAR_COLUMNS
    )
    histories = grouped_histories.agg(*named_exprs(team_name="min(team_name)"))
    with_team_names = join_point_in_time(
        ranked,
        histories,
        ("team_id", "team_id"),
        "last_year",
        _ACTIVE_YEAR_COLUMNS,
        "left",
    )
    standings = get_first_row_per_key(
        with_team_names,
        ["season", "team_id"],
        "year_founded DESC, team_name NULLS LAST",
    )
    return standings.select(
        "season", "team_id", "team_name", *metric_exprs, "season_rank"
    )


def team_streaks(
    spark: SparkSession, data: DatasetLike, least_games: int = 3
) -> DataFrame:
    """Return each team's winning and losing streaks of at least ``least_games`` games. Streaks can span seasons."""
    results = facts.team_results(facts.decided_games(spark, data))
    streaks = Sequences(results, ["team_id"], facts.GAME_ORDER, ["won"]).runs("won")
    return streaks.filter(f"n_rows >= {least_games}").selectExpr(
        "team_id",
        "first.game_id AS first_game_id",
        "won",
        "n_rows AS n_games",
        "first.game_date AS start_date",
        "last.game_date AS end_date",
        "is_last AS is_ongoing",
    )


def head_to_head(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the all-time record and latest game for each pair of teams that have played each other."""
    latest_game_expr = "max(struct(game_date, game_id, if(score_a > score_b, team_a, team_b) AS winner))"
    metric_exprs = named_exprs(
        n_games="count(*)",
        wins_a="count_if(score_a > score_b)",
        wins_b="count_if(score_a < score_b)",
        points_a="sum(score_a)",
        points_b="sum(score_b)",
        largest_margin="max(abs(home_margin))",
        last_game_id=f"{latest_game_expr}.game_id",
        last_game_date="max(game_date)",
        last_winner=f"{latest_game_expr}.winner",
    )
    return (
        facts.normalize_matchups(facts.decided_games(spark, data))
        .groupBy("team_a", "team_b")
        .agg(*metric_exprs)
    )


def team_efficiency(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute possessions, points per 100 possessions and the four factors from each team's season totals.

    Only includes games with exactly two team stat lines and no nulls in the required measures.
    """
    measures = """
        points field_goals_made field_goals_attempted three_pointers_made
        free_throws_attempted rebounds_offensive rebounds_defensive turnovers
    """.split()
    team_stats = read_table(spark, data, "team_statistics").select(
        "game_id", "team_id", *measures
    )
    is_complete = f"count(*) = 2 AND bool_and({all_not_null(measures)})"
    game_totals = (
        team_stats.groupBy("game_id")
        .agg(
            *named_exprs(
                usable=is_complete,
                **{f"both_{name}": f"sum({name})" for name in measures},
            )
        )
        .filter("usable")
        .join(facts.dated_games(spark, data), "game_id")
    )
    total_exprs = named_exprs(
        n_games="count(*)",
        **{name: f"sum({name})" for name in measures},
        **{f"opposing_{name}": f"sum(both_{name} - {name})" for name in measures},
    )

    def build_possessions_expr(prefix: str = "") -> str:
        base_expr = f"{prefix}field_goals_attempted - {prefix}rebounds_offensive + {prefix}turnovers"
        return (
            f"double({base_expr} + {FREE_THROW_WEIGHT} * {prefix}free_throws_attempted)"
        )

    season_totals = (
        skew_join(team_stats, game_totals, "game_id")
        .groupBy("season", "team_id")
        .agg(*total_exprs)
    )
    metric_exprs = named_exprs(
        possessions=build_possessions_expr(),
        offensive_rating=f"try_divide(100 * points, {build_possessions_expr()})",
        defensive_rating=f"try_divide(100 * opposing_points, {build_possessions_expr('opposing_')})",
        effective_fg="try_divide(field_goals_made + three_pointers_made / 2, field_goals_attempted)",
        turnover_rate=f"try_divide(turnovers, {build_possessions_expr()})",
        offensive_rebound_rate="try_divide(rebounds_offensive, rebounds_offensive + opposing_rebounds_defensive)",
        free_throw_rate="try_divide(free_throws_attempted, field_goals_attempted)",
    )
    return season_totals.select("season", "team_id", "n_games", *metric_exprs)


def franchise_era_records(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each franchise's win-loss record for every city and name in its history."""
    era_cols = list(TEAM_HISTORIES.columns)
    eras = (
        read_table(spark, data, "team_histories")
        .filter(all_not_null(["team_id", *_ACTIVE_YEAR_COLUMNS]))
        .distinct()
    )
    count_conditions = {
        "wins": "won",
        "losses": "NOT won",
        "playoff_wins": f"won AND {facts.PLAYOFFS}",
    }
    yearly_totals = (
        facts.team_results(facts.decided_games(spark, data))
        .groupBy("team_id", *named_exprs(game_year="year(game_date)"))
        .agg(
            *named_exprs(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                }
            ),
            *named_exprs(
                first_game_date="min(game_date)", last_game_date="max(game_date)"
            ),
        )
    )
    totals_with_era = join_point_in_time(
        yearly_totals, eras, ("team_id", "team_id"), "game_year", _ACTIVE_YEAR_COLUMNS
    )
    total_exprs = named_exprs(
        **{name: f"coalesce(sum({name}), 0)" for name in count_conditions},
        first_game_date="min(first_game_date)",
        last_game_date="max(last_game_date)",
    )
    return (
        totals_with_era.unionByName(eras, allowMissingColumns=True)
        .groupBy(era_cols)
        .agg(*total_exprs)
    )


def coach_tenures(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each team's coaching tenures with dates and win-loss records. A returning coach starts a new tenure."""
    team_stats = read_table(spark, data, "team_statistics").filter(
        "coach_id IS NOT NULL"
    )
    coached_games = team_stats.join(facts.dated_games(spark, data), "game_id")
    team_sequences = Sequences(
        coached_games, ["team_id"], facts.GAME_ORDER, ["coach_id", "win"]
    )
    tenures = team_sequences.runs("coach_id", wins="win", losses="NOT win")
    return tenures.join(
        read_table(spark, data, "coaches"), "coach_id", "left"
    ).selectExpr(
        "team_id",
        "run_no AS tenure_no",
        "coach_id",
        "last_name",
        "first.game_date AS start_date",
        "last.game_date AS end_date",
        "n_rows AS n_games",
        "wins",
        "losses",
    )


def playoff_series(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Reconstruct playoff series from individual games, with game-by-game results and the series winner."""
    series_key = ["season", "tournament_round", "team_a", "team_b"]
    games = facts.normalize_matchups(
        facts.decided_games(spark, data).filter(facts.PLAYOFFS)
    )
    # Encode results as an A/B string per block, so a whole series is collected as strings rather than game rows.
    sorted_games_expr = "sort_array(collect_list(struct(game_date, game_id, if(score_a > score_b, 'A', 'B') AS letter)))"
    games_with_block = Sequences(
        games, series_key, facts.GAME_ORDER, ["score_a", "score_b"]
    ).rows
    block_results = games_with_block.groupBy(*series_key, "block").agg(
        *named_exprs(
            letters=f"array_join({sorted_games_expr}.letter, '')",
            start_date="min(game_date)",
        )
    )
    initial_state = "named_struct('lead', 0L, 'lowest', 0L, 'highest', 0L)"
    merge_lambda = """(course, next) -> named_struct(
        'lead', course.lead + next.lead,
        'lowest', least(course.lowest, course.lead + next.lowest),
        'highest', greatest(course.highest, course.lead + next.highest))"""
    game_state_lambda = """letter -> if(letter = 'A',
        named_struct('lead', 1L, 'lowest', 0L, 'highest', 1L),
        named_struct('lead', -1L, 'lowest', -1L, 'highest', 0L))"""
    block_results = with_exprs(
        block_results,
        course=f"aggregate(transform(split(letters, ''), {game_state_lambda}), {initial_state}, {merge_lambda})",
    )
    series_results = block_results.groupBy(series_key).agg(
        *named_exprs(
            pieces="sort_array(collect_list(struct(block, letters, course)))",
            start_date="min(start_date)",
        )
    )
    series_results = with_exprs(
        series_results,
        results="array_join(pieces.letters, '')",
        a=f"aggregate(pieces.course, {initial_state}, {merge_lambda})",
    )
    return series_results.selectExpr(
        *series_key,
        "(length(results) + a.lead) DIV 2 AS wins_a",
        "(length(results) - a.lead) DIV 2 AS wins_b",
        "results",
        "start_date",
        "CASE WHEN a.lead > 0 THEN team_a WHEN a.lead < 0 THEN team_b END AS series_winner",
        "CASE WHEN a.lead > 0 THEN a.lowest < 0 WHEN a.lead < 0 THEN a.highest > 0 END AS came_from_behind",
    )
