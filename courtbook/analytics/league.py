"""League-wide reports: trends, rest days, comebacks and attendance."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.dates import day_number
from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.operators.ranking import summarize_counts
from courtbook.schemas import QUARTER_POINTS
from courtbook.sources.tables import DatasetLike, read_table

REGULATION_MINUTES = 48


def league_trends_rollup(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Roll up scoring, home advantage and overtime by decade, season and game type, with a grand total."""
    measure_exprs = {
        "n_games": "1",
        "points": "bigint(scored) + allowed",
        "margins": "abs(margin)",
        "home_wins": "int(won)",
        "n_timed": "int(game_duration IS NOT NULL)",
        "overtimes": f"int(game_duration > {REGULATION_MINUTES})",
    }
    # Sum each game under its home team only, so one small aggregate provides both totals and team counts.
    team_totals = (
        with_exprs(
            facts.team_results(facts.decided_games(spark, data)),
            decade="season - pmod(season, 10)",
        )
        .groupBy("decade", "season", "game_type", "team_id")
        .agg(
            *named_exprs(
                **{
                    name: f"sum(if(at_home, {sql}, 0))"
                    for name, sql in measure_exprs.items()
                }
            )
        )
    )
    grain_expr = """CASE
        WHEN grouping(decade) = 1 THEN 'all' WHEN grouping(season) = 1 THEN 'decade'
        WHEN grouping(game_type) = 1 THEN 'season' ELSE 'game_type' END"""
    metric_exprs = {
        "n_games": "sum(n_games)",
        "n_teams": "count(DISTINCT team_id)",
        "mean_total_points": "sum(points) / sum(n_games)",
        "mean_margin": "sum(margins) / sum(n_games)",
        "home_win_share": "sum(home_wins) / sum(n_games)",
        "overtime_share": "try_divide(sum(overtimes), sum(n_timed))",
    }
    trends = team_totals.rollup("decade", "season", "game_type").agg(
        *named_exprs(grain=grain_expr, **metric_exprs)
    )
    return trends.select("grain", "decade", "season", "game_type", *metric_exprs)


def rest_day_effect(
    spark: SparkSession, data: DatasetLike, longest_gap: int = 4
) -> DataFrame:
    """Compute home advantage by days since each team's previous game that season, capped at ``longest_gap``.

    Only a team's first game of a day can have a gap above 0, so the window runs over one row
    per team, season and day rather than one row per game.
    """
    games = facts.decided_games(spark, data)
    team_days = (
        facts.team_results(games)
        .groupBy("team_id", "season", *named_exprs(day=day_number("game_date")))
        .agg(*named_exprs(opener="min(struct(game_date, game_id, at_home))"))
    )
    rest_days_expr = "day - lag(day) OVER (PARTITION BY team_id, season ORDER BY day)"
    rest_by_game = (
        team_days.selectExpr(
            "opener.game_id", "opener.at_home", f"{rest_days_expr} AS rest"
        )
        .groupBy("game_id")
        .agg(
            *named_exprs(
                opens_season="bool_or(rest IS NULL)",
                home_rest="max(if(at_home, rest, NULL))",
                away_rest="max(if(at_home, NULL, rest))",
            )
        )
    )
    gap_exprs = {
        f"{side}_gap": f"least(coalesce({side}_rest, 0), {longest_gap})"
        for side in ("home", "away")
    }
    metric_exprs = named_exprs(
        n_games="count(*)",
        home_wins="count_if(home_margin > 0)",
        home_win_share="count_if(home_margin > 0) / count(*)",
        mean_margin="avg(home_margin)",
    )
    games_with_rest = games.join(rest_by_game, "game_id", "left").filter(
        "opens_season IS NOT TRUE"
    )
    return games_with_rest.groupBy(*named_exprs(**gap_exprs)).agg(*metric_exprs)


def comeback_rates(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute the trailing team's win rate by quarter and deficit."""
    quarter_cols = list(QUARTER_POINTS)
    running_score_exprs = [
        " + ".join(f"bigint({name})" for name in quarter_cols[:quarter])
        for quarter in (1, 2, 3)
    ]
    lead_exprs = ", ".join(
        f"max(if(win, {score}, NULL)) - max(if(NOT win, {score}, NULL))"
        for score in running_score_exprs
    )
    is_decided = "count(*) = 2 AND count_if(win) = 1 AND count_if(NOT win) = 1"
    quarter_leads = (
        read_table(spark, data, "team_statistics")
        .groupBy("game_id")
        .agg(*named_exprs(decided=is_decided, leads=f"array({lead_exprs})"))
        .filter("decided")
        .selectExpr("posexplode(leads) AS (place, winners_lead)")
        .filter("winners_lead != 0")
    )
    deficits = quarter_leads.groupBy(
        *named_exprs(after_quarter="place + 1", deficit="abs(winners_lead)")
    ).agg(*named_exprs(n_games="count(*)", comebacks="count_if(winners_lead < 0)"))
    cumulative_window = "OVER (PARTITION BY after_quarter ORDER BY deficit DESC)"
    return with_exprs(
        deficits,
        comeback_share="comebacks / n_games",
        share_from_at_least=f"sum(comebacks) {cumulative_window} / sum(n_games) {cumulative_window}",
    )


def arena_capacities(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the maximum listed ``capacity`` per arena, excluding arenas with no known capacity."""
    arenas = read_table(spark, data, "arenas").filter("capacity > 0")
    return arenas.groupBy("arena_id").agg(*named_exprs(capacity="max(capacity)"))


def arena_attendance(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute attendance, fill rate, sellouts and season-over-season attendance ratio by arena and season."""
    attendance_counts = (
        facts.dated_games(spark, data)
        .filter("arena_id IS NOT NULL")
        .groupBy(
            "arena_id",
            "season",
            *named_exprs(crowd="if(attendance > 0, attendance, NULL)"),
        )
        .agg(*named_exprs(n="count(*)"))
    )
    season_stats = summarize_counts(
        attendance_counts.join(arena_capacities(spark, data), "arena_id", "left"),
        ["arena_id", "season", "capacity"],
        "crowd",
        n_games="sum(n)",
        n_known="sum(if(crowd IS NULL, 0, n))",
        visitors="sum(n * crowd)",
        full_houses="sum(if(crowd >= capacity, n, 0))",
    )
    previous_season_window = "OVER (PARTITION BY arena_id ORDER BY season RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return with_exprs(
        season_stats, mean_attendance="try_divide(visitors, n_known)"
    ).selectExpr(
        "arena_id",
        "season",
        "n_games",
        "n_known",
        "mean_attendance",
        "median AS median_attendance",
        "mean_attendance / capacity AS fill_rate",
        "if(capacity IS NULL, NULL, full_houses) AS sellouts",
        f"mean_attendance / max(mean_attendance) {previous_season_window} AS ratio_to_previous",
    )
