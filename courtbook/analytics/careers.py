"""Game-by-game career reports: rolling form, milestones, records and team stints."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import HEADLINE_MEASURES, MAIN_MEASURES
from courtbook.functions.dates import day_number, season_of
from courtbook.functions.expressions import with_exprs, named_exprs, struct_of
from courtbook.operators.merge import get_first_row_per_key
from courtbook.operators.ranking import with_rank
from courtbook.operators.sequences import Sequences
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize

MILESTONES = (100, 250, 500, 1000, 2500, 5000, 10000)
RECORD_MEASURES = (*HEADLINE_MEASURES, "three_pointers_made")


def _career_sequences(
    spark: SparkSession, data: DatasetLike, player_stats: DataFrame, *value_cols: str
) -> Sequences:
    dated_stats = player_stats.join(
        with_exprs(facts.dated_games(spark, data), day=day_number("game_date")),
        "game_id",
    )
    return Sequences(dated_stats, ["person_id"], facts.GAME_ORDER, value_cols)


def player_rolling_form(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compute 10-game rolling averages, 7-day rolling minutes and a career-high flag for each appearance."""
    careers = _career_sequences(
        spark,
        data,
        facts.played_lines(spark, data),
        "day",
        "num_minutes",
        *MAIN_MEASURES,
    )
    numbered = careers.look_back(
        totals={"appearance_no": "1"}, earlier_highs={"best_before": "points"}
    )
    avg_exprs = {
        f"{name.removesuffix('_total')}_last_10": f"avg({name})"
        for name in MAIN_MEASURES
    }
    rolling_avgs = careers.trailing(numbered, "appearance_no", (9, 0), **avg_exprs)

    # Pre-aggregate to one row per day to bound the window size, even for a skewed id shared by many people.
    weekly_minutes_expr = "sum(minutes) OVER (PARTITION BY person_id ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    daily_minutes = careers.rows.groupBy("person_id", "day").agg(
        *named_exprs(minutes="sum(num_minutes)")
    )
    return rolling_avgs.join(
        with_exprs(daily_minutes, minutes_last_7_days=weekly_minutes_expr),
        ["person_id", "day"],
    ).selectExpr(
        "person_id",
        "game_id",
        "appearance_no",
        *avg_exprs,
        "minutes_last_7_days",
        "coalesce(points > best_before, points IS NOT NULL) AS is_career_high",
    )


def career_milestones(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find the game in which each player first reached each career milestone, ranked by games needed."""
    total_exprs = {
        "games_needed": "1",
        **{f"career_{name}": name for name in MAIN_MEASURES},
    }
    running_totals = _career_sequences(
        spark, data, facts.played_lines(spark, data), *MAIN_MEASURES
    ).look_back(totals=total_exprs)
    crossing_conditions = {
        (
            name,
            milestone,
        ): f"career_{name} >= {milestone} AND career_{name} - {name} < {milestone}"
        for name in MAIN_MEASURES
        for milestone in MILESTONES
    }
    milestone_structs = ", ".join(
        struct_of(
            measure=f"'{name}'",
            milestone=str(milestone),
            career_total=f"career_{name}",
            crossed=condition,
        )
        for (name, milestone), condition in crossing_conditions.items()
    )
    candidates = running_totals.filter(
        " OR ".join(crossing_conditions.values())
    ).selectExpr("*", f"inline(array({milestone_structs}))")
    columns = [
        "person_id",
        "measure",
        "milestone",
        "game_id",
        "game_date",
        "career_total",
        "games_needed",
    ]
    # A negative correction can take a total back below a milestone; only the first crossing counts.
    first_crossings = materialize(
        get_first_row_per_key(
            candidates.filter("crossed").select(columns), columns[:3], "games_needed"
        )
    )
    ranked = with_rank(
        first_crossings,
        "speed_rank",
        ["measure", "milestone"],
        "games_needed",
        highest_first=False,
    )
    return ranked.select(*columns, "speed_rank")


def record_progression(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the history of all-time single-game records, each with the previous record and the date it was broken."""
    player_stats = facts.played_lines(spark, data)
    games = facts.dated_games(spark, data).select(*facts.GAME_ORDER)
    max_exprs = named_exprs(**{name: f"max({name})" for name in RECORD_MEASURES})
    max_by_timestamp = (
        player_stats.groupBy("game_id")
        .agg(*max_exprs)
        .join(games, "game_id")
        .groupBy("game_date")
        .agg(*max_exprs)
    )
    unpivoted = materialize(max_by_timestamp).unpivot(
        "game_date", list(RECORD_MEASURES), "measure", "record_value"
    )
    measure_sequences = Sequences(
        unpivoted, ["measure"], ["game_date"], ["record_value"]
    )
    history = measure_sequences.look_back(
        earlier_highs={"previous_value": "record_value"}
    )
    records = with_exprs(
        history.filter(
            "coalesce(record_value > previous_value, record_value IS NOT NULL)"
        ),
        broken_at="lead(game_date) OVER (PARTITION BY measure ORDER BY game_date)",
    )
    player_value_expr = (
        "CASE measure "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in RECORD_MEASURES)
        + " END"
    )
    record_holders = player_stats.join(
        materialize(records.join(games, "game_date")), "game_id"
    ).filter(f"{player_value_expr} = record_value")
    return record_holders.select(
        "measure",
        "person_id",
        "game_id",
        "game_date",
        "record_value",
        "previous_value",
        "broken_at",
    )


def player_team_stints(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each player's team stints with start and end dates, including games with no playing time."""
    player_stats = read_table(spark, data, "player_statistics").filter(
        "team_id IS NOT NULL"
    )
    careers = _career_sequences(spark, data, player_stats, "team_id")
    previous_stint_exprs = {
        "previous_team_id": "max(team_id)",
        "previous_end": "max(last.game_date)",
    }
    return careers.trailing(
        careers.runs("team_id"), "run_no", (1, 1), **previous_stint_exprs
    ).selectExpr(
        "person_id",
        "run_no AS stint_no",
        "team_id",
        "first.game_date AS start_date",
        "last.game_date AS end_date",
        "n_rows AS games_listed",
        "previous_team_id",
        f"{season_of('first.game_date')} <=> {season_of('previous_end')} AS mid_season_move",
    )
