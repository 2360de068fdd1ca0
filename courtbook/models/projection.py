"""Project player careers from comparable historical players.

A career is right-censored if its league's records end or the player is still active. A censored
career contributes for as long as it was observed. Its weight is then redistributed to the
comparables that are still at risk (Kaplan and Meier 1958; Efron 1967). This uses every historical
season with an observed follow-up season without biasing career lengths downwards.
"""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import MAIN_MEASURES
from courtbook.functions.expressions import (
    with_exprs,
    named_exprs,
    struct_of,
    union_all,
)
from courtbook.operators.joins import skew_join
from courtbook.operators.linear import standardize
from courtbook.operators.neighbours import find_nearest_neighbours
from courtbook.sources.tables import DatasetLike, has_table, read_table
from courtbook.workspace import (
    materialize,
    materialize_measured,
    compute_partition_count,
)

CAREER_MEASURES = ("seasons", "games", *MAIN_MEASURES)
PROJECTION_QUANTILES = {"low": 0.1, "median": 0.5, "high": 0.9}
N_COMPARABLES = 40
# Limits task memory: each task sorts its comparables once per measure and holds all sort buffers at once.
COMPARABLES_PER_TASK = 100_000
# Assumed debut age for players with no birth date.
DEFAULT_DEBUT_AGE = 24

# Career-to-date similarity features. Stats are per game because the latest season is still in progress.
_FEATURE_EXPRS = {
    "age": f"coalesce(season - year(birth_date), {DEFAULT_DEBUT_AGE} + season - first_season)",
    "seasons_played": "sqrt(seasons_so_far)",
    "recent_minutes": "minutes / games",
    **{f"{name}_per_game": f"{name}_so_far / games_so_far" for name in MAIN_MEASURES},
}
# Gives age four times the weight of any other feature in the squared distance.
AGE_WEIGHT = 2


def career_projection(
    spark: SparkSession,
    data: DatasetLike,
    as_of_season: int | None = None,
    k: int = N_COMPARABLES,
) -> DataFrame:
    """Project each active player's remaining seasons and final totals as a median with an 80% interval.

    A player is active if they appear in the latest season. Their comparables are the ``k`` nearest
    historical career snapshots by age, experience, playing time and per-game stats. The comparables'
    remaining totals are added to the player's career-to-date totals, with the rest of the current
    season extrapolated at the player's current pace. Archive tables are included if present.

    ``horizon_seasons`` is the longest observed follow-up among the comparables, and
    ``share_beyond_horizon`` is the probability of an even longer career. Quantiles that fall in
    that censored tail are lower bounds.

    Args:
        as_of_season: Ignore seasons after this one, for backtesting.
    """
    seasons, metrics = materialize_measured(
        _player_seasons(spark, data, as_of_season), latest="coalesce(max(season), 0)"
    )
    snapshots = _with_features(_career_snapshots(seasons), _birth_dates(spark, data))
    ratio = (
        0.0
        if as_of_season is not None
        else _remaining_games_ratio(facts.dated_games(spark, data), metrics["latest"])
    )
    return _project_careers(
        snapshots.filter(f"season = {metrics['latest']}"),
        snapshots.filter("span > 0 OR has_ended"),
        k,
        ratio,
    )


def career_projection_backtest(
    spark: SparkSession, data: DatasetLike, seasons_back: int = 25
) -> DataFrame:
    """Project careers as of an earlier season and evaluate each measure against the actual outcomes.

    Only completed careers are evaluated. The baseline predicts that no player plays again.
    """
    seasons, metrics = materialize_measured(
        _player_seasons(spark, data, None), latest="coalesce(max(season), 0)"
    )
    projections = career_projection(spark, data, metrics["latest"] - seasons_back)
    actual_exprs = {"remaining_seasons": "seasons_left"} | {
        f"final_{name}": f"{name}_so_far + {name}_left" for name in CAREER_MEASURES[1:]
    }
    measure_structs = ", ".join(
        struct_of(
            measure=f"'{column}'",
            truth=actual,
            left=f"{name}_left",
            **{q: f"{column}_{q}" for q in PROJECTION_QUANTILES},
        )
        for name, (column, actual) in zip(CAREER_MEASURES, actual_exprs.items())
    )
    completed = _career_snapshots(seasons).filter("has_ended")
    eval_df = projections.join(
        completed.select(
            "person_id", "season", *(f"{name}_left" for name in CAREER_MEASURES)
        ),
        ["person_id", "season"],
    )
    score_exprs = named_exprs(
        n_careers="count(*)",
        share_in_range="avg(int(truth BETWEEN low AND high))",
        absolute_error="avg(abs(truth - median))",
        baseline_absolute_error="avg(abs(left))",
    )
    return (
        eval_df.selectExpr("season", f"inline(array({measure_structs}))")
        .groupBy("season", "measure")
        .agg(*score_exprs)
    )


def _player_seasons(
    spark: SparkSession, data: DatasetLike, as_of_season: int | None
) -> DataFrame:
    """Aggregate totals per player and season. ``is_recorded`` flags whether their teams have next-season data."""
    season_filter = "true" if as_of_season is None else f"season <= {as_of_season}"
    games = facts.dated_games(spark, data).filter(season_filter)
    next_season_flags = _flag_next_season_recorded(facts.team_results(games))
    for side in ("home", "away"):
        join_keys = [f"{side}_team_id", "season"]
        games = skew_join(
            games,
            next_season_flags.toDF(*join_keys, f"{side}_goes_on"),
            join_keys,
            "left",
        )
    games = games.selectExpr(
        "game_id",
        "season",
        "(home_goes_on AND away_goes_on) IS TRUE AS goes_on",
        "1 AS n_games",
    )
    sources = [facts.appearances(spark, data, materialize(games))]
    if has_table(spark, data, "archive_seasons"):
        stints = read_table(spark, data, "archive_seasons").filter(season_filter)
        stints = stints.filter("n_games > 0").join(
            _flag_next_season_recorded(stints), ["team_id", "season"], "left"
        )
        sources.append(
            with_exprs(stints, goes_on="if(team_id IS NULL, NULL, goes_on IS TRUE)")
        )
    agg_exprs = named_exprs(
        seasons="1L",
        games="sum(n_games)",
        minutes="coalesce(sum(num_minutes), 0)",
        is_recorded="avg(int(goes_on)) >= 0.5",
        **{name: f"coalesce(sum({name}), 0)" for name in MAIN_MEASURES},
    )
    return union_all(sources).groupBy("person_id", "season").agg(*agg_exprs)


def _flag_next_season_recorded(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "team_id", "season - 1 AS season", "true AS goes_on"
    ).distinct()


def _birth_dates(spark: SparkSession, data: DatasetLike) -> DataFrame:
    table_names = (
        ["players", "archive_players"]
        if has_table(spark, data, "archive_players")
        else ["players"]
    )
    players = union_all(read_table(spark, data, name) for name in table_names)
    return players.groupBy("person_id").agg(*named_exprs(birth_date="min(birth_date)"))


def _remaining_games_ratio(games: DataFrame, season: int) -> float:
    """Return the ratio of remaining to played games in earlier seasons, as of this season's latest game day."""
    by_day = with_exprs(
        games, day="datediff(date(game_date), make_date(season, 7, 1))"
    ).groupBy("day")
    counts = by_day.agg(
        *named_exprs(
            now=f"count_if(season = {season})", earlier=f"count_if(season < {season})"
        )
    ).collect()
    cutoff_day = max((row.day for row in counts if row.now), default=366)
    n_played = sum(row.earlier for row in counts if row.day <= cutoff_day)
    return (
        sum(row.earlier for row in counts if row.day > cutoff_day) / n_played
        if n_played
        else 0.0
    )


def _career_snapshots(seasons: DataFrame) -> DataFrame:
    """Add cumulative and remaining career totals per season. ``span`` is the years until the last observed season."""
    career_window = "OVER (PARTITION BY person_id)"
    running_window = "OVER (PARTITION BY person_id ORDER BY season)"
    return with_exprs(
        seasons,
        first_season=f"min(season) {career_window}",
        span=f"max(season) {career_window} - season",
        has_ended=f"max_by(is_recorded, if(is_recorded IS NULL, NULL, season)) {career_window} IS TRUE",
        **{
            f"{name}_so_far": f"sum({name}) {running_window}"
            for name in CAREER_MEASURES
        },
        **{
            f"{name}_left": f"sum({name}) {career_window} - sum({name}) {running_window}"
            for name in CAREER_MEASURES
        },
    )


def _with_features(snapshots: DataFrame, birth_dates: DataFrame) -> DataFrame:
    return with_exprs(
        standardize(
            with_exprs(
                snapshots.join(birth_dates, "person_id", "left"), **_FEATURE_EXPRS
            ),
            list(_FEATURE_EXPRS),
        ),
        owner="person_id",
        tag="season",
        vector=f"transform(vector, (score, place) -> score * if(place = 0, {AGE_WEIGHT}, 1))",
    )


def _with_censoring_weights(comparables: DataFrame) -> DataFrame:
    """Add a Kaplan-Meier ``weight``, redistributing each censored comparable's weight to longer survivors, if any."""
    partition_by = "PARTITION BY owner"
    exit_times = with_exprs(comparables, exit="2 * span + int(has_ended)")
    ranked = with_exprs(
        exit_times,
        n_comparables=f"count(*) OVER ({partition_by})",
        n_heirs=f"row_number() OVER ({partition_by} ORDER BY exit DESC, neighbour_no) - 1",
        hands_on=f"NOT has_ended AND exit < max(exit) OVER ({partition_by})",
    )
    weight_factor = f"exp(sum(if(hands_on, ln(1 + 1 / n_heirs), 0)) OVER ({partition_by} ORDER BY n_heirs DESC))"
    return with_exprs(
        ranked, weight=f"if(hands_on, 0, {weight_factor} / n_comparables)"
    )


def _project_careers(
    active: DataFrame, historical: DataFrame, k: int, remaining_ratio: float
) -> DataFrame:
    remaining_columns = (f"{name}_left" for name in CAREER_MEASURES)
    outcomes = historical.selectExpr(
        "owner AS other_owner",
        "tag AS other_tag",
        "span",
        "has_ended",
        *remaining_columns,
    )
    neighbours = find_nearest_neighbours(active, historical, k).join(
        outcomes, ["other_owner", "other_tag"]
    )
    n_partitions = compute_partition_count(
        active.sparkSession, k * active.count(), COMPARABLES_PER_TASK
    )
    comparables = with_exprs(
        _with_censoring_weights(neighbours.repartition(n_partitions, "owner")),
        **{
            f"{name}_share": f"round(sum(weight) OVER (PARTITION BY owner ORDER BY {name}_left), 9)"
            for name in CAREER_MEASURES
        },
    )
    quantile_exprs = {
        f"more_{name}_{q}": f"min(if({name}_share >= {probability}, {name}_left, NULL))"
        for name in CAREER_MEASURES
        for q, probability in PROJECTION_QUANTILES.items()
    }
    projections = comparables.groupBy("owner").agg(
        *named_exprs(
            n_comparables="count(*)",
            closest_person_id="min_by(other_owner, neighbour_no)",
            **quantile_exprs,
        ),
        *named_exprs(
            horizon_seasons="max(span)",
            share_beyond_horizon="round(sum(if(has_ended, 0, weight)), 9)",
        ),
    )
    return active.join(projections, "owner", "left").selectExpr(
        "person_id",
        "season",
        "season - year(birth_date) AS age",
        *(f"{name}_so_far" for name in CAREER_MEASURES),
        "coalesce(n_comparables, 0) AS n_comparables",
        "closest_person_id",
        "horizon_seasons",
        "share_beyond_horizon",
        *(f"more_seasons_{q} AS remaining_seasons_{q}" for q in PROJECTION_QUANTILES),
        *(
            f"{name}_so_far + bigint(round({name} * {remaining_ratio}D)) + more_{name}_{q} AS final_{name}_{q}"
            for name in CAREER_MEASURES[1:]
            for q in PROJECTION_QUANTILES
        ),
    )
