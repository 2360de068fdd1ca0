"""Team tables that are updated incrementally as pages and player stat lines arrive."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.analytics.players import MAIN_MEASURES
from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.ingest.documents import keep_earliest_attempts, parse_documents
from courtbook.operators.merge import get_first_row_per_key
from courtbook.schemas import GAME_PAGES, Table, columns_of_type
from courtbook.sources.tables import DatasetLike
from courtbook.sources.versioned import VersionedTable
from courtbook.streaming.feeds import StreamJob, StreamOptions
from courtbook.workspace import materialize, materialize_measured

READINGS = Table(
    "readings",
    {
        **{name: GAME_PAGES.columns[name] for name in GAME_PAGES.key},
        "is_complete": "boolean",
        "game_date": "timestamp_ntz",
        **columns_of_type("bigint", "home_team_id away_team_id"),
        **columns_of_type("double", "home_score away_score"),
    },
    GAME_PAGES.key,
    range_key="game_id",
)
STANDINGS = Table(
    "live_standings",
    {
        **columns_of_type(
            "bigint", "team_id n_games wins losses ties points_for points_against"
        ),
        "last_game_date": "timestamp_ntz",
    },
    key=("team_id",),
    range_key="team_id",
)
_STANDINGS_METRICS = {
    "n_games": "1",
    "wins": "int(scored > allowed)",
    "losses": "int(scored < allowed)",
    "ties": "int(scored = allowed)",
    "points_for": "try_cast(scored AS BIGINT)",
    "points_against": "try_cast(allowed AS BIGINT)",
}
SEASON_TOTALS = Table(
    "team_season_totals",
    {
        "season": "int",
        **columns_of_type(
            "bigint", "team_id n_appearances points rebounds_total assists"
        ),
        "best_points": "int",
        **columns_of_type("bigint", "best_person_id best_game_id"),
    },
    key=("season", "team_id"),
    range_key="team_id",
)


def get_latest_team_results(readings: DataFrame) -> DataFrame:
    """Return one result per team and game, based on the game's latest complete reading."""
    latest = get_first_row_per_key(
        keep_earliest_attempts(readings).filter("is_complete"),
        ["game_id"],
        "run_date DESC",
    )
    return facts.team_results(latest.filter("home_team_id != away_team_id"))


def stream_live_standings(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain live standings from incoming pages. A score correction retracts the earlier result.

    Each batch reads only its own games, subtracting their previous contribution and adding the new
    one. Other games are read only when a correction invalidates a team's last game date.
    """
    job = StreamJob(spark, data, options)
    readings = job.table(READINGS)
    standings = job.table(STANDINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch_df.distinct(), spark)
        # Each batch commits one standings version before its readings, so a replay is not double-counted.
        if standings.current().number == batch_id:
            updated_standings = _compute_updated_standings(
                standings, readings, new_readings
            )
            standings.replace(
                updated_standings.select("team_id"),
                updated_standings.filter("n_games > 0"),
            )
        readings.upsert(new_readings)

    job.run(
        parse_documents(job.feed("game_pages")).select(*READINGS.columns), process_batch
    )
    return standings.read()


def _compute_updated_standings(
    standings: VersionedTable, readings: VersionedTable, new_readings: DataFrame
) -> DataFrame:
    """Return updated standings for every team in the previous or current results of the batch's games."""
    existing_readings = readings.read_around(new_readings).join(
        new_readings, "game_id", "left_semi"
    )
    retractions = with_exprs(
        get_latest_team_results(existing_readings), sign="-1", lost_date="game_date"
    )
    additions = with_exprs(
        get_latest_team_results(existing_readings.unionByName(new_readings)),
        sign="1",
        new_date="game_date",
    )
    signed_results = union_all([retractions, additions])
    deltas = materialize(
        with_exprs(
            signed_results,
            **{name: f"sign * {expr}" for name, expr in _STANDINGS_METRICS.items()},
        )
    )
    existing_standings = standings.read_around(deltas).join(
        deltas, "team_id", "left_semi"
    )
    aggregations = named_exprs(
        **{name: f"sum({name})" for name in _STANDINGS_METRICS},
        last_game_date="max(coalesce(last_game_date, new_date))",
        is_in_doubt="(max(lost_date) = max(last_game_date) AND (max(new_date) >= max(lost_date)) IS NOT TRUE) IS TRUE",
    )
    team_totals = (
        union_all([existing_standings, deltas]).groupBy("team_id").agg(*aggregations)
    )
    updated_standings, metrics = materialize_measured(
        team_totals, n="count_if(is_in_doubt AND n_games > 0)"
    )
    if not metrics["n"]:
        return updated_standings

    stale_date_teams = updated_standings.filter("is_in_doubt").drop("last_game_date")
    history = readings.read().unionByName(new_readings)
    game_teams = history.selectExpr(
        "game_id", "explode(array(home_team_id, away_team_id)) AS team_id"
    )
    team_readings = history.join(
        game_teams.join(stale_date_teams, "team_id", "left_semi"),
        "game_id",
        "left_semi",
    )
    last_game_dates = (
        get_latest_team_results(team_readings)
        .groupBy("team_id")
        .agg(*named_exprs(last_game_date="max(game_date)"))
    )
    return materialize(
        updated_standings.filter("NOT is_in_doubt").unionByName(
            stale_date_teams.join(last_game_dates, "team_id", "left")
        )
    )


def stream_team_season_totals(
    spark: SparkSession, data: DatasetLike, options: StreamOptions | None = None
) -> DataFrame:
    """Maintain each team's season totals and best individual game as player stat lines arrive."""
    job = StreamJob(spark, data, options)
    player_stats = job.feed(
        "player_statistics",
        ["person_id", "game_id", "team_id", "num_minutes", *MAIN_MEASURES],
    )
    best_game_sql = "min(if(points IS NULL, NULL, struct(-bigint(points) AS shortfall, person_id, game_id)))"
    season_stats = (
        player_stats.filter("num_minutes > 0 AND team_id IS NOT NULL")
        .join(facts.dated_games(spark, data).select("game_id", "season"), "game_id")
        .groupBy(*SEASON_TOTALS.key)
        .agg(
            *named_exprs(
                n_appearances="count(*)",
                **{name: f"coalesce(sum({name}), 0)" for name in MAIN_MEASURES},
                best=best_game_sql,
            )
        )
    )
    totals = job.table(SEASON_TOTALS)
    job.run(
        with_exprs(
            season_stats,
            best_points="int(-best.shortfall)",
            best_person_id="best.person_id",
            best_game_id="best.game_id",
        ),
        lambda batch_df, _: totals.upsert(materialize(batch_df, spark)),
        output_mode="update",
    )
    return totals.read()
