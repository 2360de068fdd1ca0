"""Compute Elo ratings without loading a whole season into one task.

A game depends on earlier games in its season that are linked to it in the opponent graph, so those
must be replayed in order. Each season is split into blocks of games. Each step replays the next block
of every unfinished season, starting from the previous step's ratings. Within a block, connected
components of the graph are replayed in parallel; one team playing across several groups merges them
into a single component. Every game is replayed exactly once.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import with_exprs, named_exprs, struct_of
from courtbook.operators.graph import connected_components
from courtbook.operators.joins import skew_join
from courtbook.operators.merge import upsert
from courtbook.operators.ranges import block_index_sql
from courtbook.sources.tables import DatasetLike
from courtbook.workspace import materialize, release, create_scratch_folder

START_RATING = 1500.0
HOME_ADVANTAGE = 100.0
# A rating difference of this size makes a win ten times as likely as a loss.
SCALE = 400.0
K_FACTOR = 20.0

GAMES_PER_BLOCK = 1_000_000

_RATING_COLUMNS = (
    "home_before",
    "away_before",
    "home_expected",
    "home_after",
    "away_after",
)
_TEAM_KEY = ["season", "team_id"]
_COMPONENT_KEY = ["season", "component_id"]


def team_elo_ratings(
    spark: SparkSession, data: DatasetLike, games_per_block: int = GAMES_PER_BLOCK
) -> DataFrame:
    """Return both teams' Elo ratings before and after each decided game. Ratings reset every season."""
    scratch_dir = create_scratch_folder(spark, "elo")
    games, n_steps = _assign_replay_steps(
        facts.decided_games(spark, data), games_per_block
    )
    games = _with_components(games)
    games.write.partitionBy("step").parquet(f"{scratch_dir}/games")
    games = spark.read.schema(games.schema).parquet(f"{scratch_dir}/games")
    schema = with_exprs(
        games.drop("step"), **dict.fromkeys(_RATING_COLUMNS, "double(NULL)")
    ).schema

    ratings = spark.range(0).selectExpr("0 AS season", "id AS team_id", "0D AS rating")
    for step in range(n_steps):
        blocks = games.filter(f"step = {step}").drop("step")
        teams = blocks.selectExpr(
            *_COMPONENT_KEY, "explode(array(home_team_id, away_team_id)) AS team_id"
        ).distinct()
        start_ratings = ratings.join(teams.toDF(*teams.columns), _TEAM_KEY)
        rated = (
            blocks.groupBy(_COMPONENT_KEY)
            .cogroup(start_ratings.groupBy(_COMPONENT_KEY))
            .applyInArrow(_replay, schema)
        )
        rated.write.parquet(f"{scratch_dir}/rated/step={step}")
        if step + 1 < n_steps:
            end_ratings = _get_latest_ratings(
                spark.read.schema(schema).parquet(f"{scratch_dir}/rated/step={step}")
            )
            previous_ratings = ratings
            ratings = materialize(upsert(ratings, end_ratings, _TEAM_KEY))
            release(previous_ratings)
    return (
        spark.read.schema(schema)
        .parquet(f"{scratch_dir}/rated")
        .select("game_id", "season", *_RATING_COLUMNS)
    )


def _assign_replay_steps(
    decided: DataFrame, games_per_block: int
) -> tuple[DataFrame, int]:
    """Assign each game a replay ``step`` and return the games along with the number of steps."""
    n_blocks = math.ceil(decided.count() / games_per_block)
    games = with_exprs(
        decided, block=block_index_sql(decided, facts.GAME_ORDER, n_blocks)
    )
    block_ranges = (
        games.groupBy("season")
        .agg(*named_exprs(first="min(block)", last="max(block)"))
        .collect()
    )
    first_blocks = ", ".join(f"{row.season}, {row.first}" for row in block_ranges)
    step_expr = f"block - cast(map({first_blocks}) AS MAP<INT, INT>)[season] AS step"
    columns = (
        "season",
        *facts.GAME_ORDER,
        "home_team_id",
        "away_team_id",
        "home_margin > 0 AS home_won",
    )
    return games.selectExpr(*columns, step_expr), 1 + max(
        (row.last - row.first for row in block_ranges), default=0
    )


def _with_components(games: DataFrame) -> DataFrame:
    """Add ``component_id``, the game's connected component in its block's opponent graph."""
    # A hash collision only puts two components in the same task, which does not affect the ratings.
    home_node, away_node = (
        f"xxhash64(step, season, {side}_team_id)" for side in ("home", "away")
    )
    edges = games.selectExpr(f"array({home_node}, {away_node}) AS group_id").distinct()
    components = connected_components(
        with_exprs(edges, node="explode(group_id)")
    ).select("node", "component_id")
    return skew_join(
        with_exprs(games, node=home_node), components, "node", "left"
    ).drop("node")


def _replay(games: pa.Table, entries: pa.Table) -> pa.Table:
    """Replay a component's games in order from the starting ratings in ``entries``, appending `_RATING_COLUMNS`."""
    ratings = dict(zip(entries["team_id"].to_pylist(), entries["rating"].to_pylist()))
    games = games.sort_by([(name, "ascending") for name in facts.GAME_ORDER])
    columns = (
        games[name].to_numpy().tolist()
        for name in ("home_team_id", "away_team_id", "home_won")
    )
    rating_rows = []
    for home, away, home_won in zip(*columns):
        home_before = ratings.get(home, START_RATING)
        away_before = ratings.get(away, START_RATING)
        expected = 1 / (
            1 + 10 ** ((away_before - home_before - HOME_ADVANTAGE) / SCALE)
        )
        delta = K_FACTOR * (home_won - expected)
        ratings[home], ratings[away] = home_before + delta, away_before - delta
        rating_rows.append(
            (home_before, away_before, expected, ratings[home], ratings[away])
        )
    return pa.table(
        [*games.columns, *map(pa.array, zip(*rating_rows))],
        [*games.column_names, *_RATING_COLUMNS],
    )


def _get_latest_ratings(games: DataFrame) -> DataFrame:
    sides = ", ".join(
        struct_of(team_id=f"{side}_team_id", rating=f"{side}_after")
        for side in ("home", "away")
    )
    ratings = games.selectExpr(
        "season",
        f"struct({', '.join(facts.GAME_ORDER)}) AS place",
        f"inline(array({sides}))",
    )
    return ratings.groupBy(_TEAM_KEY).agg(*named_exprs(rating="max_by(rating, place)"))
