"""Teammate reports. A lineup is the set of players who played for one team in one game."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.operators import graph, overlap
from courtbook.operators.joins import skew_join
from courtbook.sources.tables import DatasetLike
from courtbook.workspace import materialize

PLAYERS_PER_PARTITION = 100
_LINEUP_KEY = ["game_id", "team_id"]
_PAIR_KEY = ["person_a", "person_b"]


def teammate_pairs(
    spark: SparkSession,
    data: DatasetLike,
    least_games: int = 10,
    players_per_part: int = PLAYERS_PER_PARTITION,
) -> DataFrame:
    """Return player pairs with at least ``least_games`` games together, and their record in those games.

    Players with fewer games are filtered out first. Pairs are generated only within a lineup, so a
    skewed id is paired only with its teammates in each game. Each lineup is hashed into buckets
    (almost always one), and a task holds at most two of a lineup's buckets at a time.
    """
    player_stats = facts.played_lines(spark, data).filter("team_id IS NOT NULL")
    eligible_players = (
        player_stats.groupBy("person_id").count().filter(f"count >= {least_games}")
    )
    bucket_counts = player_stats.groupBy(_LINEUP_KEY).agg(
        *named_exprs(n_parts=f"ceil(count(*) / {players_per_part})")
    )
    lineups = bucket_counts.join(facts.dated_games(spark, data), "game_id").select(
        *_LINEUP_KEY, "n_parts", "game_date", *named_exprs(won="team_id <=> winner")
    )
    eligible_stats = skew_join(
        skew_join(player_stats, eligible_players, "person_id", "left_semi"),
        lineups,
        _LINEUP_KEY,
    )
    replicated = with_exprs(
        eligible_stats,
        part="pmod(xxhash64(person_id), n_parts)",
        other="explode(sequence(0, n_parts - 1))",
    ).select(
        *_LINEUP_KEY,
        "game_date",
        "won",
        *named_exprs(low="least(part, other)", high="greatest(part, other)"),
        *named_exprs(mate="struct(person_id, coalesce(points, 0L) AS points, part)"),
    )

    # Range partitioning keeps a team's games in one task (a few if skewed), so pairs are aggregated map-side.
    bucket_pair_key = ["team_id", "game_date", "game_id", "low", "high"]
    bucket_pairs = (
        materialize(replicated)
        .repartitionByRange(*bucket_pair_key)
        .groupBy(*bucket_pair_key, "won")
        .agg(*named_exprs(mates="collect_list(mate)"))
    )
    candidate_pairs = with_exprs(
        with_exprs(bucket_pairs, a="explode(mates)"), b="explode(mates)"
    )
    unique_pairs = candidate_pairs.filter(
        "a.person_id < b.person_id AND (low = high OR a.part != b.part)"
    )
    pair_stats_by_team = unique_pairs.groupBy(
        *named_exprs(person_a="a.person_id", person_b="b.person_id"), "team_id"
    ).agg(
        *named_exprs(
            n_games="count(*)", wins="count_if(won)", points="sum(a.points + b.points)"
        ),
        *named_exprs(first_game_date="min(game_date)", last_game_date="max(game_date)"),
    )
    total_exprs = named_exprs(
        n_games="sum(n_games)",
        wins="sum(wins)",
        n_teams="count(*)",
        combined_points="sum(points)",
        first_game_date="min(first_game_date)",
        last_game_date="max(last_game_date)",
    )
    return (
        pair_stats_by_team.groupBy(_PAIR_KEY)
        .agg(*total_exprs)
        .filter(f"n_games >= {least_games}")
    )


def with_without_player(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Compare each team's season results with and without each of its players."""
    results = facts.team_results(facts.decided_games(spark, data))
    player_games = facts.played_lines(spark, data).select("person_id", *_LINEUP_KEY)
    team_exprs = named_exprs(
        n_games="count(*)", n_wins="count_if(won)", margins="sum(margin)"
    )
    team_totals = (
        results.join(player_games.select(_LINEUP_KEY).distinct(), _LINEUP_KEY)
        .groupBy("season", "team_id")
        .agg(*team_exprs)
    )
    player_exprs = named_exprs(
        games_with="count(*)", wins_with="count_if(won)", margins_with="sum(margin)"
    )
    player_totals = (
        player_games.join(results, _LINEUP_KEY)
        .groupBy("season", "team_id", "person_id")
        .agg(*player_exprs)
    )
    return skew_join(player_totals, team_totals, ["season", "team_id"]).selectExpr(
        "season",
        "team_id",
        "person_id",
        "games_with",
        "wins_with",
        "margins_with / games_with AS margin_with",
        "n_games - games_with AS games_without",
        "n_wins - wins_with AS wins_without",
        "try_divide(margins - margins_with, n_games - games_with) AS margin_without",
    )


def _lineup_members(player_stats: DataFrame) -> DataFrame:
    return player_stats.filter("team_id IS NOT NULL").selectExpr(
        "person_id AS node", "struct(game_id, team_id) AS group_id"
    )


def teammate_components(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find the connected components of the teammate graph, which identify comparable leagues and eras."""
    player_stats = facts.played_lines(spark, data)
    components = graph.connected_components(
        _lineup_members(player_stats)
    ).withColumnRenamed("node", "person_id")
    all_players = player_stats.select("person_id").distinct()
    return all_players.join(components, "person_id", "left").selectExpr(
        "person_id",
        "coalesce(component_id, person_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def teammate_separation(
    spark: SparkSession, data: DatasetLike, origin: int | None = None
) -> DataFrame:
    """Compute each player's degrees of separation from ``origin``, by default the player with the most games."""
    player_stats = facts.played_lines(spark, data)
    game_counts = player_stats.groupBy("person_id").agg(*named_exprs(n="count(*)"))
    if origin is None:
        origin = game_counts.selectExpr("min(struct(-n, person_id)).person_id").first()[
            0
        ]
    distances = graph.distances_from(
        _lineup_members(player_stats), origin
    ).withColumnRenamed("node", "person_id")
    return game_counts.join(distances, "person_id", "left").selectExpr(
        "person_id", "steps AS degrees", "via AS via_person_id"
    )


def similar_rosters(
    spark: SparkSession, data: DatasetLike, least_similarity: float = 0.5
) -> DataFrame:
    """Find all pairs of team seasons with similar rosters, such as teams that retained their core or changed id."""
    player_stats = facts.appearances(spark, data).filter("team_id IS NOT NULL")
    rosters = player_stats.select("team_id", "season", "person_id").distinct()
    members = materialize(
        rosters.selectExpr("struct(team_id, season) AS set_id", "person_id AS item")
    )
    return overlap.find_similar_sets(members, least_similarity).selectExpr(
        "set_a.team_id AS team_a",
        "set_a.season AS season_a",
        "set_b.team_id AS team_b",
        "set_b.season AS season_b",
        "n_shared",
        "similarity",
    )
