"""Referential integrity and consistency checks across the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import (
    all_not_null,
    with_exprs,
    named_exprs,
    union_all,
)
from courtbook.operators.joins import skew_join
from courtbook.operators.validation import find_orphan_keys
from courtbook.schemas import FOREIGN_KEYS
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import materialize


def orphan_references(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find foreign key values with no parent row, and count the rows that reference each."""
    names = {
        name
        for parent, references in FOREIGN_KEYS.items()
        for name in (parent, *dict(references))
    }
    tables = {name: read_table(spark, data, name) for name in names}
    return union_all(
        find_orphan_keys(
            tables[name], column, tables[parent].select(tables[parent].columns[0])
        ).selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            "missing_id",
            "n_rows",
        )
        for parent, references in FOREIGN_KEYS.items()
        for name, column in references
    )


def team_history_conflicts(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find gaps and overlaps in team histories that drop or duplicate games in the published views."""
    team_years = (
        facts.dated_games(spark, data)
        .selectExpr(
            "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
            "year(game_date) AS game_year",
        )
        .filter("team_id IS NOT NULL")
        .groupBy("team_id", "game_year")
        .agg(*named_exprs(n_games="count(*)"))
    )
    spans = read_table(spark, data, "team_histories").groupBy(
        "team_id", "year_founded", "year_active_till"
    )
    match_count_expr = (
        "sum(if(game_year BETWEEN year_founded AND year_active_till, n_listings, 0))"
    )
    problem_expr = "CASE WHEN n_spans = 0 THEN 'no_history' WHEN n_matches = 0 THEN 'gap' ELSE 'overlap' END"
    return (
        team_years.join(
            spans.agg(*named_exprs(n_listings="count(*)")), "team_id", "left"
        )
        .groupBy(team_years.columns)
        .agg(*named_exprs(n_spans="count(n_listings)", n_matches=match_count_expr))
        .filter("n_matches != 1")
        .selectExpr(
            "team_id", "game_year", f"{problem_expr} AS problem", "n_matches", "n_games"
        )
    )


def duplicate_games(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Find duplicate games by date, teams and score. The one with the most player stat lines is canonical."""
    dedup_keys = ["day", "team_a", "team_b", "score_a", "score_b"]
    matchups = facts.normalize_matchups(
        facts.dated_games(spark, data).filter("home_team_id != away_team_id")
    )
    scored_games = matchups.filter(all_not_null(["score_a", "score_b"]))
    games = with_exprs(scored_games, day="cast(game_date AS DATE)").select(
        "game_id", *dedup_keys
    )
    duplicate_groups = (
        games.groupBy(dedup_keys)
        .agg(*named_exprs(group_size="count(*)"))
        .filter("group_size > 1")
    )
    duplicates = materialize(skew_join(games, duplicate_groups, dedup_keys))

    player_counts = (
        read_table(spark, data, "player_statistics")
        .groupBy("game_id")
        .agg(*named_exprs(player_rows="count(*)"))
    )
    candidates = duplicates.join(player_counts, "game_id", "left").fillna(
        0, ["player_rows"]
    )
    canonical_ids = candidates.groupBy(dedup_keys).agg(
        *named_exprs(keep_game_id="min(struct(-player_rows, game_id)).game_id")
    )
    return skew_join(candidates, canonical_ids, dedup_keys).select(
        "game_id", "keep_game_id", "group_size", "player_rows"
    )
