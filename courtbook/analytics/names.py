"""Player name search and entity resolution, handling differences in case, accents and spelling."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics import facts
from courtbook.functions.expressions import with_exprs, named_exprs, struct_of
from courtbook.functions.text import normalize_text
from courtbook.operators.graph import connected_components
from courtbook.operators.joins import skew_join
from courtbook.operators.ranking import get_top_n_per_key
from courtbook.sources.tables import DatasetLike, read_table, write_result
from courtbook.workspace import materialize

PREFIX_LENGTHS = (2, 3, 4)


def _read_normalized_players(spark: SparkSession, data: DatasetLike) -> DataFrame:
    return with_exprs(
        read_table(spark, data, "players"),
        first_name=normalize_text("first_name"),
        last_name=normalize_text("last_name"),
    )


def player_name_index(
    spark: SparkSession,
    data: DatasetLike,
    output: str | None = None,
    suggestions: int = 5,
) -> DataFrame:
    """Write a search index mapping each name token prefix to the matching players with the most games."""
    full_name_expr = "concat_ws(' ', first_name, last_name)"
    prefix_exprs = ", ".join(
        rf"regexp_extract_all({full_name_expr}, r'(\p{{L}}{{{n}}})\p{{L}}*', 1)"
        for n in PREFIX_LENGTHS
    )
    game_counts = (
        facts.played_lines(spark, data)
        .groupBy("person_id")
        .agg(*named_exprs(n_games="count(*)"))
    )
    players = materialize(
        _read_normalized_players(spark, data)
        .join(game_counts, "person_id", "left")
        .selectExpr(
            "person_id",
            "coalesce(n_games, 0) AS n_games",
            f"array_distinct(concat({prefix_exprs})) AS prefixes",
        )
    )
    matches = players.selectExpr(
        "explode(prefixes) AS name_prefix", "person_id", "n_games"
    )
    top_matches = get_top_n_per_key(
        matches, "place", ["name_prefix"], "n_games DESC, person_id", suggestions
    )
    top_ids_by_prefix = top_matches.groupBy("name_prefix").agg(
        *named_exprs(
            top_person_ids="sort_array(collect_list(struct(place, person_id))).person_id"
        )
    )
    prefix_counts = matches.groupBy("name_prefix").agg(
        *named_exprs(n_players="count(*)")
    )
    return write_result(
        prefix_counts.join(top_ids_by_prefix, "name_prefix"),
        output,
        "player_name_index",
    )


def player_identity_clusters(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Assign a canonical id to each player stored under multiple ids.

    Two players match if they share a birth date and a first or last name, and the other name is
    within edit distance 1. That holds if and only if both names yield the same pattern when a
    wildcard is substituted or inserted. Grouping by these patterns avoids pairwise comparisons,
    because all players in a group match.
    """
    name_structs = [
        struct_of(
            fixed_part=f"'{exact_col}'",
            fixed=f"trim({exact_col})",
            loose=f"trim({fuzzy_col})",
        )
        for exact_col, fuzzy_col in (
            ("first_name", "last_name"),
            ("last_name", "first_name"),
        )
    ]
    names = materialize(
        _read_normalized_players(spark, data)
        .filter("birth_date IS NOT NULL")
        .selectExpr(
            "person_id AS node",
            "birth_date",
            f"inline(array({', '.join(name_structs)}))",
        )
        .filter("fixed != '' AND loose != ''")
    )
    blocking_key = ["birth_date", "fixed_part", "fixed"]
    candidates = skew_join(
        names,
        names.groupBy(blocking_key).count().filter("count > 1"),
        blocking_key,
        "left_semi",
    )
    wildcard_positions = with_exprs(
        candidates, cut="explode(sequence(0, 2 * length(loose)))"
    )
    pattern_fields = "left(loose, int(cut DIV 2)) AS head, substr(loose, int((cut + 1) DIV 2) + 1) AS tail"
    clusters = connected_components(
        wildcard_positions.selectExpr(
            "node", f"struct({', '.join(blocking_key)}, {pattern_fields}) AS group_id"
        )
    )
    return clusters.selectExpr(
        "node AS person_id",
        "component_id AS canonical_person_id",
        "component_size AS cluster_size",
    )
