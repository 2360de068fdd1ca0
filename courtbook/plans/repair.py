"""Deduplicate games and players stored under multiple ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from courtbook.analytics.names import player_identity_clusters
from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.operators.joins import skew_join
from courtbook.quality.integrity import duplicate_games
from courtbook.schemas import GAMES, PLAYER_STATISTICS, PLAYERS, TEAM_STATISTICS, Table
from courtbook.sources.tables import (
    DatasetLike,
    snapshot_dataset,
    read_table,
    write_result,
)
from courtbook.workspace import (
    materialize,
    map_concurrently,
    run_concurrently,
    create_scratch_folder,
)

REPAIRED_TABLES = (PLAYERS, GAMES, TEAM_STATISTICS, PLAYER_STATISTICS)


def merge_duplicate_records(
    spark: SparkSession, data: DatasetLike, output: str | None = None
) -> DataFrame:
    """Write the four tables with duplicate games and players merged, and report each remapped or removed row.

    On a key collision, the row that already had the key is kept, or else the one with the lowest original
    game and person ids. The others are written in full under ``<output>/removed``, along with their
    canonical key. A team stat line's ``home`` flag is flipped if the canonical game has the other home team.
    """
    snapshot = snapshot_dataset(spark, data)
    folder = output or create_scratch_folder(spark, "repaired")
    game_map, person_map = run_concurrently(
        spark,
        lambda: _build_game_id_map(spark, snapshot),
        lambda: _build_person_id_map(spark, snapshot),
    )

    def repair(table: Table) -> DataFrame:
        id_maps = {
            name: id_map
            for name, id_map in (("game_id", game_map), ("person_id", person_map))
            if name in table.key
        }
        return _repair_table(
            table, read_table(spark, snapshot, table.name), id_maps, folder
        )

    return union_all(map_concurrently(spark, repair, REPAIRED_TABLES))


def _build_game_id_map(spark: SparkSession, data: DatasetLike) -> DataFrame:
    home_teams = read_table(spark, data, "games").select("game_id", "home_team_id")
    duplicates = (
        duplicate_games(spark, data)
        .filter("game_id != keep_game_id")
        .join(home_teams, "game_id")
    )
    joined_df = duplicates.join(
        home_teams.toDF("keep_game_id", "new_host"), "keep_game_id"
    )
    return materialize(
        joined_df.selectExpr(
            "game_id",
            "keep_game_id AS new_game_id",
            "home_team_id != new_host AS swapped",
        )
    )


def _build_person_id_map(spark: SparkSession, data: DatasetLike) -> DataFrame:
    aliases = player_identity_clusters(spark, data).filter(
        "person_id != canonical_person_id"
    )
    return materialize(
        aliases.selectExpr("person_id", "canonical_person_id AS new_person_id")
    )


def _repair_table(
    table: Table, df: DataFrame, id_maps: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    for name, id_map in id_maps.items():
        df = df.join(id_map, name, "left")
    new_key = [f"new_{name}" for name in table.key]
    key_exprs = {
        f"new_{name}": f"coalesce(new_{name}, {name})" if name in id_maps else name
        for name in table.key
    }
    keyed_df = materialize(
        with_exprs(
            df,
            is_mapped=" OR ".join(f"new_{name} IS NOT NULL" for name in id_maps),
            **key_exprs,
        )
    )
    remapped_df = keyed_df.filter("is_mapped")

    priority = f"struct(is_mapped, {', '.join(id_maps)})"
    candidates = skew_join(
        keyed_df, remapped_df.select(new_key).distinct(), new_key, "left_semi"
    )
    best_per_key = candidates.groupBy(new_key).agg(
        *named_exprs(best_claim=f"min({priority})")
    )
    resolved_df = materialize(
        with_exprs(
            skew_join(remapped_df, best_per_key, new_key),
            survives=f"{priority} = best_claim",
        )
    )

    home_exprs = (
        {"home": "if(swapped, NOT home, home)"} if table == TEAM_STATISTICS else {}
    )
    updated_df = with_exprs(
        resolved_df.filter("survives"), **dict(zip(table.key, new_key)), **home_exprs
    )
    write_result(
        union_all([keyed_df.filter("NOT is_mapped"), updated_df]).select(
            *table.columns
        ),
        folder,
        table.name,
    )
    write_result(
        resolved_df.filter("NOT survives").select(*table.columns, *new_key),
        f"{folder}/removed",
        table.name,
    )

    key_by_alias = {
        "game_id" if name == "game_id" else "member_id": name for name in table.key
    }
    id_exprs = {
        f"{version}_{alias}": (
            prefix + key_by_alias[alias] if alias in key_by_alias else "bigint(NULL)"
        )
        for version, prefix in (("old", ""), ("new", "new_"))
        for alias in ("game_id", "member_id")
    }
    return resolved_df.select(
        *named_exprs(
            table_name=f"'{table.name}'",
            **id_exprs,
            outcome="if(survives, 'moved', 'removed')",
        )
    )
