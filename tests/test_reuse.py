"""Tests for multi-table jobs: publishing discovered tables, restoring public dumps, and deduplication."""

import gzip
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from courtbook.plans.backup import restore_dump
from courtbook.plans.discovery import publish_discovered_tables
from courtbook.plans.repair import REPAIRED_TABLES, merge_duplicate_records
from courtbook.sources.tables import read_table
from tests.building import game, make_team_history, line, write_tables
from tests.comparing import assert_same_rows, to_sorted_tuples


def test_published_tables_default_to_gzip_and_match_uncompressed_output(
    spark, tmp_path
):
    source = tmp_path / "source"
    output = tmp_path / "public"
    source.mkdir()
    pq.write_table(
        pa.table({"note": [f'O\'Neal,\n"é" {n}' for n in range(500)]}),
        source / "notes.parquet",
    )

    def read_part_files() -> list[bytes]:
        return [path.read_bytes() for path in sorted(output.rglob("part-*"))]

    profile = to_sorted_tuples(
        publish_discovered_tables(spark, str(source), str(output))
    )
    compressed = read_part_files()
    decompressed = [gzip.decompress(content) for content in compressed]
    assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))
    with pytest.raises(ValueError, match="compression"):
        publish_discovered_tables(spark, str(source), str(output), "rar")
    assert read_part_files() == compressed
    assert (
        to_sorted_tuples(
            publish_discovered_tables(spark, str(source), str(output), "none")
        )
        == profile
    )
    assert read_part_files() == decompressed


def test_merges_duplicates_and_remaps_statistics_foreign_keys(spark, tmp_path):
    """Games 1 and 3 duplicate game 2, which has the most player stat rows. Person 12 is person 11 with a typo."""
    shared_fields = {"birth_date": date(1990, 1, 1), "first_name": "Ada"}
    game_date = datetime(2020, 1, 1)
    source = write_tables(
        tmp_path / "source",
        games=[
            game(1, game_date, 2, 1, 90, 100),
            game(2, game_date),
            game(3, game_date),
            game(4, datetime(2020, 2, 2)),
        ],
        players=[
            {"person_id": 11, "last_name": "Vale", **shared_fields},
            {"person_id": 12, "last_name": "Vule", **shared_fields},
        ],
        team_statistics=[
            {"team_id": team_id, "game_id": game_id, "home": is_home}
            for team_id, game_id, is_home in [
                (1, 1, False),
                (2, 1, True),
                (1, 2, True),
                (2, 3, None),
            ]
        ],
        player_statistics=[
            line(12, 1, points=1),
            line(11, 3),
            line(13, 2),
            line(14, 2),
            line(12, 4),
            line(11, 4),
        ],
    )
    output = str(tmp_path / "repaired")
    assert to_sorted_tuples(merge_duplicate_records(spark, source, output)) == [
        ("games", 1, None, 2, None, "removed"),
        ("games", 3, None, 2, None, "removed"),
        ("player_statistics", 1, 12, 2, 11, "moved"),
        ("player_statistics", 3, 11, 2, 11, "removed"),
        ("player_statistics", 4, 12, 4, 11, "removed"),
        ("players", None, 12, None, 11, "removed"),
        ("team_statistics", 1, 1, 2, 1, "removed"),
        ("team_statistics", 1, 2, 2, 2, "moved"),
        ("team_statistics", 3, 2, 2, 2, "removed"),
    ]
    repaired_tables = {
        table.name: read_table(spark, output, table.name) for table in REPAIRED_TABLES
    }
    assert to_sorted_tuples(
        repaired_tables["team_statistics"], "team_id", "game_id", "home"
    ) == [(1, 2, True), (2, 2, False)]
    player_stats = to_sorted_tuples(
        repaired_tables["player_statistics"], "person_id", "game_id", "points"
    )
    assert player_stats == [(11, 2, 1), (11, 4, 5), (13, 2, 5), (14, 2, 5)]
    removed_players = pq.read_table(f"{output}/removed/players.parquet")
    assert to_sorted_tuples(removed_players, "last_name", "new_person_id") == [
        ("Vule", 11)
    ]

    assert merge_duplicate_records(spark, output, str(tmp_path / "again")).isEmpty()
    for table_name, repaired_df in repaired_tables.items():
        assert_same_rows(
            read_table(spark, str(tmp_path / "again"), table_name), repaired_df
        )
