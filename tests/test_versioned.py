"""Tests for versioned tables, key-based merges and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtbook import workspace
from courtbook.operators import merge
from courtbook.schemas import Table
from courtbook.sources.folders import Location
from courtbook.sources.versioned import VersionedTable
from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tests.explaining import partitioned_writes

SCORES = Table(
    "scores", {"id": "bigint", "score": "bigint"}, key=("id",), range_key="id"
)
ROWS_STRATEGY = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 9))


@pytest.fixture
def scores(spark, tmp_path) -> VersionedTable:
    """Return a 1,000-row table with several range partitions, stored at a path that needs escaping."""
    spark.range(1000, numPartitions=1).selectExpr(
        "id * id AS id", "id AS score"
    ).write.parquet(str(tmp_path / "seed"))
    table = VersionedTable(
        spark,
        SCORES,
        str(tmp_path / "the scores"),
        str(tmp_path / "seed"),
        range_bytes=2_000,
    )
    table.upsert(make_df(spark, SCORES.ddl, (0, 0)))
    return table


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(ROWS_STRATEGY, ROWS_STRATEGY)
def test_upsert_and_insert_missing_match_dict_union(spark, existing, batch):
    target_df = make_df(
        spark,
        "id int, score int, kept int",
        *((key, score, key) for key, score in existing.items()),
    )
    batch_df = make_df(spark, "id int, score int", *batch.items())

    def build_expected_rows(scores_by_id: dict) -> list[tuple]:
        return [
            (key, scores_by_id[key], key if key in existing else None)
            for key in sorted(scores_by_id)
        ]

    upserted_df = merge.upsert(target_df, batch_df, ["id"])
    assert (
        to_sorted_tuples(upserted_df)
        == to_sorted_tuples(merge.upsert(upserted_df, batch_df, ["id"]))
        == build_expected_rows(existing | batch)
    )
    assert to_sorted_tuples(
        merge.insert_missing(target_df, batch_df, ["id"])
    ) == build_expected_rows(batch | existing)


def test_upsert_rewrites_only_affected_partitions(spark, scores):
    old_version = scores.current()
    snapshot_df = scores.read()
    scores.upsert(make_df(spark, SCORES.ddl, (-5, 1), (4, None)))
    new_version = scores.current()
    assert len(old_version.folders) > 3
    assert new_version.folders[1:] == old_version.folders[1:]
    assert scores.superseded_folders() == [f"{scores.folder}/{old_version.folders[0]}"]
    assert dict(to_sorted_tuples(scores.read())) == {n * n: n for n in range(1000)} | {
        -5: 1,
        4: None,
    }
    assert dict(to_sorted_tuples(snapshot_df))[4] == 2


def test_copied_folder_is_an_independent_table(spark, scores, tmp_path):
    copied_df = VersionedTable(
        spark, SCORES, str(shutil.copytree(scores.folder, tmp_path / "copy"))
    ).read()
    assert all("/copy/" in file for file in copied_df.inputFiles())
    assert to_sorted_tuples(copied_df) == to_sorted_tuples(scores.read())


def test_oversized_partition_is_split(spark, scores):
    initial_partition_count = len(scores.current().folders)
    scores.upsert(spark.range(10**6, 10**6 + 3000).selectExpr("id", "id AS score"))
    scores.upsert(make_df(spark, SCORES.ddl, (10**7, 1)))
    assert len(scores.current().folders) > initial_partition_count
    assert (
        scores.read().count() == scores.read().select("id").distinct().count() == 4001
    )


def test_partition_can_be_emptied_and_repopulated(spark, scores):
    scores.replace(scores.read().select("id"), make_df(spark, SCORES.ddl))
    assert scores.read().isEmpty()
    scores.upsert(make_df(spark, SCORES.ddl, (9, 9)))
    assert to_sorted_tuples(scores.read()) == [(9, 9)]


def test_uncommitted_version_is_not_visible_and_conflicting_commit_fails(spark, scores):
    keys_df = make_df(spark, SCORES.ddl, (1, 1))
    first_version, second_version = (
        scores.prepare(keys_df, lambda df: df.filter("id != 1")) for _ in range(2)
    )
    assert scores.read().count() == 1000
    scores.commit(first_version)
    with pytest.raises(FileExistsError):
        scores.commit(second_version)
    assert scores.read().count() == 999


def test_replace_rejects_rows_outside_declared_keys(spark, scores):
    with pytest.raises(ValueError, match="outside"):
        scores.replace(
            make_df(spark, "id bigint", (1,)), make_df(spark, SCORES.ddl, (10**6, 1))
        )


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
    configured_spark = SimpleNamespace(
        conf={workspace.CHECKPOINT_SETTING: "hdfs:///shared"},
        sparkContext=spark_context,
    )
    assert workspace.get_checkpoint_folder(configured_spark) == "hdfs:///shared"


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        [scratch_df] = workspace.map_concurrently(
            spark, workspace.materialize, [spark.range(3)]
        )
        file = Path.from_uri(scratch_df.inputFiles()[0])
        assert file.exists() and file.is_relative_to(
            spark.conf.get(workspace.CHECKPOINT_SETTING)
        )
    assert not file.exists()


def test_release_deletes_only_scratch_tables_owned_by_the_job(spark, tiny):
    scratch_df = workspace.materialize(spark.range(3))
    source_df = spark.read.parquet(f"{tiny}/teams.parquet")
    files = [
        Location.of_uri(spark, df.inputFiles()[0]) for df in (scratch_df, source_df)
    ]
    workspace.release(scratch_df)
    workspace.release(source_df)
    assert [file.exists() for file in files] == [False, True]


def test_single_partition_table_is_written_without_sorting(spark, tmp_path):
    table = VersionedTable(spark, SCORES, str(tmp_path))
    with partitioned_writes() as sort_keys:
        table.upsert(make_df(spark, SCORES.ddl, (2, 0), (1, None)))
    assert not sort_keys
    assert to_sorted_tuples(table.read()) == [(1, None), (2, 0)]

    table.replace(make_df(spark, "id bigint", (1,), (2,)), make_df(spark, SCORES.ddl))
    assert table.current().folders == [None]


@pytest.mark.parametrize("n_slots", [1, 8, 1 << 21])
def test_pruned_merge_matches_full_merge_despite_hash_collisions(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(merge, "HASH_SLOTS", n_slots)
    target_df = make_df(
        spark,
        "id bigint, score int, kept int",
        *((key, 0, key) for key in [None, None, 3, 4, *range(30)]),
    )
    batch_df = make_df(
        spark, "id int, score int", (3, 1), (7, None), (99, 2), (None, 5)
    )
    merged_df = merge.merge_with_pruning(
        target_df,
        batch_df,
        "id",
        lambda candidates_df: merge.upsert(candidates_df, batch_df, ["id"]),
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        merge.upsert(target_df, batch_df, ["id"])
    )


def test_single_input_partition_is_sorted_across_multiple_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = spark.range(20_000, numPartitions=1).selectExpr("id", "id AS score")
    VersionedTable(spark, SCORES, str(tmp_path)).write(
        df, [19_990], str(tmp_path / "rows")
    )
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "rows"))
        .groupBy("_metadata.file_path")
        .count()
    )
    row_counts = [n_rows for (n_rows,) in to_sorted_tuples(rows_per_file_df, "count")]
    assert sum(row_counts) == 20_000 and max(row_counts) < 10_000
