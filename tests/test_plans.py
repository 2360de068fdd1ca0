"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from courtbook import workspace
from courtbook.analytics.careers import player_rolling_form
from courtbook.analytics.players import player_season_stats, season_leaders
from courtbook.ingest.documents import parse_first_documents
from courtbook.ingest.staging import get_field_groups
from courtbook.operators import sequences
from courtbook.operators.joins import skew_join
from courtbook.operators.sparse import SparseMatrix
from courtbook.quality.box_scores import stat_line_violations
from courtbook.quality.landing import document_field_drift
from courtbook.sources.sql_writer import build_insert_statements
from courtbook.sources.tables import Dataset, read_table
from tests.building import RUN_DATE, write_landing_file, page


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_pages_are_parsed_once_in_jvm_and_deduplicated_before_shuffle(
    spark, tiny, plan
):
    plan_text = plan(
        parse_first_documents(
            read_table(spark, tiny, "game_pages"), *get_field_groups()
        ).filter("is_complete")
    )
    assert plan_text.count("regexp_extract_all(html") == 1
    assert "Python" not in plan_text
    assert "row_number(), 1, Partial" in plan_text


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS team", "id"
    )
    counts_df = skewed_df.groupBy("team").count()

    def uses_skew_join(joined_df) -> bool:
        aggregated_df = joined_df.groupBy("team").max("count", "id")
        aggregated_df.collect()
        return "skew=true" in plan(aggregated_df)

    assert uses_skew_join(skew_join(skewed_df, counts_df, "team"))
    assert not uses_skew_join(skewed_df.join(counts_df, "team"))


def test_row_level_jobs_do_not_shuffle(spark, tiny, plan):
    assert "Exchange" not in plan(stat_line_violations(spark, tiny))
    assert "Exchange" not in plan(
        build_insert_statements(
            read_table(spark, tiny, "player_statistics"), "player_statistics"
        )
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, tiny, plan):
    plan_text = plan(player_season_stats(spark, tiny))
    assert "GreaterThan(num_minutes,0)" in plan_text
    assert "turnovers" not in plan_text and "attendance" not in plan_text


def test_season_leaders_applies_rank_limit_before_shuffle(spark, tiny, plan):
    assert re.search(r"rank\(.*\), 10, Partial", plan(season_leaders(spark, tiny)))


@pytest.fixture
def stored_plans(plan, monkeypatch) -> list[str]:
    """Capture the plan of each intermediate table that a job materializes."""
    plans, materialize = [], workspace.materialize
    for module in (workspace, sequences):
        monkeypatch.setattr(
            module, "materialize", lambda df: plans.append(plan(df)) or materialize(df)
        )
    return plans


def test_rolling_form_scans_player_statistics_once(spark, tiny, plan, stored_plans):
    plan_text = plan(player_rolling_form(spark, tiny)) + "".join(stored_plans)
    assert plan_text.count("player_statistics.parquet") == 1


def test_field_drift_runs_in_jvm_without_shuffling_script_text(
    spark, empty, tmp_path, plan, stored_plans
):
    for game_id in range(spark.sparkContext.defaultParallelism):
        write_landing_file(tmp_path, "game_pages", [page(game_id)])
    aggregation_plan = plan(
        document_field_drift(
            spark, Dataset(empty, locations={"game_pages": str(tmp_path)})
        )
    )
    assert not re.search("Exchange|Python|Arrow", "".join(stored_plans))
    assert not re.search("script|html|Python|Arrow", aggregation_plan)


def test_sparse_product_does_not_shuffle_cached_matrix(spark):
    entries_df = spark.range(100).selectExpr(
        "0L AS neighbourhood", "id DIV 4 AS row_id", "id % 7 AS id", "1D AS weight"
    )
    with SparseMatrix(entries_df) as matrix:
        product_df = matrix.gram_product(spark.range(7).selectExpr("id", "1D AS value"))
        plan_parts = (
            product_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("InMemoryTableScan")
        )
    assert plan_parts[1] and "Exchange" not in plan_parts[0]
