"""End-to-end tests of the queries on the sample corpus."""

import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from courtbook.llm import definitions, queries, steps
from courtbook.llm.__main__ import main
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, definitions.EXACT_DUPLICATES_SQL),
        (queries.jaccard_join, definitions.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.url_filter, definitions.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, small, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{small}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, small), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "query",
    [
        queries.length_bucket_packing,
        queries.line_dedup,
        queries.source_mix,
        queries.suffix_dedup,
        queries.token_counts,
    ],
)
def test_query_output_includes_every_document(spark, tiny, query):
    doc_ids = to_sorted_tuples(pq.read_table(f"{tiny}/documents.parquet"), "doc_id")
    assert set(to_sorted_tuples(query(spark, tiny), "doc_id")) == set(doc_ids)


def test_cli_writes_query_result(spark, tiny, tmp_path):
    main(["token_counts", tiny, str(tmp_path / "counts")])
    assert_same_rows(
        pq.read_table(tmp_path / "counts"), queries.token_counts(spark, tiny)
    )


def test_classifier_has_high_per_class_recall_on_holdout_set(spark, small):
    labels = index_by_key(pq.read_table(f"{small}/labels.parquet"), "doc_id")
    rows = collect_rows(queries.quality_classifier(spark, small))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    holdout_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in holdout_rows
            if labels[row["doc_id"]]["quality"] == label
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_classifier_keeps_short_clean_texts(spark, medium):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    short_docs_df = docs_df.where("length(text) BETWEEN 1 AND 100").join(
        labels_df.where("quality = 1"), "doc_id"
    )
    predictions = to_sorted_tuples(
        queries.quality_classifier(spark, medium)
        .where("held_out")
        .join(short_docs_df, "doc_id"),
        "predicted",
    )
    assert set(predictions) == {(1,)}


def test_holdout_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    docs_df, labels_df = (
        spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"if({queries.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.fit_quality_model(
        docs_df, str(tmp_path)
    ) == queries.fit_quality_model(docs_df, tiny)


def test_quality_rules_match_labels_in_single_pass(spark, small):
    result_df = queries.quality_rules(spark, small)
    labels = index_by_key(pq.read_table(f"{small}/labels.parquet"), "doc_id")
    for row in collect_rows(result_df):
        if row["doc_id"] in labels:
            assert row["kept"] == (
                labels[row["doc_id"]]["quality"] == 1 and not row["base_failed"]
            )
    assert (
        get_physical_plan(result_df.where("kept")).count("regexp_extract_all(coalesce(")
        <= 1
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.source_mix,
        queries.url_filter,
        queries.quality_rules,
    ],
)
def test_native_query_plans_have_no_python_operators(spark, tiny, monkeypatch, query):
    plans = []

    def with_plan_capture(step):
        return lambda df, **kwargs: plans.append(get_physical_plan(df)) or step(
            df, **kwargs
        )

    for name in ("materialize", "materialize_measured"):
        monkeypatch.setattr(steps, name, with_plan_capture(getattr(steps, name)))
    plans.append(get_physical_plan(query(spark, tiny)))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
