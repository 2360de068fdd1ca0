from itertools import pairwise, product

import numpy as np
import pytest

from courtbook.llm.line_crf import (
    LineModel,
    drop_low_quality,
    fit_line_model,
    forward_backward,
    score_quality,
)
from tests.building import make_df
from tests.comparing import index_by_key, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, n_words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark) -> LineModel:
    def make_text(n: int) -> str:
        make_line = prose if n % 3 else junk
        return "\n".join(
            make_line(f"{n} {line_index}", 12 * (1 + (n + line_index) % 7))
            for line_index in range(1 + n % 5)
        )

    docs_df = documents(
        spark, *((n, make_text(n)) for n in range(100, 400)), *EDGE_CASE_ROWS
    )
    edge_case_labels = [(1, 1), (4, 1), (4, 1), (5, None), (None, 0), (6, 0), (6, 1)]
    return fit_line_model(
        docs_df,
        make_df(
            spark,
            LABEL_SCHEMA,
            *((n, int(n % 3 > 0)) for n in range(100, 400)),
            *edge_case_labels,
        ),
    )


def test_marginals_match_brute_force_enumeration():
    lengths = np.array([3, 0, 1, 6, 2, 0])
    agreement = 1.3
    unary_scores = np.random.default_rng(0).normal(size=lengths.sum())
    expected = []
    for chain in np.split(unary_scores, np.cumsum(lengths)[:-1]):
        label_sequences = list(product([0, 1], repeat=len(chain)))
        weights = np.exp(
            [
                chain @ labels + agreement * sum(a == b for a, b in pairwise(labels))
                for labels in label_sequences
            ]
        )
        expected += list(weights @ label_sequences / weights.sum())
    log_odds = unary_scores + sum(forward_backward(unary_scores, agreement, lengths))
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(expected)


def test_labels_each_line_and_weights_score_by_length(spark, model):
    mostly_good = "\n".join(
        [junk(1, 12), junk(2, 12), junk(3, 12), prose(4, 84), prose(5, 84)]
    )
    mostly_bad = "\n".join(
        [prose(1, 12), prose(2, 12), prose(3, 12), junk(4, 84), junk(5, 84)]
    )
    result = index_by_key(
        score_quality(documents(spark, (1, mostly_good), (2, mostly_bad)), model),
        "doc_id",
    )
    assert result[1]["good_lines"] == [False, False, False, True, True]
    assert result[2]["good_lines"] == [True, True, True, False, False]
    assert 0.1 < result[2]["score"] < 0.4 and 0.6 < result[1]["score"] < 0.9
    assert model.agreement > 0


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark, *EDGE_CASE_ROWS, (9, "\n".join(junk(n, 6) for n in range(20_000)))
    )
    scores = to_sorted_tuples(score_quality(docs_df, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]
    assert dict(scores)[9] < 0.5 < dict(scores)[6]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]
    assert to_sorted_tuples(score_quality(documents(spark), model)) == []


def test_scores_are_independent_of_arrow_batch_size(spark, model, configure):
    docs_df = documents(
        spark, *EDGE_CASE_ROWS, *((n, "a a a a a\nb\na a") for n in range(10, 20))
    )
    batched_scores = to_sorted_tuples(score_quality(docs_df, model))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert to_sorted_tuples(score_quality(docs_df, model)) == batched_scores


def test_training_sample_respects_max_lines_and_may_be_empty(spark):
    docs_df = documents(spark, (1, "a\nb\nc"))
    labels_df = make_df(spark, LABEL_SCHEMA, (1, 0))
    assert (
        fit_line_model(docs_df, labels_df, max_lines=2)
        == fit_line_model(documents(spark), labels_df)
        == LineModel()
    )
    assert to_sorted_tuples(score_quality(docs_df, LineModel()), "score") == [(0.5,)]
    assert drop_low_quality(docs_df, fit_line_model(docs_df, labels_df)).count() == 0
