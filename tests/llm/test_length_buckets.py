from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtbook.llm.length_buckets import optimal_bounds, pack_batches
from tests.building import make_df
from tests.comparing import collect_rows, to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)


def count_padded_tokens(histogram: dict, bounds) -> int:
    return sum(
        n * min(bound for bound in bounds if bound >= length)
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_bounds_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    bounds = optimal_bounds(histogram, n_buckets)
    assert len(bounds) <= n_buckets and bounds == sorted(set(bounds))
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, (*candidate, max_length))
        for candidate in candidates
    )


def test_minimizes_batch_count_within_token_budget(spark):
    docs_df = documents(
        spark, *((n, prose(n, 7 if n % 3 == 0 else 1 + n % 70)) for n in range(600))
    )
    packed_rows = collect_rows(
        pack_batches(docs_df, max_length=50, batch_tokens=200, n_buckets=4)
    )
    bounds = sorted({row["padded_length"] for row in packed_rows})
    histogram = defaultdict(int)
    batches = defaultdict(list)
    for row in packed_rows:
        assert (
            row["padded_length"]
            == bounds[row["bucket"]]
            == min(b for b in bounds if b >= row["n_tokens"])
        )
        histogram[len(split_words(row["text"]))] += 1
        batches[row["batch_id"]].append(row)
    assert bounds == optimal_bounds(histogram, 4)
    for rows in batches.values():
        assert (
            len({row["bucket"] for row in rows}) == 1
            and len(rows) * rows[0]["padded_length"] <= 200
        )
        assert sorted(row["batch_row"] for row in rows) == list(range(len(rows)))
    min_batches = sum(
        -(-sum(row["padded_length"] == bound for row in packed_rows) // (200 // bound))
        for bound in bounds
    )
    assert sorted(batches) == list(range(min_batches))
    assert to_sorted_tuples(packed_rows) == to_sorted_tuples(
        pack_batches(
            docs_df.repartition(5), max_length=50, batch_tokens=200, n_buckets=4
        )
    )


def test_chunks_preserve_whitespace(spark):
    packed_df = pack_batches(documents(spark, (1, " a b\n\nc\td e ")), max_length=2)
    assert to_sorted_tuples(packed_df, "start", "n_tokens", "text") == [
        (0, 2, " a b\n\n"),
        (2, 2, "c\td "),
        (4, 1, "e "),
    ]


def test_chunks_and_packs_pretokenized_input(spark):
    rows = [
        (1, [5, 6, 7, 8, 9]),
        (2, [3, 3]),
        (2, [3, 3]),
        (None, [4]),
        (3, []),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, encoded array<int>", *rows)
    )
    packed_df = pack_batches(docs_df, max_length=2, batch_tokens=4, token_ids="encoded")
    assert to_sorted_tuples(
        packed_df, "doc_id", "start", "token_ids", "padded_length"
    ) == [
        (None, 0, [4], 1),
        (1, 0, [5, 6], 2),
        (1, 2, [7, 8], 2),
        (1, 4, [9], 1),
        (2, 0, [3, 3], 2),
        (2, 0, [3, 3], 2),
        (3, 0, [], None),
        (4, 0, None, None),
    ]
    assert to_sorted_tuples(packed_df.groupBy("batch_id").sum("n_tokens")) == [
        (None, 0),
        (0, 2),
        (1, 4),
        (2, 4),
    ]


def test_handles_edge_case_rows(spark):
    packed_rows = collect_rows(pack_batches(documents(spark, *EDGE_CASE_ROWS)))
    assert sum(row["n_tokens"] for row in packed_rows) == sum(
        len(split_words(text)) for _, text, _ in EDGE_CASE_ROWS
    )
    assert sorted(row["doc_id"] for row in packed_rows if row["batch_id"] is None) == [
        1,
        2,
        3,
    ]
    assert (
        "".join(
            text
            for doc_id, _, text in to_sorted_tuples(
                packed_rows, "doc_id", "piece", "text"
            )
            if doc_id == 6
        )
        == LONG_TEXT
    )
    assert (
        len({(row["batch_id"], row["batch_row"]) for row in packed_rows})
        == len(packed_rows) - 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_produces_no_batches(spark, rows):
    assert (
        to_sorted_tuples(pack_batches(documents(spark, *rows)), "doc_id", "batch_id")
        == rows
    )


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(documents(spark), max_length=10, batch_tokens=9)
