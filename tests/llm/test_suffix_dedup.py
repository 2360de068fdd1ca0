import random

import pytest

from courtbook.llm.suffix_dedup import RepeatConfig, remove_repeated_passages
from tests.comparing import collect_rows, to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_distinct_by_id,
    documents,
    prose,
    split_words,
)


def assert_matches_brute_force(spark, rows, repeats: RepeatConfig) -> None:
    seen_windows, expected_by_row = set(), {}
    for row in sort_distinct_by_id(rows):
        words, removed_indices, doc_windows = split_words(row[1]), set(), set()
        for start in range(len(words) - repeats.min_words + 1):
            window = " ".join(words[start : start + repeats.min_words])
            if (
                window in seen_windows
                or repeats.within_documents
                and window in doc_windows
            ):
                removed_indices.update(range(start, start + repeats.min_words))
            doc_windows.add(window)
        seen_windows |= doc_windows
        expected_by_row[row] = {
            "doc_id": row[0],
            "n": len(removed_indices),
            "words": [word for n, word in enumerate(words) if n not in removed_indices],
        }
    result = collect_rows(remove_repeated_passages(documents(spark, *rows), repeats))
    actual = [
        {
            "doc_id": row["doc_id"],
            "n": row["n_removed"],
            "words": split_words(row["text"]),
        }
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [expected_by_row[row] for row in rows]
    )


def test_removes_repeated_passages_of_at_least_fifty_words(spark):
    passage = prose("passage", 50)
    short_passage = prose("almost", 49)
    rows = [
        (1, f"one {passage} two {short_passage} three"),
        (2, f"Title\n{passage.replace(' ', '  ', 9)} and on"),
        (3, f"four {short_passage} five"),
        (4, f"{passage}\nsix {passage}"),
    ]
    assert to_sorted_tuples(
        remove_repeated_passages(documents(spark, *rows)), "doc_id", "removed", "text"
    ) == [
        (1, [], rows[0][1]),
        (2, [{"start": 1, "stop": 51}], "Title\nand on"),
        (3, [], rows[2][1]),
        (4, [{"start": 0, "stop": 50}, {"start": 51, "stop": 101}], "six"),
    ]


@pytest.mark.parametrize(
    "repeats",
    [
        RepeatConfig(12, 4),
        RepeatConfig(12, 4, slice_size=3),
        RepeatConfig(11, 1, True, slice_size=40),
        RepeatConfig(12, 12, True),
    ],
    ids=str,
)
def test_handles_partial_matches_from_two_word_vocabulary(spark, configure, repeats):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(80)]
    assert_matches_brute_force(
        spark, [*rows, (-2, "c " * 60), (-1, "c d " * 30 + "c " * 20)], repeats
    )


def test_deduplicates_high_frequency_passage(spark):
    frequent_passage = prose("hot", 60)
    rows = [
        (
            n,
            f"{prose(n, 30)} {frequent_passage if n % 3 == 2 else ''} {prose(-n - 0.5, 30)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows, RepeatConfig(slice_size=20))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert_matches_brute_force(spark, rows, RepeatConfig())
