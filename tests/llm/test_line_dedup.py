import random
from collections import Counter
from itertools import combinations

import pytest

from courtbook.llm.line_dedup import line_units, remove_common_blocks, repeated_spans
from tests.comparing import index_by_key, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose

A, B, C, D, E = (prose(name, 12) for name in "ABCDE")


def test_removes_common_blocks_from_later_documents(spark):
    docs_df = documents(
        spark,
        (1, f"{A}\nshort\n{B}\nYes."),
        (2, f"{C}\n\n  {A}\r\n\nshort\n{D}\nYes."),
        (3, f"{E}\n{B}\n"),
        (4, f"{D}\n{E}\nlast"),
    )
    assert to_sorted_tuples(
        remove_common_blocks(docs_df), "doc_id", "n_removed", "text"
    ) == [
        (1, 0, f"{A}\nshort\n{B}\nYes."),
        (2, 2, f"{C}\n\n{D}\nYes."),
        (3, 1, E),
        (4, 2, "last"),
    ]


def make_overlapping_texts() -> list[list[str]]:
    rng = random.Random(3)
    line_pool = [prose(n, rng.choice([1, 3, 9])) for n in range(250)]
    texts = []
    for _ in range(120):
        start = rng.randrange(240)
        passage = line_pool[start : start + rng.randrange(9)]
        texts.append(
            [*rng.choices(line_pool[:3]), *passage, *rng.choices(line_pool, k=3)]
        )
    return texts


def as_documents(spark, texts: list[list[str]]):
    return documents(
        spark, *((doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts))
    )


def find_long_blocks(lines: list[str]) -> list[tuple[int, int, tuple]]:
    """Return (start, stop, lines) for every contiguous block of at least 40 characters."""
    blocks = (
        (start, stop, tuple(lines[start:stop]))
        for start, stop in combinations(range(len(lines) + 1), 2)
    )
    return [block for block in blocks if sum(map(len, block[2])) >= 40]


@pytest.mark.parametrize("rare_limit", [4, 32])
def test_removed_lines_match_brute_force(spark, rare_limit):
    """All long blocks and frequent lines seen in an earlier document are removed; other lines are preserved."""
    texts = make_overlapping_texts()
    result = index_by_key(
        remove_common_blocks(as_documents(spark, texts), rare_limit=rare_limit),
        "doc_id",
    )
    seen = set()
    doc_frequency = Counter(line for lines in texts for line in set(lines))
    for doc_id, lines in enumerate(texts):
        frequent_lines = [
            (n, n + 1, (line,))
            for n, line in enumerate(lines)
            if doc_frequency[line] > rare_limit
        ]
        blocks = find_long_blocks(lines) + frequent_lines
        duplicate_indices = {
            n
            for start, stop, block in blocks
            if block in seen
            for n in range(start, stop)
        }
        assert {
            n
            for span in result[doc_id]["removed"]
            for n in range(span["start"], span["stop"])
        } == duplicate_indices
        assert result[doc_id]["n_removed"] == len(duplicate_indices)
        assert result[doc_id]["text"] == "\n".join(
            line for n, line in enumerate(lines) if n not in duplicate_indices
        )
        seen.update(block for *_, block in blocks)


@pytest.mark.parametrize("n_holders", [2, 50])
@pytest.mark.parametrize(
    "layout", [[A, C, A], [B, C, A]], ids=["header and footer", "swapped blocks"]
)
def test_removes_duplicates_regardless_of_first_document_layout(
    spark, layout, n_holders
):
    later_texts = (
        [f"own {n}" if line == C else line for line in layout]
        for n in range(1, n_holders)
    )
    result_df = remove_common_blocks(as_documents(spark, [[A, B], *later_texts]))
    assert to_sorted_tuples(result_df, "doc_id", "text") == [
        (n, f"own {n}" if n else f"{A}\n{B}") for n in range(n_holders)
    ]


def test_empties_exact_duplicates_regardless_of_count(spark):
    result_df = remove_common_blocks(
        as_documents(spark, [[A, B], *[[B, A, C, A]] * 40])
    )
    assert to_sorted_tuples(result_df.filter("text != ''"), "doc_id", "text") == [
        (0, f"{A}\n{B}"),
        (1, C),
    ]


def test_removes_block_of_frequent_short_lines(spark):
    block = ["Home and garden", "Terms of business", "Write to the editor"]
    texts = [
        *([line, f"own {n}"] for n in range(40) for line in block),
        [A, *block],
        [B, *block],
    ]
    changed_df = remove_common_blocks(as_documents(spark, texts)).filter(
        "n_removed > 0"
    )
    assert to_sorted_tuples(changed_df, "doc_id", "text") == [
        *((n, f"own {n // 3}") for n in range(3, 120)),
        (120, A),
        (121, B),
    ]


def test_removes_rare_short_lines_only_as_a_block(spark):
    block = ["Home and garden", "Terms of business", "Write to the editor"]
    texts = [
        *([line, f"own {n}"] for n in range(30) for line in block),
        [A, *block],
        [B, *block],
    ]
    changed_df = remove_common_blocks(as_documents(spark, texts)).filter(
        "n_removed > 0"
    )
    assert to_sorted_tuples(changed_df, "doc_id", "text") == [(91, B)]


@pytest.mark.parametrize("n_holders", [32, 33])
def test_removes_short_line_above_document_frequency_limit(spark, n_holders):
    """Frequency counts distinct documents, not occurrences or duplicate rows. The last document contains only the line."""
    rows = [
        *(
            (n, f"Back to top\n{prose(n, 12)}\n Back to top")
            for n in range(n_holders - 1)
        ),
        (99, "Back to top"),
    ]
    changed_df = remove_common_blocks(documents(spark, rows[0], *rows)).filter(
        "n_removed > 0"
    )
    cleaned_rows = [*((n, prose(n, 12)) for n in range(1, n_holders - 1)), (99, "")]
    assert to_sorted_tuples(changed_df, "doc_id", "text") == (
        cleaned_rows if n_holders > 32 else []
    )


def test_span_count_is_linear_when_each_line_matches_a_different_document(spark):
    grid = [[prose(f"{row} {column}", 12) for column in range(40)] for row in range(40)]
    docs_df = as_documents(spark, [*grid, *zip(*grid)])
    assert repeated_spans(line_units(docs_df, 40), rare_limit=32).count() == 40 * 40
    assert to_sorted_tuples(remove_common_blocks(docs_df), "doc_id", "n_removed") == [
        (n, 40 * (n >= 40)) for n in range(80)
    ]


def test_repeats_in_first_document_do_not_fan_out_to_matching_documents(spark):
    docs_df = as_documents(
        spark,
        [
            [A] * 500 + [B, A, C] + [A] * 500,
            *([B, A, C, f"own {n}"] for n in range(1, 200)),
        ],
    )
    assert repeated_spans(line_units(docs_df, 40), rare_limit=32).count() == 3 * 199
    assert to_sorted_tuples(remove_common_blocks(docs_df), "doc_id", "n_removed") == [
        (n, 3 * (n > 0)) for n in range(200)
    ]


def test_keeps_frequent_line_only_in_first_document(spark):
    large_block = "\n".join(f"line number {n}" for n in range(30_000))
    rows = [
        (0, f"{large_block}\n{A}"),
        (1, f"{B}\n{large_block}"),
        *((n, f"{A}\nown {n}") for n in range(2, 500)),
    ]
    result = index_by_key(remove_common_blocks(documents(spark, *rows)), "doc_id")
    assert [result[n]["text"] for n in range(500)] == [
        rows[0][1],
        B,
        *(f"own {n}" for n in range(2, 500)),
    ]


def test_handles_edge_case_rows(spark):
    duplicates = [(None, prose(4, 80)), (7, EDGE_CASE_ROWS[-2][1])]
    expected = [
        {"doc_id": doc_id, "text": "" if (doc_id, text) in duplicates else text}
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(
        remove_common_blocks(documents(spark, *EDGE_CASE_ROWS)), "doc_id", "text"
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(remove_common_blocks(documents(spark))) == []
