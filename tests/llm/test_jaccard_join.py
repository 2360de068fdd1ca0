import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from courtbook.llm import jaccard_join
from courtbook.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from courtbook.llm.jaccard_tiles import SimilarityConfig, Tile
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_distinct_by_id,
    documents,
    prose,
    split_words,
)


def extract_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def links_of(rows, similarity: SimilarityConfig) -> dict:
    shingles = {
        row: extract_shingles(row[1], similarity.shingle_words)
        for row in sort_distinct_by_id(rows)
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    sizes = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in sizes
        if 100 * overlap >= similarity.percent * union
    }


def brute_force_components(rows, similarity: SimilarityConfig) -> list[dict]:
    components = {row: {row} for row in rows}
    for a, b in links_of(rows, similarity):
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(extract_shingles(row[1], similarity.shingle_words)),
            "component_id": sort_distinct_by_id(components[row])[0][0],
        }
        for row in rows
    ]


def brute_force_with_link_counts(rows, similarity: SimilarityConfig) -> list[dict]:
    shingle_sets = [extract_shingles(row[1], similarity.shingle_words) for row in rows]

    def count_links(shingles: set) -> int:
        return (
            sum(
                100 * len(shingles & other)
                >= similarity.percent * len(shingles | other)
                for other in shingle_sets
            )
            - 1
            if shingles
            else 0
        )

    return [
        row | {"n_links": count_links(shingles)}
        for row, shingles in zip(
            brute_force_components(rows, similarity), shingle_sets, strict=True
        )
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Build a corpus of close and borderline near-duplicates, an edit chain, copies, and texts sharing only boilerplate."""
    rng = random.Random(7)
    chain = [prose("chain", 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, prose("tight", 120), 1) for _ in range(60)),
        *(apply_random_edits(rng, prose("loose", 70), 2) for _ in range(70)),
        *chain,
        *[prose("copy", 30), prose("copy", 30).title(), prose("copy", 33)] * 3,
        *(f"{prose('footer', 25)} {prose(n, n % 12)}" for n in range(40)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
        "Hi\tyou",
        "hi YOU ",
        "hi",
        "É",
        "é",
    ]
    actual = [
        row[1:]
        for row in to_sorted_tuples(
            find_near_duplicates(documents(spark, *enumerate(texts)))
        )
    ]
    assert actual == [
        (3, 0),
        (4, 0),
        (2, 2),
        (3, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_size=5),
        SimilarityConfig(2, 90, 5, 16),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, families, similarity):
    assert_same_rows(
        find_near_duplicates(documents(spark, *families), similarity),
        brute_force_components(families, similarity),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 50, 2, 16)], ids=str
)
def test_counts_each_link_once_across_groups_and_blocks(spark, families, similarity):
    result_df = find_near_duplicates(
        documents(spark, *families), similarity, count_links=True
    )
    assert_same_rows(result_df, brute_force_with_link_counts(families, similarity))


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (0, f"{LONG_TEXT} and more"), (9, "")], []],
    ids=["odd", "empty"],
)
def test_counts_links_for_edge_case_rows(spark, rows):
    assert_same_rows(
        find_near_duplicates(documents(spark, *rows), count_links=True),
        brute_force_with_link_counts(rows, SimilarityConfig()),
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, families):
    first_ids = {text: doc_id for doc_id, text in reversed(families)}
    expected_links = links_of(
        [(doc_id, text) for text, doc_id in first_ids.items()], SimilarityConfig()
    )
    pairs_df, members_df = find_similar_pairs(
        documents(spark, *families), SimilarityConfig(block_size=16)
    )
    assert to_sorted_tuples(pairs_df) == sorted(
        (a[0], b[0], jaccard) for (a, b), jaccard in expected_links.items()
    )
    assert to_sorted_tuples(members_df) == [
        (doc_id, first_ids[text]) for doc_id, text in families
    ]


@pytest.mark.parametrize(
    ("own_words", "bare", "n_components"),
    [(2, False, 1), (10, False, 2000), (10, True, 1)],
)
def test_templated_pages_skip_pairwise_block_comparison(
    spark, monkeypatch, own_words, bare, n_components
):
    """Pages with ten page-specific words match the bare template but not each other."""
    input_counts = []
    original_compare = jaccard_join._compare
    monkeypatch.setattr(
        jaccard_join,
        "_compare",
        lambda *args: input_counts.append(args[0].count()) or original_compare(*args),
    )
    template = prose("template", 40)
    texts = [f"{template} page{n} {prose(n, own_words - 1)}" for n in range(2000)] + [
        template
    ] * bare
    result_df = find_near_duplicates(
        documents(spark, *enumerate(texts)), SimilarityConfig(block_size=50)
    )
    assert len(set(to_sorted_tuples(result_df, "component_id"))) == n_components
    assert input_counts[0] < 2400 and input_counts[1] == 0


def test_each_additional_token_ordering_prunes_candidates():
    rng = random.Random(2)
    base_row = {"size": 12, "block": 0, "low": 0, "high": 0, "counts": [9] * 12}
    table = pa.Table.from_pylist(
        [{**base_row, "tokens": rng.sample(range(40), 12)} for _ in range(100)]
    )
    tiles = [Tile(table, SimilarityConfig(n_orders=n)) for n in (1, 2, 3)]
    counts = [
        sum(len(tile.candidates(i, np.arange(i + 1, 100))) for i in range(100))
        for tile in tiles
    ]
    assert counts[0] > counts[1] > counts[2]


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (0, f"{LONG_TEXT} and more"), (9, "")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        find_near_duplicates(documents(spark, *rows)),
        brute_force_components(rows, SimilarityConfig()),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs_df = documents(
        spark, *EDGE_CASE_ROWS, (4, prose(4, 81)), (None, prose("no id", 71))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
