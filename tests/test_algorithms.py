"""Test the generic operators against brute-force results on adversarial input."""

import random
from itertools import combinations

import numpy as np
import pytest

from courtbook.operators import graph, neighbours, overlap
from courtbook.operators.neighbours import find_nearest_neighbours
from courtbook.operators.sequences import Sequences
from courtbook.operators.sparse import SparseMatrix
from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples


def test_skewed_key_is_split_evenly_when_timestamps_are_identical(spark, many_blocks):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS team",
        "TIMESTAMP_NTZ '2024-01-01' AS time",
        "id",
    )
    sequences = Sequences(df, ["team"], ["time", "id"])
    assert (
        max(
            n
            for n, in to_sorted_tuples(
                sequences.rows.groupBy("team", "block").count(), "count"
            )
        )
        < 3_000
    )
    numbered_df = sequences.look_back(totals={"place": "1"}).filter("team = -1")
    assert numbered_df.filter("place = id / 3 + 1").count() == 30_000


def test_every_large_key_is_split_into_blocks(spark, many_blocks):
    sequences = Sequences(
        spark.range(20_000).selectExpr("id % 10 AS team", "id"), ["team"], ["id"]
    )
    assert (
        max(
            n
            for n, in to_sorted_tuples(
                sequences.rows.groupBy("team", "block").count(), "count"
            )
        )
        < 1_000
    )


def test_connected_components_on_long_chains_with_small_batches(
    spark, monkeypatch, configure
):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    members_df = make_df(
        spark,
        "node long, group_id int",
        *((node, n) for n, edge in enumerate(edges) for node in edge),
        (5, -1),
    )
    monkeypatch.setattr(graph, "BATCHES_PER_MERGE", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    actual = to_sorted_tuples(graph.connected_components(members_df))
    assert actual == sorted(
        (node, min(chain), len(chain)) for chain in chains for node in chain
    )


def test_distances_along_chain_attached_to_clique(spark):
    clique = [(node, 0) for node in range(20)]
    chain = [(node + offset, node) for node in range(19, 24) for offset in (0, 1)]
    members_df = make_df(
        spark, "node long, group_id int", *clique, *chain, (18, 19), (99, 99)
    )
    assert to_sorted_tuples(
        graph.distances_from(members_df, 0), "node", "steps", "via"
    ) == [
        (0, 0, None),
        *((node, 1, 0) for node in range(1, 20)),
        (20, 2, 18),
        *((node, node - 18, node - 1) for node in range(21, 25)),
    ]


@pytest.mark.parametrize("longest_packed_row", [0, 3, 100])
def test_gram_product_with_packed_and_unpacked_rows(
    spark, configure, longest_packed_row
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(7)
    ids = [None, *range(9)]
    dense = rng.normal(size=(40, 10)) * (rng.random((40, 10)) < 0.3)
    vector = rng.normal(size=10)
    entries = [
        (row % 3, row, ids[column], dense[row, column])
        for row, column in zip(*np.nonzero(dense))
    ]
    entries_df = make_df(
        spark, "neighbourhood long, row_id long, id long, weight double", *entries
    )
    vector_df = make_df(spark, "id long, value double", *zip(ids, vector))
    products_df = (
        SparseMatrix(entries_df, longest_packed_row)
        .gram_product(vector_df)
        .groupBy("id")
        .sum("product")
    )
    assert dict(to_sorted_tuples(products_df)) == pytest.approx(
        dict(zip(ids, dense.T @ dense @ vector))
    )


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Return small sets that all contain item 0, including duplicates, plus one very large set."""
    rng = random.Random(2)
    return {n: {0, *rng.sample(range(1, 14), rng.randrange(9))} for n in range(120)} | {
        120: set(range(500))
    }


def make_members_df(spark, sets):
    return make_df(
        spark,
        "set_id int, item int",
        *((set_id, item) for set_id, items in sets.items() for item in items),
    )


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_similar_sets_match_brute_force(spark, sets, least):
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert to_sorted_tuples(
        overlap.find_similar_sets(make_members_df(spark, sets), least)
    ) == [pair for pair in scored_pairs if pair[3] >= least]


def test_overlapping_sets_match_brute_force(spark, sets):
    overlap_counts = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert to_sorted_tuples(
        overlap.find_overlapping_sets(make_members_df(spark, sets), 5)
    ) == [pair for pair in overlap_counts if pair[2] >= 5]


@pytest.mark.parametrize(
    ("n_points", "points_per_cell"), [(1, 10), (7, 2), (900, 40), (900, 5_000)]
)
def test_nearest_neighbours_are_exact_with_ties_and_duplicate_points(
    spark, n_points, points_per_cell
):
    vectors = np.random.default_rng(3).normal(size=(n_points, 3)).round(1)
    vectors[::3] = 0.5
    owners = np.arange(n_points) // 4
    tags = np.arange(n_points) % 4
    points_df = make_df(
        spark,
        "owner long, tag int, vector array<double>",
        *zip(owners, tags, vectors.tolist()),
    )
    expected = []
    for row, vector in enumerate(vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        candidates = [
            other
            for other in np.argsort(distances, kind="stable")
            if owners[other] != owners[row]
        ]
        expected += [
            {
                **{"owner": int(owners[row]), "tag": int(tags[row])},
                **{"other_owner": int(owners[other]), "other_tag": int(tags[other])},
                **{"distance": float(distances[other]), "neighbour_no": rank},
            }
            for rank, other in enumerate(candidates[:5], start=1)
        ]
    assert_same_rows(
        find_nearest_neighbours(points_df, points_df, 5, points_per_cell), expected
    )


def test_oversized_cells_are_split_across_tasks(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(300, 2)).tolist()
    points_df = make_df(
        spark,
        "owner long, tag int, vector array<double>",
        *zip(range(300), [0] * 300, vectors),
    )
    expected = to_sorted_tuples(find_nearest_neighbours(points_df, points_df, 3))
    monkeypatch.setattr(neighbours, "MOST_LEVELS", 1)
    assert (
        to_sorted_tuples(
            find_nearest_neighbours(points_df, points_df, 3, points_per_cell=20)
        )
        == expected
    )


@pytest.mark.parametrize("longest_packed_row", [3, 200])
def test_solves_ridge_regression_when_blocks_share_columns(
    spark, configure, longest_packed_row
):
    """Column 0 has a null id and appears in every block; each other column appears in one or a few blocks."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    design = np.zeros((12, 6))
    ids = [None, 1, 2, 3, 4, 5]
    for row in range(12):
        design[row, [0, 1 + row // 3, 2 + row // 3]] = 1, row % 5 - 2.5, 1 + row / 7
    design[5, 4] = 2
    target = design.T @ np.arange(12.0)
    normal_matrix = design.T @ design + 3 * np.eye(6)
    entries = [
        (0, int(row), ids[column], design[row, column])
        for row, column in np.argwhere(design)
    ]
    unknowns = [
        (id_, value, 3.0, diagonal)
        for id_, value, diagonal in zip(ids, target, normal_matrix.diagonal())
    ]
    system_df = make_df(
        spark, "id long, target double, ridge double, diagonal double", *unknowns
    )
    entries_df = make_df(
        spark, "neighbourhood long, row_id long, id long, weight double", *entries
    )
    with SparseMatrix(entries_df, longest_packed_row) as matrix:
        solution_df = matrix.solve(system_df, 1e-6)
    assert [id_ for id_, _ in to_sorted_tuples(solution_df)] == ids
    assert [x for _, x in to_sorted_tuples(solution_df)] == pytest.approx(
        np.linalg.solve(normal_matrix, target), abs=1e-6
    )
