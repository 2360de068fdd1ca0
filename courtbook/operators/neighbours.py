"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree partitions the space into cells with roughly equal point counts. Each query searches its
home cell first, and is then routed only to the cells within the distance of the k-th neighbour
found there. Each task repeats the same two phases on a local tree with smaller cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.operators.ranking import get_top_n_per_key
from courtbook.workspace import (
    materialize,
    materialize_measured,
    compute_partition_count,
)

POINTS_PER_CELL = 8_000
POINTS_PER_LEAF = 192
# Each task sorts both the points in its cells and the neighbours it finds, so both count as rows.
ROWS_PER_TASK = 400_000
# These bound the sample used to fit the tree to roughly one thousand to two million vectors.
# Any resulting oversized cells are split across several tasks.
LEAST_SAMPLE = 1_000
SAMPLE_PER_CELL = 16
MOST_LEVELS = 17

_NEIGHBOUR_SCHEMA = (
    "owner long, tag int, other_owner long, other_tag int, distance double"
)


@dataclass(frozen=True)
class Cells:
    """A k-d tree, stored level by level as the split axis and split value of each node."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Cells":
        boxes, axes, cuts = [points], [], []
        for _ in range(depth):
            level_axes, level_cuts = zip(*map(_find_median_split, boxes))
            axes.append(np.array(level_axes))
            cuts.append(np.array(level_cuts))
            upper_masks = [
                box[:, axis] > cut for box, axis, cut in zip(boxes, axes[-1], cuts[-1])
            ]
            boxes = [
                child
                for box, mask in zip(boxes, upper_masks)
                for child in (box[~mask], box[mask])
            ]
        return cls(axes, cuts)

    def home(self, points: np.ndarray) -> np.ndarray:
        cell_ids = np.zeros(len(points), dtype=np.int64)
        for axes, cuts in zip(self.axes, self.cuts):
            cell_ids = 2 * cell_ids + (
                points[np.arange(len(points)), axes[cell_ids]] > cuts[cell_ids]
            )
        return cell_ids

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell ids for all cells within each point's radius."""
        row_idx = np.arange(len(points))
        cell_ids = np.zeros(len(points), dtype=np.int64)
        offsets = np.zeros_like(points)
        for axes, cuts in zip(self.axes, self.cuts):
            split_offset = points[row_idx, axes[cell_ids]] - cuts[cell_ids]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row_idx)), axes[cell_ids]] = split_offset
            crosses = np.isfinite(split_offset) & (
                _euclidean_norms(far_offsets.T) <= radius[row_idx]
            )
            near_ids = 2 * cell_ids + (split_offset > 0)
            row_idx = np.concatenate([row_idx, row_idx[crosses]])
            cell_ids = np.concatenate([near_ids, near_ids[crosses] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses]])
        return row_idx, cell_ids


def _find_median_split(box: np.ndarray) -> tuple[int, float]:
    """Return the highest-variance axis and a near-median split that leaves neither side empty.

    The split value is infinite if the points cannot be split.
    """
    if not len(box) or not np.ptp(box, axis=0).any():
        return 0, np.inf
    axis = np.where(np.ptp(box, axis=0) > 0, box.var(axis=0), -1).argmax()
    values = box[:, axis]
    return axis, min(np.median(values), values[values < values.max()].max())


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, excluding the same owner.

    Both DataFrames are keyed by a bigint ``owner`` and an int ``tag``, and have a ``vector``
    of doubles. The result has ``owner``, ``tag``, ``other_owner``, ``other_tag``, ``distance``
    and ``neighbour_no``. Ties are broken by ascending owner and tag.
    """
    # Among duplicate vectors, only the first k + 1 owners can appear in the result.
    duplicate_rank = "dense_rank() OVER (PARTITION BY vector ORDER BY owner)"
    pruned = (
        with_exprs(candidates, twin_no=duplicate_rank)
        .filter(f"twin_no <= {k + 1}")
        .select("owner", "tag", "vector")
    )
    candidate_pool, metrics = materialize_measured(pruned, n="count(*)")
    cells = _fit_cells_from_sample(candidate_pool, metrics["n"], points_per_cell)
    candidate_pool = materialize(_assign_cells(candidate_pool, cells, away=False))
    queries = queries.select("owner", "tag", "vector")

    home_queries = _assign_cells(
        with_exprs(queries, radius="double('infinity')"), cells, away=False
    )
    neighbours = _search_cells(
        home_queries, candidate_pool, metrics["n"], k, points_per_cell
    )
    if cells.axes:
        neighbours = materialize(
            _select_top_k_neighbours(neighbours, k).drop("neighbour_no")
        )
        radii = neighbours.groupBy("owner", "tag").agg(
            *named_exprs(radius=f"if(count(*) = {k}, max(distance), NULL)")
        )
        bounded = with_exprs(
            queries.join(radii, ["owner", "tag"], "left"),
            radius="coalesce(radius, double('infinity'))",
        )
        neighbours = neighbours.unionByName(
            _search_cells(
                _assign_cells(bounded, cells, away=True),
                candidate_pool,
                metrics["n"],
                k,
                points_per_cell,
            )
        )
    return _select_top_k_neighbours(neighbours, k)


def _select_top_k_neighbours(found: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_key(
        found, "neighbour_no", ["owner", "tag"], "distance, other_owner, other_tag", k
    )


def _compute_tree_depth(n_points: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


def _fit_cells_from_sample(
    candidates: DataFrame, n_points: int, points_per_cell: int
) -> Cells:
    depth = min(_compute_tree_depth(n_points, points_per_cell), MOST_LEVELS)
    if not depth:
        return Cells([], [])
    fraction = min(max(SAMPLE_PER_CELL << depth, LEAST_SAMPLE) / n_points, 1.0)
    return Cells.fit(
        _extract_vectors(
            candidates.select("vector").sample(fraction, seed=0).toArrow()
        ),
        depth,
    )


def _assign_cells(points: DataFrame, cells: Cells, away: bool) -> DataFrame:
    """Add each point's home ``cell``, or with ``away`` emit one row per other cell within its ``radius``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _extract_vectors(pa.Table.from_batches([batch]))
            cell_ids = cells.home(vectors)
            if away:
                row_idx, nearby_ids = cells.within(vectors, batch["radius"].to_numpy())
                is_other_cell = nearby_ids != cell_ids[row_idx]
                batch = batch.take(row_idx[is_other_cell])
                cell_ids = nearby_ids[is_other_cell]
            yield batch.append_column("cell", pa.array(cell_ids))

    single_cell_df = with_exprs(points, cell="0L")
    return (
        points.mapInArrow(assign_batches, single_cell_df.schema)
        if cells.axes
        else single_cell_df
    )


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    n_points: int,
    k: int,
    points_per_cell: int,
) -> DataFrame:
    """Search each query's ``cell``, salted so each group pairs one query bucket with one candidate shard."""
    queries, metrics = materialize_measured(queries, n="count(*)")
    n_partitions = compute_partition_count(
        candidates.sparkSession, n_points + k * metrics["n"], ROWS_PER_TASK
    )
    copy_counts = queries.groupBy("cell").agg(
        *named_exprs(n_copies=f"ceil(count(*) / {points_per_cell})")
    )
    shard_counts = candidates.groupBy("cell").agg(
        *named_exprs(n_shards=f"ceil(count(*) / {2 * points_per_cell})")
    )
    # Safe to broadcast: one narrow row per cell, and at most 2^MOST_LEVELS cells.
    salt_counts = copy_counts.join(shard_counts, "cell").hint("broadcast")

    def salt_and_replicate(
        points: DataFrame,
        salt_col: str,
        n_salts_col: str,
        replica_col: str,
        n_replicas_col: str,
    ) -> DataFrame:
        salt_exprs = {
            salt_col: f"pmod(xxhash64(owner, tag), {n_salts_col})",
            replica_col: f"explode(sequence(0L, {n_replicas_col} - 1))",
        }
        return with_exprs(points.join(salt_counts, "cell"), **salt_exprs)

    salted_queries = salt_and_replicate(
        queries, "copy", "n_copies", "shard", "n_shards"
    )
    salted_candidates = salt_and_replicate(
        candidates, "shard", "n_shards", "copy", "n_copies"
    )
    salted_candidates = salted_candidates.toDF(
        *(f"other_{name}" for name in salted_candidates.columns)
    )

    def repartition_and_group(df: DataFrame, *key: str) -> GroupedData:
        # These partitions are small but CPU-heavy, so AQE must not coalesce them.
        return df.repartition(n_partitions, *key).groupBy(*key)

    group_key = ("cell", "copy", "shard")
    groups = repartition_and_group(salted_queries, *group_key).cogroup(
        repartition_and_group(
            salted_candidates, *(f"other_{name}" for name in group_key)
        )
    )
    return groups.applyInArrow(
        lambda query_table, candidate_table: _search_cell(
            query_table, candidate_table, k
        ),
        _NEIGHBOUR_SCHEMA,
    )


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by(
        [("other_owner", "ascending"), ("other_tag", "ascending")]
    )
    query_idx = candidate_idx = np.zeros(0, dtype=np.int64)
    distances = np.zeros(0)
    if len(queries) and len(candidates):
        query_idx, candidate_idx, distances = _find_candidate_pairs(
            queries, candidates, k
        )
        order = np.lexsort((candidate_idx, distances, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        query_idx, candidate_idx, distances = (
            query_idx[top_k],
            candidate_idx[top_k],
            distances[top_k],
        )
    return pa.table(
        {
            **{name: queries[name].take(query_idx) for name in ("owner", "tag")},
            **{
                name: candidates[name].take(candidate_idx)
                for name in ("other_owner", "other_tag")
            },
            "distance": distances,
        }
    )


def _find_candidate_pairs(
    queries: pa.Table, candidates: pa.Table, k: int
) -> list[np.ndarray]:
    """Return query indices, candidate indices and distances for a small superset of each query's k nearest."""
    query_vectors = _extract_vectors(queries)
    candidate_vectors = _extract_vectors(candidates, "other_vector")
    owners = queries["owner"].to_numpy()
    other_owners = candidates["other_owner"].to_numpy()
    tree = Cells.fit(
        candidate_vectors, _compute_tree_depth(len(candidate_vectors), POINTS_PER_LEAF)
    )
    candidates_by_leaf = _group_rows_by_cell(
        np.arange(len(candidate_vectors)), tree.home(candidate_vectors)
    )

    def compute_distances(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        distances = _euclidean_norms(
            np.subtract.outer(*coords)
            for coords in zip(
                query_vectors[query_idx].T, candidate_vectors[candidate_idx].T
            )
        )
        return np.where(
            owners[query_idx, None] == other_owners[candidate_idx], np.inf, distances
        )

    # The k smallest distances so far for each query; the last one is its current search radius.
    best_distances = np.repeat(queries["radius"].to_numpy()[:, None], k, axis=1)
    pairs = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]

    def search_leaves(row_idx: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, query_idx in _group_rows_by_cell(row_idx, leaf_ids).items():
            distances = compute_distances(query_idx, candidates_by_leaf[leaf])
            best_distances[query_idx] = np.partition(
                np.hstack([best_distances[query_idx], distances]), k - 1
            )[:, :k]
            query_pos, candidate_pos = np.nonzero(
                np.isfinite(distances) & (distances <= best_distances[query_idx, -1:])
            )
            pairs.append(
                (
                    query_idx[query_pos],
                    candidates_by_leaf[leaf][candidate_pos],
                    distances[query_pos, candidate_pos],
                )
            )

    home_ids = tree.home(query_vectors)
    search_leaves(np.arange(len(query_vectors)), home_ids)
    row_idx, leaf_ids = tree.within(query_vectors, best_distances[:, -1])
    search_leaves(
        row_idx[leaf_ids != home_ids[row_idx]], leaf_ids[leaf_ids != home_ids[row_idx]]
    )
    return [np.concatenate(column) for column in zip(*pairs)]


def _euclidean_norms(deltas_by_axis) -> np.ndarray:
    return np.sqrt(sum(delta * delta for delta in deltas_by_axis))


def _group_rows_by_cell(
    row_idx: np.ndarray, cell_ids: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(cell_ids)
    unique_ids, starts = np.unique(cell_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(row_idx[order], starts[1:])))


def _extract_vectors(table: pa.Table, column: str = "vector") -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
