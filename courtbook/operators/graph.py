"""Connected components and shortest paths in graphs where each group forms a clique.

Both algorithms take ``members``, with a bigint ``node`` and a ``group_id`` of any type, and never expand
a group into pairwise edges. Each iteration is materialized to shared storage to truncate the lineage.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.functions.expressions import (
    with_exprs,
    create_literal_df,
    named_exprs,
    union_all,
)
from courtbook.operators.joins import skew_join
from courtbook.workspace import materialize, materialize_measured, release

# Number of Arrow edge batches that a task merges at a time, which bounds its memory usage.
BATCHES_PER_MERGE = 200
PASSED_PER_FRONTIER_NODE = 8


def connected_components(members: DataFrame) -> DataFrame:
    """Label each non-isolated node with ``component_id`` (the component's minimum node) and ``component_size``.

    Each iteration contracts every node into the lowest-ranked node connected to it within a partition,
    using a new random ranking each time. This shrinks any graph by a constant fraction, regardless of
    its diameter (randomised contraction: Bögeholz, Brand and Todor 2020).
    """
    hubs = (
        members.groupBy("group_id")
        .agg(*named_exprs(hub="min(node)", highest="max(node)"))
        .filter("hub < highest")
    )
    star_edges = (
        skew_join(members, hubs, "group_id")
        .filter("node != hub")
        .selectExpr("hub AS a", "node AS b")
    )
    edges, metrics = materialize_measured(star_edges.distinct(), n="count(*)")

    mappings = []
    while metrics["n"]:
        candidates = edges.mapInArrow(
            partial(_find_local_representatives, salt=len(mappings)),
            "node long, leader long, draw long",
        )
        representatives = materialize(
            candidates.groupBy("node").agg(*named_exprs(leader="min_by(leader, draw)"))
        )
        mappings.append(representatives)
        prev_edges = edges
        for endpoint in ("a", "b"):
            edges = edges.join(
                representatives.toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        contracted_edges = edges.selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        edges, metrics = materialize_measured(
            contracted_edges.filter("a != b").distinct(), n="count(*)"
        )
        release(prev_edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("leader", "final"), "leader", "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    components = labels.groupBy("leader").agg(
        *named_exprs(component_id="min(node)", component_size="count(*)")
    )
    return skew_join(labels, components, "leader").drop("leader")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the lowest salted hash, within each chunk of a partition's edges."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes, first_idx, inverse_idx = np.unique(
            _hash_nodes(endpoints, salt), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        parent = np.arange(len(hashes))
        a, b = np.split(inverse_idx, 2)
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[a] != parent[b]
            a, b = parent[a[unmerged]], parent[b[unmerged]]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "draw": hashes[parent]}
        )


def _hash_nodes(nodes: np.ndarray, salt: int) -> np.ndarray:
    """Return a deterministic salted hash per node. Odd multipliers and xorshifts are bijective, so hashes never collide."""
    hashes = nodes.view(np.uint64)
    for multiplier in np.random.default_rng(salt).integers(
        1 << 64, size=2, dtype=np.uint64
    ):
        hashes = (hashes + multiplier) * (multiplier | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def distances_from(members: DataFrame, origin: int) -> DataFrame:
    """Find each reachable node's distance (``steps``) and lowest-ID predecessor (``via``) by breadth-first search."""
    origin_df = create_literal_df(
        members.sparkSession,
        [{"node": origin, "steps": 0}],
        "node long, via long, steps int",
    )
    levels, n_prunable = [origin_df], 1
    for depth in count(1):
        frontier_groups = (
            members.join(levels[-1], "node", "left_semi")
            .groupBy("group_id")
            .agg(*named_exprs(via="min(node)"))
        )
        # The frontier's neighbours are in the previous, current or next level, so excluding the last two is enough.
        candidates = members.join(union_all(levels[-2:]), "node", "left_anti")
        discovered = (
            skew_join(candidates, frontier_groups, "group_id")
            .groupBy("node")
            .agg(*named_exprs(via="min(via)"))
        )
        frontier, metrics = materialize_measured(
            with_exprs(discovered, steps=str(depth)), n="count(*)"
        )
        if not metrics["n"]:
            return union_all(levels)
        # Prune visited nodes so that the many small levels at the end of the search do not rescan them.
        if n_prunable > PASSED_PER_FRONTIER_NODE * metrics["n"]:
            members = materialize(members.join(union_all(levels), "node", "left_anti"))
            n_prunable = 0
        levels.append(frontier)
        n_prunable += metrics["n"]
