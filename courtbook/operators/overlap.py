"""Exact set similarity joins that avoid pairing all sets with an item in common.

With items sorted by ascending frequency, two sets with a large overlap must share an item in their
prefixes (prefix filtering: Chaudhuri, Ganti and Kaushik 2006; Xiao et al. 2008). Only prefix items
generate candidate pairs, so an item that appears in nearly every set generates none.

Every function takes ``members``: distinct rows of ``set_id`` and ``item``.
"""

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.operators.joins import skew_join
from courtbook.workspace import materialize

# Frequency ties are broken by hashing into this many buckets, which bounds each set's window size.
_TIE_BREAK_BUCKETS = 64
# Prevents floating-point rounding error from shortening a prefix.
_EPSILON = 1e-9


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs ``set_a < set_b`` with Jaccard ``similarity >= min_similarity``, including ``n_shared``."""
    ranked = _rank_items_by_frequency(members)

    def select_prefix(overlap_ratio: float, side: str) -> DataFrame:
        prefix_items = ranked.filter(
            f"n_rarer <= set_size - ceil(set_size * {overlap_ratio - _EPSILON}D)"
        )
        return prefix_items.selectExpr(
            "item", f"set_id AS {side}", f"set_size AS {side}_size"
        )

    candidates = (
        select_prefix(2 * min_similarity / (1 + min_similarity), "smaller")
        .join(select_prefix(min_similarity, "larger"), "item")
        .filter(
            "smaller_size < larger_size OR smaller_size = larger_size AND smaller < larger"
        )
        .filter(f"smaller_size / larger_size >= {min_similarity}D")
        .drop("item")
        .distinct()
    )
    overlap_counts = _count_shared_items(candidates, ranked)
    scored = with_exprs(
        overlap_counts, similarity="n_shared / (smaller_size + larger_size - n_shared)"
    )
    return scored.filter(f"similarity >= {min_similarity}D").select(
        "set_a", "set_b", "n_shared", "similarity"
    )


def find_overlapping_sets(members: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs ``set_a < set_b`` with at least ``min_shared`` common items, counted in ``n_shared``."""
    ranked = _rank_items_by_frequency(members)
    prefix_items = ranked.filter(f"n_rarer <= set_size - {min_shared}")
    candidates = (
        prefix_items.selectExpr("item", "set_id AS smaller", "set_size AS smaller_size")
        .join(
            prefix_items.selectExpr(
                "item", "set_id AS larger", "set_size AS larger_size"
            ),
            "item",
        )
        .filter(
            "smaller_size < larger_size OR smaller_size = larger_size AND smaller < larger"
        )
        .select("smaller", "larger")
        .distinct()
    )
    return (
        _count_shared_items(candidates, ranked)
        .filter(f"n_shared >= {min_shared}")
        .select("set_a", "set_b", "n_shared")
    )


def _rank_items_by_frequency(members: DataFrame) -> DataFrame:
    """Keep items found in multiple sets, adding ``set_size`` and ``n_rarer``, the set's count of rarer items."""
    rarity_sql = (
        f"count(*) * {_TIE_BREAK_BUCKETS} + pmod(xxhash64(item), {_TIE_BREAK_BUCKETS})"
    )
    with_frequency = skew_join(
        members,
        members.groupBy("item").agg(*named_exprs(n_sets="count(*)", rarity=rarity_sql)),
        "item",
    )
    ranks = (
        with_frequency.groupBy("set_id", "rarity")
        .agg(*named_exprs(n="count(*)"))
        .selectExpr(
            "set_id",
            "rarity",
            "sum(n) OVER (PARTITION BY set_id ORDER BY rarity) - n AS n_rarer",
            "sum(n) OVER (PARTITION BY set_id) AS set_size",
        )
    )
    shared_items = with_frequency.filter("n_sets > 1").join(ranks, ["set_id", "rarity"])
    return materialize(shared_items.select("set_id", "item", "n_rarer", "set_size"))


def _count_shared_items(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count shared items by joining the smaller set to the larger, without collecting either into an array."""
    shared_items = candidates.join(
        members.selectExpr("set_id AS smaller", "item"), "smaller"
    ).join(members.selectExpr("set_id AS larger", "item"), ["larger", "item"])
    overlap_counts = shared_items.groupBy(candidates.columns).agg(
        *named_exprs(n_shared="count(*)")
    )
    return with_exprs(
        overlap_counts,
        set_a="least(smaller, larger)",
        set_b="greatest(smaller, larger)",
    )
