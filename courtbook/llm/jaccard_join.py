"""An exact Jaccard self-join of word shingles, with prefix filters under several global token orderings.

Two sets that meet the similarity threshold share a prefix token under any global token ordering
(Rong et al. 2013). Ordering by ascending frequency generates the candidates, the prefix filters of the
other orderings prune them, and only candidates that pass every filter are verified.

1. Discard texts whose rarest-first prefix has no shared shingles, as they cannot match. This removes most texts.
2. Treat each remaining distinct text as a node. Nodes that share a prefix token are grouped under their
   minimum node id, so a set is shuffled to a few groups instead of once per token.
3. Split each group into blocks, so that a task compares at most two blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm import shingles
from courtbook.llm.corpus import DOCUMENT_KEY_EXPR, extract_doc_id, select_rows_by_key
from courtbook.llm.jaccard_tiles import (
    SimilarityConfig,
    list_links,
    merge_roots,
    sum_links,
)
from courtbook.llm.steps import store, materialize_with_sum
from courtbook.operators.graph import connected_components
from courtbook.operators.joins import skew_join
from courtbook.workspace import release

# A set occupies one extra position in a block for each multiple of this many tokens.
TOKENS_PER_POSITION = 1024
MIN_SETS_PER_BLOCK = 4
# Sort keys for selecting a group's pivots: the two nodes most likely to be pure boilerplate, plus a few at random.
PIVOT_ORDERS = (
    "struct(size, node)",
    "struct(n_own, node)",
    *(f"xxhash64({n}, leader, node)" for n in range(4)),
)

_ROOTS_SCHEMA = "leader long, node long, weight long, root long"
_LINK_COUNTS_SCHEMA = "node long, n_links long"


@dataclass(frozen=True)
class _CandidateIndex:
    """The candidates that remain to be compared after filtering.

    Attributes:
        rows: ``document``, text ``digest`` and shingle set ``size`` of every input row.
        nodes: ``node``, ``digest``, ``tokens`` and ``first`` document of each candidate text.
        sets: ``node``, ``size``, and the shared ``tokens`` with their ``counts``, in ascending frequency.
        groups: ``leader`` and ``node``, with the set's ``size``, its unshared token count ``n_own``,
            and its ``weight``: the number of positions it occupies in a block.
    """

    rows: DataFrame
    nodes: DataFrame
    sets: DataFrame
    groups: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    ``count_links`` adds ``n_links``, the number of other rows that match the row, including exact duplicates.
    Pairs are never shuffled, but each is verified, so the cost is quadratic in the size of a near-duplicate cluster.

    A text shorter than the shingle width is one shingle. A null or wordless text has none and matches nothing.
    Duplicate rows get the same result. Rows with a null id are matched like any other, and the component id is
    null only if no member has an id. Empty input produces empty output.
    Texts are never truncated, and other columns are ignored.
    """
    components = _find_components(docs, similarity, count_links)
    columns = named_exprs(
        doc_id=extract_doc_id("document"),
        n_shingles="size",
        component_id=extract_doc_id("first"),
    )
    return components.select([*columns, "n_links"] if count_links else columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each component from `find_near_duplicates`, with all its columns."""
    return select_rows_by_key(
        docs, _find_components(docs, similarity).select("first").distinct()
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from rows to texts.

    A text is identified by its minimum document id. The first DataFrame has ``first_id``, ``second_id`` and
    ``jaccard``; unlike components, it grows quadratically with the size of a near-duplicate cluster. The second has
    every row's ``doc_id`` and ``text_id``.
    """
    index = _build_index(docs, similarity)
    tiles = _assign_tiles(
        with_exprs(index.groups, root="node", is_open="true"), similarity.block_size
    )
    links = _compare(
        tiles,
        index,
        lambda tile: list_links(tile, similarity),
        "a long, b long, jaccard double",
    )
    links = links.distinct()
    for endpoint in ("a", "b"):
        links = links.join(
            index.nodes.selectExpr(f"node AS {endpoint}", f"first AS {endpoint}_first"),
            endpoint,
        )
    pairs = links.select(
        *named_exprs(
            first_id=extract_doc_id("least(a_first, b_first)"),
            second_id=extract_doc_id("greatest(a_first, b_first)"),
        ),
        "jaccard",
    )
    members = skew_join(index.rows, _distinct_texts(index.rows).drop("size"), "digest")
    return pairs, members.select(
        *named_exprs(doc_id=extract_doc_id("document"), text_id=extract_doc_id("first"))
    )


def _distinct_texts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest", "size").agg(*named_exprs(first="min(document)"))


def _build_index(docs: DataFrame, similarity: SimilarityConfig) -> _CandidateIndex:
    shingle_width = similarity.shingle_words
    texts = docs.selectExpr(
        f"{DOCUMENT_KEY_EXPR} AS document",
        "unhex(sha2(coalesce(text, ''), 256)) AS digest",
        "text",
    )
    rows, n_shingles = materialize_with_sum(
        shingles.with_shingle_counts(texts, shingle_width), "size"
    )

    unshared_counts = shingles.count_unshared_shingles(
        texts.select("document.mark", "text"), shingle_width, n_shingles
    )
    text_stats = with_exprs(
        _distinct_texts(rows.filter("size > 0")), mark="first.mark"
    ).join(unshared_counts, "mark", "left")
    overlap_filter = (
        f"size - coalesce(n_unshared, 0) >= {_min_overlap_expr(similarity)}"
    )
    candidates = store(text_stats.filter(overlap_filter).select("digest", "first"))
    candidate_texts = skew_join(
        texts.drop("document"), _with_shuffle_hash_hint(candidates), "digest"
    ).dropDuplicates(["digest"])
    nodes = store(
        with_exprs(
            shingles.with_shingle_sets(candidate_texts, shingle_width),
            node="monotonically_increasing_id()",
        )
    )
    sets = store(_sort_tokens_by_frequency(nodes, similarity))
    return _CandidateIndex(
        rows,
        nodes,
        sets,
        store(_assign_candidate_groups(sets, similarity).drop("token").distinct()),
    )


def _min_overlap_expr(similarity: SimilarityConfig) -> str:
    return f"({similarity.percent} * size + 99) DIV 100"


def _sort_tokens_by_frequency(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    postings = nodes.selectExpr(
        "node", "bigint(size(tokens)) AS size", "explode(tokens) AS token"
    )
    token_counts = (
        postings.groupBy("token").agg(*named_exprs(n="count(*)")).filter("n > 1")
    )
    by_node = skew_join(postings, token_counts, "token").groupBy("node", "size")
    sorted_sets = by_node.agg(
        *named_exprs(shared="sort_array(collect_list(struct(n, token)))")
    )
    return sorted_sets.filter(
        f"size(shared) >= {_min_overlap_expr(similarity)}"
    ).selectExpr("node", "size", "shared.token AS tokens", "shared.n AS counts")


def _assign_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows of ``groups``, repeated for each prefix ``token`` that assigns the node to the group.

    A positional filter excludes a set if its remaining tokens are too few to match even the group's smallest member.
    This avoids grouping many pages that share a template but are not similar to each other (Xiao et al. 2008).
    """
    prefixes = sets.selectExpr(
        "node",
        "size",
        "size - size(tokens) AS n_own",
        f"1 + least(size(tokens) DIV {TOKENS_PER_POSITION}, {similarity.block_size // MIN_SETS_PER_BLOCK}) AS weight",
        f"posexplode(slice(tokens, 1, int(size(tokens) - {_min_overlap_expr(similarity)} + 1))) AS (place, token)",
    )
    leaders = prefixes.groupBy("token").agg(
        *named_exprs(leader="min(node)", least_size="min(size)", n="count(*)")
    )
    positional_filter = f"{100 + similarity.percent} * (size - n_own - place) >= {similarity.percent} * (size + least_size)"
    members = skew_join(prefixes, leaders.filter("n > 1"), "token").filter(
        positional_filter
    )
    return members.select("leader", "node", "size", "n_own", "weight", "token")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool = False
) -> DataFrame:
    """Return each row's ``document`` and ``size``, its component's ``first`` document and, optionally, ``n_links``."""
    index = _build_index(docs, similarity)
    node_components = index.nodes.join(
        connected_components(_find_spanning_roots(index, similarity)), "node"
    )
    representatives = node_components.groupBy("component_id").agg(
        *named_exprs(eldest="min(first)")
    )
    text_representatives = skew_join(
        node_components, representatives, "component_id"
    ).select("digest", "eldest")
    texts = (
        _distinct_texts(index.rows)
        .drop("size")
        .join(text_representatives, "digest", "left")
    )
    if count_links:
        texts = texts.join(_compute_link_counts(index, similarity), "digest")
    rows = with_exprs(
        skew_join(index.rows, texts, "digest"),
        first="if(size = 0, document, coalesce(eldest, first))",
    )
    components = store(rows.drop("digest", "eldest"))
    for df in vars(index).values():
        release(df)
    return components


def _compute_link_counts(
    index: _CandidateIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the per-row ``n_links`` for each ``digest``, weighting each text by its number of copies."""
    copy_counts = index.rows.groupBy("digest").agg(
        *named_exprs(n_copies="count_if(size > 0)")
    )
    nodes = index.nodes.select("digest", "node")
    members = _assign_candidate_groups(index.sets, similarity).groupBy(
        "leader", "node", "weight"
    )
    members = members.agg(*named_exprs(group_tokens="collect_list(token)")).join(
        nodes.join(copy_counts, "digest"), "node"
    )
    tiles = _assign_tiles(
        with_exprs(members, root="node", is_open="true"), similarity.block_size
    )
    partial_counts = _compare(
        tiles,
        index,
        lambda tile: sum_links(tile, similarity),
        _LINK_COUNTS_SCHEMA,
        "group_tokens",
        "n_copies",
    )
    neighbor_counts = (
        partial_counts.groupBy("node")
        .agg(*named_exprs(n_others="sum(n_links)"))
        .join(nodes, "node")
    )
    return copy_counts.join(neighbor_counts, "digest", "left").selectExpr(
        "digest", "greatest(n_copies - 1, 0) + coalesce(n_others, 0) AS n_links"
    )


def _find_spanning_roots(
    index: _CandidateIndex, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``group_id`` rows with the same connectivity as the full similarity graph.

    Each block is first compared with a few pivots from its group. Nodes connected to the same pivot
    need not be compared with each other, so the cost of a large near-duplicate cluster is linear in
    its size. Only the remaining nodes are marked ``is_open`` and compared with all blocks.
    """

    def merge_tile_roots(tiles: DataFrame) -> DataFrame:
        return store(
            _compare(
                tiles, index, lambda tile: merge_roots(tile, similarity), _ROOTS_SCHEMA
            )
        )

    pivots_sql = ", ".join(
        f"min_by(struct(node, weight), {sort_key})" for sort_key in PIVOT_ORDERS
    )
    group_stats = index.groups.groupBy("leader").agg(
        *named_exprs(
            n="count(*)",
            n_blocks=f"ceil(sum(weight) / {similarity.block_size})",
            pivots=f"array({pivots_sql})",
        )
    )
    members = skew_join(index.groups, group_stats.filter("n > 1"), "leader")
    blocks = with_exprs(members, block="pmod(xxhash64(leader, node), n_blocks)")
    block_assignments = blocks.selectExpr(
        "leader",
        "block",
        "pivots",
        "inline(array_append(pivots, struct(node, weight)))",
    )
    # Give pivots negative roots so that they take precedence when roots are merged in each block.
    initial_roots = (
        with_exprs(
            block_assignments, root="if(array_contains(pivots.node, node), ~node, node)"
        )
        .drop("pivots")
        .distinct()
    )
    intra_block_roots = merge_tile_roots(
        with_exprs(initial_roots, low="block", high="block")
    )

    cluster_weights = intra_block_roots.groupBy("leader", "root").agg(
        *named_exprs(load="sum(weight)")
    )
    main_roots = cluster_weights.groupBy("leader").agg(
        *named_exprs(main_root="max_by(root, struct(load, root))", load="sum(load)")
    )
    nodes = intra_block_roots.groupBy("leader", "node", "weight").agg(
        *named_exprs(root="min(root)")
    )
    multi_block_members = skew_join(
        nodes, main_roots.filter(f"load > {similarity.block_size}"), "leader"
    )
    cross_block_roots = merge_tile_roots(
        _assign_tiles(
            with_exprs(multi_block_members, is_open="root != main_root"),
            similarity.block_size,
        )
    )
    return intra_block_roots.unionByName(cross_block_roots).selectExpr(
        "node", "root AS group_id"
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to (``low``, ``high``) tiles that pair each ``is_open`` member with the rest of its group."""
    block_counts = members.groupBy("leader").agg(
        *named_exprs(
            n_open=f"ceil(sum(if(is_open, weight, 0)) / {block_size})",
            n_settled=f"ceil(sum(if(is_open, 0, weight)) / {block_size})",
        )
    )
    blocks = with_exprs(
        skew_join(members, block_counts.filter("n_open > 0"), "leader"),
        block="if(is_open, pmod(xxhash64(node), n_open), n_open + pmod(xxhash64(node), n_settled))",
    )
    block_pairs = with_exprs(
        blocks,
        other="explode(sequence(0, if(is_open, n_open + n_settled, n_open) - 1))",
    )
    return with_exprs(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    )


def _compare(
    tiles: DataFrame, index: _CandidateIndex, compare, schema: str, *columns: str
) -> DataFrame:
    assignments = tiles.select(
        "leader", "low", "high", "block", "node", "weight", "root", *columns
    )
    return (
        _with_shuffle_hash_hint(assignments)
        .join(index.sets, "node")
        .groupBy("leader", "low", "high")
        .applyInArrow(compare, schema)
    )


def _with_shuffle_hash_hint(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side to avoid sorting the texts or sets on the other side.

    The narrow side grows with the corpus, so it is not safe to broadcast.
    """
    return narrow_df.hint("shuffle_hash")
