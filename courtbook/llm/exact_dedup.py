"""Exact deduplication using an extendible hash index (Fagin et al. 1979) on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket.
The directory doubles until no bucket is overfull. Each task then processes a key range, resolves
hash collisions by byte comparison and chaining, and writes the bucket pages.

Splitting cannot separate duplicates of one text, so a bucket skewed by duplicates gets overflow pages
in other partitions. Only the first entry of each text on such a page is compared across pages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm.corpus import (
    DOCUMENT_KEY_EXPR,
    NORMALIZED_TEXT_EXPR,
    extract_doc_id,
    select_rows_by_key,
)
from courtbook.llm.steps import store, materialize_with_sum
from courtbook.operators.joins import skew_join
from courtbook.workspace import get_shuffle_partitions

KEY_BITS = 62
PARTITION_BYTES = 128 << 20
BUCKETS_PER_PARTITION = 8
MIN_BUCKET_BYTES = 32 << 10
ROW_BYTES = 64
# A bucket fits this many texts of any length, so a few very large texts cannot inflate the directory.
MIN_BUCKET_TEXTS = 16
# Deeper directories (over a million slots) use a shuffle join instead of a broadcast join.
BROADCAST_DEPTH = 20


@dataclass(frozen=True)
class HashIndex:
    """The directory and page tables of an extendible hash index.

    Attributes:
        depth: Global depth, the number of leading key bits used to select a slot.
        directory: One row per ``slot`` in use, with its ``bucket`` (identified by the lower bound of
            its key range) and that bucket's ``local_depth`` and ``n_pages``.
        pages: One row per input row, with ``bucket``, ``page``, ``key`` and ``link`` (collision chain position).
    """

    depth: int
    directory: DataFrame
    pages: DataFrame


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts are compared after collapsing each whitespace run to a single space; null text is treated as
    empty. Exactly one row per group is marked ``kept``, even among identical rows: the one with the
    smallest id, with nulls last. Empty input returns an empty result.
    Texts are never truncated, and other columns are ignored.
    """
    return _resolve_duplicates(build_index(docs, bucket_bytes, key_bits)).drop(
        "document"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return select_rows_by_key(
        docs, _resolve_duplicates(build_index(docs)).filter("kept").select("document")
    )


def build_index(
    docs: DataFrame, bucket_bytes: int | None = None, key_bits: int = KEY_BITS
) -> HashIndex:
    """Build a hash index over all rows. The default bucket size gives each partition several buckets."""
    entries = with_exprs(
        docs.selectExpr(
            f"{DOCUMENT_KEY_EXPR} AS document", f"{NORMALIZED_TEXT_EXPR} AS text"
        ),
        key=f"shiftrightunsigned(xxhash64(text), {64 - key_bits})",
    )
    size_expr = f"octet_length(text) + {ROW_BYTES}L"
    key_stats, total_bytes = materialize_with_sum(
        entries.groupBy("key").agg(
            *named_exprs(one=f"max({size_expr})", load=f"sum({size_expr})")
        ),
        "load",
    )
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // PARTITION_BYTES
    )
    bucket_bytes = bucket_bytes or max(
        MIN_BUCKET_BYTES, total_bytes // (n_partitions * BUCKETS_PER_PARTITION)
    )
    depth, directory = _grow_directory(key_stats, total_bytes, bucket_bytes, key_bits)

    slots = broadcast(directory) if depth <= BROADCAST_DEPTH else directory
    # Every slot has a match, but an inner join would normalize each text again for its null check on the join key.
    bucketed = with_exprs(entries, slot=f"shiftright(key, {key_bits - depth})").join(
        slots, "slot", "left"
    )
    paged = with_exprs(
        bucketed,
        page="pmod(hash(document, spark_partition_id()), n_pages)",
        overflows="n_pages > 1",
    )
    partition_expr = f"cast(pmod(floor(bucket / {1 << key_bits}D * {n_partitions}) + page, {n_partitions}) AS INT) AS owner"
    assigned = paged.selectExpr(
        partition_expr, "bucket", "page", "overflows", "key", "document", "text"
    )
    return HashIndex(
        depth,
        directory,
        store(_build_page_chains(assigned.repartitionById(n_partitions, "owner"))),
    )


def _grow_directory(
    key_stats: DataFrame, total_bytes: int, bucket_bytes: int, key_bits: int
) -> tuple[int, DataFrame]:
    def build_buckets(depth: int) -> DataFrame:
        slot_stats = key_stats.groupBy(
            *named_exprs(slot=f"shiftright(key, {key_bits - depth})")
        ).agg(
            *named_exprs(
                n_pages=f"greatest(1, sum(load) DIV {2 * bucket_bytes})",
                overfull=f"sum(least(one, {bucket_bytes / MIN_BUCKET_TEXTS}D)) > {bucket_bytes}",
            )
        )
        return with_exprs(
            slot_stats,
            bucket=f"shiftleft(slot, {key_bits - depth})",
            local_depth=str(depth),
        )

    # Start here because the average bucket is overfull at any smaller depth.
    depth = min(key_bits, max((total_bytes // bucket_bytes).bit_length() - 1, 0))
    directory, n_overfull = materialize_with_sum(build_buckets(depth), "int(overfull)")
    while n_overfull:
        depth += 1
        doubled = with_exprs(directory, slot="explode(array(2 * slot, 2 * slot + 1))")
        split_buckets = build_buckets(depth).join(
            doubled.filter("overfull"), "slot", "left_semi"
        )
        directory, n_overfull = materialize_with_sum(
            doubled.filter("NOT overfull").unionByName(split_buckets), "int(overfull)"
        )
    return depth, directory.drop("overfull")


def _build_page_chains(entries: DataFrame) -> DataFrame:
    """Build each partition's pages and collision chains, retaining text only for cross-page comparison."""
    chained = with_exprs(
        entries, link="dense_rank() OVER (PARTITION BY owner, page, key ORDER BY text)"
    )
    hashed = with_exprs(
        chained, text_sha256="sha2(text, 256)", text="if(overflows, text, NULL)"
    )
    duplicate_window = "PARTITION BY owner, page, key, link ORDER BY document"
    counted = with_exprs(
        hashed,
        is_head=f"row_number() OVER ({duplicate_window}) = 1",
        head=f"first(document) OVER ({duplicate_window})",
        n_copies=f"count(*) OVER ({duplicate_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return with_exprs(counted, text="if(is_head, text, NULL)").drop("owner")


def _resolve_duplicates(index: HashIndex) -> DataFrame:
    overflow = index.pages.filter("overflows")
    join_keys = ["page", "key", "link"]
    heads = overflow.filter("is_head")
    text_groups = heads.groupBy("key", "text").agg(
        *named_exprs(first="min(struct(head, page))", group_size="sum(n_copies)")
    )
    merged = overflow.join(
        skew_join(heads, text_groups, ["key", "text"]).select(
            *join_keys, "first", "group_size"
        ),
        join_keys,
    )

    def select_results(
        df: DataFrame, canonical_expr: str, group_size_expr: str, kept_expr: str
    ) -> DataFrame:
        columns = named_exprs(
            doc_id=extract_doc_id("document"),
            keep_id=extract_doc_id(canonical_expr),
            group_size=group_size_expr,
            kept=kept_expr,
        )
        return df.select(*columns, "text_sha256", "document")

    return select_results(
        index.pages.filter("NOT overflows"), "head", "n_copies", "is_head"
    ).unionByName(
        select_results(
            merged, "first.head", "group_size", "is_head AND page = first.page"
        )
    )
