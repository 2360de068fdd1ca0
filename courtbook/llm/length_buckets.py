"""Batch packing with optimal length bucketing.

Every sequence is padded to its bucket's upper bound. The bounds that minimize padding are computed
by dynamic programming over the length histogram, and each bucket's sequences are assigned
round-robin to as few batches as the token budget allows.
"""

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, quoted
from courtbook.llm.corpus import WORD_COUNT_EXPR
from courtbook.llm.steps import shard_id_expr, store, with_running_total

# Include surrounding whitespace so that concatenating the words reproduces the original text.
_WORDS_WITH_WHITESPACE_EXPR = r"regexp_extract_all(text, '\\G\\s*+\\S++\\s*+', 0)"


def pack_batches(
    docs: DataFrame,
    max_length: int = 4096,
    batch_tokens: int = 65_536,
    n_buckets: int = 16,
    seed: int = 0,
    token_ids: str | None = None,
) -> DataFrame:
    """Return one row per sequence, with its content and batch assignment.

    Documents longer than ``max_length`` tokens are split into chunks that concatenate to the original text.
    The output columns are ``doc_id``, ``piece``, ``start`` (in tokens), ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``batch_row`` (both zero-based and contiguous), and ``text``.
    No batch exceeds ``batch_tokens`` tokens, including padding.

    Tokens are words unless ``token_ids`` names an array column of tokenizer output. In that case,
    the column is chunked and returned as ``token_ids`` instead of ``text``.

    A null or blank text, or a null or empty array, produces one row with zero tokens and a null bucket and
    batch. Duplicate rows are all packed, into different batches if there are enough. Null ids are
    preserved, empty input returns an empty result, and other columns are ignored.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and batches that hold a sequence of the greatest length"
        )
    sequences = (
        _token_id_sequences(docs, token_ids, max_length)
        if token_ids
        else _word_sequences(docs, max_length)
    )
    sequences = with_exprs(
        sequences,
        n_tokens=f"least({max_length}, size - piece * {max_length}L)",
        draw=f"xxhash64({seed}, doc_id, mark, piece)",
    )
    sequences = with_exprs(sequences, shard=shard_id_expr(docs.sparkSession, "draw"))
    sequence_lengths = store(sequences.select("n_tokens", "shard"))
    histogram = dict(
        sequence_lengths.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )

    bounds = optimal_bounds(histogram, n_buckets)
    bucket_sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *bounds])
    ]
    n_batches = [
        -(-size // (batch_tokens // bound))
        for size, bound in zip(bucket_sizes, bounds, strict=True)
    ]

    def lookup_by_bucket(values) -> str:
        return (
            f"get(cast(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>), bucket)"
        )

    bucket_expr = " + ".join(
        ["-1", *(f"int(n_tokens > {bound})" for bound in [0, *bounds[:-1]])]
    )
    ranked = with_running_total(
        with_exprs(sequences, bucket=bucket_expr),
        ["bucket"],
        "draw, doc_id, piece",
        outline=with_exprs(sequence_lengths, bucket=bucket_expr),
    )
    return ranked.selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        "n_tokens",
        "nullif(bucket, -1) AS bucket",
        f"{lookup_by_bucket(bounds)} AS padded_length",
        f"{lookup_by_bucket(accumulate(n_batches, initial=0))} + before % {lookup_by_bucket(n_batches)} AS batch_id",
        f"before DIV {lookup_by_bucket(n_batches)} AS batch_row",
        "token_ids" if token_ids else "text",
    )


def _word_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    docs_with_size = docs.selectExpr(
        "doc_id", "text", "xxhash64(text) AS mark", f"{WORD_COUNT_EXPR} AS size"
    )
    chunks_expr = f"""transform(array({_WORDS_WITH_WHITESPACE_EXPR}), words -> transform(
        sequence(1, size(words), {max_length}), first -> array_join(slice(words, first, {max_length}), '')))[0]"""
    return docs_with_size.selectExpr(
        "doc_id",
        "mark",
        "size",
        f"posexplode(if(size > {max_length}, {chunks_expr}, array(text))) AS (piece, text)",
    )


def _token_id_sequences(docs: DataFrame, column: str, max_length: int) -> DataFrame:
    encoded = docs.selectExpr("doc_id", f"{quoted(column)} AS ids")
    docs_with_size = with_exprs(
        encoded, mark="xxhash64(ids)", size="coalesce(array_size(ids), 0)"
    )
    chunks_expr = f"transform(sequence(1, greatest(size, 1), {max_length}), first -> slice(ids, first, {max_length}))"
    return docs_with_size.selectExpr(
        "doc_id", "mark", "size", f"posexplode({chunks_expr}) AS (piece, token_ids)"
    )


def optimal_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending upper bounds of at most ``n_buckets`` buckets that minimize total padding.

    ``cost[end]`` is the minimum padded token count for the ``end`` shortest lengths. The last bucket's optimal
    start is non-decreasing in ``end``, so each additional bucket is solved by divide and conquer.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.append(0, lengths)
    backpointers = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        splits = np.zeros(len(cum_counts), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                candidates = slice(low, min(high, end - 1) + 1)
                candidate_costs = cost[candidates] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                best_split = low + int(candidate_costs.argmin())
                next_cost[end], splits[end] = (
                    candidate_costs[best_split - low],
                    best_split,
                )
                stack += [
                    (first, end - 1, low, best_split),
                    (end + 1, last, best_split, high),
                ]
        cost = next_cost
        backpointers.append(splits)

    bounds, end = [], len(lengths)
    while end:
        bounds.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return bounds[::-1]
