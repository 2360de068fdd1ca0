"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch and split into blocks of equal word count. The
mix is a sequence of slots. Slot ``i`` has the golden-ratio point ``i / phi mod 1``, which the sources'
cumulative weights map to a source, and a source's n-th slot gets its n-th block. As a result, every
contiguous range of the mix approximates the weights, not just the mix as a whole.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import gcd, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, coalesce, col, get, lit, struct

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm.corpus import DOCUMENT_KEY_EXPR, WORD_COUNT_EXPR, select_rows_by_key
from courtbook.llm.steps import (
    shard_count,
    shard_id_expr,
    store,
    materialize_with_sum,
    with_running_total,
)
from courtbook.operators.joins import skew_join

# A mapping from source to weight (default 0), or a sequence cycled over sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

MAX_STRIDE_CANDIDATES = 200

_ROW_KEY_EXPR = f"struct({DOCUMENT_KEY_EXPR} AS document, source)"


@dataclass(frozen=True)
class MixResult:
    """The sampled spans of a mix and metadata for its input rows.

    Attributes:
        rows: Every input row's ``row_no``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
        spans: The spans to read, in order of ``slot`` and ``place`` (word offset within the slot's block).
            Each covers ``n_words`` words of ``doc_id`` from word ``start``, in the given ``epoch``.
    """

    rows: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with ``taken``, the number of words sampled from it across all epochs."""
        sampled_counts = self.spans.groupBy("row_no").agg(
            *named_exprs(taken="sum(n_words)")
        )
        return self.rows.join(sampled_counts, "row_no", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` times the corpus word count, weighted by the ``source`` column.

    Each source is capped at ``max_epochs`` times its size; any shortfall is redistributed to the others by
    weight. Targets are met to the nearest word, so a source's last block and document may be truncated.

    Null is treated as a regular source. A null or blank text has size 0 and is never sampled. Duplicate
    rows and rows with null ids count separately. Empty input produces an empty mix. The result is
    deterministic for a given seed. A long text spans multiple blocks, and other columns are ignored.
    """
    spark = docs.sparkSession
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.selectExpr(
        "doc_id",
        "struct(source) AS origin",
        f"{_ROW_KEY_EXPR} AS identity",
        f"{WORD_COUNT_EXPR} AS size",
    )
    doc_sizes = store(with_exprs(doc_sizes, row_no="monotonically_increasing_id()"))
    source_sizes = doc_sizes.groupBy("origin").agg(
        *named_exprs(source_size="sum(size)")
    )
    sources = with_exprs(
        _allocate_source_targets(source_sizes, weights, share, max_epochs),
        quota="bigint(round(target))",
    )
    sources = with_exprs(
        sources, n_blocks=f"(quota + {block_words - 1}) DIV {block_words}"
    )
    sources = with_exprs(
        sources, blocks_below="sum(n_blocks) OVER (ORDER BY source_no) - n_blocks"
    )
    sources, n_slots = materialize_with_sum(sources, "n_blocks")
    rows = with_exprs(skew_join(doc_sizes, sources, "origin"), source="origin.source")

    epoch_rows = with_exprs(
        rows.filter("size > 0 AND quota > 0"),
        epoch="explode(sequence(0, (quota - 1) DIV source_size))",
    )
    epoch_rows = with_exprs(epoch_rows, draw=f"xxhash64({seed}, epoch, identity)")
    epoch_rows = with_running_total(
        with_exprs(epoch_rows, shard=shard_id_expr(spark, "draw")),
        ["source_no", "epoch"],
        "draw, identity, row_no",
        "size",
    )
    word_ranges = with_exprs(
        epoch_rows,
        low="epoch * source_size + before",
        high="least(quota, epoch * source_size + before + size)",
    )
    doc_blocks = with_exprs(
        word_ranges.filter("low < high"),
        block=f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words}))",
    )
    start_expr = f"greatest(low, block * {block_words})"
    stop_expr = f"least(high, (block + 1) * {block_words})"
    spans = doc_blocks.join(
        _build_slot_schedule(sources, n_slots), ["source_no", "block"]
    ).select(
        "slot",
        *named_exprs(
            place=f"{start_expr} % {block_words}",
            start=f"{start_expr} - low",
            n_words=f"{stop_expr} - {start_expr}",
        ),
        *["doc_id", "source", "epoch", "size", "row_no", "identity"],
    )
    return MixResult(rows, spans)


def mixed_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the whole documents selected by `mix_sources`, with all columns, once per time they are sampled.

    A document truncated by its source's target is included if at least half of it is sampled.
    """
    spans_by_doc_epoch = mix_sources(docs, weights, **options).spans.groupBy(
        "row_no", "epoch", "identity", "size"
    )
    sampled = spans_by_doc_epoch.agg(*named_exprs(taken="sum(n_words)")).filter(
        "2 * taken >= size"
    )
    return select_rows_by_key(docs, store(sampled.select("identity")), _ROW_KEY_EXPR)


def _source_weight_column(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        index = array_position(names, col("origin")) - 1
    else:
        index = col("source_no") % len(values)
    return coalesce(
        get(lit([float(value) for value in values]), index.cast("int")), lit(0.0)
    )


def _allocate_source_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add ``source_no`` and a ``target`` word count to each source's row, allocated by water-filling.

    Sources saturate in order of their cap-to-weight ratio. The remaining words per unit of weight rise
    with each saturated source and fall after the last one, so their maximum is the final water level.
    """
    source_no_expr = "row_number() OVER (ORDER BY origin.source NULLS LAST) - 1"
    indexed_sources = with_exprs(
        sources, source_no=source_no_expr, most=f"{max_epochs} * source_size"
    )
    saturation_order = "ORDER BY try_divide(most, weight) NULLS LAST, source_no ROWS"
    remaining_words = f"{float(share)}D * sum(source_size) OVER () - (sum(most) OVER ({saturation_order} UNBOUNDED PRECEDING) - most)"
    remaining_weight = f"sum(weight) OVER ({saturation_order} BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    levels = with_exprs(
        indexed_sources.withColumn("weight", _source_weight_column(weights)),
        level=f"try_divide({remaining_words}, {remaining_weight})",
    )
    target_expr = (
        "least(double(most), weight * coalesce(max(level) OVER (), 0)) AS target"
    )
    return levels.selectExpr("origin", "source_no", "source_size", target_expr)


def golden_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that is coprime with ``n_slots``, so it visits every slot once.

    Rounding the points to this lattice gives every source exactly its number of slots. The smaller the
    terms of the stride's continued fraction, the lower the discrepancy; the golden ratio's are all 1.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = (isqrt(5 * n_slots**2) - n_slots) // 2
    candidates = range(
        max(1, ideal_stride - MAX_STRIDE_CANDIDATES // 2),
        min(n_slots, ideal_stride + MAX_STRIDE_CANDIDATES // 2),
    )
    coprime_strides = (stride for stride in candidates if gcd(stride, n_slots) == 1)
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
        default=1,
    )


def _build_slot_schedule(sources: DataFrame, n_slots: int) -> DataFrame:
    """Map each ``slot`` to the ``source_no`` whose range contains its point, with its rank in that source as ``block``."""
    spark = sources.sparkSession
    bin_size = n_slots // shard_count(spark) + 1
    point_expr = f"bigint(cast(id AS DECIMAL(19)) * {golden_stride(n_slots)}BD % {max(n_slots, 1)})"
    slots = spark.range(n_slots).selectExpr(
        "id AS slot", f"id DIV {bin_size} AS shard", f"{point_expr} AS point"
    )
    source_bins = sources.filter("n_blocks > 0").selectExpr(
        "source_no",
        "blocks_below",
        "n_blocks",
        f"explode(sequence(blocks_below DIV {bin_size}, (blocks_below + n_blocks - 1) DIV {bin_size})) AS zone",
    )
    candidates = with_exprs(slots, zone=f"point DIV {bin_size}").join(
        source_bins, "zone"
    )
    assigned_slots = candidates.filter(
        "point >= blocks_below AND point < blocks_below + n_blocks"
    )
    return with_running_total(assigned_slots, ["source_no"], "slot").selectExpr(
        "slot", "source_no", "before AS block"
    )
