"""Exact substring deduplication using a sparse suffix array.

A window is a word n-gram of the minimum duplicate length. Its minimiser is the seed (a shorter
n-gram within the window) with the lowest hash (Roberts et al. 2004). Identical windows have their
minimiser at the same offset, so only suffixes starting at a minimiser, about one in eighteen, are
kept and sorted. The longest common prefix (LCP) of adjacent suffixes gives the right extent of a
match, and the preceding words extend it to the left. Every duplicate at least one window long is found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm import arrays
from courtbook.llm.arrays import LOW_32_MASK, ODD_MULTIPLIER, Words, mix64
from courtbook.llm.corpus import DOCUMENT_KEY_EXPR
from courtbook.llm.spans import WORD_PATTERN, remove_spans
from courtbook.llm.steps import store
from courtbook.operators.joins import skew_join

SUFFIXES_PER_BATCH = 20_000

_SUFFIX_SCHEMA = (
    "seed long, slice int, sliced boolean, rank long, mark long, place int, "
    "least_left int, most_left int, suffix binary, before binary"
)


@dataclass(frozen=True)
class RepeatConfig:
    """Matching and partitioning settings for substring deduplication.

    Attributes:
        min_words: Window length in words, i.e. the minimum length of a duplicate.
        seed_words: Seed length in words. Affects performance but not the result.
        within_documents: Whether to also remove passages repeated only within the same document.
        slice_size: Seeds with more suffixes than this are salted into slices and sorted by multiple tasks.
    """

    min_words: int = 50
    seed_words: int = 16
    within_documents: bool = False
    slice_size: int = 512

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("A seed must fit into a window")

    @property
    def reach(self) -> int:
        """Maximum offset of a minimiser from the start of its window, in words."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    Returns ``doc_id``, the removed word count ``n_removed``, the ``removed`` word spans and the
    remaining ``text`` for each row. A word is removed if it is part of a sequence of ``min_words``
    words that also occurs in an earlier document, ignoring whitespace differences.

    Documents are ordered by id, nulls last. Duplicate rows count as one document and get the same
    result. Null and empty texts, and texts shorter than ``min_words``, are returned unchanged. Empty
    input gives empty output. Texts are never truncated, and other columns are ignored.
    """
    texts = docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "text").select(
        "document.*", "text"
    )
    repeated_seeds = store(_find_repeated_seeds(texts, repeats))
    suffixes = (
        texts.dropDuplicates(["rank", "mark"])
        .join(repeated_seeds, ["rank", "mark"])
        .mapInArrow(partial(_extract_suffixes, repeats=repeats), _SUFFIX_SCHEMA)
        .repartition("seed", "slice")
        .sortWithinPartitions("seed", "slice", "suffix")
    )
    raw_matches = suffixes.mapInArrow(
        partial(_match_suffixes, repeats=repeats),
        "rank long, mark long, start int, stop int, open_window long",
    )
    matches = with_exprs(store(raw_matches), document="struct(rank, mark)")
    spans = matches.filter("open_window IS NULL").unionByName(
        _find_cross_slice_repeats(matches.filter("open_window IS NOT NULL"), repeats)
    )
    return remove_spans(docs, spans, WORD_PATTERN)


def _find_repeated_seeds(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Collect each document's minimisers that also occur elsewhere, since only their suffixes can match."""
    seeds = store(
        texts.mapInArrow(
            partial(_count_seeds, repeats=repeats),
            "rank long, mark long, seed long, n int",
        )
    )
    totals = seeds.groupBy("seed").agg(
        *named_exprs(n_documents="count(*)", n_suffixes="sum(n)")
    )
    repeated = totals.filter(
        "n_suffixes > 1" if repeats.within_documents else "n_documents > 1"
    )
    slice_counts = repeated.selectExpr(
        "seed", f"ceil(n_suffixes / {repeats.slice_size}) AS n_slices"
    )
    seeds_by_doc = skew_join(seeds, slice_counts, "seed").groupBy("rank", "mark")
    return seeds_by_doc.agg(*named_exprs(seeds="collect_set(struct(seed, n_slices))"))


def _find_cross_slice_repeats(windows: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return windows that are first occurrences in their slice but have an earlier duplicate in another."""
    sort_key = "struct(rank, mark, start)" if repeats.within_documents else "document"
    bounds = windows.groupBy("open_window").agg(
        *named_exprs(first=f"min({sort_key})", last=f"max({sort_key})")
    )
    first_occurrences = bounds.filter("first < last").drop("last")
    return (
        skew_join(windows, first_occurrences, "open_window")
        .filter(f"{sort_key} > first")
        .drop("first")
    )


@dataclass(frozen=True)
class _Minimisers:
    """The minimisers of a batch of texts, as parallel arrays.

    Attributes:
        rows: Row index of the text.
        words: Word index within the batch.
        places: Word index within the text.
        seeds: Seed hash.
        least_left: Minimum offset of the minimiser within the windows that select it.
        most_left: Maximum offset of the minimiser within the windows that select it.
    """

    rows: np.ndarray
    words: np.ndarray
    places: np.ndarray
    seeds: np.ndarray
    least_left: np.ndarray
    most_left: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, word_counts: np.ndarray, repeats: RepeatConfig
    ) -> "_Minimisers":
        seeds = arrays.window_hashes(hashes, repeats.seed_words)
        # Pack the position into the low bits so that ties resolve to the leftmost seed.
        rolling_min = (seeds & ~LOW_32_MASK) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width <= repeats.reach:
            step = min(width, repeats.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        offsets = arrays.lengths_to_offsets(word_counts)
        window_starts = arrays.concat_ranges(
            offsets[:-1], np.maximum(word_counts - repeats.min_words + 1, 0)
        )
        minimiser_idx = (rolling_min[window_starts] & LOW_32_MASK).view(np.int64)
        run_starts, n_windows = arrays.runs(minimiser_idx)
        words = minimiser_idx[run_starts]
        rows = np.searchsorted(offsets, words, "right") - 1
        max_left = words - window_starts[run_starts]
        return cls(
            rows,
            words,
            words - offsets[rows],
            seeds[words].view(np.int64),
            max_left - n_windows + 1,
            max_left,
        )


def _count_seeds(
    batches: Iterator[pa.RecordBatch], repeats: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        minimisers = _Minimisers.of(words.hashes(), words.counts, repeats)
        order = np.lexsort((minimisers.seeds, minimisers.rows))
        run_starts, counts = arrays.runs(
            minimisers.rows[order], minimisers.seeds[order]
        )
        doc_keys = batch.select(["rank", "mark"]).take(
            minimisers.rows[order[run_starts]]
        )
        yield doc_keys.append_column(
            "seed", pa.array(minimisers.seeds[order[run_starts]])
        ).append_column("n", pa.array(counts, pa.int32()))


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], repeats: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate suffixes and their left context as 32-bit word hashes, zeroed outside their windows."""
    ahead = np.arange(repeats.min_words)
    behind = np.arange(1, repeats.reach + 1)
    for batch in arrays.rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        hashes = words.hashes()
        minimisers, codes = _Minimisers.of(
            hashes, words.counts, repeats
        ), hashes.astype(np.uint32)
        seeds, slice_counts = (
            field.to_numpy() for field in batch["seeds"].flatten().flatten()
        )
        seeds, first_idx = np.unique(seeds, return_index=True)
        seed_idx = np.searchsorted(seeds, minimisers.seeds).clip(max=len(seeds) - 1)
        candidate_idx = np.flatnonzero(seeds[seed_idx] == minimisers.seeds)
        for start in range(0, len(candidate_idx), SUFFIXES_PER_BATCH):
            idx = candidate_idx[start : start + SUFFIXES_PER_BATCH]
            pos = minimisers.words[idx, None]
            min_left = minimisers.least_left[idx]
            max_left = minimisers.most_left[idx]
            suffix = codes.take(pos + ahead, mode="clip") * (
                ahead < repeats.min_words - min_left[:, None]
            )
            before = codes.take(pos - behind, mode="clip") * (
                behind <= max_left[:, None]
            )
            rank, mark = (
                batch[name].to_numpy()[minimisers.rows[idx]]
                for name in ("rank", "mark")
            )
            salts = mix64(
                mix64((rank ^ mark).view(np.uint64))
                + minimisers.places[idx].view(np.uint64)
            )
            n_slices = slice_counts[first_idx[seed_idx[idx]]]
            yield pa.record_batch(
                {
                    "seed": minimisers.seeds[idx],
                    "slice": (salts.view(np.int64) % n_slices).astype(np.int32),
                    "sliced": n_slices > 1,
                    "rank": rank,
                    "mark": mark,
                    "place": minimisers.places[idx].astype(np.int32),
                    "least_left": min_left.astype(np.int32),
                    "most_left": max_left.astype(np.int32),
                    "suffix": arrays.to_binary(suffix, np.full(len(idx), len(ahead))),
                    "before": arrays.to_binary(before, np.full(len(idx), len(behind))),
                }
            )


def _rebatch_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that no slice is split across batches."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        starts, _ = arrays.runs(
            combined["seed"].to_numpy(), combined["slice"].to_numpy()
        )
        if len(starts) > 1:
            yield combined.slice(0, starts[-1])
        buffered = [combined.slice(start) for start in starts[-1:]]
    yield from buffered


def _match_suffixes(
    batches: Iterator[pa.RecordBatch], repeats: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each suffix's duplicate windows, plus the windows that need a cross-slice check."""
    for batch in _rebatch_by_slice(batches):
        rank, mark, pos, min_left, max_left, is_sliced = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("rank", "mark", "place", "least_left", "most_left", "sliced")
        )
        suffix = arrays.from_binary(batch["suffix"], np.uint32).reshape(
            len(batch), repeats.min_words
        )
        before = arrays.from_binary(batch["before"], np.uint32).reshape(
            len(batch), repeats.reach
        )
        lcp = np.append(
            0, np.logical_and.accumulate(suffix[1:] == suffix[:-1], axis=1).sum(axis=1)
        )
        lcp[
            arrays.run_start_mask(batch["seed"].to_numpy(), batch["slice"].to_numpy())
        ] = 0
        ordinals = (
            _dense_ranks(rank, mark, pos)
            if repeats.within_documents
            else _dense_ranks(rank, mark)
        )

        start, stop = pos.copy(), np.zeros_like(pos)
        left_hash = np.zeros(len(batch), np.uint64)
        for left in range(repeats.reach + 1):
            right = repeats.min_words - left
            if left:
                left_hash = mix64(left_hash + before[:, left - 1])
            active = np.flatnonzero((min_left <= left) & (left <= max_left))
            lcp_group = np.cumsum(lcp < right, dtype=np.uint64)
            is_dup = _has_earlier_duplicate(
                left_hash[active] + lcp_group[active] * ODD_MULTIPLIER, ordinals[active]
            )
            dup_idx = active[is_dup]
            pending = active[~is_dup & is_sliced[active]]
            start[dup_idx], stop[dup_idx] = pos[dup_idx] - left, np.maximum(
                stop[dup_idx], pos[dup_idx] + right
            )
            if len(pending):
                hashes = _hash_windows(
                    np.hstack(
                        [before[pending, :left][:, ::-1], suffix[pending, :right]]
                    )
                )
                yield _build_span_batch(
                    batch,
                    pending,
                    pos[pending] - left,
                    pos[pending] + right,
                    pa.array(hashes),
                )
        dup_idx = np.flatnonzero(stop)
        yield _build_span_batch(
            batch,
            dup_idx,
            start[dup_idx],
            stop[dup_idx],
            pa.nulls(len(dup_idx), pa.int64()),
        )


def _build_span_batch(
    batch: pa.RecordBatch, indices, start, stop, open_window: pa.Array
) -> pa.RecordBatch:
    doc_keys = {name: batch[name].take(indices) for name in ("rank", "mark")}
    return pa.record_batch(
        {**doc_keys, "start": start, "stop": stop, "open_window": open_window}
    )


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        arrays.run_start_mask(*(column[order] for column in columns))
    )
    return ranks


def _has_earlier_duplicate(keys: np.ndarray, ordinals: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose key also occurs with a lower ordinal."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    min_ordinals = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ordinals, group_ids, ordinals)
    return ordinals > min_ordinals[group_ids]


def _hash_windows(windows: np.ndarray) -> np.ndarray:
    position_bits = np.arange(windows.shape[1], dtype=np.uint64) << 32
    return mix64(windows + position_bits).sum(axis=1).view(np.int64)
