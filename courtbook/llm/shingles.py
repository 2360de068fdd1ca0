"""Build word shingle sets and count the shingles unique to each text."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from courtbook.llm import arrays
from courtbook.llm.arrays import Words, from_binary, to_binary
from courtbook.workspace import get_shuffle_partitions

SHINGLES_PER_BUCKET = 3_000_000
# Text indices within a chunk are uint16. This value is reserved for shingles found in multiple texts.
MULTIPLE_TEXTS_SENTINEL = 0xFFFF


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it is blank.
    """
    words = Words.of(texts, lower_case=True)
    # Zero-pad each text so that a short one still fills a shingle.
    offsets = arrays.lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    text_indices = arrays.parent_indices(counts)
    distinct_mask = arrays.run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(counts)
    )


def with_shingle_counts(texts: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with ``size``, the number of distinct shingles."""
    return _replace_text_column(
        texts, width, StructField("size", LongType()), lambda _, sizes: pa.array(sizes)
    )


def with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with ``tokens``, the distinct shingle hashes."""
    field = StructField("tokens", ArrayType(LongType()))
    return _replace_text_column(
        texts,
        width,
        field,
        lambda hashes, sizes: arrays.to_list_array(hashes.view(np.int64), sizes),
    )


def _replace_text_column(
    texts: DataFrame, width: int, field: StructField, build_column
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rebatch_by_text_size(batches):
            yield chunk.drop_columns("text").append_column(
                field.name, build_column(*shingle_sets(chunk["text"], width))
            )

    return texts.mapInArrow(
        transform_batches, StructType([*texts.drop("text").schema, field])
    )


def count_unshared_shingles(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``n_unshared`` per text hash (``mark``): a lower bound on the number of shingles unique to that text.

    This is the only step that shuffles all ``n_shingles``, so each is encoded in six bytes: a truncated
    hash and the index of its text within a chunk. Shingles are deduplicated per chunk before the shuffle.
    Each bucket returns the text indices of the hashes it received more than once. Shingles with colliding
    hashes, and those of a text that appears in multiple chunks, count as shared.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (n_shingles // (n_partitions * SHINGLES_PER_BUCKET) + 1)
    fields = "chunk long, n_sent long, holders binary, roll binary"
    bucketed_shingles = texts.select("mark", "text").mapInArrow(
        partial(_partition_shingles, width=width, n_buckets=n_buckets),
        f"bucket int, codes binary, {fields}",
    )
    shared_shingles = (
        bucketed_shingles.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_shingles, fields)
    )
    return shared_shingles.groupBy("chunk").applyInArrow(
        _aggregate_unshared_counts, "mark long, n_unshared long"
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into one row per chunk and bucket.

    One row per chunk also carries the manifest (``roll``): each text's hash and number of shingles emitted.
    """
    bounded_batches = (
        batch.slice(start, MULTIPLE_TEXTS_SENTINEL)
        for batch in batches
        for start in range(0, len(batch), MULTIPLE_TEXTS_SENTINEL)
    )
    for chunk in arrays.rebatch_by_text_size(bounded_batches):
        text_hashes, first_indices = np.unique(
            chunk["mark"].to_numpy(), return_index=True
        )
        shingles, sizes = shingle_sets(chunk["text"].take(first_indices), width)
        if not len(shingles):
            continue
        order = np.argsort(shingles)
        starts, doc_freqs = arrays.runs(shingles[order])
        unshared = np.sort(order[starts[doc_freqs == 1]])
        shared = order[starts[doc_freqs > 1]]
        text_indices = np.append(
            arrays.parent_indices(sizes)[unshared],
            np.full(len(shared), MULTIPLE_TEXTS_SENTINEL),
        )
        shingles = shingles[np.append(unshared, shared)]
        manifest = np.column_stack(
            [np.append(text_hashes, 0), _count_per_text(text_indices, len(text_hashes))]
        )

        buckets = ((shingles >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        starts, n_sent = arrays.runs(buckets[order])
        chunk_id = arrays.mix64(text_hashes.view(np.uint64)).view(np.int64).sum()
        yield pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int32),
                "codes": to_binary(shingles[order].astype(np.uint32), n_sent),
                "chunk": np.full(len(starts), chunk_id),
                "n_sent": n_sent,
                "holders": to_binary(text_indices[order].astype(np.uint16), n_sent),
                "roll": to_binary(
                    manifest,
                    manifest.size * (np.arange(len(starts)) == chunk_id % len(starts)),
                ),
            }
        )


def _count_per_text(text_indices: np.ndarray, n_texts: int) -> np.ndarray:
    """Count the occurrences of each text index in a chunk, with a final entry for `MULTIPLE_TEXTS_SENTINEL`."""
    return np.bincount(np.minimum(text_indices, n_texts), minlength=n_texts + 1)


def _filter_shared_shingles(packets: pa.Table) -> pa.Table:
    """Return a bucket's rows, keeping only the text indices of hashes that occur more than once."""
    packed_hashes = from_binary(packets["codes"], np.uint32).astype(np.uint64) << 32
    packed_hashes |= np.arange(len(packed_hashes), dtype=np.uint64)
    packed_hashes.sort()
    is_run_start = arrays.run_start_mask(packed_hashes >> 32)
    shared = np.sort(
        packed_hashes[~(is_run_start & np.append(is_run_start[1:], True))].astype(
            np.uint32
        )
    )
    n_shared = np.diff(
        np.searchsorted(shared, arrays.lengths_to_offsets(packets["n_sent"].to_numpy()))
    )
    text_indices = to_binary(
        from_binary(packets["holders"], np.uint16)[shared], n_shared
    )
    return packets.select(["chunk", "n_sent", "roll"]).add_column(
        2, "holders", text_indices
    )


def _aggregate_unshared_counts(answers: pa.Table) -> pa.Table:
    """Count the unshared shingles of each text in a chunk.

    The result is empty unless all of the chunk's rows arrive exactly once, since a retried task may
    produce different chunk boundaries.
    """
    text_hashes, n_sent = from_binary(answers["roll"], np.int64).reshape(-1, 2).T
    n_manifests = np.count_nonzero(pc.binary_length(answers["roll"]))
    if n_manifests != 1 or n_sent.sum() != answers["n_sent"].to_numpy().sum():
        return pa.table({"mark": text_hashes[:0], "n_unshared": n_sent[:0]})
    n_unshared = n_sent - _count_per_text(
        from_binary(answers["holders"], np.uint16), len(text_hashes) - 1
    )
    nonzero_indices = np.flatnonzero(n_unshared[:-1])
    return pa.table(
        {
            "mark": text_hashes[nonzero_indices],
            "n_unshared": n_unshared[nonzero_indices],
        }
    )
