"""NumPy utilities for per-task Arrow batches: tokenization, word hashing and variable-length lists."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20x the memory of the input text.
CHUNK_BYTES = 2 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_by_size(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, stop) chunks that exceed ``chunk_size`` by less than their last element."""
    starts, _ = runs(lengths_to_offsets(sizes)[:-1] // chunk_size)
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `CHUNK_BYTES` of ``text`` each."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), CHUNK_BYTES
        ):
            yield batch.slice(start, stop - start)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode numeric lists as a binary column, which Spark transfers without per-element overhead."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())],
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode a column produced by `to_binary` into a flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


@dataclass(frozen=True)
class Words:
    """A text column tokenized on whitespace. Null texts have no words.

    Attributes:
        data: Concatenated text bytes, with a line feed after each text.
        starts, sizes: Byte offset and length of each word in ``data``.
        counts: Number of words in each text.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        # Pad with spaces so `hashes` can safely read eight bytes from any offset in a word.
        data = np.frombuffer(b"\n".join([*texts.to_pylist(), b" " * 8]), np.uint8)
        if lower_case:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_word_byte = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        counts = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
            )
        )
        return cls(data, starts, boundaries[1::2] - starts, counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[offsets] & masks[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * ODD_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_blocks = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                self.starts[word_indices] + block_offsets,
                self.sizes[word_indices] - block_offsets,
            ),
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= ODD_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
