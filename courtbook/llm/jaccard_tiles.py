"""In-memory comparison of the few hundred sets assigned to one task of the Jaccard join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtbook.llm import arrays


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and blocking settings for the Jaccard join.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage.
        n_orders: Number of token orderings under which two sets' prefixes must overlap before verification.
        block_size: Approximate number of small sets per block of a group; fewer large sets fit.
    """

    shingle_words: int = 5
    percent: int = 75
    n_orders: int = 3
    block_size: int = 256

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.n_orders, self.block_size) < 1
        ):
            raise ValueError(
                "The similarity must be from 1 to 100 percent, and all sizes positive"
            )


class _PackedSets:
    """Non-empty sets of integers below ``universe_size``, stored in a flat array with offsets."""

    def __init__(self, members: np.ndarray, lengths: np.ndarray, universe_size: int):
        self.members = members
        self.lengths = lengths
        self.bounds = arrays.lengths_to_offsets(lengths)
        self.marked = np.zeros(universe_size, bool)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        _, hits, starts = self._look_up(row, other_rows)
        return np.add.reduceat(hits, starts, dtype=np.int64)

    def first_common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the first member each set in ``other_rows`` shares with ``row``. Every set must overlap it."""
        members, hits, starts = self._look_up(row, other_rows)
        hit_indices = np.flatnonzero(hits)
        return members[hit_indices[np.searchsorted(hit_indices, starts)]]

    def _look_up(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened members of ``other_rows``, a mask of those also in ``row``, and each set's offset."""
        row_members = self.members[self.bounds[row] : self.bounds[row + 1]]
        lengths = self.lengths[other_rows]
        members = self.members[arrays.concat_ranges(self.bounds[other_rows], lengths)]
        self.marked[row_members] = True
        hits = self.marked[members]
        self.marked[row_members] = False
        return members, hits, arrays.lengths_to_offsets(lengths)[:-1]


class Tile:
    """One block of sets compared with itself, or two blocks compared with each other.

    Each row has its set's ``size`` and the ``tokens`` shared with other sets, with their corpus-wide
    ``counts``. Unshared tokens sort first in every ordering, which shortens the stored prefixes.
    """

    def __init__(self, table: pa.Table, similarity: SimilarityConfig):
        self.percent = similarity.percent
        self.sizes = table["size"].to_numpy()
        self.blocks = table["block"].to_numpy()
        self.is_one_block = table["low"][0] == table["high"][0]
        tokens, counts = (table[name].combine_chunks() for name in ("tokens", "counts"))
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        vocab, first_indices, members = np.unique(
            tokens.flatten().to_numpy(), return_index=True, return_inverse=True
        )
        self.tokens = vocab
        self.sets = _PackedSets(members, lengths, len(vocab))

        min_overlap = -(-self.percent * self.sizes // 100)
        prefix_lengths = lengths - min_overlap + 1
        prefix_indices = arrays.concat_ranges(self.sets.bounds[:-1], prefix_lengths)
        rank_offsets = arrays.parent_indices(lengths) * len(vocab)
        self.prefixes = [
            _PackedSets(
                np.sort(rank_offsets + ranks[members])[prefix_indices] % len(vocab),
                prefix_lengths,
                len(vocab),
            )
            for ranks in _token_orders(
                vocab, counts.flatten().to_numpy()[first_indices], similarity.n_orders
            )
        ]

    def partners(self, row: int) -> np.ndarray:
        """Return the indices of the later rows that this tile compares with ``row``."""
        later_rows = np.arange(row + 1, len(self.sizes))
        return (
            later_rows
            if self.is_one_block
            else later_rows[self.blocks[later_rows] != self.blocks[row]]
        )

    def candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the ``other_rows`` that pass the length filter and every ordering's prefix filter for ``row``."""
        max_overlap = np.minimum(self.sets.lengths[row], self.sets.lengths[other_rows])
        other_rows = other_rows[
            (100 + self.percent) * max_overlap
            >= self.percent * (self.sizes[row] + self.sizes[other_rows])
        ]
        for prefixes in self.prefixes:
            if len(other_rows):
                other_rows = other_rows[prefixes.overlaps(row, other_rows) > 0]
        return other_rows

    def links(self, row: int, other_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``other_rows`` that match ``row``, and their Jaccard similarity to it."""
        other_rows = self.candidates(row, other_rows)
        if not len(other_rows):
            return other_rows, np.empty(0)
        intersection = self.sets.overlaps(row, other_rows)
        union = self.sizes[row] + self.sizes[other_rows] - intersection
        is_match = 100 * intersection >= self.percent * union
        return other_rows[is_match], (intersection / union)[is_match]


def _token_orders(
    tokens: np.ndarray, counts: np.ndarray, n_orders: int
) -> Iterator[np.ndarray]:
    """Yield token ranks per global ordering: rarest first, reshuffled within progressively wider frequency bands."""
    yield np.argsort(np.lexsort((tokens, counts)))
    magnitudes = np.frexp(counts)[1]
    for order_index in range(1, n_orders):
        yield np.argsort(
            np.lexsort(
                (
                    arrays.mix64((tokens + order_index).view(np.uint64)),
                    magnitudes // order_index,
                )
            )
        )


def merge_roots(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Assign connected rows their minimum ``root``, skipping comparisons between rows that already share one."""
    tile = Tile(table, similarity)
    roots = table["root"].to_numpy().copy()
    for row in range(len(table) - 1):
        other_rows = tile.partners(row)
        matches, _ = tile.links(row, other_rows[roots[other_rows] != roots[row]])
        if len(matches):
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return table.select(["leader", "node", "weight"]).append_column(
        "root", pa.array(roots)
    )


def sum_links(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return ``n_links`` for each ``node`` in a tile: the sum of ``n_copies`` over its matching rows.

    A pair may appear in several groups. To avoid double counting, it is counted only in the group
    whose ``group_tokens`` contains the pair's rarest common token.
    """
    tile = Tile(table, similarity)
    duplicate_counts = table["n_copies"].to_numpy()
    is_group_token = np.isin(
        tile.tokens, table["group_tokens"].combine_chunks().flatten().to_numpy()
    )
    n_links = np.zeros(len(table), np.int64)
    for row in range(len(table) - 1):
        matches, _ = tile.links(row, tile.partners(row))
        group_matches = matches[is_group_token[tile.sets.first_common(row, matches)]]
        n_links[row] += duplicate_counts[group_matches].sum()
        n_links[group_matches] += duplicate_counts[row]
    return pa.table({"node": table["node"], "n_links": n_links})


def list_links(table: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return every matching pair in a tile as nodes ``a`` < ``b`` with their ``jaccard`` similarity."""
    tile = Tile(table, similarity)
    nodes = table["node"].to_numpy()
    matches, jaccard = zip(
        *(tile.links(row, tile.partners(row)) for row in range(len(table))), strict=True
    )
    endpoints = (
        np.repeat(nodes, list(map(len, matches))),
        nodes[np.concatenate(matches)],
    )
    return pa.table(
        {
            "a": np.minimum(*endpoints),
            "b": np.maximum(*endpoints),
            "jaccard": np.concatenate(jaccard),
        }
    )
