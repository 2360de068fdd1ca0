"""Line deduplication: remove every block of lines that appears in an earlier document.

A line shorter than the minimum block size is hashed in two windows, extended forwards and backwards
until they reach that size. Each such window, or a single long line, is a deduplication unit. The
units within a duplicate block cover all of its lines, so only the first document containing each
unit needs to be tracked. This avoids pairwise comparisons and scales linearly with the line count.

A single short line is also a unit, but is removed only if its document frequency marks it as boilerplate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.functions.expressions import named_exprs
from courtbook.llm import arrays
from courtbook.llm.corpus import DOCUMENT_KEY_EXPR, NON_BLANK_LINES_EXPR
from courtbook.llm.spans import NON_BLANK_LINE_PATTERN, remove_spans
from courtbook.llm.steps import store
from courtbook.operators.joins import skew_join
from courtbook.workspace import release

LINES_PER_BATCH = 50_000

_TRIMMED_LINES = (
    rf"transform({NON_BLANK_LINES_EXPR}, line -> btrim(line, ' \t\u000B\u000C\r'))"
)
_DOCUMENT_FIELD = "document struct<rank long, mark long>"


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = 40, rare_limit: int = 32
) -> DataFrame:
    """Remove duplicate lines, returning each row's ``doc_id``, ``n_removed``, ``removed`` spans and remaining ``text``.

    Lines are trimmed before comparison; blank lines are neither compared nor indexed. A duplicate
    block is removed if it totals at least ``min_block_chars`` characters, so coincidental matches of
    short lines are kept. A line found in more than ``rare_limit`` documents is removed regardless of
    length. In both cases every occurrence in later documents is removed, and the first document
    containing a line always keeps it.

    Documents are ordered by id, nulls last. Duplicate rows count as one document and get the same
    result. Null and blank texts are returned unchanged; empty input produces empty output.
    Texts are never truncated, and other columns are ignored.
    """
    units = store(line_units(docs, min_block_chars))
    spans = store(repeated_spans(units, rare_limit))
    release(units)
    return remove_spans(docs, spans, NON_BLANK_LINE_PATTERN)


def line_units(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per ``document`` and ``unit`` hash, with its ``n_lines`` and start positions (``places``).

    A unit is ``short`` if it is a single line of fewer than ``min_chars`` characters.
    """
    line_hashes_expr = f"transform({_TRIMMED_LINES}, line -> struct(xxhash64(line) AS line, length(line) AS n_chars))"
    hashed_docs = docs.selectExpr(
        f"{DOCUMENT_KEY_EXPR} AS document", f"{line_hashes_expr} AS lines"
    ).dropDuplicates(["document"])
    schema = (
        f"{_DOCUMENT_FIELD}, unit long, short boolean, n_lines int, places array<int>"
    )
    return hashed_docs.mapInArrow(partial(_units, min_chars=max(min_chars, 1)), schema)


def repeated_spans(units: DataFrame, rare_limit: int) -> DataFrame:
    """Return ``document``, ``start`` and ``stop`` for every occurrence of a unit seen in an earlier document.

    Short units found in at most ``rare_limit`` documents are excluded.
    """
    unit_stats = units.groupBy("unit", "short").agg(
        *named_exprs(n_holders="count(*)", earliest="min(document)")
    )
    first_occurrences = unit_stats.filter(
        f"n_holders > if(short, {rare_limit}, 1)"
    ).select("unit", "earliest")
    duplicates = skew_join(units, first_occurrences, "unit").filter(
        "earliest < document"
    )
    starts = duplicates.selectExpr("document", "n_lines", "explode(places) AS start")
    return starts.selectExpr("document", "start", "start + n_lines AS stop")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `LINES_PER_BATCH` lines."""
    for batch in batches:
        for start, stop in arrays.split_by_size(
            batch["lines"].value_lengths().to_numpy(), LINES_PER_BATCH
        ):
            yield batch.slice(start, stop - start)


def _units(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        hashes, n_chars = (
            field.to_numpy() for field in chunk["lines"].flatten().flatten()
        )
        counts = chunk["lines"].value_lengths().to_numpy()
        doc_offsets = arrays.lengths_to_offsets(counts)
        char_offsets = arrays.lengths_to_offsets(n_chars)
        short_indices = np.flatnonzero(n_chars < min_chars)
        # One unit starts at each line. A short line also gets a unit ending at it and a single-line unit.
        line_indices = np.arange(len(hashes))
        doc_indices = arrays.parent_indices(counts)[
            np.concatenate([line_indices, short_indices, short_indices])
        ]
        starts = np.concatenate(
            [
                line_indices,
                np.searchsorted(
                    char_offsets, char_offsets[short_indices + 1] - min_chars, "right"
                )
                - 1,
                short_indices,
            ]
        )
        stops = np.concatenate(
            [
                np.searchsorted(char_offsets, char_offsets[:-1] + min_chars),
                short_indices + 1,
                short_indices + 1,
            ]
        )
        in_bounds = (starts >= doc_offsets[doc_indices]) & (
            stops <= doc_offsets[doc_indices + 1]
        )
        doc_indices, starts, lengths = (
            doc_indices[in_bounds],
            starts[in_bounds],
            (stops - starts)[in_bounds],
        )

        positional_hashes = (
            hashes[arrays.concat_ranges(starts, lengths)]
            + arrays.concat_ranges(0, lengths)
        ).view(np.uint64)
        unit_hashes = np.add.reduceat(
            arrays.mix64(positional_hashes), arrays.lengths_to_offsets(lengths)[:-1]
        ).view(np.int64)
        order = np.lexsort((starts, unit_hashes, doc_indices))
        order = order[arrays.run_start_mask(unit_hashes[order], starts[order])]
        run_starts, n_occurrences = arrays.runs(doc_indices[order], unit_hashes[order])
        yield pa.record_batch(
            {
                "document": chunk["document"].take(doc_indices[order[run_starts]]),
                "unit": unit_hashes[order[run_starts]],
                "short": (
                    char_offsets[starts + lengths] - char_offsets[starts] < min_chars
                )[order[run_starts]],
                "n_lines": lengths[order[run_starts]].astype(np.int32),
                "places": arrays.to_list_array(
                    (starts - doc_offsets[doc_indices])[order].astype(np.int32),
                    n_occurrences,
                ),
            }
        )
