"""Remove spans of words or lines from documents."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm.arrays import rebatch_by_text_size
from courtbook.llm.corpus import join_document_results

WORD_PATTERN = re.compile(rb"\S+")
NON_BLANK_LINE_PATTERN = re.compile(rb"(?m)^[^\S\n]*\S.*")

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def remove_spans(docs: DataFrame, spans: DataFrame, unit: re.Pattern) -> DataFrame:
    """Remove spans, returning each row's ``doc_id``, ``n_removed`` units, ``removed`` spans and remaining ``text``.

    ``spans`` has a ``document`` key and zero-based ``start`` and ``stop`` (exclusive) indices into the
    matches of ``unit`` in its text. Spans may overlap. A text without spans is returned unchanged.
    """
    spans_by_doc = spans.groupBy("document").agg(
        *named_exprs(spans="collect_set(array(int(start), int(stop)))")
    )
    docs_with_spans = join_document_results(docs, spans_by_doc).selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text", "spans"
    )
    schema = "doc_id long, n_removed long, removed array<struct<start int, stop int>>, text binary"
    return with_exprs(
        docs_with_spans.mapInArrow(
            partial(_remove_spans_from_batches, unit=unit), schema
        ),
        text="string(text)",
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], unit: re.Pattern
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_text_size(batches):
        merged_spans = [
            _merge_spans(spans or []) for spans in chunk["spans"].to_pylist()
        ]
        texts_with_spans = zip(chunk["text"].to_pylist(), merged_spans, strict=True)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_removed": pa.array(
                    [
                        sum(stop - start for start, stop in spans)
                        for spans in merged_spans
                    ],
                    pa.int64(),
                ),
                "removed": pa.array(merged_spans, _SPANS_TYPE),
                "text": pa.array(
                    [
                        _remove_spans_from_text(text, spans, unit) if spans else text
                        for text, spans in texts_with_spans
                    ],
                    pa.binary(),
                ),
            }
        )


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans_from_text(
    text: bytes, spans: list[tuple[int, int]], unit: re.Pattern
) -> bytes:
    """Remove spans from a text. Around an interior span, keep the whitespace on the side with more newlines."""
    boundary_indices = {
        boundary - offset for span in spans for boundary in span for offset in (0, 1)
    }
    byte_ranges = {
        index: match.span()
        for index, match in enumerate(unit.finditer(text))
        if index in boundary_indices
    }
    segments, cursor = [], 0
    for start, stop in spans:
        segment_end = byte_ranges[start - 1][1] if start else 0
        segments.append(text[cursor:segment_end])
        cursor = byte_ranges[stop][0] if stop in byte_ranges else len(text)
        if start and stop in byte_ranges:
            separators = (
                text[byte_ranges[stop - 1][1] : cursor],
                text[segment_end : byte_ranges[start][0]],
            )
            segments.append(max(separators, key=lambda sep: sep.count(b"\n")))
    return b"".join([*segments, text[cursor:]])
