from collections import Counter

import pytest

from courtbook.llm.mixing import golden_stride, mix_sources, mixed_documents
from tests.comparing import collect_rows, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, split_words

ROWS = [
    (
        n,
        "w " * (1 + n % 40),
        "b" if n % 3 else ("Z", "a", "é", None, "rare")[n % 37 // 9],
    )
    for n in range(900)
]


def compute_expected_targets(rows, weight_cycle=(5, 2, 1)) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: weight_cycle[n % len(weight_cycle)]
        for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (word_counts.total() - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            source: 3 * word_counts[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * word_counts[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "rows",
    [ROWS, EDGE_CASE_ROWS, [(1, None, None)], []],
    ids=["skewed", "odd", "wordless", "empty"],
)
def test_each_source_meets_target_word_count(spark, rows):
    usage = collect_rows(mix_sources(documents(spark, *rows), (5, 2, 1)).usage())
    targets = compute_expected_targets(rows)
    sampled_words = Counter()
    assert to_sorted_tuples(usage, "doc_id", "size") == to_sorted_tuples(
        [{"id": row[0], "size": len(split_words(row[1]))} for row in rows]
    )
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    docs_df = documents(spark, *ROWS)
    weights = {"b": 6, "a": 3, None: 1}
    spans_df = mix_sources(docs_df, weights, share=0.5, block_words=16).spans.drop(
        "row_no", "identity"
    )
    rows = to_sorted_tuples(spans_df)
    source_by_slot = {}
    words_per_slot = Counter()
    for slot, offset, _, n_words, _, source, *_ in rows:
        assert (
            offset == words_per_slot[slot]
            and source_by_slot.setdefault(slot, source) == source
        )
        words_per_slot[slot] += n_words
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert max(words_per_slot.values()) == 16 and sum(
        n < 16 for n in words_per_slot.values()
    ) <= len(weights)
    slots_per_source = Counter()
    for slot, source in source_by_slot.items():
        slots_per_source[source] += 1
        assert all(
            abs(slots_per_source[name] - (slot + 1) * weight / 10) < 3
            for name, weight in weights.items()
        )

    repartitioned_spans_df = mix_sources(
        docs_df.repartition(7), weights, share=0.5, block_words=16
    ).spans
    assert to_sorted_tuples(repartitioned_spans_df.select(spans_df.columns)) == rows


def test_golden_stride_visits_every_slot():
    assert golden_stride(6765) == 4181
    for n in range(1, 300):
        stride = golden_stride(n)
        assert sorted(slot * stride % n for slot in range(n)) == list(range(n))


def test_downsamples_and_upsamples_whole_documents(spark):
    rows = [
        (None, "a b", "a"),
        (None, "a b", "a"),
        (1, None, "a"),
        *((n, "c d", None) for n in range(2, 20)),
    ]
    docs_df = documents(spark, *rows)
    mixed_df = mixed_documents(docs_df, (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(to_sorted_tuples(mixed_df, "doc_id", "text", "source"))
    assert row_counts.pop(rows[0]) == 6
    assert len(row_counts) == row_counts.total() == 14 and set(row_counts) <= set(
        rows[3:]
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark), {"a": -1})
