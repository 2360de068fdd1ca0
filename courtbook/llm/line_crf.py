"""A quality classifier: a linear-chain conditional random field (CRF) over a document's lines.

Each line is labelled good or bad. Its own and its neighbours' features give the unary log-odds of good,
and a pairwise weight rewards adjacent lines with the same label (Lafferty, McCallum and Pereira 2001).
Forward-backward gives each line's marginal probability, and a document's score is their length-weighted mean.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.llm import arrays
from courtbook.llm.arrays import Words

LINE_FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "echoed_words",
    "distinct_words",
    "repeated_windows",
    "ends_sentence",
)
POSITION_FEATURES = ("is_first", "is_last", "is_only")
# Each feature vector covers the current, previous and next lines, plus the position flags.
N_FEATURES = 3 * len(LINE_FEATURES) + len(POSITION_FEATURES)
CHAIN_LINES = 32
TRAINING_STEPS = 200
LEARNING_RATE = 0.1
L2_PENALTY = 1.0

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a text column: per-line ``features`` and ``sizes``, and per-text line ``counts``."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        words = Words.of(texts)
        words_after_newlines = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_offsets = np.unique(np.append(0, words_after_newlines))
        line_starts = line_offsets[:-1]
        n_words = np.diff(line_offsets)
        counts = np.diff(
            np.searchsorted(line_starts, arrays.lengths_to_offsets(words.counts))
        )

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, line_starts, dtype=np.int64)

        classes = np.zeros(256, np.uint8)
        for class_id, class_chars in enumerate(_BYTE_CLASSES, 1):
            classes[list(class_chars.encode())] = class_id
        classes, sizes, hashes = (
            classes[words.data],
            sum_per_line(words.sizes),
            words.hashes(),
        )
        class_counts = [
            np.add.reduceat(
                classes == class_id, words.starts[line_starts], dtype=np.int32
            )
            for class_id in range(1, len(_BYTE_CLASSES) + 1)
        ]
        line_keys = arrays.parent_indices(n_words).view(np.uint64) << 32
        trigram_hashes = arrays.window_hashes(
            np.append(hashes, np.zeros(2, np.uint64)), 3
        )
        # Give trigrams that cross a line boundary sentinel hashes so they never count as duplicates.
        for offset in (1, 2):
            trigram_hashes[(line_offsets[1:] - offset)[n_words >= offset]] = (
                offset << 32
            )
        last_bytes = words.data[(words.starts + words.sizes)[line_offsets[1:] - 1] - 1]
        # Additive smoothing prevents extreme ratios on very short lines.
        features = [
            np.log1p(n_words),
            np.log((sizes + 10) / (n_words + 2)),
            *(class_count / (sizes + 10) for class_count in class_counts),
            (sum_per_line((words.sizes <= 3) & (classes[words.starts] <= 1)) + 1)
            / (n_words + 3),
            sum_per_line(~arrays.run_start_mask(hashes, line_keys)) / (n_words + 2),
            (sum_per_line(arrays.run_start_mask(np.sort(line_keys | hashes >> 32))) + 2)
            / (n_words + 2),
            sum_per_line(
                ~arrays.run_start_mask(np.sort(line_keys | trigram_hashes >> 32))
            )
            / (n_words + 2),
            np.isin(last_bytes, list(b".?\"'")),
        ]
        return cls(np.column_stack(features).astype(np.float32), sizes, counts)


def _add_context_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Append neighbour features and position flags, using a line's own features for a missing neighbour.

    The flags mark this padding. Without them, a one-sentence text would look like the middle of a menu.
    """
    indices = np.arange(len(features))
    positions = arrays.concat_ranges(0, counts)
    is_first = positions == 0
    is_last = positions == np.repeat(counts, counts) - 1
    prev_features = features[indices - ~is_first]
    next_features = features[indices + ~is_last]
    return np.column_stack(
        [features, prev_features, next_features, is_first, is_last, is_first & is_last]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def forward_backward(
    unary_scores: np.ndarray, pairwise_weight: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each line's forward and backward messages, as log-odds, over concatenated chains."""
    offsets = arrays.lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths)
    active_chain_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )

    def pass_messages(indices: np.ndarray, step: int) -> np.ndarray:
        messages = np.zeros(len(unary_scores))
        for n_chains in active_chain_counts:
            indices = indices[:n_chains]
            belief = unary_scores[indices] + messages[indices]
            indices = indices + step
            messages[indices] = np.logaddexp(
                belief + pairwise_weight, 0
            ) - np.logaddexp(belief, pairwise_weight)
        return messages

    return pass_messages(offsets[longest_first], 1), pass_messages(
        offsets[longest_first + 1] - 1, -1
    )


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF: feature weights, a bias, and the pairwise weight for adjacent lines with the same label."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    bias: float = 0.0
    agreement: float = 0.0

    def marginals(self, lines: Lines) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        unary_scores = (
            _add_context_features(lines.features, lines.counts) * self.weights
        ).sum(axis=1) + self.bias
        return _sigmoid(
            unary_scores
            + sum(forward_backward(unary_scores, self.agreement, lines.counts))
        )

    def assess(self, text_col: str = "text") -> Column:
        """Return a struct column with the text's ``score`` and a ``good_lines`` flag per non-blank line."""

        @arrow_udf("struct<score double, good_lines array<boolean>>")
        def assess(texts: pa.Array) -> pa.Array:
            chunks = arrays.rebatch_by_text_size([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._assess(Lines.of(chunk["text"])) for chunk in chunks]
            )

        return assess(text_col)

    def _assess(self, lines: Lines) -> pa.Array:
        probs = self.marginals(lines)
        doc_indices = arrays.parent_indices(lines.counts)
        good_size, total_size = (
            np.bincount(doc_indices, weights, len(lines.counts))
            for weights in (probs * lines.sizes, lines.sizes)
        )
        columns = [
            pa.array(good_size / np.maximum(total_size, 1)),
            arrays.to_list_array(probs >= 0.5, lines.counts),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "good_lines"])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and per-line labels in ``good_lines``.

    The score depends only on the full text, so ids may be null or duplicated. A null or blank text
    has no good lines and scores 0. Empty input produces empty output. Other columns are ignored.
    """
    return docs.select("doc_id", model.assess().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, model: LineModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.assess()["score"] >= min_score)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
) -> LineModel:
    """Fit the CRF on a sample of whole documents with a ``quality`` of 0 or 1 in ``labels``.

    Lines inherit their document's label. The sample is selected by id hash and capped at ``max_documents``
    documents and ``max_lines`` lines. Null ids, null labels and ids with conflicting labels are excluded.
    If there are no labelled lines, the model predicts 0.5 for every line.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*named_exprs(label="avg(quality)"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        with_exprs(consistent_labels, draw="xxhash64(doc_id)")
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    doc_features = (
        texts.groupBy("draw", "label")
        .agg(*named_exprs(text="max(text)"))
        .mapInArrow(
            _extract_line_features,
            "draw long, label double, n_lines long, features binary",
        )
    )
    running_totals = with_exprs(
        doc_features.filter(f"n_lines <= {max_lines}"),
        so_far="sum(n_lines) OVER (ORDER BY draw)",
    )
    sample = running_totals.filter(f"so_far <= {max_lines}").toArrow().sort_by("draw")

    counts = sample["n_lines"].to_numpy()
    if not counts.sum():
        return LineModel()
    features = arrays.from_binary(sample["features"], np.float32).reshape(
        -1, len(LINE_FEATURES)
    )
    return _fit_crf(
        _add_context_features(features, counts),
        np.repeat(sample["label"].to_numpy(), counts),
    )


def _extract_line_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rebatch_by_text_size(batches):
        lines = Lines.of(chunk["text"])
        features = arrays.to_binary(lines.features, lines.counts * len(LINE_FEATURES))
        yield pa.record_batch(
            {
                "draw": chunk["draw"],
                "label": chunk["label"],
                "n_lines": lines.counts,
                "features": features,
            }
        )


def _fit_crf(features: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the L2-regularised conditional likelihood with Adam.

    Labels are constant within a document, so the model would learn that they never change. To avoid this,
    documents are concatenated and split into chains that contain label transitions. Constant labels also
    make neighbours look as predictive as the line itself, so their features are halved to stop them dominating.
    """
    mean = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0, dtype=np.float64) + 0.01
    scale[len(LINE_FEATURES) : -len(POSITION_FEATURES)] *= 2
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    lengths = np.bincount(np.arange(len(labels)) // CHAIN_LINES)
    successors = np.flatnonzero(np.arange(len(labels)) % CHAIN_LINES)
    n_same_label = np.count_nonzero(labels[successors] == labels[successors - 1])

    parameters, first_moment, second_moment = np.zeros((3, inputs.shape[1] + 1))
    for step in range(1, TRAINING_STEPS + 1):
        unary_scores = inputs @ parameters[:-1]
        pairwise_weight = parameters[-1]
        forward, backward = forward_backward(unary_scores, pairwise_weight, lengths)
        left = (unary_scores + forward)[successors - 1]
        right = (unary_scores + backward)[successors]
        same_label_probs = _sigmoid(
            pairwise_weight + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        residuals = labels - _sigmoid(unary_scores + forward + backward)
        gradient = (
            np.append(residuals @ inputs, n_same_label - same_label_probs.sum())
            - L2_PENALTY * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters = parameters + LEARNING_RATE * direction

    weights = parameters[:-2] / scale
    return LineModel(
        tuple(weights.tolist()),
        float(parameters[-2] - weights @ mean),
        float(parameters[-1]),
    )
