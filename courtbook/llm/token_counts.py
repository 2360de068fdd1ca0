"""Count tokens using batch encoding in Arrow UDFs.

Long texts are split at boundaries that no token can span. The pieces are encoded in batches of similar
byte size and only their token counts are kept, so a task never holds the tokens of a whole text.
"""

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from itertools import cycle, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from courtbook.llm import arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Tokenizers treat the start of a text specially, so each piece overlaps the previous one by this
# many characters. The overlap's token count is then subtracted.
LEAD_CHARS = 8
# GPT-2's pre-tokenization regex, applied before BPE merges. A tiktoken ranks file does not store its pattern.
TIKTOKEN_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class _SentencePieceEncoder:
    """SentencePiece encoder. Text can be split between characters that are not adjacent in any vocabulary piece."""

    def __init__(self, vocabulary: bytes):
        self.model = SentencePieceProcessor(model_proto=vocabulary)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.adjacent = {pair for piece in pieces for pair in pairwise(piece)}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def parts_between(self, left: str, right: str) -> bool:
        prefix = self.model.normalize(left)
        combined = self.model.normalize(left + right)
        if (
            not prefix
            or len(prefix) >= len(combined)
            or not combined.startswith(prefix)
        ):
            return False
        return (prefix[-1], combined[len(prefix)]) not in self.adjacent


class _HuggingFaceEncoder:
    """Hugging Face encoder. Text can be split before a single space where the pre-tokenizer also splits."""

    def __init__(self, vocabulary: bytes):
        self.model = Tokenizer.from_buffer(vocabulary)
        self.model.no_truncation()
        self.model.no_padding()

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(tokens)
            for tokens in self.model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def parts_between(self, left: str, right: str) -> bool:
        if self.model.pre_tokenizer is None or not _is_word_boundary(left, right):
            return False
        return any(
            end == len(left)
            for _, (_, end) in self.model.pre_tokenizer.pre_tokenize_str(left + right)
        )


class _TiktokenEncoder:
    """Encoder for a tiktoken ranks file. `TIKTOKEN_SPLIT_PATTERN` splits at every single space between words.

    Matching a very long whitespace run overflows tiktoken's stack. The pattern treats such a run as one
    pre-token (excluding its last character if text follows), so that pre-token is encoded separately.
    """

    # Exclude four control characters that Python treats as whitespace but Unicode does not.
    LONG_GAP = re.compile(r"(?<!{0})({0}{{1000,}})(?={0}|\Z)".format(r"[^\S\x1c-\x1f]"))

    def __init__(self, vocabulary: bytes):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.strip().splitlines())
        }
        self.model = Encoding(
            "ranks",
            pat_str=TIKTOKEN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.gap_model = Encoding(
            "gaps", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
        )

    def lengths(self, texts: list[str]) -> list[int]:
        split_texts = (
            zip(cycle([self.model, self.gap_model]), self.LONG_GAP.split(text))
            for text in texts
        )
        return [
            sum(len(model.encode_ordinary(part)) for model, part in parts)
            for parts in split_texts
        ]

    def parts_between(self, left: str, right: str) -> bool:
        return _is_word_boundary(left, right)


def _is_word_boundary(left: str, right: str) -> bool:
    return bool(re.match(r"\w \w", left[-1] + right))


_ENCODERS = {
    ".model": _SentencePieceEncoder,
    ".json": _HuggingFaceEncoder,
    ".tiktoken": _TiktokenEncoder,
}


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    piece_chars: int = 2048,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without adding special tokens.

    ``tokenizer`` is a SentencePiece ``.model``, a Hugging Face ``.json``, or a ``.tiktoken`` ranks file
    compatible with `TIKTOKEN_SPLIT_PATTERN`. Pass an absolute path or a file name in ``folder``, which
    defaults to ``$TOKENIZER_DIR``. The file is broadcast, so executors do not need a local copy.

    Rows are counted independently, so ids may be null or duplicated. Null text is treated as empty.
    Splitting a long text does not change its count, and a text with no safe boundary is encoded whole.
    Empty input gives empty output. Other columns are ignored.
    """
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), tokenizer)
    if path.suffix not in _ENCODERS:
        raise ValueError(
            f"A tokenizer is a {' or '.join(_ENCODERS)} file, not {path.name}"
        )
    count_fn = partial(
        _count_batch_tokens,
        encoder_type=_ENCODERS[path.suffix],
        vocabulary=docs.sparkSession.sparkContext.broadcast(path.read_bytes()),
        piece_chars=max(piece_chars, LEAD_CHARS),
        batch_bytes=batch_bytes,
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    return texts.mapInArrow(count_fn, "doc_id long, n_bytes long, n_tokens long")


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch],
    encoder_type: type,
    vocabulary: Broadcast,
    piece_chars: int,
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_type(vocabulary.value)
    for batch in arrays.rebatch_by_text_size(batches):
        texts = enumerate(batch["text"].to_pylist())
        terms = [
            (row, *term)
            for row, text in texts
            for term in _split_signed_pieces(text, encoder, piece_chars)
        ]
        row_indices, signs, pieces = zip(*terms, strict=True)
        token_counts = []
        for start, stop in arrays.split_by_size(
            np.array([len(piece.encode()) for piece in pieces]), batch_bytes
        ):
            token_counts += encoder.lengths(list(pieces[start:stop]))
        totals = np.bincount(row_indices, np.multiply(signs, token_counts)).astype(
            np.int64
        )
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(totals))


def _split_signed_pieces(
    text: str, encoder, piece_chars: int
) -> Iterator[tuple[int, str]]:
    """Yield (sign, piece) pairs whose signed token counts sum to the text's count. Overlaps have sign -1."""
    start, end = 0, piece_chars
    while end < len(text):
        overlap = text[end - LEAD_CHARS : end]
        if encoder.parts_between(overlap, text[end : end + LEAD_CHARS]):
            yield 1, text[start:end]
            yield -1, overlap
            start, end = end - LEAD_CHARS, end + piece_chars
        else:
            end += 1
    yield 1, text[start:]
