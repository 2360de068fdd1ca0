import os
import random
from base64 import b64decode
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from courtbook.llm.token_counts import (
    TOKENIZER_DIR_ENV_VAR,
    TIKTOKEN_SPLIT_PATTERN,
    count_tokens,
)
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose


def make_reference_token_counter(name: str):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    if name.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            name,
            pat_str=TIKTOKEN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: len(encoding.encode_ordinary(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name",
    [
        "piece_bpe_32k.model",
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
@pytest.mark.parametrize("piece_chars", [9, 2048])
def test_chunking_preserves_token_counts(spark, name, piece_chars):
    rng = random.Random(8)
    fragments = [
        " ",
        " ",
        "   ",
        "\n",
        "\t",
        *"▁ the ing 's 1234 é e\u0301 😀 語 ... <s> <|endoftext|>".split(),
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(10, 250)] + [
        (250, prose(1, 3000))
    ]
    rows += EDGE_CASE_ROWS if piece_chars > 9 else []
    reference_counter = make_reference_token_counter(name)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": reference_counter(text or ""),
        }
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        count_tokens(
            documents(spark, *rows), name, piece_chars=piece_chars, batch_bytes=5000
        ),
        expected,
    )


def test_tiktoken_and_json_formats_give_same_counts(spark):
    whitespace_texts = [
        "a" + "\n" * 1_100_000 + " b",
        "\n" * 1001 + "c" + "\n" * 1002,
        "d" + "\n" * 1002 + "\x1c" + " " * 1500 + "e",
    ]
    docs_df = documents(spark, *EDGE_CASE_ROWS, *enumerate(whitespace_texts, 10))
    assert_same_rows(
        count_tokens(docs_df, "byte_bpe_50k.tiktoken"),
        count_tokens(docs_df, "byte_bpe_50k.json"),
    )


def test_handles_empty_input_and_rejects_unknown_format(spark):
    assert to_sorted_tuples(count_tokens(documents(spark), "piece_bpe_32k.model")) == []
    with pytest.raises(ValueError):
        count_tokens(documents(spark), "vocabulary.txt")
