import random
from collections import Counter

import pytest

from courtbook.llm.quality_rules import Threshold, apply_quality_rules
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, split_words


def compute_expected_counts(doc_id, text) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + offset
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["a ", "b ", "ab ", "a", "\n", "\n", "\r", "😀 ", "<#> "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(10, 400)] + [
        (0, "a a a a"),
        *EDGE_CASE_ROWS,
    ]
    expected = [compute_expected_counts(*row[:2]) for row in rows]
    assert_same_rows(
        apply_quality_rules(documents(spark, *rows)).select(*expected[0]), expected
    )


def test_each_rule_flags_violating_text(spark):
    # The low-quality samples are synthetic.
    clean_text = prose(1, 120)
    lines = [prose(n, 12) for n in range(10)]
    cases = {
        clean_text: [],
        prose(1, 50): [],
        prose(1, 49): ["n_words"],
        clean_text + " " + "y" * 900: ["mean_word_length"],
        clean_text + " #### $$$$ %%%% &&&&": ["symbol_ratio"],
        " ".join(
            word.upper() if len(word) > 3 else word for word in clean_text.split()
        ): ["capital_ratio"],
        " ".join(word for word in clean_text.split() if len(word) > 3): [
            "stop_word_ratio"
        ],
        f"{clean_text} {clean_text}": ["repeat_word_ratio"],
        clean_text + "\nMenu" * 4: ["dup_line_ratio"],
        "\n".join([*lines[:8], *["z" * 400] * 2, "z" * 400]): [
            "mean_word_length",
            "dup_line_char_ratio",
        ],
        "\n".join(f" - {line}" for line in lines): ["bullet_line_ratio"],
        "…\n".join(lines): ["ellipsis_line_ratio"],
        None: ["n_words", "mean_word_length", "stop_word_ratio"],
    }
    result = to_sorted_tuples(
        apply_quality_rules(documents(spark, *enumerate(cases))),
        "doc_id",
        "failed",
        "kept",
    )
    assert [row[1:] for row in result] == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_thresholds_are_configurable(spark):
    docs_df = documents(spark, (1, "ja nein"), (2, "Ja nein nein nein"), (3, "ja"))
    rules = [
        Threshold("stop_word_ratio", least=0.5),
        Threshold("stop_word_ratio", most=0.5),
    ]
    assert to_sorted_tuples(
        apply_quality_rules(docs_df, rules, ["ja"]).filter("kept"), "doc_id"
    ) == [(1,)]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 3
    assert to_sorted_tuples(apply_quality_rules(documents(spark))) == []
    with pytest.raises(ValueError):
        apply_quality_rules(docs_df, [Threshold("beauty")])
