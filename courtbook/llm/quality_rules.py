"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The metrics and the default thresholds follow those published for MassiveText (Rae et al. 2021).
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtbook.functions.expressions import labels_where, struct_of, string_literal
from courtbook.llm.corpus import NON_BLANK_LINES_EXPR, WORDS_EXPR

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by have "
    "der die und den von zu das mit sich des auf für ist im dem nicht "
    "de la le et les en un du une que pour est dans qui par au "
    "el y los se las del por con no una su para al es lo"
).split()

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "n_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a count or one of the `RATIOS`."""

    measure: str
    least: float = 0
    most: float = float("inf")


THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.4),
    Threshold("stop_word_ratio", least=0.04),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("dup_line_char_ratio", most=0.3),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``failed`` metrics, and a ``kept`` flag that is true if none failed.

    Each row is evaluated independently on its full text, so ids may be null or duplicated. A null text
    is treated as empty, so all its counts are 0. A ratio with a zero denominator is 0. Empty input
    produces empty output. Other columns are ignored.
    """
    count_exprs = _count_exprs(stop_words)
    metric_exprs = {name: name for name in count_exprs} | {
        name: f"coalesce(try_divide({numerator}, {denominator}), 0)"
        for name, (numerator, denominator) in RATIOS.items()
    }
    if unknown := [
        rule.measure for rule in thresholds if rule.measure not in metric_exprs
    ]:
        raise ValueError(f"Unknown measures: {unknown}")
    violations = defaultdict(list)
    for rule in thresholds:
        allowed_range = f"double('{rule.least}') AND double('{rule.most}')"
        violations[rule.measure].append(
            f"{metric_exprs[rule.measure]} NOT BETWEEN {allowed_range}"
        )
    failed_expr = labels_where(
        {metric: " OR ".join(conditions) for metric, conditions in violations.items()}
    )

    # Use a generator so the counts are evaluated once, regardless of downstream projections and filters.
    inline_counts_expr = f"inline(array({_let_expr('words', WORDS_EXPR, _let_expr('lines', NON_BLANK_LINES_EXPR, struct_of(**count_exprs)))}))"
    doc_counts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "doc_id", inline_counts_expr
    )
    return doc_counts.selectExpr(
        "*", f"{failed_expr} AS failed", f"size({failed_expr}) = 0 AS kept"
    )


def _let_expr(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_exprs(stop_words: Iterable[str]) -> dict[str, str]:
    stop_word_literals = (
        ", ".join(
            string_literal(variant)
            for word in stop_words
            for variant in (word, word.capitalize())
        )
        or "NULL"
    )

    def char_count_expr(array_expr: str) -> str:
        return f"length(array_join({array_expr}, ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": char_count_expr("words"),
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_trigram_words_expr(),
        "n_chars": "length(text)",
        "n_capitals": "regexp_count(text, '[A-Z]')",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop_word_literals})))",
        "n_lines": "size(lines)",
        "dup_line_chars": f"{char_count_expr('lines')} - {char_count_expr('array_distinct(lines)')}",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
    }
    return {name: f"bigint({sql})" for name, sql in counts.items()}


def _repeated_trigram_words_expr() -> str:
    """Build a SQL expression that counts the words covered by trigrams occurring more than once in the text.

    Sorting integers is much faster than sorting strings, so trigrams are first sorted by hash, with their
    position packed into the low bits. Only those with a duplicate hash are then sorted by their words.
    """

    def duplicates_expr(sorted_array: str, key_template: str) -> str:
        neighbour_matches = [
            f"{key_template.format('item')} = {key_template.format(f'get(items, n {offset})')}"
            for offset in ("- 1", "+ 1")
        ]
        return _let_expr(
            "items",
            sorted_array,
            f"filter(items, (item, n) -> {' OR '.join(neighbour_matches)})",
        )

    trigram_words = "words[n], words[n + 1], words[n + 2]"
    packed_hashes = f"transform(sequence(0, size(words) - 3), n -> shiftleft(xxhash64({trigram_words}), 32) | n)"
    candidate_positions = f"transform({duplicates_expr(f'sort_array({packed_hashes})', 'shiftright({}, 32)')}, item -> int(item & {2**32 - 1}))"
    trigram_struct = struct_of(words=f"concat_ws(' ', {trigram_words})", place="n")
    repeated_trigrams = duplicates_expr(
        f"sort_array(transform({candidate_positions}, n -> {trigram_struct}))",
        "{}.words",
    )
    covered_positions = (
        f"flatten(transform({repeated_trigrams}.place, n -> array(n, n + 1, n + 2)))"
    )
    return f"if(size(words) < 4, 0, size(array_distinct({covered_positions})))"
