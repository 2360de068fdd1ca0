"""Parse and clean manually entered text: blanks, numbers, heights and accents."""

import unicodedata
from functools import cache
from itertools import groupby

INCHES_PER_FOOT = 12


def unless_blank(text: str) -> str:
    """Convert strings that are empty or only Unicode whitespace to null. Other values are not trimmed."""
    return rf"if({text} RLIKE r'(?U)\S', {text}, NULL)"


def integer(text: str) -> str:
    """Parse an integer, allowing surrounding spaces. Return null for any other input."""
    return rf"try_cast(if({text} RLIKE r'\A *[+-]?[0-9]+ *\z', {text}, NULL) AS INT)"


def parse_leading_date(text: str) -> str:
    """Parse a leading ``yyyy-MM-dd`` date. Return null if it is missing or invalid."""
    return rf"try_cast(regexp_substr({text}, r'\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"


def inches(height: str) -> str:
    """Convert a feet-inches height to inches: ``6-7`` becomes 79. Parts after the second are ignored."""
    feet, extra_inches = (
        integer(f"split_part({height}, '-', {part_index})") for part_index in (1, 2)
    )
    return f"try_cast({INCHES_PER_FOOT}L * {feet} + {extra_inches} AS INT)"


def without_accents(text: str) -> str:
    """Strip accents by applying canonical decomposition (NFD) and removing combining marks.

    U+00E9 (e with acute) becomes e. Characters with no canonical decomposition are unchanged,
    such as U+0141 (L with stroke), U+00F8 (o with stroke) and U+FB01 (fi ligature).

    Spark SQL has no Unicode normalisation function, so this calls the bundled ICU library.
    The call is skipped for ASCII strings.
    """
    decomposed = (
        f"java_method('com.ibm.icu.text.Normalizer', 'decompose', {text}, false)"
    )
    stripped = f"regexp_replace({decomposed}, r'{_combining_marks_pattern()}', '')"
    return f"if(octet_length({text}) > length({text}), {stripped}, {text})"


def normalize_text(text: str) -> str:
    """Strip accents and lowercase text for matching and search."""
    return f"lower({without_accents(text)})"


@cache
def _combining_marks_pattern() -> str:
    """Build a regex matching marks with a non-zero combining class.

    Vowel signs that are part of a word's spelling have class 0 and are not matched.
    """
    groups = groupby(
        range(0x20000),
        key=lambda code_point: unicodedata.combining(chr(code_point)) > 0,
    )
    spans = [list(code_points) for is_combining, code_points in groups if is_combining]
    return (
        r"(?!\p{ASCII})["
        + "".join(rf"\x{{{span[0]:x}}}-\x{{{span[-1]:x}}}" for span in spans)
        + "]"
    )
