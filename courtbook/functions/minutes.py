"""Parsers for the two time formats used in box scores.

Spark raises on invalid casts, so input is matched against a regex first. Unrecognised formats return null.
"""

from courtbook.functions.expressions import string_literal

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *"
_DURATION_PATTERN = string_literal(
    rf"\A(?:(?=[^:]*:[^:]*\z)(?={_NUMBER_PATTERN}:)|PT(?=[^:]*\z)(?={_NUMBER_PATTERN}M))({_NUMBER_PATTERN})"
)
_CLOCK_PATTERN = string_literal(
    r"(?s)\A *([+-]?[0-9]+) *(?:: *0*([0-9]+) *(?::.*)?)?\z"
)


def duration_minutes(text: str) -> str:
    """Extract the minutes from a duration such as ``48:59`` or ``PT48M59.00S``, discarding the seconds."""
    return f"try_cast(regexp_extract({text}, {_DURATION_PATTERN}, 1) AS DOUBLE)"


def parse_whole_minutes(text: str) -> str:
    """Extract the minutes from a playing time such as ``34:59`` or ``34``, discarding the seconds."""
    return f"try_cast(regexp_extract({text}, {_CLOCK_PATTERN}, 1) AS DOUBLE)"


def clock_minutes(text: str) -> str:
    """Convert a playing time to minutes.seconds: ``34:30`` becomes 34.3 and ``34:5`` becomes 34.05."""
    minutes = f"nullif(regexp_extract({text}, {_CLOCK_PATTERN}, 1), '')"
    seconds = f"replace(format_string('%2s', regexp_extract({text}, {_CLOCK_PATTERN}, 2)), ' ', '0')"
    return f"try_cast(concat({minutes}, '.', {seconds}) AS DOUBLE)"
