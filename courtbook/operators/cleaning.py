"""Generic column cleaning functions, compatible with ``DataFrame.transform``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from courtbook.functions import minutes, text
from courtbook.functions.expressions import with_exprs, quoted

POSITIONS = ("guard", "forward", "center")
# The source data's marker for an undrafted player, and the sentinel value stored for it.
UNDRAFTED_TEXT, UNDRAFTED = "undrafted", -1
YES = "Y"


def normalize_nulls(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and blank strings with null in the given columns (all columns by default)."""
    dtypes = dict(rows.dtypes)
    target_columns = list(dtypes if columns is None else columns)
    string_columns = [name for name in target_columns if dtypes[name] == "string"]
    float_columns = [
        name for name in target_columns if dtypes[name] in ("float", "double")
    ]
    rows = _convert_columns(rows, string_columns, text.unless_blank)
    return _convert_columns(
        rows, float_columns, lambda column: f"if(isnan({column}), NULL, {column})"
    )


def strip_accents(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove combining marks from strings and replace blank strings with null."""
    columns = list(columns)
    return _convert_columns(
        normalize_nulls(rows, columns), columns, text.without_accents
    )


def recode_sentinels(
    rows: DataFrame,
    draft: Iterable[str] = (),
    flags: Iterable[str] = (),
    zero_is_unknown: Iterable[str] = (),
) -> DataFrame:
    """Convert sentinel values to typed values or null.

    Args:
        draft: String columns to parse as integers, mapping "undrafted" (case-insensitive) to -1.
        flags: String columns to convert to booleans: true for exactly ``Y``, otherwise false, never null.
        zero_is_unknown: Numeric columns, such as attendance, in which 0 is replaced with null.
    """

    def parse_draft_value(column: str) -> str:
        return rf"if({column} RLIKE r'(?i)\A{UNDRAFTED_TEXT}\z', {UNDRAFTED}, {text.integer(column)})"

    rows = _convert_columns(rows, draft, parse_draft_value)
    rows = _convert_columns(rows, flags, lambda column: f"{column} <=> '{YES}'")
    return _convert_columns(
        rows, zero_is_unknown, lambda column: f"nullif({column}, 0)"
    )


def height_to_inches(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert feet-inches strings to inches. Unparseable values become null."""
    return _convert_columns(rows, columns, text.inches)


def position_flags(rows: DataFrame, column: str) -> DataFrame:
    """Add ``is_guard``, ``is_forward`` and ``is_center``. All three are null if the position is blank."""
    position_expr = text.unless_blank(quoted(column))
    return with_exprs(
        rows,
        **{
            f"is_{position}": f"{position_expr} RLIKE '(?i){position}'"
            for position in POSITIONS
        },
    )


def duration_minutes(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Extract the minutes from durations such as ``240:00`` or ``PT240M00.00S``. Unparseable values become null."""
    return _convert_columns(rows, columns, minutes.duration_minutes)


def clock_minutes(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse clock strings as numbers, so ``34:30`` becomes 34.30. Unparseable values become null."""
    return _convert_columns(rows, columns, minutes.clock_minutes)


def _convert_columns(
    rows: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    exprs = {name: build_expr(quoted(name)) for name in columns}
    return with_exprs(rows, **exprs) if exprs else rows
