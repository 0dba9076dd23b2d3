"""Parse untrusted string columns. Malformed values become null instead of failing the job.

The parsers take column names. ``as_number``, ``as_decimal``, ``as_time`` and ``parse_date`` expect
input trimmed by an earlier projection, so each value is trimmed once however often it is parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, nvl2, substring, when

from aerosift.errors import Refused
from aerosift.functions.literals import literal, sql_in_list, quoted

# The code points with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Numbers may have a sign, decimal point and exponent. Their magnitude must be below NUMBER_LIMIT.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_LIMIT = 1e9
# Fast path: nearly all numbers match this pattern, which guarantees they are within the limit.
_SHORT_NUMBER_PATTERN = r"-?[0-9]{1,8}+(?:\.[0-9]*+)?"

# Default date formats. A timestamp is a date in the years 1678 to 2261 plus an optional time.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy")
_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
DATE_PATTERN = (
    rf"{_YEAR_PATTERN}-\d\d-\d\d|{_YEAR_PATTERN}/\d\d/\d\d|\d\d/\d\d/{_YEAR_PATTERN}"
)
TIME_OF_DAY_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"

# Supported date format fields and the regex for each.
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_DATE_FIELDS = {
    "yyyy": _YEAR_PATTERN,
    "MMM": f"(?i:{'|'.join(_MONTHS)})",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"
# Unlike sums of doubles, sums of this type do not depend on row order.
EXACT_DECIMAL_TYPE = "decimal(22,12)"


def matches(column: str, pattern: str) -> str:
    """Return a SQL predicate that tests whether the entire value matches a Java regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{quoted(column)} RLIKE {literal(anchored)}"


def stripped(column: str) -> Column:
    """Trim leading and trailing whitespace, returning null for blank values."""
    col_sql = quoted(column)
    last_byte = f"substring(binary({col_sql}), -1)"
    # Most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    return expr(
        f"""if({col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F',
               {col_sql}, nullif(btrim({col_sql}, {literal(WHITE_SPACE)}), ''))"""
    )


def strip_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given columns, converting blank values to null."""
    return df.withColumns({column: stripped(column) for column in columns})


def strip_or_empty(column: str) -> Column:
    """Trim like ``stripped``, but return blanks as empty strings to distinguish them from null."""
    return nvl2(column, coalesce(stripped(column), lit("")), column)


def as_number(column: str) -> Column:
    """Parse a column as a double. Values like ``NaN``, ``inf``, ``1,200`` or ``8d`` become null."""
    return expr(
        f"CASE WHEN {_is_number(column)} THEN try_cast({quoted(column)} AS double) END"
    )


def as_decimal(column: str, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a column as a decimal, rounding half away from zero to the scale of the type."""
    col_sql = quoted(column)
    # Rescaling a value that underflows to zero, such as 1e-999999999, would need a billion digits.
    normalized_sql = f"if(try_cast({col_sql} AS double) = 0, '0', {col_sql})"
    fallback_sql = f"CASE WHEN {_is_number(column)} THEN {normalized_sql} END"
    return expr(
        f"if({matches(column, _SHORT_NUMBER_PATTERN)}, {col_sql}, {fallback_sql})"
    ).try_cast(decimal_type)


def as_time(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a column as ``timestamp_ntz`` using the first format that yields a valid timestamp.

    Date-only values default to midnight. A format needs ``yyyy``, one of ``M``, ``MM`` or ``MMM``
    (a case-insensitive, three-letter English month), and ``d`` or ``dd``, with any separators.
    """
    if tuple(formats) != DATE_FORMATS:
        return coalesce(
            *(
                parse_timestamp_with_format(column, date_format)
                for date_format in formats
            )
        )
    # The default formats are mutually exclusive, so one regex match can handle all of them.
    pattern_sql = literal(rf"\A(?:{DATE_PATTERN})(?:[ T]{TIME_OF_DAY_PATTERN})?\z")
    month_first = literal(r"\A(../..)/(....)")
    year_first = literal("$2/$1")
    timestamp_sql = f"regexp_extract({quoted(column)}, {pattern_sql}, 0)"
    timestamp_sql = f"replace(regexp_replace({timestamp_sql}, {month_first}, {year_first}), '/', '-')"
    return expr(f"try_cast({timestamp_sql} AS timestamp_ntz)")


def parse_timestamp_with_format(column: str, date_format: str) -> Column:
    """Parse like ``as_time`` with one format. Raise ``Refused`` for an invalid format."""
    tokens = re.split("(y+|M+|d+)", date_format)
    fields = tokens[1::2]
    if (
        sorted(field[0] for field in fields) != ["M", "d", "y"]
        or set(fields) - _DATE_FIELDS.keys()
    ):
        raise Refused(f"{date_format!r} is not a date format")
    date_pattern = "".join(
        f"({_DATE_FIELDS[t]})" if t in fields else re.escape(t) for t in tokens
    )
    col_sql = quoted(column)
    pattern_sql = literal(rf"\A{date_pattern}((?:[ T]{TIME_OF_DAY_PATTERN})?)\z")
    parts = {
        field[0]: f"regexp_extract({col_sql}, {pattern_sql}, {group})"
        for group, field in enumerate([*fields, "clock"], start=1)
    }
    if "MMM" in fields:
        parts["M"] = f"array_position(array{sql_in_list(_MONTHS)}, lower({parts['M']}))"
    timestamp_sql = (
        f"concat({parts['y']}, '-', {parts['M']}, '-', {parts['d']}, {parts['c']})"
    )
    return expr(
        f"CASE WHEN {col_sql} RLIKE {pattern_sql} THEN try_cast({timestamp_sql} AS timestamp_ntz) END"
    )


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a column with ``as_time`` and cast the result to a date."""
    return as_time(column, formats).cast("date")


def select_stripped(df: DataFrame, *columns: str) -> DataFrame:
    """Select and trim the given columns."""
    return df.select(*(stripped(column).alias(column) for column in columns))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, for sinks that do not support NaN."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_columns}
    )


def carrier_prefix(column: str = "flight_id") -> Column:
    """Extract the carrier code from the first two characters of a flight ID."""
    return substring(column, 1, 2)


def _is_number(column: str) -> str:
    magnitude = f"abs(try_cast({quoted(column)} AS double))"
    return f"{matches(column, NUMBER_PATTERN)} AND {magnitude} < {NUMBER_LIMIT}"
