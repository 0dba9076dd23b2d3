"""Format Python values and column names for use in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format a SQL literal. Datetimes use ``TIMESTAMP_NTZ`` to avoid session time zone shifts."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return str(value)


def sql_in_list(values: Iterable[str | date | None]) -> str:
    """Format values as a parenthesised list for a SQL ``IN`` clause."""
    return "(" + ", ".join(map(literal, values)) + ")"


def sql_value_at(values: Iterable[str | None], index_sql: str) -> str:
    """Return SQL for the string at a zero-based index. Indexes cost less to shuffle than names."""
    return f"CAST(array{sql_in_list(values)}[{index_sql}] AS string)"
