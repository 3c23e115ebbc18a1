"""Helpers for safely building SQL expression strings."""

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote(name) for name in names]


def literal(value: str | int) -> str:
    """Format a value as a SQL string or bigint literal."""
    if isinstance(value, int):
        return f"{value}L"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def call(function_name: str, args: Iterable[str]) -> str:
    """Build a SQL function call with any number of arguments."""
    return f"{function_name}({', '.join(args)})"


def is_in(expr: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over literal values; false if there are none."""
    in_list = literals(values)
    return f"({expr} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``; true if there are none."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the given columns is null."""
    return any_of(f"{quote(column)} IS NULL" for column in columns)


def index_of(array: str, value: str) -> str:
    """Find the zero-based index of a value's first occurrence, or -1 if absent (for which ``get`` returns null)."""
    return f"CAST(array_position({array}, {value}) - 1 AS INT)"
