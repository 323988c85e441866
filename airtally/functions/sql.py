"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def exprs(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def literal(value: str | date) -> str:
    """Render a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def array_literal(values: Iterable[str | date]) -> str:
    """Render strings or dates as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Collection[str | date]) -> str:
    """Build a SQL ``IN`` predicate, which is faster to construct than ``isin``."""
    return (
        f"({expression} IN ({', '.join(map(literal, values))}))" if values else "false"
    )
