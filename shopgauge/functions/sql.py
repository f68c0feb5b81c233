"""Helpers for writing expressions."""

from collections.abc import Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "DECIMAL(28,2)"

Value = str | int | float | date | None


def literal(value: Value) -> str:
    """`value` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        # Unescaped, ${name} would be replaced by the session variable of that name.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def is_in(expression: str, values: Iterable[Value]) -> str:
    """`expression IN (values)`, which is false for an empty list."""
    listed = ", ".join(map(literal, values))
    return f"({expression} IN ({listed}))" if listed else "FALSE"


def value_if(condition: str, expression: str) -> str:
    """`expression` where `condition` holds and null elsewhere, so that aggregates skip the row."""
    return f"CASE WHEN {condition} THEN {expression} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """A quotient in double precision; null when the denominator is null or 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def money_sum(amount: str) -> str:
    """An exact sum of money; null when there is nothing to add."""
    return f"CAST(sum({amount}) AS {MONEY})"


def money_sum_or_zero(amount: str) -> str:
    """An exact sum of money; 0 when there is nothing to add."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY})"


def ascii_lower(text: str) -> str:
    """Lower case for ASCII letters only, whatever the locale."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def named(**expressions: str) -> list[Column]:
    """One column per keyword, for `agg` and `select`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
