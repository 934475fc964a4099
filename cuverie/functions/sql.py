"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The window frame of all rows before the current one.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def literal(text: str) -> str:
    """Quote and escape a Python string as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literal_list(values: Iterable[str]) -> str:
    """Format Python strings as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def to_columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def case_when(operand: str, cases: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that maps the string value of ``operand`` to its expression in ``cases``."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {sql}" for value, sql in cases.items()
    )
    return f"CASE {operand} {branches} ELSE {default} END" if cases else default


def stack_rows(rows: Mapping[str, str], *columns: str) -> str:
    """Build a ``stack`` generator with one row per entry: its key in the first column, its expressions in the rest."""
    stack_args = ", ".join(f"{literal(key)}, {sql}" for key, sql in rows.items())
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(columns)})"


def evaluate_once(sql: str, alias: str) -> str:
    """Wrap an expensive expression in a generator so that downstream filters don't recompute it.

    The optimizer inlines an ordinary column's expression into every filter on it, but not a generator's.
    """
    return f"explode(array({sql})) AS {alias}"


def between(value: str, low: float | None, high: float | None) -> str:
    """Build an inclusive range predicate; a bound of None leaves that side unbounded."""
    predicates = [
        f"{value} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"
