"""Helpers for building Spark SQL expressions from Python values."""

import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Characters that end a string literal, start an escape or start a ${variable} substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: Any) -> str:
    """Convert a Python value to a SQL literal. Floats become doubles, and strings are safely escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    if isinstance(value, int):
        return f"({value})"
    return f"array({comma_join(map(literal, value))})"


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def is_in(value: str, choices: Iterable[Any]) -> str:
    """Build an IN predicate that tests ``value`` against the given constants."""
    return f"{value} IN ({comma_join(map(literal, choices))})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def named_struct(**fields: str) -> str:
    """Build a struct with the given fields."""
    return f"named_struct({comma_join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def inline_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that produces one row per struct and one column per field."""
    return f"inline(array({comma_join(structs)}))"


def columns(**expressions: str) -> Mapping[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
