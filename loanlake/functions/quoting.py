"""Format identifiers, literals and expressions as Spark SQL strings.

Wide, repetitive projections use SQL strings because each expression needs only one JVM call, whereas the
equivalent ``Column`` expression needs at least one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain arbitrary characters, such as one read from a file header."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | float | date) -> str:
    """Format a value as a SQL literal. Floats are written as doubles that round-trip exactly."""
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(int(value))


def double_array_literal(values: Iterable[float]) -> str:
    """Format ``values`` as an ``ARRAY<DOUBLE>`` literal."""
    return f"CAST(array({', '.join(sql_literal(float(value)) for value in values)}) AS ARRAY<DOUBLE>)"


def in_predicate(column: str, values: Iterable[object], data_type: str) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(
        f"CAST({sql_literal(str(value))} AS {data_type})" for value in values
    )
    return f"{quote_identifier(column)} IN ({literals})" if literals else "false"


def is_finite(column: str) -> str:
    """Build a predicate that is false for NaN and infinite values, and null for null input."""
    return f"abs(double({quote_identifier(column)})) < double('inf')"


def finite_or_null(column: str) -> str:
    """Build an expression that casts the column to double and replaces NaN and infinite values with null."""
    return f"IF({is_finite(column)}, double({quote_identifier(column)}), NULL)"


def nan_to_null(column: str) -> str:
    """Build an expression that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quote_identifier(column)}), NULL)"
