"""Repayment ratios and their interaction features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, try_divide

from loanlake.functions.quoting import quote_identifier


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide with the denominator clamped to at least 1, avoiding division by zero or near-zero values."""
    return try_divide(numerator, greatest(denominator, lit(1)))


def scheduled_total(installments: Column, due_amount: Column) -> Column:
    """Return the total amount scheduled to date, paid or unpaid, as a 32-bit float."""
    return installments.cast("float") * due_amount


def _ordered_pairs(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {
        f"{left}_x_{right}": (left, right) for left, right in product(columns, repeat=2)
    }


def product_columns(columns: Sequence[str]) -> list[str]:
    """Return the name ``a_x_b`` for every ordered pair of ``columns``, with ``a`` varying slowest."""
    return list(_ordered_pairs(columns))


def pairwise_products(columns: Sequence[str]) -> dict[str, Column]:
    """Return the product of every ordered pair of ``columns``, including squares. Nulls propagate."""
    return {
        name: expr(f"{quote_identifier(a)} * {quote_identifier(b)}")
        for name, (a, b) in _ordered_pairs(columns).items()
    }
