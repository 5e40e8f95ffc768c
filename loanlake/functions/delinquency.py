"""Loan delinquency metrics derived from the overdue amount in a single snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    datediff,
    lit,
    try_divide,
    when,
)

from loanlake.functions.dates import month_number

# Default days-past-due threshold at which a loan counts as late. Jobs can override it.
LATE_DPD = 30
# Amounts are 32-bit floats, so smaller differences are treated as rounding error.
MONEY_TOLERANCE = 0.5


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of missed installments, rounded up. Negative values indicate prepayment.

    Returns 0 if the quotient is undefined or overflows an int.
    """
    return coalesce(
        ceil(try_divide(overdue_amount, due_amount)).try_cast("int"), lit(0)
    )


def first_missed_date(snapshot_date: Column, num_missed: Column) -> Column:
    """Return the date ``num_missed`` months earlier, or null if nothing was missed or it would precede year 1."""
    return when(
        num_missed.between(1, month_number(snapshot_date)),
        add_months(snapshot_date, -num_missed),
    )


def days_past_due(
    snapshot_date: Column, first_missed: Column, overdue_amount: Column
) -> Column:
    """Return calendar days since ``first_missed``: 0 if nothing is overdue, null if overdue with a missing date."""
    return when(overdue_amount > 0, datediff(snapshot_date, first_missed)).otherwise(0)
