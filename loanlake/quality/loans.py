"""Month-over-month consistency and completeness checks for loan snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from loanlake.functions.delinquency import MONEY_TOLERANCE
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.operators.timeline import (
    MONTH_INDEX,
    prepare_loan_months,
    timeline_window,
)

# Rule name -> (SQL for the value expected from the previous month, column to compare it with).
LEDGER_RULES = {
    "balance": ("double(before.balance) - paid_amt", "balance"),
    "overdue": ("double(before.overdue_amt) + due_amt - paid_amt", "overdue_amt"),
    "installment": ("double(before.installment_num) + 1", "installment_num"),
}


def _with_previous_row(loans: DataFrame, *columns: str) -> DataFrame:
    """Add the loan's previous row as the struct ``before`` and the months elapsed as ``months_apart``."""
    lagged = prepare_loan_months(loans).withColumn(
        "before", lag(struct(MONTH_INDEX, *columns)).over(timeline_window("loan_id"))
    )
    return lagged.withColumn(
        "months_apart", expr(f"{MONTH_INDEX} - before.{MONTH_INDEX}")
    )


def find_ledger_breaks(loans: DataFrame) -> DataFrame:
    """Find balances, overdue amounts and instalment numbers that do not roll forward from the previous month."""
    checks = ", ".join(
        f"'{rule}', {expected}, double({actual})"
        for rule, (expected, actual) in LEDGER_RULES.items()
    )
    consecutive_months = _with_previous_row(
        loans, "balance", "overdue_amt", "installment_num"
    ).filter("months_apart = 1")
    comparisons = consecutive_months.selectExpr(
        "loan_id",
        "snapshot_date",
        "customer_id",
        f"stack({len(LEDGER_RULES)}, {checks}) AS (rule, expected, actual)",
    )
    difference = F.abs(col("actual") - col("expected"))
    breaks = comparisons.filter(
        (difference > MONEY_TOLERANCE) & (difference < float("inf"))
    )
    return breaks.select(
        "loan_id", "snapshot_date", "rule", "customer_id", "expected", "actual"
    )


def find_snapshot_gaps(
    loans: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Find gaps in each loan's monthly snapshots and flag those that include the label month."""
    return (
        _with_previous_row(loans, "snapshot_date", "customer_id", "mob")
        .filter("months_apart > 1")
        .selectExpr(
            "loan_id",
            "add_months(before.snapshot_date, 1) AS gap_start",
            "add_months(snapshot_date, -1) AS gap_end",
            "months_apart - 1 AS months_missing",
            "before.customer_id",
            "before.mob AS mob_before",
            "mob AS mob_after",
            f"before.mob < {definition.mob} AND mob > {definition.mob} AS hides_label",
        )
    )
