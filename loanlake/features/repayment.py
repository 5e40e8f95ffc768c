"""Features and labels derived from each loan's repayment history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from loanlake.functions.delinquency import MONEY_TOLERANCE
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.functions.quoting import finite_or_null
from loanlake.functions.ratios import guarded_ratio
from loanlake.operators.timeline import (
    MONTH_INDEX,
    trailing_months_window,
    prepare_loan_months,
    timeline_window,
)


def behaviour_features(loans: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute cumulative payments, rolling delinquency metrics and months since last overdue for every loan month."""
    loan_window = timeline_window("loan_id")
    window_3m = trailing_months_window(loan_window, 3)
    window_6m = trailing_months_window(loan_window, 6)
    month_index = col(MONTH_INDEX)
    is_late = col("overdue_amt") > 0
    return prepare_loan_months(loans).select(
        "loan_id",
        "snapshot_date",
        F.sum("paid_amt").over(loan_window).alias("paid_to_date"),
        F.max("dpd").over(window_3m).alias("max_dpd_3m"),
        F.max("dpd").over(window_6m).alias("max_dpd_6m"),
        count_if(is_late).over(window_6m).alias("late_months_6m"),
        guarded_ratio(
            F.sum("paid_amt").over(window_3m), F.sum("due_amt").over(window_3m)
        ).alias("pay_ratio_3m"),
        (month_index - F.max(when(is_late, month_index)).over(loan_window)).alias(
            "months_since_late"
        ),
        *carry,
    )


def payment_based_arrears(loans: DataFrame) -> DataFrame:
    """Age arrears using FIFO payment allocation, as a cross-check on the ``dpd`` derived from ``overdue_amt``."""
    loan_window = timeline_window("loan_id")
    running_totals = prepare_loan_months(loans).withColumns(
        {
            "due_so_far": F.sum(expr(f"coalesce({finite_or_null('due_amt')}, 0)")).over(
                loan_window
            ),
            "paid_so_far": F.sum(
                expr(f"coalesce({finite_or_null('paid_amt')}, 0)")
            ).over(loan_window),
        }
    )
    # Payments can be negative, so any earlier month may become the oldest unpaid one again.
    due_history = collect_list(struct("snapshot_date", "due_so_far")).over(loan_window)
    is_unpaid = f"due_so_far - paid_so_far > {MONEY_TOLERANCE}"
    oldest_unpaid_date = (
        f"array_min(filter(dues, due -> due.{is_unpaid})).snapshot_date"
    )
    arrears = running_totals.withColumn("dues", due_history).selectExpr(
        "loan_id",
        "snapshot_date",
        "dpd",
        f"IF({is_unpaid}, due_so_far - paid_so_far, 0) AS unpaid_amt",
        f"IF({is_unpaid}, {oldest_unpaid_date}, NULL) AS oldest_unpaid_date",
    )
    return arrears.withColumn(
        "days_unpaid", datediff("snapshot_date", "oldest_unpaid_date")
    )


def ever_delinquent_labels(
    loans: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Label a loan 1 if it reached the DPD threshold in or before the observation month, even if it later cured."""
    loan_window = timeline_window("loan_id")
    history = prepare_loan_months(loans).withColumns(
        {
            "first_bad_date": F.min(
                when(col("dpd") >= definition.dpd, col("snapshot_date"))
            ).over(loan_window),
            "max_dpd": F.max("dpd").over(loan_window),
            "months_observed": count("*").over(loan_window),
        }
    )
    return history.filter(definition.observed()).select(
        "loan_id",
        "customer_id",
        "snapshot_date",
        definition.label(col("max_dpd")).alias("label"),
        lit(f"ever_{definition.name}").alias("label_def"),
        "first_bad_date",
        "max_dpd",
        "months_observed",
    )
