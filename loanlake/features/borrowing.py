"""Borrower-level features: exposure across all loans, and behaviour before each loan origination.

A dealer account can hold a large share of all loans, which causes data skew. Loans are therefore aggregated by
customer and month first, and the history is computed on that smaller table before being joined back to the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    when,
)

from loanlake.functions.delinquency import LATE_DPD
from loanlake.functions.quoting import nan_to_null, quote_identifier
from loanlake.operators.asof import History, asof_join
from loanlake.operators.skew import salted_join
from loanlake.operators.timeline import (
    prepare_loan_months,
    timeline_window,
    with_month_number,
)
from loanlake.plans.gold import clickstream_feature_columns

_ORIGINATION_KEY = ["customer_id", "loan_start_date"]


def get_loan_originations(loans: DataFrame) -> DataFrame:
    """Return the ids and start date of each loan with a non-null id and a silver row on its start date."""
    return loans.filter(
        "loan_id IS NOT NULL AND snapshot_date = loan_start_date"
    ).select("loan_id", *_ORIGINATION_KEY)


def monthly_exposure(loans: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute total exposure, maximum days past due and debt service ratio per borrower and month."""
    totals = (
        loans.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "snapshot_date")
        .agg(
            count("*").alias("loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("due_amt").alias("total_due"),
            F.sum("overdue_amt").alias("total_overdue"),
            F.max("dpd").alias("worst_dpd"),
        )
    )
    salary_history = History(
        financials.select("customer_id", "snapshot_date", "monthly_inhand_salary"),
        "financials_date",
    )
    salary = expr(nan_to_null("monthly_inhand_salary"))
    with_salary = asof_join(totals, [salary_history], hot=None).drop("financials_date")
    return with_salary.withColumn(
        "debt_service_ratio", when(salary > 0, col("total_due") / salary)
    )


def prior_loan_history(loans: DataFrame, late_dpd: int = LATE_DPD) -> DataFrame:
    """Compute the borrower's prior loan count, delinquent loan count, maximum DPD and balance for each new loan."""
    customer_loans = loans.filter("customer_id IS NOT NULL")
    loan_window = timeline_window("customer_id", "loan_id")
    is_late = col("dpd") >= late_dpd
    events = prepare_loan_months(customer_loans).withColumns(
        {
            "is_new": row_number().over(loan_window) == 1,
            "turns_bad": is_late & (count_if(is_late).over(loan_window) == 1),
        }
    )
    monthly_stats = events.groupBy("customer_id", "snapshot_date").agg(
        count_if("is_new").alias("new_loans"),
        count_if("turns_bad").alias("new_bad_loans"),
        F.max("dpd").alias("max_dpd"),
        F.sum("balance").alias("balance"),
    )
    customer_window = timeline_window("customer_id")
    history_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_month_window = customer_window.rangeBetween(-1, -1)
    prior_stats = with_month_number(monthly_stats).select(
        "customer_id",
        col("snapshot_date").alias("loan_start_date"),
        coalesce(F.sum("new_loans").over(history_window), lit(0)).alias("prior_loans"),
        coalesce(F.sum("new_bad_loans").over(history_window), lit(0)).alias(
            "prior_bad_loans"
        ),
        F.max("max_dpd").over(history_window).alias("prior_max_dpd"),
        coalesce(F.sum("balance").over(previous_month_window), lit(0.0)).alias(
            "prior_balance"
        ),
    )
    joined = salted_join(
        get_loan_originations(customer_loans),
        prior_stats,
        _ORIGINATION_KEY,
        spread_by=["loan_id"],
    )
    return joined.select("loan_id", *prior_stats.columns)


def pre_loan_clickstream(
    loans: DataFrame, clickstream: DataFrame, lookback_months: int = 6
) -> DataFrame:
    """Average each clickstream feature over the ``lookback_months`` before each loan's origination."""
    originations = get_loan_originations(loans)
    lookback_keys = (
        originations.select(*_ORIGINATION_KEY)
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {lookback_months})) AS months_back")
        .selectExpr(
            *_ORIGINATION_KEY,
            "add_months(loan_start_date, -months_back) AS snapshot_date",
        )
    )
    mean_exprs = [
        expr(f"avg({nan_to_null(name)}) AS {quote_identifier(name + '_mean')}")
        for name in clickstream_feature_columns(clickstream)
    ]
    summary = (
        lookback_keys.join(clickstream, ["customer_id", "snapshot_date"])
        .groupBy(*_ORIGINATION_KEY)
        .agg(
            count("*").alias("months_seen"),
            F.max("snapshot_date").alias("last_seen_date"),
            *mean_exprs,
        )
    )
    joined = salted_join(
        originations, summary, _ORIGINATION_KEY, "left", spread_by=["loan_id"]
    )
    return joined.fillna({"months_seen": 0}).selectExpr(
        "loan_id", *map(quote_identifier, summary.columns)
    )
