"""Loan cohort analysis: vintage curves, delinquency spells, survival curves and loan exits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    product,
    trunc,
    when,
)

from loanlake.functions.delinquency import LATE_DPD, MONEY_TOLERANCE
from loanlake.operators.timeline import (
    MONTH_INDEX,
    prepare_loan_months,
    timeline_window,
)

SEVERE_DPD = 90


def vintage_curves(loans: DataFrame, late_dpd: int = LATE_DPD) -> DataFrame:
    """Compute currently delinquent and ever-delinquent loan counts and rates by vintage and month on book."""
    history = prepare_loan_months(loans).withColumn(
        "worst_dpd", F.max("dpd").over(timeline_window("loan_id"))
    )
    vintage = trunc("loan_start_date", "month").alias("vintage")
    curves = (
        history.filter("loan_start_date IS NOT NULL")
        .groupBy(vintage, "mob")
        .agg(
            count("*").alias("loans"),
            count_if(col("dpd") >= late_dpd).alias("bad_loans"),
            count_if(col("worst_dpd") >= late_dpd).alias("ever_bad_loans"),
        )
    )
    return curves.selectExpr(
        "*", "bad_loans / loans AS bad_rate", "ever_bad_loans / loans AS ever_bad_rate"
    )


def delinquency_spells(loans: DataFrame, as_of: date) -> DataFrame:
    """Group consecutive months in arrears into spells, classified as ``cured``, ``open`` or ``unobserved``."""
    loan_window = timeline_window("loan_id")
    month_index = col(MONTH_INDEX)
    history = prepare_loan_months(loans).withColumn(
        "has_next_month",
        lead(MONTH_INDEX).over(loan_window).eqNullSafe(month_index + 1),
    )
    delinquent_df = history.filter("overdue_amt > 0").withColumn(
        "opens_spell", ~lag(MONTH_INDEX).over(loan_window).eqNullSafe(month_index - 1)
    )
    numbered_df = delinquent_df.withColumn(
        "spell_no", count_if("opens_spell").over(loan_window).cast("int")
    )
    outcome = (
        when(bool_and("has_next_month"), "cured")
        .when(F.max("snapshot_date") == as_of, "open")
        .otherwise("unobserved")
    )
    return numbered_df.groupBy("loan_id", "spell_no").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        count("*").alias("months"),
        F.max("dpd").alias("max_dpd"),
        F.max("overdue_amt").alias("peak_overdue"),
        outcome.alias("outcome"),
    )


def survival_curves(loans: DataFrame, default_dpd: int = SEVERE_DPD) -> DataFrame:
    """Estimate the Kaplan-Meier probability of survival without default by tenure and month on book.

    Only loans observed from origination are included. Loans that never default are censored at their last snapshot.
    """
    loan_durations = (
        prepare_loan_months(loans)
        .groupBy("loan_id")
        .agg(
            expr(f"min_by(tenure, {MONTH_INDEX}) AS tenure"),
            expr(
                f"min_by(snapshot_date = loan_start_date, {MONTH_INDEX}) AS seen_from_start"
            ),
            expr(
                f"min(IF(dpd >= {default_dpd}, {MONTH_INDEX}, NULL)) - min({MONTH_INDEX}) AS default_month"
            ),
            expr(f"max({MONTH_INDEX}) - min({MONTH_INDEX}) AS last_month"),
        )
    )
    month_no = coalesce("default_month", "last_month").alias("month_no")
    event_counts = (
        loan_durations.filter("seen_from_start")
        .groupBy("tenure", month_no)
        .agg(count("*").alias("ended"), count("default_month").alias("defaults"))
    )
    tenure_window = Window.partitionBy("tenure").orderBy("month_no")
    at_risk_df = event_counts.withColumn(
        "at_risk",
        F.sum("ended").over(tenure_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    return at_risk_df.select(
        "tenure",
        "month_no",
        "at_risk",
        "defaults",
        expr("ended - defaults AS censored"),
        product(1 - col("defaults") / col("at_risk"))
        .over(tenure_window)
        .alias("survival"),
    )


def summarize_loan_exits(loans: DataFrame, as_of: date) -> DataFrame:
    """Summarize loan exits by final snapshot month and exit reason, with their share of that month's loans.

    Settled loans are ``matured`` or ``repaid_early``. Loans with an outstanding balance are ``left_in_arrears``
    (e.g. write-offs) or ``unexplained``, which suggests missing rows.
    """
    is_settled = col("balance") <= MONEY_TOLERANCE
    exit_reason = (
        when(lead(MONTH_INDEX).over(timeline_window("loan_id")).isNotNull(), None)
        .when(is_settled & (col("mob") >= col("tenure")), "matured")
        .when(is_settled, "repaid_early")
        .when(col("overdue_amt") > 0, "left_in_arrears")
        .otherwise("unexplained")
    )
    history = (
        prepare_loan_months(loans)
        .withColumn("ending", exit_reason)
        .filter(col("snapshot_date") < as_of)
    )
    counts = history.groupBy("snapshot_date", "ending").agg(
        count("*").alias("loans"), F.sum("balance").alias("balance_left")
    )
    monthly_loan_count = F.sum("loans").over(Window.partitionBy("snapshot_date"))
    return counts.withColumn("share", col("loans") / monthly_loan_count).filter(
        "ending IS NOT NULL"
    )
