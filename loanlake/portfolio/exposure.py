"""Portfolio exposure by delinquency bucket, borrower and group of connected borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    row_number,
    try_divide,
    when,
)

from loanlake.functions.cleaning import has_text
from loanlake.operators.components import connected_components
from loanlake.operators.skew import salted_join
from loanlake.workspace import materialize

# Exclusive upper bound on days past due for each bucket. The first matching bucket applies.
DPD_BUCKETS = {"current": 1, "1_29": 30, "30_59": 60, "60_89": 90}


def delinquency_buckets(loans: DataFrame) -> DataFrame:
    """Aggregate loan count, balance and arrears by month and DPD bucket, with each bucket's share of the balance."""
    dpd = col("dpd")
    bucket = when(dpd.isNull(), "unknown")
    for name, upper_bound in DPD_BUCKETS.items():
        bucket = bucket.when(dpd < upper_bound, name)
    bucket_totals = loans.groupBy(
        "snapshot_date", bucket.otherwise("90_plus").alias("bucket")
    ).agg(
        count("*").alias("loans"),
        F.sum("balance").alias("total_balance"),
        F.sum("overdue_amt").alias("total_overdue"),
    )
    portfolio_balance = F.sum("total_balance").over(Window.partitionBy("snapshot_date"))
    return bucket_totals.withColumn(
        "balance_share", try_divide("total_balance", portfolio_balance)
    )


def largest_borrowers(loans: DataFrame, top: int = 20) -> DataFrame:
    """Return each month's ``top`` borrowers by balance, with their individual and cumulative portfolio share."""
    valid_loans = loans.filter("customer_id IS NOT NULL")
    borrower_totals = valid_loans.groupBy("snapshot_date", "customer_id").agg(
        count("*").alias("loans"), F.sum("balance").alias("total_balance")
    )
    portfolio_totals = valid_loans.groupBy("snapshot_date").agg(
        F.sum("balance").alias("book_balance")
    )
    # Spark also applies the rank filter before the shuffle, so a month's task gets only each partition's top rows.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("total_balance"), "customer_id"
    )
    top_borrowers = borrower_totals.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= top)
    return top_borrowers.join(portfolio_totals, "snapshot_date").select(
        "snapshot_date",
        "rank_no",
        "customer_id",
        "loans",
        "total_balance",
        try_divide("total_balance", "book_balance").alias("share"),
        try_divide(F.sum("total_balance").over(rank_window), "book_balance").alias(
            "cumulative_share"
        ),
    )


def borrower_groups(raw_loans: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared loans, directly or transitively.

    The group id is the smallest customer id in the component. Each loan's borrowers are linked to its anchor (its
    smallest customer id), which gives the same connectivity as linking every pair.
    """
    valid_loans = raw_loans.filter(
        has_text(col("loan_id")) & has_text(col("customer_id"))
    )
    loan_customers = materialize(
        valid_loans.select("loan_id", "customer_id").distinct(), "holdings"
    )
    loan_anchors = loan_customers.groupBy("loan_id").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("holders")
    )
    loan_anchors = materialize(loan_anchors, "loan-anchors")
    edges = salted_join(
        loan_customers,
        loan_anchors.filter("holders > 1"),
        ["loan_id"],
        spread_by=["customer_id"],
    )
    components = connected_components(edges.select("customer_id", "anchor")).toDF(
        "customer_id", "group_id"
    )

    # Attribute each loan to its anchor customer to avoid double counting.
    loan_attributions = loan_customers.selectExpr("customer_id", "0 AS n").union(
        loan_anchors.selectExpr("anchor", "1")
    )
    customers = loan_attributions.groupBy("customer_id").agg(
        F.sum("n").alias("anchored")
    )
    group_members = customers.join(components, "customer_id", "left")
    group_members = materialize(
        group_members.withColumn("group_id", coalesce("group_id", "customer_id")),
        "borrower-groups",
    )
    group_totals = group_members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("anchored").alias("group_loans")
    )
    joined_df = salted_join(
        group_members, group_totals, ["group_id"], spread_by=["customer_id"]
    )
    return joined_df.select("customer_id", "group_id", "group_size", "group_loans")
