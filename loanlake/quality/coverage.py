"""Join coverage, label coverage and unmatched customer checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    struct,
    trim,
    when,
)

from loanlake.functions.cleaning import ascii_upper
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar
from loanlake.operators.asof import History, asof_join
from loanlake.operators.columns import union_all
from loanlake.operators.timeline import (
    MONTH_INDEX,
    prepare_loan_months,
    timeline_window,
)

_KEY = ("customer_id", "snapshot_date")


def join_coverage(
    loans: DataFrame,
    clickstream: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Return monthly counts of loan rows matching each customer table, and the mean age of matched snapshots.

    Only IDs and dates are read from the customer tables, so they need not be cleaned or deduplicated.
    """

    def build_history(
        df: DataFrame, name: str, max_age_months: int | None = None
    ) -> History:
        return History(df.select(*_KEY).distinct(), f"{name}_date", max_age_months)

    histories = [
        build_history(attributes, "attributes"),
        build_history(financials, "financials"),
        build_history(clickstream, "clickstream", 0),
    ]
    joined = asof_join(loans.groupBy(*_KEY).count(), histories, hot=None)

    def match_count_sql(*names: str) -> str:
        return f"sum(IF({' AND '.join(f'{name}_date IS NOT NULL' for name in names)}, count, 0))"

    def mean_age_sql(name: str) -> str:
        return f"try_divide(sum(count * datediff(snapshot_date, {name}_date)), {match_count_sql(name)})"

    return (
        union_all([joined, calendar.frame(loans.sparkSession)])
        .groupBy("snapshot_date")
        .agg(
            expr("coalesce(sum(count), 0) AS loan_rows"),
            expr(f"{match_count_sql('attributes')} AS with_attributes"),
            expr(f"{match_count_sql('financials')} AS with_financials"),
            expr(f"{match_count_sql('clickstream')} AS with_clickstream"),
            expr(
                f"{match_count_sql('attributes', 'financials', 'clickstream')} AS with_all"
            ),
            expr(f"{mean_age_sql('attributes')} AS attributes_age_days"),
            expr(f"{mean_age_sql('financials')} AS financials_age_days"),
        )
    )


def unmatched_customers(
    loans: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """Find borrowers missing from either customer table.

    ``likely_id`` suggests an ID present in both tables that differs only in case or padding.
    """
    customer_rows = union_all(
        [
            attributes.selectExpr("customer_id", "true AS in_attributes"),
            financials.selectExpr("customer_id", "true AS in_financials"),
        ]
    )
    known_customers = (
        customer_rows.filter("customer_id != ''")
        .groupBy("customer_id")
        .agg(
            expr("count(in_attributes) > 0 AS has_attributes"),
            expr("count(in_financials) > 0 AS has_financials"),
        )
    )
    borrowers = (
        loans.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(expr("count(*) AS loan_rows"), expr("count(DISTINCT loan_id) AS loans"))
    )
    is_complete = "has_attributes AND has_financials"
    normalized_id = ascii_upper(trim("customer_id"))
    unmatched = (
        known_customers.join(borrowers, "customer_id", "right")
        .fillna(False)
        .filter(f"NOT ({is_complete})")
    )
    candidate_matches = (
        known_customers.filter(is_complete)
        .groupBy(normalized_id.alias("plain_id"))
        .agg(F.min("customer_id").alias("likely_id"))
    )
    return (
        unmatched.withColumn("plain_id", normalized_id)
        .join(candidate_matches, "plain_id", "left")
        .drop("plain_id")
    )


def label_coverage(
    loans: DataFrame, as_of: date, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """What became of the labels of each month's new loans, and how many of them were late on the way.

    Only ``labelled`` loans reach the origination training set. If the others were late much more or less
    often before their label was due, the model learns from a biased sample.
    """
    loan_window = timeline_window("loan_id")
    mob = definition.mob
    labelled_row = when(definition.observed(), struct("customer_id"))
    loan_months = prepare_loan_months(loans).withColumns(
        {
            "at_label": F.max(labelled_row).over(loan_window.rangeBetween(mob, mob)),
            "last_month": F.max(MONTH_INDEX).over(
                loan_window.rangeBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "worst_dpd": F.max("dpd").over(
                loan_window.rangeBetween(0, max(mob - 1, 0))
            ),
        }
    )
    label_status = (
        when(add_months("snapshot_date", mob) > as_of, "not_yet_due")
        .when(col("at_label.customer_id") == col("customer_id"), "labelled")
        .when(col("at_label").isNotNull(), "customer_differs")
        .when(col("last_month") < col(MONTH_INDEX) + mob, "ended_early")
        .otherwise("month_missing")
    )
    status_counts = (
        loan_months.filter("mob = 0")
        .groupBy(col("snapshot_date").alias("vintage"), label_status.alias("fate"))
        .agg(
            count("*").alias("loans"),
            count_if(col("worst_dpd") >= definition.dpd).alias("late_before_label"),
        )
    )
    return status_counts.withColumn(
        "share", col("loans") / F.sum("loans").over(Window.partitionBy("vintage"))
    )
