"""Detect financial records that pass all range checks but are internally inconsistent or statistical outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, size, when

from loanlake.functions.cleaning import UNKNOWN
from loanlake.functions.encodings import split_loan_types
from loanlake.functions.quoting import finite_or_null, sql_literal

_SALARY = finite_or_null("monthly_inhand_salary")

# Conditions that are invalid for any customer.
CONSISTENCY_CHECKS = {
    "salary_above_income": f"12 * {_SALARY} > annual_income",
    "balance_above_salary": f"monthly_balance > {_SALARY}",
    "negative_salary": f"{_SALARY} < 0",
    "negative_card_count": "num_credit_card < 0",
    "loan_count_differs_from_list": "num_of_loan != loans_listed",
}
# Metrics whose extreme values are possible but rare. They are log-transformed to make them roughly symmetric.
OUTLIER_METRICS = {
    "income": "ln(annual_income)",
    "salary": f"ln({_SALARY})",
    "income_to_salary": f"ln(try_divide(annual_income, {_SALARY}))",
    "bank_accounts": "log1p(num_bank_accounts)",
    "credit_cards": "log1p(num_credit_card)",
    "loans": "log1p(num_of_loan)",
}
# Values more than this many robust standard deviations from the median are outliers.
OUTLIER_THRESHOLD = 5.0
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the scale, so that a near-constant metric does not flag every small difference.
_MIN_DEVIATION = 0.1


def detect_anomalies(
    financials: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the silver record versions that fail a consistency check or are outliers, for review.

    ``reasons`` lists the triggered checks and ``deviation`` is the largest absolute robust z-score across the metrics.
    The z-scores use the median and interquartile range so that outliers cannot inflate the scale.
    """
    loan_types = array_remove(split_loan_types(col("type_of_loan"), trim=True), "")
    listed_loan_count = when(~col("type_of_loan").isin(UNKNOWN, ""), size(loan_types))
    quartile_exprs = [
        f"percentile_approx({metric_expr}, array(0.25, 0.5, 0.75))"
        for metric_expr in OUTLIER_METRICS.values()
    ]

    z_scores = {}
    for (name, metric_expr), quartiles in zip(
        OUTLIER_METRICS.items(), financials.selectExpr(*quartile_exprs).first()
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_DEVIATION)
        z_scores[f"extreme_{name}"] = (
            f"abs({metric_expr} - {sql_literal(median)}) / {sql_literal(scale)}"
        )

    checks = {
        **CONSISTENCY_CHECKS,
        **{name: f"{z_score} > {threshold}" for name, z_score in z_scores.items()},
    }
    reasons = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    checked = financials.withColumn("loans_listed", listed_loan_count).selectExpr(
        "customer_id",
        "snapshot_date",
        f"concat_ws(',', {reasons}) AS reasons",
        f"greatest({', '.join(z_scores.values())}) AS deviation",
        *(
            name
            for name in financials.columns
            if name not in ("customer_id", "snapshot_date")
        ),
    )
    return checked.filter("reasons != ''")
