"""Early-warning model that predicts which performing loans will become delinquent."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from loanlake.features.repayment import behaviour_features
from loanlake.functions.delinquency import LATE_DPD
from loanlake.models.inputs import Standardizer, count_classes
from loanlake.models.scorecard import Scorecard
from loanlake.months import shift_months
from loanlake.operators.timeline import prepare_loan_months, timeline_window
from loanlake.plans import gold

# Ratios are clipped to these bounds; otherwise one instalment of a few cents would dominate feature scaling.
BOUNDED_RATIOS = {
    "pay_ratio": (0, 2),
    "pay_ratio_3m": (0, 2),
    "bal_ratio": (0, 2),
    "ovd_ratio": (-1, 1),
}
BEHAVIOUR_INPUTS = (
    "loan_amt",
    "tenure",
    "mob",
    "dpd",
    "max_dpd_3m",
    "max_dpd_6m",
    "late_months_6m",
    "months_to_run",
    *BOUNDED_RATIOS,
    "age",
    "annual_income",
    "num_bank_accounts",
    "interest_rate",
    "delay_from_due_date",
    "monthly_balance",
)


@dataclass(frozen=True)
class ScoringHorizon:
    """Scoring start date (``first_scored``), data cutoff (``as_of``) and delinquency outcome window (``months``)."""

    first_scored: date
    as_of: date
    months: int = 3

    def is_training(self) -> Column:
        """Return a predicate for rows whose outcome was fully observed by the first scoring date."""
        return col("snapshot_date") <= shift_months(self.first_scored, -self.months)

    def is_scored(self) -> Column:
        return col("snapshot_date") >= self.first_scored


def build_performing_months(loans: DataFrame, horizon: ScoringHorizon) -> DataFrame:
    """Return the performing loan months for training or scoring, with their repayment features and ``label``.

    The label is 1 if the loan becomes delinquent within the outcome window, and null until that window is complete.
    """
    outcome_window = timeline_window("loan_id").rangeBetween(1, horizon.months)
    becomes_delinquent = (
        count_if(col("dpd") >= LATE_DPD).over(outcome_window) > 0
    ).cast("int")
    is_label_mature = col("snapshot_date") <= shift_months(
        horizon.as_of, -horizon.months
    )
    labelled = prepare_loan_months(loans).withColumn(
        "label", when(is_label_mature, becomes_delinquent)
    )
    passthrough_columns = [
        name for name in gold.LOAN_COLUMNS if name not in ("loan_id", "snapshot_date")
    ]
    history = behaviour_features(labelled, carry=[*passthrough_columns, "label"])
    is_performing = (col("dpd") < LATE_DPD) & (col("balance") > 0)
    return history.filter(is_performing & (horizon.is_training() | horizon.is_scored()))


def select_model_inputs(loan_months: DataFrame, horizon: ScoringHorizon) -> DataFrame:
    """Select the ids, label and model features from performing loan months already joined with customer data."""
    with_ratios = gold.with_ratios(loan_months)
    clipped_ratios = {
        name: expr(f"least(greatest({name}, {low}), {high})")
        for name, (low, high) in BOUNDED_RATIOS.items()
    }
    months_to_run = expr(f"least(greatest(bigint(tenure) - mob, 0), {horizon.months})")
    features = with_ratios.withColumns(
        {**clipped_ratios, "months_to_run": months_to_run}
    )
    return features.select(
        *gold.ROW_IDS,
        "label",
        *BEHAVIOUR_INPUTS,
        *gold.clickstream_feature_columns(with_ratios),
    )


def fit(training_df: DataFrame, path: str | None = None) -> Scorecard:
    """Fit and save a scorecard on the behavioural features.

    Active loans must be scored even if the training data contains only one class. In that case, fall back to an
    intercept-only model that predicts the smoothed base rate.
    """
    feature_columns = [
        *BEHAVIOUR_INPUTS,
        *gold.clickstream_feature_columns(training_df),
    ]
    if model := Scorecard.fit(training_df, feature_columns, penalty=0.001, path=path):
        return model
    goods, bads = count_classes(training_df)
    base_rate_model = Scorecard(
        Standardizer([], [], []), [], math.log((bads + 1) / (goods + 1))
    )
    return base_rate_model.save(training_df.sparkSession, path)
