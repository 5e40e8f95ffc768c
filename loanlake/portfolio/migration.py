"""Delinquency state transitions, roll rates and Markov chain projections."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lead, least, lit, when

from loanlake.functions.quoting import finite_or_null
from loanlake.operators.timeline import (
    MONTH_INDEX,
    prepare_loan_months,
    timeline_window,
)

# A state is the number of missed instalments, capped at DEFAULTED. EXITED means there is no row for the next month.
EXITED = -1
DEFAULTED = 4
STATES = range(EXITED, DEFAULTED + 1)
MAX_MONTHS_LEFT = 360


def _clamp(value: Column, upper_bound: int) -> Column:
    return least(greatest(value, lit(0)), lit(upper_bound)).cast("int")


def arrears_state() -> Column:
    """Return the delinquency state of a silver loan row. Loans paid in advance are treated as current."""
    return _clamp(col("installments_missed"), DEFAULTED)


def build_transitions(loans: DataFrame, as_of: date) -> DataFrame:
    """Return each loan snapshot before ``as_of`` with its current state and its state in the next month."""
    loan_window = timeline_window("loan_id")
    has_next_month = lead(MONTH_INDEX).over(loan_window) == col(MONTH_INDEX) + 1
    states_df = prepare_loan_months(loans).withColumn("from_state", arrears_state())
    transitions_df = states_df.withColumn(
        "to_state",
        when(has_next_month, lead("from_state").over(loan_window)).otherwise(EXITED),
    )
    return transitions_df.filter(col("snapshot_date") < as_of)


def roll_rates(loans: DataFrame, as_of: date) -> DataFrame:
    """Compute loan count, balance and roll rate (share of ``from_state`` loans) per month and state transition."""
    transition_totals = (
        build_transitions(loans, as_of)
        .groupBy("snapshot_date", "from_state", "to_state")
        .agg(F.count("*").alias("loans"), F.sum("balance").alias("total_balance"))
    )
    from_state_count = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_state")
    )
    return transition_totals.withColumn("roll_rate", col("loans") / from_state_count)


def get_active_loans(loans: DataFrame, as_of: date) -> DataFrame:
    """Return the ``as_of`` loan snapshot with ``state``, ``months_left`` and a finite, non-negative ``exposure``."""
    return loans.filter(
        col("loan_id").isNotNull() & (col("snapshot_date") == as_of)
    ).withColumns(
        {
            "state": arrears_state(),
            "months_left": _clamp(
                col("tenure").cast("bigint") - col("mob"), MAX_MONTHS_LEFT
            ),
            "exposure": expr(f"double(greatest({finite_or_null('balance')}, 0))"),
        }
    )


@dataclass(frozen=True)
class MigrationModel:
    """A Markov chain over ``STATES``. Spark aggregates the transitions; only the 6x6 counts reach the driver."""

    chances: np.ndarray

    @classmethod
    def fit(cls, loans: DataFrame, as_of: date) -> MigrationModel:
        """Estimate the transition matrix pooled over all months. Default, exit and unobserved states are absorbing."""
        counts = np.zeros((len(STATES), len(STATES)))
        for from_state, to_state, count in (
            build_transitions(loans, as_of)
            .groupBy("from_state", "to_state")
            .count()
            .collect()
        ):
            if from_state != DEFAULTED:
                counts[STATES.index(from_state), STATES.index(to_state)] = count
        counts += np.diag(counts.sum(axis=1) == 0)
        return cls(counts / counts.sum(axis=1, keepdims=True))

    def _horizons(self, months: int) -> list[np.ndarray]:
        """Return the n-step transition matrices for n from 0 through ``months``."""
        powers = [np.eye(len(STATES))]
        for _ in range(months):
            powers.append(powers[-1] @ self.chances)
        return powers

    def project(self, loans: DataFrame, as_of: date, months: int = 12) -> DataFrame:
        """Project expected loan counts by state and month from the ``as_of`` snapshot, assuming no new loans."""
        probability_rows = [
            (months_ahead, from_state, to_state, float(matrix[row, column]))
            for months_ahead, matrix in enumerate(self._horizons(months))
            for row, from_state in enumerate(STATES)
            for column, to_state in enumerate(STATES)
        ]
        probabilities_df = loans.sparkSession.createDataFrame(
            probability_rows, "months_ahead int, start int, state int, chance double"
        )
        initial_counts = (
            get_active_loans(loans, as_of).groupBy(col("state").alias("start")).count()
        )
        expected_loans = expr("sum(chance * coalesce(count, 0)) AS expected_loans")
        return (
            probabilities_df.join(initial_counts, "start", "left")
            .groupBy("months_ahead", "state")
            .agg(expected_loans)
        )

    def with_default_probability(self, df: DataFrame, months: Column) -> DataFrame:
        """Add the probability of default from ``state`` within ``months``, which must not exceed ``MAX_MONTHS_LEFT``."""
        probability_rows = [
            (state, horizon, min(float(matrix[row, STATES.index(DEFAULTED)]), 1.0))
            for horizon, matrix in enumerate(self._horizons(MAX_MONTHS_LEFT))
            for row, state in enumerate(STATES)
        ]
        probabilities_df = df.sparkSession.createDataFrame(
            probability_rows,
            "state int, horizon_months int, default_probability double",
        )
        # Safe to broadcast: the lookup table has one row per state and horizon, regardless of portfolio size.
        return df.withColumn("horizon_months", months).join(
            broadcast(probabilities_df), ["state", "horizon_months"]
        )

    def lifetime_defaults(self, loans: DataFrame, as_of: date) -> DataFrame:
        """Compute each active loan's lifetime probability of default and expected default balance."""
        return self.with_default_probability(
            get_active_loans(loans, as_of), col("months_left")
        ).selectExpr(
            "loan_id",
            "customer_id",
            "state",
            "months_left",
            "default_probability",
            "default_probability * exposure AS expected_default_balance",
        )
