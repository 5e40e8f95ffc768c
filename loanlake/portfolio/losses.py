"""Historical loss given default (LGD) and expected credit loss provisions for active loans."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, expr, least, lit, when

from loanlake.functions.quoting import is_finite
from loanlake.operators.dedup import keep_first_by
from loanlake.plans.datamart import Datamart
from loanlake.portfolio.migration import DEFAULTED, MigrationModel, get_active_loans

log = logging.getLogger(__name__)

# Silver loan columns required by these jobs.
LOAN_COLUMNS = (
    "loan_id",
    "customer_id",
    "snapshot_date",
    "tenure",
    "mob",
    "balance",
    "installments_missed",
)
# Length of the recovery period. More recent defaults have incomplete recoveries and would overstate LGD.
MATURE_AFTER_MONTHS = 12
# Maximum provisioning horizon for performing loans.
PERFORMING_HORIZON_MONTHS = 12


def compute_default_losses(
    loans: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Compute exposure at default, write-offs, recoveries and ``lgd`` per defaulted loan (four missed instalments).

    LGD is write-offs minus recoveries, divided by exposure and clamped to [0, 1]; null unless exposure is finite and
    positive. Ledger entries are deduplicated and need a finite amount and a date from default through ``as_of``.
    """
    defaulted_df = loans.filter(
        f"loan_id IS NOT NULL AND installments_missed >= {DEFAULTED}"
    )
    defaulted_df = defaulted_df.filter(col("snapshot_date") <= as_of)
    defaulted_df = defaulted_df.selectExpr(
        "loan_id",
        "customer_id",
        "snapshot_date AS default_date",
        "double(balance) AS exposure",
    )
    first_defaults = keep_first_by(defaulted_df, ["loan_id"], ["default_date"])

    entries = ledger.filter(expr(is_finite("amount")) & (col("entry_date") <= as_of))
    entries = entries.select(
        "entry_id", "loan_id", "entry_type", "entry_date", "amount"
    ).distinct()
    # Pre-aggregate by day to bound the number of rows per loan in the join.
    daily_totals = (
        entries.filter("loan_id IS NOT NULL")
        .groupBy("loan_id", "entry_date")
        .agg(
            expr("sum(IF(entry_type = 'write_off', amount, 0)) AS written_off"),
            expr("sum(IF(entry_type = 'recovery', amount, 0)) AS recovered"),
        )
    )
    sum_since_default_sql = (
        "round(sum(IF(entry_date >= default_date, {0}, 0)), 2) AS {0}"
    )
    losses = first_defaults.join(daily_totals, "loan_id", "left").groupBy(
        *first_defaults.columns
    )
    losses = losses.agg(
        *(
            expr(sum_since_default_sql.format(name))
            for name in ("written_off", "recovered")
        )
    )
    lgd_sql = "least(greatest((written_off - recovered) / exposure, 0), 1)"
    return losses.withColumns(
        {
            "lgd": expr(
                f"IF({is_finite('exposure')} AND exposure > 0, {lgd_sql}, NULL)"
            ),
            "is_mature": add_months("default_date", MATURE_AFTER_MONTHS) <= as_of,
        }
    )


def provisions(loans: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute each active loan's provision as probability of default * exposure * mean LGD of mature defaults.

    Stage 1 (performing) uses a horizon of up to twelve months, stage 2 (delinquent) uses the remaining term, and
    stage 3 is in default. LGD falls back to 100% if there are no mature defaults to estimate it from.
    """
    mean_lgd = (
        compute_default_losses(loans, ledger, as_of)
        .filter("is_mature")
        .agg(avg("lgd"))
        .first()[0]
    )
    stage = when(col("state") == 0, 1).when(col("state") < DEFAULTED, 2).otherwise(3)
    horizon = least("months_left", when(col("stage") == 1, PERFORMING_HORIZON_MONTHS))
    lgd = lit(1.0 if mean_lgd is None else mean_lgd)
    staged_df = get_active_loans(loans, as_of).withColumns({"stage": stage, "lgd": lgd})
    scored_df = MigrationModel.fit(loans, as_of).with_default_probability(
        staged_df, horizon
    )
    factors = ["default_probability", "exposure", "lgd"]
    provision_sql = f"{' * '.join(factors)} AS provision"
    return scored_df.selectExpr(
        "loan_id", "customer_id", "stage", "horizon_months", *factors, provision_sql
    )


def write_provisions(
    mart: Datamart, loans: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Write provisions to their ``reporting_date`` partition, log totals per stage and return the stored rows."""
    table = mart.table("gold/provisions", "reporting_date")
    table.overwrite(
        provisions(loans, ledger, as_of).withColumn("reporting_date", lit(as_of)),
        [as_of],
    )
    stored_df = table.read([as_of])
    for totals in sorted(
        stored_df.groupBy("stage")
        .agg(count("*"), F.sum("exposure"), F.sum("provision"))
        .collect()
    ):
        log.info("stage %d: %d loans, exposure %.2f, provision %.2f", *totals)
    return stored_df
