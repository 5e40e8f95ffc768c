"""Gold layer: point-in-time features for every loan month, and loan default labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlake.functions.encodings import AgeBands, loan_type_flags, split_loan_types
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.functions.quoting import quote_identifier
from loanlake.functions.ratios import (
    guarded_ratio,
    pairwise_products,
    product_columns,
    scheduled_total,
)
from loanlake.months import Calendar
from loanlake.operators.asof import History, asof_join, estimate_partitions
from loanlake.operators.columns import select_columns, union_all, columns_with_prefix
from loanlake.operators.dedup import filter_by_keys
from loanlake.operators.sieve import KeyBloomFilter
from loanlake.operators.skew import HotKeys
from loanlake.plans.datamart import Datamart
from loanlake.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_PREFIX,
    FINANCIALS,
    LOANS,
)
from loanlake.sources.partitioned import DELETE_MARKER

# Feature store column order. Clickstream features go between the loan and attribute columns.
ROW_IDS = ("loan_id", "customer_id", "snapshot_date")
LOAN_COLUMNS = (
    *ROW_IDS,
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "mob",
    "installments_missed",
    "dpd",
)
ATTRIBUTE_COLUMNS = ("age", "occupation")
FINANCIAL_COLUMNS = (
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "type_of_loan",
    "delay_from_due_date",
    "payment_behaviour",
    "monthly_balance",
)
RATIO_COLUMNS = ("pay_ratio", "bal_ratio", "ovd_ratio", "cum_paid", "late_per_miss")


def clickstream_feature_columns(rows: DataFrame) -> list[str]:
    """Return the names of the clickstream feature columns."""
    return columns_with_prefix(rows, FEATURE_PREFIX)


def attribute_history(attributes: DataFrame) -> History:
    return History(
        select_columns(attributes, [*ATTRIBUTES.key, *ATTRIBUTE_COLUMNS]),
        "attributes_date",
    )


def financial_history(financials: DataFrame) -> History:
    return History(
        select_columns(financials, [*FINANCIALS.key, *FINANCIAL_COLUMNS]),
        "financials_date",
    )


def clickstream_history(clickstream: DataFrame, max_age_months: int = 0) -> History:
    """Build the clickstream history. Each row covers one month's activity, so it is not forward-filled by default."""
    return History(clickstream, "clickstream_date", max_age_months)


def find_hot_customers(loans: DataFrame) -> HotKeys:
    """Find skewed customer keys whose loans must be spread across multiple tasks."""
    return HotKeys(loans, ["customer_id"], spread_by=["loan_id"])


def look_up(
    loans: DataFrame,
    *histories: History,
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join each loan row to the customer histories as of its snapshot date.

    If ``loans`` is expensive to compute, run ``find_hot_customers`` on its raw source and pass the result as ``hot``.
    """
    return asof_join(
        loans, histories, hot=hot or find_hot_customers(loans), partitions=partitions
    )


def zero_fill_clicks(rows: DataFrame) -> DataFrame:
    """Fill missing clickstream features with 0. Unmatched rows, nulls and NaNs all mean no recorded activity."""
    return rows.fillna(
        0, subset=[quote_identifier(name) for name in clickstream_feature_columns(rows)]
    )


def join_customer_data(
    loans: DataFrame,
    clickstream: DataFrame,
    attributes: DataFrame,
    financials: DataFrame,
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join each loan row to that month's clickstream and the latest attributes and financials as of its date."""
    histories = (
        clickstream_history(clickstream),
        attribute_history(attributes),
        financial_history(financials),
    )
    joined = look_up(loans, *histories, hot=hot, partitions=partitions)
    return zero_fill_clicks(joined.drop(*(history.date_as for history in histories)))


def with_loan_type_flags(rows: DataFrame, trim: bool = False) -> DataFrame:
    """Add a flag for each type of other loan the customer holds. All flags are null if financials are missing."""
    split_df = rows.withColumn("_pieces", split_loan_types(col("type_of_loan"), trim))
    return split_df.withColumns(loan_type_flags(col("_pieces"))).drop("_pieces")


def with_age_flags(rows: DataFrame, bands: AgeBands = AgeBands()) -> DataFrame:
    """Add a flag per age band."""
    return rows.withColumns(bands.flags(col("age")))


def with_ratios(loans: DataFrame) -> DataFrame:
    """Add the repayment ratios. Despite its name, ``cum_paid`` is the amount scheduled so far."""
    return loans.withColumns(
        {
            "pay_ratio": guarded_ratio("paid_amt", "due_amt"),
            "bal_ratio": guarded_ratio("balance", "loan_amt"),
            "ovd_ratio": guarded_ratio("overdue_amt", "due_amt"),
            "cum_paid": scheduled_total(col("installment_num"), col("due_amt")),
            "late_per_miss": guarded_ratio("dpd", "installments_missed"),
        }
    )


def with_encodings(rows: DataFrame) -> DataFrame:
    """Add the standard loan type and age flags."""
    return with_age_flags(with_loan_type_flags(rows))


def derive_features(joined: DataFrame) -> DataFrame:
    """Add the row-level features: encodings, ratios and pairwise products of the ratios."""
    return with_ratios(with_encodings(joined)).withColumns(
        pairwise_products(RATIO_COLUMNS)
    )


def with_feature_arrays(features: DataFrame) -> DataFrame:
    """Pack the clickstream features into the ``fe_values`` array and the ratio products into ``products``."""
    click_cols = clickstream_feature_columns(features)
    product_cols = product_columns(RATIO_COLUMNS)
    insert_after = {
        LOAN_COLUMNS[
            -1
        ]: f"CAST(array({', '.join(map(quote_identifier, click_cols))}) AS ARRAY<FLOAT>) AS fe_values",
        RATIO_COLUMNS[
            -1
        ]: f"array({', '.join(f'double({name})' for name in product_cols)}) AS products",
    }
    exprs = []
    for name in features.columns:
        if name not in click_cols and name not in product_cols:
            exprs += (
                [quote_identifier(name), insert_after[name]]
                if name in insert_after
                else [quote_identifier(name)]
            )
    return features.selectExpr(*exprs)


def build_labels(
    loans: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Build one label per silver loan row at the definition's month on book. Repaid arrears do not count."""
    labelled = loans.filter(definition.observed()).withColumns(definition.columns())
    return select_columns(
        labelled, ["loan_id", "customer_id", "label", "label_def", "snapshot_date"]
    )


def publish_features(mart: Datamart, calendar: Calendar) -> None:
    """Rebuild the feature store partitions in ``calendar`` from the stored silver tables.

    The full customer history is read, because a version stays valid regardless of its age.
    """
    inputs = _read_feature_inputs(mart, calendar)
    joined = join_customer_data(*inputs, partitions=estimate_partitions(inputs))
    mart.features().overwrite(joined, calendar, finish=derive_features)


def refresh_features(
    mart: Datamart, months: Calendar, change_filters: Sequence[KeyBloomFilter]
) -> None:
    """Incrementally refresh existing partitions whose stale rows all match the Bloom filters in ``change_filters``.

    Matching rows are recomputed from silver, and the rest are copied without a shuffle. An interrupted refresh can
    lose a partition's rows, so run ``publish_features`` to recover.
    """
    remaining_loans, clickstream, *histories = _read_feature_inputs(mart, months)
    unchanged_df, stale_dfs = mart.features().read(months), []
    for bloom_filter in change_filters:
        stale_df, remaining_loans = bloom_filter.split(remaining_loans)
        unchanged_df, stale_dfs = bloom_filter.split(unchanged_df)[1], [
            *stale_dfs,
            stale_df,
        ]
    loans = union_all(stale_dfs)
    rebuilt = join_customer_data(
        loans,
        KeyBloomFilter.of(loans, CLICKSTREAM.key).candidates(clickstream),
        *histories,
    )
    unchanged_df = select_columns(
        unchanged_df, [name for name in rebuilt.columns if name in unchanged_df.columns]
    )
    mart.features().overwrite(
        zero_fill_clicks(union_all([rebuilt, unchanged_df])),
        months,
        finish=derive_features,
    )


def _read_feature_inputs(mart: Datamart, calendar: Calendar) -> list[DataFrame]:
    as_of_filter = col("snapshot_date") <= calendar.last if calendar else lit(False)
    loans, clickstream = (
        mart.silver(source).read(calendar) for source in (LOANS, CLICKSTREAM)
    )
    attributes, financials = (
        mart.silver(source).read().filter(as_of_filter)
        for source in (ATTRIBUTES, FINANCIALS)
    )
    return [select_columns(loans, LOAN_COLUMNS), clickstream, attributes, financials]


def publish_labels(
    mart: Datamart, calendar: Calendar, definition: LabelDefinition = DEFAULT_LABEL
) -> None:
    """Rebuild one definition's label partitions in ``calendar`` from the stored silver loans."""
    labels = build_labels(mart.silver(LOANS).read(calendar), definition)
    mart.labels(definition).overwrite(labels.drop("label_def"), calendar)


def upsert_features(mart: Datamart, loans: DataFrame, months: Calendar) -> None:
    """Upsert features for the given silver ``loans`` in ``months``, deleting rows flagged with ``DELETE_MARKER``."""
    upserts = select_columns(loans.filter(~col(DELETE_MARKER)), LOAN_COLUMNS)
    tables = (
        mart.silver(CLICKSTREAM).read(months),
        mart.silver(ATTRIBUTES).read(),
        mart.silver(FINANCIALS).read(),
    )
    joined = join_customer_data(
        upserts, *(filter_by_keys(table, upserts, ["customer_id"]) for table in tables)
    )
    changes = derive_features(joined).withColumn(
        DELETE_MARKER, lit(False)
    ), loans.filter(DELETE_MARKER).select(*LOANS.key, DELETE_MARKER)
    mart.features().amend(union_all(changes), LOANS.key, months)


def upsert_labels(
    mart: Datamart, loans: DataFrame, months: Calendar, definition: LabelDefinition
) -> None:
    """Upsert one definition's labels, deleting those whose loan row is deleted or at a different month on book."""
    label = definition.label(col("dpd"))
    deleted = col(DELETE_MARKER) | ~definition.observed()
    changes = loans.select(
        "loan_id",
        "customer_id",
        label.alias("label"),
        "snapshot_date",
        deleted.alias(DELETE_MARKER),
    )
    mart.labels(definition).amend(changes, LOANS.key, months)
