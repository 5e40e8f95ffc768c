"""Views of a customer's attribute and financial history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lag, lead, struct

from loanlake.functions.encodings import LOAN_KINDS, AgeBands, loan_type_column
from loanlake.operators.asof import History
from loanlake.operators.columns import conform_to_schema, select_columns
from loanlake.operators.dedup import keep_first_by
from loanlake.plans import gold
from loanlake.sources.catalog import LOANS


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full row of each customer's latest cleaned version, breaking same-day ties as silver does."""
    return keep_first_by(
        versions.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        ["-unix_date(snapshot_date)"],
    )


def to_lookup_table(history: History) -> DataFrame:
    """Convert a history with one version per customer into a lookup table of id, version date and value columns."""
    value_columns = [
        name
        for name in history.versions.columns
        if name not in ("customer_id", "snapshot_date")
    ]
    return history.versions.selectExpr(
        "customer_id", f"snapshot_date AS {history.date_as}", *value_columns
    )


def build_latest_profiles(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Full outer join each customer's latest attributes and latest financials, with nulls where a side is missing."""
    latest_attributes = to_lookup_table(
        gold.attribute_history(get_latest_versions(attributes))
    )
    latest_financials = to_lookup_table(
        gold.financial_history(get_latest_versions(financials))
    )
    return latest_attributes.join(latest_financials, "customer_id", "full")


def build_version_intervals(attributes: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals ``[valid_from, valid_to)`` from silver attributes, collapsing unchanged snapshots."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    tracked_values = struct(*gold.ATTRIBUTE_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(
        lag(tracked_values).over(customer_window)
    )
    versioned_snapshots = (
        attributes.filter("customer_id IS NOT NULL")
        .withColumn("opens_version", is_new_version)
        .withColumn(
            "version_no", count_if("opens_version").over(customer_window).cast("int")
        )
    )
    versions = versioned_snapshots.groupBy(
        "customer_id", "version_no", *gold.ATTRIBUTE_COLUMNS
    ).agg(F.min("snapshot_date").alias("valid_from"), count("*").alias("snapshots"))
    valid_to = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version_no")
    )
    return versions.select(
        "customer_id",
        "version_no",
        "valid_from",
        valid_to.alias("valid_to"),
        *gold.ATTRIBUTE_COLUMNS,
        "snapshots",
    )


def versions_by_loan_day(
    raw_loans: DataFrame, attributes: DataFrame, financials: DataFrame
) -> DataFrame:
    """As-of join customer versions to every snapshot date in the raw loans, including mid-month dates."""
    ids = conform_to_schema(
        raw_loans, {name: LOANS.columns[name] for name in gold.ROW_IDS}
    )
    histories = gold.attribute_history(attributes), gold.financial_history(financials)
    return gold.look_up(
        ids.filter("snapshot_date IS NOT NULL").distinct(),
        *histories,
        hot=gold.find_hot_customers(ids),
    )


def corrected_encodings(features: DataFrame) -> DataFrame:
    """Re-encode the flags with trimmed loan types and an unknown-age band. ``differs`` marks changes from gold."""
    loan_type_columns = [loan_type_column(loan_type) for loan_type in LOAN_KINDS]
    age_bands = AgeBands(unknown_band=True)
    standard_flags = array(*loan_type_columns, *AgeBands().columns)
    corrected = gold.with_loan_type_flags(
        features.withColumn("standard_flags", standard_flags), trim=True
    )
    corrected = gold.with_age_flags(corrected, age_bands)
    with_diff_flag = corrected.withColumn(
        "differs", ~standard_flags.eqNullSafe(col("standard_flags"))
    )
    return select_columns(
        with_diff_flag,
        [*gold.ROW_IDS, *loan_type_columns, *age_bands.columns, "differs"],
    )
