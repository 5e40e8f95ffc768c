"""Data quality reports built from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.months import shift_months
from loanlake.operators.columns import numeric_columns, select_columns, union_all
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import RATIO_COLUMNS, clickstream_feature_columns
from loanlake.plans.silver import ATTRIBUTE_RULES, FINANCIAL_RULES
from loanlake.quality import coverage, distributions, loans, signal, sketches, sources
from loanlake.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    FINANCIALS_CORRECTIONS,
    LOAN_CORRECTIONS,
    LOANS,
    SOURCES,
)
from loanlake.workspace import materialize, run_concurrently

# Features included in each report, in addition to all clickstream features.
DRIFT_FEATURES = (
    "loan_amt",
    "dpd",
    "age",
    "annual_income",
    "interest_rate",
    "monthly_balance",
)
CORRELATED_FEATURES = (
    "dpd",
    "age",
    "annual_income",
    "monthly_inhand_salary",
    "interest_rate",
    *RATIO_COLUMNS,
)
QUANTILE_FEATURES = (*DRIFT_FEATURES, "balance", "monthly_inhand_salary", "pay_ratio")
WOE_FEATURES = (
    "loan_amt",
    "tenure",
    "age",
    "annual_income",
    "num_of_loan",
    "interest_rate",
    "delay_from_due_date",
    "monthly_balance",
)
BASELINE_MONTHS = 12


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly source row counts: landed, skipped as off-calendar, or dropped as duplicates."""
    book = LoanBook(spark, data_dir)
    return union_all(
        sources.reconcile_row_counts(source, book.raw(source), book.calendar)
        for source in SOURCES
    )


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid dates or IDs and return row counts by validation status."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    return union_all(
        run_concurrently(
            spark,
            lambda source: sources.quarantine(
                mart, source, book.raw(source), book.calendar
            ),
            SOURCES,
        )
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each source, distinguishing exact duplicates from conflicting rows."""
    book = LoanBook(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda source: sources.repeated_keys(source, book.raw(source)),
            SOURCES,
        )
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the silver rules reject or modify, by numeric customer column and month."""
    book = LoanBook(spark, data_dir)
    rules = {ATTRIBUTES: ATTRIBUTE_RULES, FINANCIALS: FINANCIAL_RULES}
    return union_all(
        sources.count_cleaning_outcomes(source, book.landed(source), rules[source])
        for source in rules
    )


def correction_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize correction arrival lag by month, to help size the reprocessing window."""
    book = LoanBook(spark, data_dir)
    tables = LOAN_CORRECTIONS, FINANCIALS_CORRECTIONS
    return union_all(
        sources.compute_correction_lags(name, book.table(name)) for name in tables
    )


def loan_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose balance, overdue amount or instalment number conflicts with the previous month."""
    return loans.find_ledger_breaks(LoanBook(spark, data_dir).loans)


def loan_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's monthly snapshots and flag those that include the label month."""
    return loans.find_snapshot_gaps(LoanBook(spark, data_dir).loans)


def feature_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly join coverage of attributes, financials and clickstream, and the staleness of matches."""
    book = LoanBook(spark, data_dir)
    customer_tables = map(book.landed, (CLICKSTREAM, ATTRIBUTES, FINANCIALS))
    return coverage.join_coverage(book.loans, *customer_tables, book.calendar)


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers missing attributes or financials, and suggest a likely matching customer ID."""
    book = LoanBook(spark, data_dir)
    return coverage.unmatched_customers(
        book.loans, book.landed(ATTRIBUTES), book.landed(FINANCIALS)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each month's new loans did or did not get a label, to show what the training set leaves out."""
    book = LoanBook(spark, data_dir)
    return coverage.label_coverage(book.loans, book.calendar.last, book.definition)


def feature_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics for every numeric feature, to detect broken or drifting inputs."""
    features = LoanBook(spark, data_dir).features()
    return distributions.profile_features(features, numeric_columns(features))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index, using the first year as the baseline."""
    book = LoanBook(spark, data_dir)
    features = book.with_customer_data()
    columns = [*DRIFT_FEATURES, *clickstream_feature_columns(features)]
    monitored_features = materialize(
        select_columns(features, ["snapshot_date", *columns]), "drift-features"
    )
    return distributions.compute_psi(
        monitored_features, columns, shift_months(book.calendar.first, BASELINE_MONTHS)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the main features, to identify redundant ones."""
    features = LoanBook(spark, data_dir).features()
    return distributions.compute_correlations(
        features, [*CORRELATED_FEATURES, *clickstream_feature_columns(features)]
    )


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each numeric training column for label leakage using its univariate AUC."""
    training_set = LoanBook(spark, data_dir).training_set()
    return signal.detect_leakage(
        training_set, numeric_columns(training_set.drop("label"))
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence and information value for features available at origination."""
    training_set = LoanBook(spark, data_dir).origination_set()
    return signal.weight_of_evidence(
        training_set, [*WOE_FEATURES, *clickstream_feature_columns(training_set)]
    )


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly borrower sketches and roll them up into quarterly, yearly and overall distinct counts."""
    book = LoanBook(spark, data_dir)
    sketch_table = Datamart.scratch(spark).table("sketches/borrowers")
    sketch_table.overwrite(
        sketches.monthly_borrower_sketches(book.loans), book.calendar
    )
    return sketches.borrowers_by_period(sketch_table.read())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the main features, to review range limits and bin edges."""
    features = LoanBook(spark, data_dir).features()
    return sketches.monthly_percentiles(
        features, [*QUANTILE_FEATURES, *clickstream_feature_columns(features)]
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs with at least 1% of a month's raw loan rows, such as dealer or placeholder accounts."""
    return sketches.find_heavy_hitters(LoanBook(spark, data_dir).raw(LOANS))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of sources, as a cheap check that their join keys match."""
    book = LoanBook(spark, data_dir)
    return sketches.estimate_customer_overlap(
        {source.table: book.raw(source) for source in SOURCES}
    )
