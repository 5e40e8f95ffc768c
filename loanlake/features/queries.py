"""Queries that compute the additional features and labels from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.features import borrowing, customers, repayment
from loanlake.plans import gold
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.silver import clean_attributes, clean_financials, to_silver
from loanlake.sources.catalog import ATTRIBUTES, FINANCIALS, LOANS


def latest_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's latest attributes and financials as the lookup table for scoring."""
    book = LoanBook(spark, data_dir)
    attributes = clean_attributes(book.landed(ATTRIBUTES))
    financials = clean_financials(book.landed(FINANCIALS))
    return Datamart.scratch(spark).replace(
        "lookups/customer_profile",
        customers.build_latest_profiles(attributes, financials),
    )


def customer_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attribute history as an SCD Type 2 table, with one row per change."""
    intervals = customers.build_version_intervals(LoanBook(spark, data_dir).attributes)
    return Datamart.scratch(spark).replace("gold/attribute_history", intervals)


def asof_join_any_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join customer versions to each loan row's snapshot date, without filtering by the calendar."""
    book = LoanBook(spark, data_dir)
    attributes, financials = (
        to_silver(source, book.raw(source)) for source in (ATTRIBUTES, FINANCIALS)
    )
    return customers.versions_by_loan_day(book.raw(LOANS), attributes, financials)


def asof_join_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join clickstream to each loan month, looking back up to three months before filling gaps with zeros."""
    book = LoanBook(spark, data_dir)
    clickstream_history = gold.clickstream_history(book.clickstream, max_age_months=3)
    return gold.zero_fill_clicks(book.look_up(clickstream_history))


def corrected_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode flags with trimmed loan types and an unknown-age band, marking differences from the standard encoding."""
    book = LoanBook(spark, data_dir)
    histories = gold.attribute_history(book.attributes), gold.financial_history(
        book.financials
    )
    return customers.corrected_encodings(gold.with_encodings(book.look_up(*histories)))


def ever_delinquent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each loan ever reached 30 days past due by its sixth month on book."""
    return repayment.ever_delinquent_labels(LoanBook(spark, data_dir).loans)


def loan_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backward-looking repayment features for every loan month."""
    return repayment.behaviour_features(LoanBook(spark, data_dir).loans)


def payment_based_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount and age of arrears for each loan month, using only the amounts due and paid."""
    return repayment.payment_based_arrears(LoanBook(spark, data_dir).loans)


def pre_loan_clickstream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the borrower's clickstream features over the six months before each loan's origination."""
    book = LoanBook(spark, data_dir)
    return borrowing.pre_loan_clickstream(book.loans, book.clickstream)


def prior_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the borrower's prior loan history at each loan's origination."""
    return borrowing.prior_loan_history(LoanBook(spark, data_dir).loans)


def customer_exposure_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total exposure, maximum days past due and debt service ratio per borrower and month."""
    book = LoanBook(spark, data_dir)
    return borrowing.monthly_exposure(book.loans, book.financials)
