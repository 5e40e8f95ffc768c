"""Queries that replay raw tables through each streaming job, with a restart midway, and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.corrections.queries import build_released_datamart
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import with_feature_arrays
from loanlake.plans.loading import store_silver
from loanlake.sources.catalog import (
    ATTRIBUTES,
    BRANCH_UPLOADS,
    CLICKSTREAM,
    FINANCIALS,
    FINANCIALS_CORRECTIONS,
    LOAN_CORRECTIONS,
    LOANS,
)
from loanlake.streaming import deliveries, layers, lookups
from loanlake.streaming.runner import replay_tables
from loanlake.uploads.landing import UploadLanding


def stream_silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver loans table from a stream of raw rows, deduplicating across batches."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables(
        [book.raw(LOANS)],
        lambda loans: layers.silver_job(mart, LOANS, loans, book.calendar),
    )
    return mart.silver(LOANS).read()


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labels as loan rows arrive, and update them when a conflicting row arrives later."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables(
        [book.raw(LOANS)],
        lambda loans: layers.gold_job(mart, loans, book.calendar, features=False),
    )
    return mart.read_labels(book.definition)


def stream_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from stored customer history as loan rows arrive."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book, [CLICKSTREAM, ATTRIBUTES, FINANCIALS])
    replay_tables(
        [book.raw(LOANS)],
        lambda loans: layers.gold_job(mart, loans, book.calendar, labels=[]),
    )
    return with_feature_arrays(mart.features().read())


def stream_loan_clickstream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan month to that month's clickstream, regardless of arrival order."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    tables = [book.raw(LOANS), book.raw(CLICKSTREAM)]
    replay_tables(
        tables,
        lambda loans, clicks: layers.clickstream_join_job(
            mart, loans, clicks, book.calendar
        ),
    )
    return layers.get_loan_clickstream_table(mart).read()


def stream_latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest financial record from a stream of out-of-order versions."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables(
        [book.raw(FINANCIALS)],
        lambda financials: lookups.latest_financials_job(mart, financials),
    )
    return lookups.read_latest_financials(mart)


def stream_delinquency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the first time each loan reaches 30, 60 and 90 days past due."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables([book.raw(LOANS)], lambda loans: lookups.alert_job(mart, loans))
    return lookups.read_alerts(mart)


def stream_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of corrections into the silver loans table and return the result."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book, [LOANS])
    corrections = book.table(LOAN_CORRECTIONS)
    replay_tables(
        [corrections],
        lambda stream: deliveries.corrections_job(mart, LOANS, stream, book.calendar),
    )
    return mart.silver(LOANS).read()


def stream_correction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct loan corrections received in each seven-day window."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables(
        [book.table(LOAN_CORRECTIONS)],
        lambda corrections: deliveries.correction_volume_job(mart, corrections),
    )
    return deliveries.read_correction_volume(mart, days=7)


def stream_upload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads into the landing zone and summarize the latest delivery of each file."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    replay_tables(
        [book.table(BRANCH_UPLOADS)],
        lambda uploads: deliveries.upload_job(mart, uploads),
    )
    return UploadLanding(mart).current()
