"""Queries that run a layer job on a directory of raw tables and read the result from a new scratch datamart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar
from loanlake.plans.backfill import backfill, build_tables, run_month, read_tables
from loanlake.plans.book import LoanBook
from loanlake.plans.bronze import land, ingest_csv
from loanlake.plans.counts import count_by_month
from loanlake.plans.datamart import Datamart
from loanlake.plans.discovery import discover_and_load
from loanlake.plans.erasure import erase_expired
from loanlake.plans.gold import publish_features, publish_labels, with_feature_arrays
from loanlake.plans.loading import (
    export_files,
    export_sources,
    store_gold,
    store_silver,
)
from loanlake.plans.release import ReleaseGate
from loanlake.plans.silver import publish_silver
from loanlake.plans.training import log_training_set, preview, read_training_set
from loanlake.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    SOURCES,
    Source,
)
from loanlake.workspace import materialize, run_concurrently, make_scratch_path


def _build_bronze(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    (csv_source,) = export_sources(book, [source])
    ingest_csv(mart, csv_source, book.calendar)
    return mart.bronze(source).read()


def bronze_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loan file into monthly partitions, preserving its raw values."""
    return _build_bronze(spark, data_dir, LOANS)


def bronze_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the clickstream file into monthly partitions, with any number of feature columns."""
    return _build_bronze(spark, data_dir, CLICKSTREAM)


def bronze_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the attribute file into monthly partitions, preserving quotes and line breaks in free text."""
    return _build_bronze(spark, data_dir, ATTRIBUTES)


def bronze_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the financials file into monthly partitions, preserving malformed numbers verbatim."""
    return _build_bronze(spark, data_dir, FINANCIALS)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four files concurrently and return row counts per table and month."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    run_concurrently(
        spark,
        lambda csv_source: ingest_csv(mart, csv_source, book.calendar),
        export_sources(book),
    )
    bronze_tables = {
        f"bronze_{source.name}": mart.bronze(source).read() for source in SOURCES
    }
    return count_by_month(spark, bronze_tables, book.calendar)


def _build_silver(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    land(mart, source, book.raw(source), book.calendar)
    publish_silver(mart, source, book.calendar)
    return mart.silver(source).read()


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per loan and month, with months on book and days past due."""
    return _build_silver(spark, data_dir, LOANS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and month, with every ``fe_`` column cast to float."""
    return _build_silver(spark, data_dir, CLICKSTREAM)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and month, with a validated age and a cleaned occupation."""
    return _build_silver(spark, data_dir, ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and month, with ten parsed and range-checked financial fields."""
    return _build_silver(spark, data_dir, FINANCIALS)


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan month with point-in-time customer data, encodings, ratios and ratio products."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book)
    publish_features(mart, book.calendar)
    return with_feature_arrays(mart.features().read())


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan by whether it is at least 30 days past due in its sixth month on book."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book, [LOANS])
    publish_labels(mart, book.calendar, DEFAULT_LABEL)
    return mart.read_labels(DEFAULT_LABEL)


def label_store_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three label definitions in one store, then rebuild the first, which overwrites only its own rows."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book, [LOANS])
    definitions = [
        DEFAULT_LABEL,
        LabelDefinition(dpd=60, mob=6),
        LabelDefinition(dpd=90, mob=12),
    ]
    run_concurrently(
        spark,
        lambda definition: publish_labels(mart, book.calendar, definition),
        definitions,
    )
    publish_labels(mart, book.calendar, DEFAULT_LABEL)
    return mart.read_labels()


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored features to the stored labels with the same snapshot date."""
    mart = store_gold(LoanBook(spark, data_dir))
    log_training_set(mart)
    return with_feature_arrays(read_training_set(mart))


def origination_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leakage-free training set with features at origination and labels from six months later."""
    return LoanBook(spark, data_dir).origination_set()


def full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all ten tables from the four CSV files and return row counts per table and month."""
    return backfill(
        spark,
        export_files(LoanBook(spark, data_dir)),
        make_scratch_path(spark, "datamart"),
    )


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earlier months, then load the last month incrementally and return its training rows."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    sources = export_files(book)
    *prior_months, latest_month = book.calendar
    build_tables(mart, sources, Calendar.of(prior_months))
    return with_feature_arrays(run_month(spark, sources, mart.root, latest_month))


def source_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four files using schema inference and report each column's type and missing value counts."""
    paths = {
        csv_source.source: csv_source.path
        for csv_source in export_files(LoanBook(spark, data_dir))
    }
    return discover_and_load(spark, paths, make_scratch_path(spark, "datamart"))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months pass validation and are published, and which are held because of bad source data."""
    book = LoanBook(spark, data_dir)
    gate = ReleaseGate(store_silver(book))
    gate.build(book.calendar)
    return gate.report()


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table and month before erasing former borrowers, after erasure, and after rerunning a month."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    sources = export_sources(book)
    join_keys = ["table_name", "snapshot_date"]

    def snapshot_row_counts(alias: str) -> DataFrame:
        counts = count_by_month(
            spark, read_tables(mart, book.calendar, book.definition), book.calendar
        )
        return materialize(
            counts.select(*join_keys, col("row_count").alias(alias)), "row-counts"
        )

    build_tables(mart, sources, book.calendar)
    counts_before = snapshot_row_counts("rows_before")
    erase_expired(mart, book.calendar.last, retention_months=12)
    counts_after = snapshot_row_counts("rows_after")
    run_month(spark, sources, mart.root, "2023-06-01")
    return counts_before.join(counts_after, join_keys).join(
        snapshot_row_counts("rows_after_rerun"), join_keys
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three rows from each silver table and five from the training set, for spot checks after a run."""
    book = LoanBook(spark, data_dir)
    silver = {f"silver_{source.name}": (book.silver(source), 3) for source in SOURCES}
    return preview({**silver, "training_set": (book.training_set(), 5)})
