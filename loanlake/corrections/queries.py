"""Queries that run each correction job on a scratch datamart built from a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from loanlake.corrections.late_rows import (
    find_late_rows,
    load_loan_months,
    rerun_late_months,
)
from loanlake.corrections.merge import merge_corrections
from loanlake.functions.dates import utc_date
from loanlake.functions.encodings import LOAN_KINDS, loan_type_column
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.operators.columns import select_columns, union_all
from loanlake.plans.book import LoanBook
from loanlake.plans.counts import count_by_month
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import (
    FINANCIAL_COLUMNS,
    ROW_IDS,
    publish_features,
    publish_labels,
    with_feature_arrays,
)
from loanlake.plans.loading import store_gold, store_silver
from loanlake.plans.release import ReleaseGate
from loanlake.plans.training import read_training_set
from loanlake.sources.catalog import FINANCIALS_CORRECTIONS, LOAN_CORRECTIONS, LOANS
from loanlake.workspace import materialize, run_concurrently

LABEL_60_DPD = LabelDefinition(dpd=60, mob=6)
MID_YEAR = date(2024, 7, 1)


def late_rows_month_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess only the months with late-arriving loan rows, and return the resulting row counts per month."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    exported = book.raw(LOANS)
    calendar = book.calendar
    load_loan_months(mart, exported, calendar)
    late_rows = materialize(
        find_late_rows(exported, book.table(LOAN_CORRECTIONS), calendar), "late-rows"
    )
    rerun_months = rerun_late_months(mart, exported, late_rows, calendar)

    labels = mart.read_labels(book.definition)
    tables = {
        "bronze_rows": mart.bronze(LOANS).read(),
        "silver_rows": mart.silver(LOANS).read(),
        "label_rows": labels,
        "defaults": labels.filter("label = 1"),
    }
    counts = count_by_month(spark, {"late_rows": late_rows, **tables}, calendar)
    monthly_counts = (
        counts.groupBy("snapshot_date")
        .pivot("table_name", ["late_rows", *tables])
        .agg(F.sum("row_count"))
    )
    return monthly_counts.select(
        "snapshot_date", "late_rows", rerun_months.contains().alias("rerun"), *tables
    )


def loan_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver loans after merging late-arriving, restated and voided rows."""
    book = LoanBook(spark, data_dir)
    mart = store_silver(book, [LOANS])
    merge_corrections(mart, LOANS, book.table(LOAN_CORRECTIONS), book.calendar)
    return mart.silver(LOANS).read()


def build_released_datamart(book: LoanBook) -> Datamart:
    """Build a scratch datamart with labels at 30 and 60 days past due, and run release checks on its months."""
    mart = store_gold(book)
    publish_labels(mart, book.calendar, LABEL_60_DPD)
    ReleaseGate(mart).check(book.calendar)
    return mart
