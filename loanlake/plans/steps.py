"""Debugging queries that run each pipeline step on full tables and show its input next to its output.

The layer jobs combine these steps into one query plan. Use these queries to trace an unexpected stored value
to the rule that produced it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from loanlake.functions import cleaning, dates, encodings, ratios
from loanlake.functions.labels import DEFAULT_LABEL
from loanlake.operators.columns import conform_to_schema, select_columns
from loanlake.operators.dedup import keep_latest, keep_smallest
from loanlake.plans import gold, silver
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.loading import export_sources, store_silver
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, Source
from loanlake.sources.csv import read_csv
from loanlake.sources.partitioned import PartitionedTable
from loanlake.workspace import make_scratch_path


def _read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return LoanBook(spark, data_dir).raw(source)


def _select_with_outputs(
    df: DataFrame, source: Source, input_column: str, **outputs: Column
) -> DataFrame:
    return df.select(*source.key, input_column).withColumns(outputs)


def _select_loan_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return select_columns(
        silver.clean_loans(_read_raw(spark, data_dir, LOANS)), [*LOANS.key, *columns]
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan CSV using its header, inferring the narrowest type for each column."""
    (source_file,) = export_sources(LoanBook(spark, data_dir), [LOANS])
    return read_csv(spark, source_file.path, source_file.multiline, infer_types=True)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the backfill date spine: each month start in the loan source's range, with its row count."""
    daily_counts = _read_raw(spark, data_dir, LOANS).groupBy("snapshot_date").count()
    bounds = daily_counts.agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
    )
    spine = bounds.select(
        explode(dates.month_starts(col("first"), col("last"))).alias("snapshot_date")
    )
    return spine.join(daily_counts, "snapshot_date", "left").selectExpr(
        "snapshot_date", "coalesce(count, 0) AS loan_rows"
    )


def _round_trip_by_month(book: LoanBook, df: DataFrame, file_format: str) -> DataFrame:
    table = PartitionedTable(
        book.spark, make_scratch_path(book.spark, "snapshots"), file_format=file_format
    )
    table.overwrite(df, book.calendar)
    return table.read()


def csv_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver attributes as CSV partitioned by month and read them back."""
    book = LoanBook(spark, data_dir)
    return _round_trip_by_month(book, book.attributes, "csv")


def parquet_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar's raw loan rows as Parquet partitioned by month and read them back."""
    book = LoanBook(spark, data_dir)
    return _round_trip_by_month(book, book.raw(LOANS), "parquet")


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest partition of the stored silver loans without listing files in other partitions."""
    book = LoanBook(spark, data_dir)
    return store_silver(book, [LOANS]).silver(LOANS).read([book.calendar.last])


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver financials in 12-month batches and read back the full history."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    for year in book.calendar.chunks(12):
        silver.write_silver(mart, FINANCIALS, book.raw(FINANCIALS), year)
    return mart.silver(FINANCIALS).read()


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw loan rows whose snapshot date exactly matches a calendar date."""
    return LoanBook(spark, data_dir).landed(LOANS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw loan rows to the silver column order and types, without filling nulls."""
    return conform_to_schema(
        _read_raw(spark, data_dir, LOANS), silver.silver_types(LOANS)
    )


def prefix_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ``fe_`` columns of the raw clickstream to float."""
    return silver.clean_clickstream(_read_raw(spark, data_dir, CLICKSTREAM))


def null_outside_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range-checked columns of the raw financials, with out-of-range values set to null."""
    checked_columns = [
        name for name, rule in silver.FINANCIAL_RULES.items() if rule.low is not None
    ]
    return select_columns(
        silver.clean_financials(_read_raw(spark, data_dir, FINANCIALS)),
        [*FINANCIALS.key, *checked_columns],
    )


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw loan rows and fill null or NaN numeric values with 0."""
    return silver.cast_loans(_read_raw(spark, data_dir, LOANS))


def default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each customer's list of other loans, defaulting to ``Unknown`` when missing."""
    df = conform_to_schema(_read_raw(spark, data_dir, FINANCIALS), FINANCIALS.columns)
    return _select_with_outputs(
        df,
        FINANCIALS,
        "type_of_loan",
        cleaned=cleaning.trim_or_unknown(col("type_of_loan")),
    )


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace everything except ASCII letters and whitespace in ``occupation`` with spaces."""
    df = _read_raw(spark, data_dir, ATTRIBUTES)
    return _select_with_outputs(
        df, ATTRIBUTES, "occupation", scrubbed=cleaning.clean_text(col("occupation"))
    )


def blank_to_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``payment_behaviour`` and replace blank results with ``Unknown``."""
    df = conform_to_schema(_read_raw(spark, data_dir, FINANCIALS), FINANCIALS.columns)
    cleaned = cleaning.blank_to_unknown(cleaning.clean_text(col("payment_behaviour")))
    return _select_with_outputs(df, FINANCIALS, "payment_behaviour", cleaned=cleaned)


def _parse_financial_column(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    parsed = silver.FINANCIAL_RULES[column_name].read(col(column_name))
    return _select_with_outputs(
        _read_raw(spark, data_dir, FINANCIALS), FINANCIALS, column_name, parsed=parsed
    )


def parse_decimal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``annual_income`` from its digits and dots, without applying the range check."""
    return _parse_financial_column(spark, data_dir, "annual_income")


def parse_integer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``num_of_loan`` after stripping non-digit characters."""
    return _parse_financial_column(spark, data_dir, "num_of_loan")


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months on book for each raw loan row, using the instalment number rather than a date difference."""
    return _select_loan_columns(spark, data_dir, "installment_num", "mob")


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrears of each raw loan row as a whole number of instalments."""
    return _select_loan_columns(
        spark, data_dir, "overdue_amt", "due_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due date of the earliest missed instalment for each raw loan row."""
    return _select_loan_columns(
        spark, data_dir, "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days past due for each raw loan row."""
    return _select_loan_columns(
        spark, data_dir, "overdue_amt", "first_missed_date", "dpd"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw loans by loan and date, keeping the smallest row and counting source rows per key."""
    return keep_smallest(
        _read_raw(spark, data_dir, LOANS), LOANS.key, count_as="source_rows"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each loan."""
    return keep_latest(LoanBook(spark, data_dir).loans, ["loan_id"], ["snapshot_date"])


def asof_join_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the silver loans to the customer attribute history."""
    book = LoanBook(spark, data_dir)
    return book.look_up(gold.attribute_history(book.attributes))


def asof_join_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the silver loans to the customer financial history."""
    book = LoanBook(spark, data_dir)
    return book.look_up(gold.financial_history(book.financials))


def left_join_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the silver loans to the clickstream on customer and exact month, leaving nulls where unmatched."""
    book = LoanBook(spark, data_dir)
    return book.look_up(gold.clickstream_history(book.clickstream))


def fill_feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the silver loans to the clickstream and fill unmatched, null or NaN features with 0."""
    return gold.zero_fill_clicks(left_join_clickstream(spark, data_dir))


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined columns in feature store order, before derived features are added."""
    return LoanBook(spark, data_dir).with_customer_data()


def split_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``type_of_loan`` into untrimmed tokens for each silver financial record."""
    tokens = encodings.split_loan_types(col("type_of_loan"))
    return _select_with_outputs(
        LoanBook(spark, data_dir).financials, FINANCIALS, "type_of_loan", pieces=tokens
    )


def multi_hot_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the loan types of each silver financial record."""
    return gold.with_loan_type_flags(
        select_columns(
            LoanBook(spark, data_dir).financials, [*FINANCIALS.key, "type_of_loan"]
        )
    )


def age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age band to each silver attribute record."""
    band = encodings.AgeBands().band(col("age"))
    return _select_with_outputs(
        LoanBook(spark, data_dir).attributes, ATTRIBUTES, "age", age_band=band
    )


def one_hot_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the age band of each silver attribute record."""
    return gold.with_age_flags(
        select_columns(LoanBook(spark, data_dir).attributes, [*ATTRIBUTES.key, "age"])
    )


def _select_ratio_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return select_columns(
        gold.with_ratios(LoanBook(spark, data_dir).loans), [*LOANS.key, *columns]
    )


def guarded_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four repayment ratios for each silver loan row."""
    return _select_ratio_columns(
        spark, data_dir, "pay_ratio", "bal_ratio", "ovd_ratio", "late_per_miss"
    )


def scheduled_cum_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative scheduled payments for each silver loan row."""
    return _select_ratio_columns(
        spark, data_dir, "installment_num", "due_amt", "cum_paid"
    )


def pairwise_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 25 pairwise products of the five repayment features for each silver loan row."""
    ratios_df = _select_ratio_columns(spark, data_dir, *gold.RATIO_COLUMNS)
    return ratios_df.withColumns(ratios.pairwise_products(gold.RATIO_COLUMNS))


def mob_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver loans to the month on book at which the label is observed."""
    return LoanBook(spark, data_dir).loans.filter(DEFAULT_LABEL.observed())


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label for every silver loan row, regardless of month on book."""
    return _select_with_outputs(
        LoanBook(spark, data_dir).loans,
        LOANS,
        "dpd",
        label=DEFAULT_LABEL.label(col("dpd")),
    )


def label_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels and defaults by label definition and month."""
    by_month = LoanBook(spark, data_dir).labels().groupBy("label_def", "snapshot_date")
    return by_month.agg(count("*").alias("labels"), F.sum("label").alias("defaults"))
