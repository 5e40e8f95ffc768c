"""Window specifications over monthly loan or customer snapshots.

These are intended for silver tables, which have at most one row per key and month. Window partition size is
therefore bounded by the number of calendar dates, regardless of duplicates in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec

from loanlake.functions.dates import month_number

MONTH_INDEX = "_month"


def with_month_number(df: DataFrame) -> DataFrame:
    """Add the month index that ``timeline_window`` orders by. Consecutive months differ by 1."""
    return df.withColumn(MONTH_INDEX, month_number("snapshot_date"))


def prepare_loan_months(loans: DataFrame) -> DataFrame:
    """Drop silver rows with a null ``loan_id`` and add the month index for ``timeline_window``."""
    return with_month_number(loans.filter("loan_id IS NOT NULL"))


def timeline_window(*keys: str) -> WindowSpec:
    """Return a per-key window ordered by month. Aggregates cover the current month and all earlier ones."""
    return Window.partitionBy(*keys).orderBy(MONTH_INDEX)


def trailing_months_window(window: WindowSpec, num_months: int) -> WindowSpec:
    """Limit the frame to the last ``num_months`` calendar months, including the current one. Gaps do not extend it."""
    return window.rangeBetween(1 - num_months, 0)
