"""Streaming ingestion of corrections and uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    sequence,
    struct,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from loanlake.corrections.amend import amend_datamart
from loanlake.functions.dates import utc_date
from loanlake.months import Calendar
from loanlake.operators.columns import union_all
from loanlake.plans.datamart import Datamart
from loanlake.sources.catalog import FINANCIALS, LOANS, Source
from loanlake.streaming.runner import build_foreach_batch_writer
from loanlake.uploads.landing import UploadLanding

_SEEN_CORRECTIONS_TABLE = "monitoring/corrections_seen"
_DAILY_COUNTS_TABLE = "monitoring/corrections_per_day"
_MONTH_COLUMN = "received_month"


def upload_job(mart: Datamart, uploads: DataFrame) -> DataStreamWriter:
    """Land each file once. A resent file replaces its earlier version, regardless of arrival order."""
    return build_foreach_batch_writer(
        mart, "uploads", uploads, UploadLanding(mart).land
    )


def corrections_job(
    mart: Datamart, source: Source, corrections: DataFrame, calendar: Calendar
) -> DataStreamWriter:
    """Merge one source's corrections into silver and downstream tables, tolerating duplicate and out-of-order rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        amend_datamart(mart, {source: batch_df}, calendar)

    return build_foreach_batch_writer(
        mart, f"corrections_{source.name}", corrections, process_batch
    )


def all_corrections_job(
    mart: Datamart,
    loans: DataFrame,
    financials: DataFrame,
    calendar: Calendar | None = None,
) -> DataStreamWriter:
    """Like ``corrections_job``, for loans and financials. They share one query because both write to the feature store.

    Without a ``calendar``, a batch applies to the months that are loaded when it arrives.
    """
    streams = {LOANS: loans, FINANCIALS: financials}
    tagged_stream = union_all(
        stream.select(struct("*").alias(source.name))
        for source, stream in streams.items()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        corrections_by_source = {
            source: batch_df.filter(col(source.name).isNotNull()).select(
                f"{source.name}.*"
            )
            for source in streams
        }
        amend_datamart(mart, corrections_by_source, calendar)

    return build_foreach_batch_writer(mart, "corrections", tagged_stream, process_batch)


def correction_volume_job(mart: Datamart, corrections: DataFrame) -> DataStreamWriter:
    """Maintain counts of the distinct corrections received on each UTC day.

    Redeliveries have the same ``received_at``, so deduplication only needs that month's IDs.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        received_df = batch_df.select(
            "correction_id",
            "is_void",
            "snapshot_date",
            utc_date("received_at").alias("day"),
        )
        seen_table = mart.table(_SEEN_CORRECTIONS_TABLE, _MONTH_COLUMN)
        months = seen_table.upsert(
            received_df.withColumn(_MONTH_COLUMN, trunc("day", "month")),
            lambda df: df.distinct(),
        )
        daily_counts = (
            seen_table.read(months)
            .groupBy(_MONTH_COLUMN, "day")
            .agg(
                count("*").alias("corrections"),
                count_if("is_void").alias("voids"),
                F.min("snapshot_date").alias("oldest_snapshot"),
            )
        )
        mart.table(_DAILY_COUNTS_TABLE, _MONTH_COLUMN).overwrite(daily_counts, months)

    return build_foreach_batch_writer(
        mart, "correction_volume", corrections, process_batch
    )


def read_correction_volume(mart: Datamart, days: int = 7) -> DataFrame:
    """Aggregate the daily counts over sliding windows of length ``days``, one starting at every UTC midnight."""
    window_starts = explode(sequence(date_sub("day", days - 1), "day"))
    return (
        mart.table(_DAILY_COUNTS_TABLE, _MONTH_COLUMN)
        .read()
        .withColumn("period_start", window_starts)
        .groupBy("period_start")
        .agg(
            F.sum("corrections").alias("corrections"),
            F.sum("voids").alias("voids"),
            F.min("oldest_snapshot").alias("oldest_snapshot"),
        )
    )
