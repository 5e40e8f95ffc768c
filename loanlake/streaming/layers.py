"""Incrementally update the silver and gold tables from streams of raw rows.

A micro-batch writes amendments for its own keys only, leaving the base files untouched. Monthly partitions are
rewritten only when the batch is large relative to them, such as when processing a backlog.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from loanlake.corrections.merge import winning_corrections_table
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar
from loanlake.operators.columns import conform_to_schema, select_columns, union_all
from loanlake.operators.dedup import keep_smallest, deduplicate_sparse, filter_by_keys
from loanlake.plans import gold
from loanlake.plans.datamart import Datamart
from loanlake.plans.release import ReleaseGate
from loanlake.plans.silver import CLEANERS
from loanlake.plans.suppression import without_erased
from loanlake.sources.catalog import CLICKSTREAM, LOANS, Source
from loanlake.sources.partitioned import DELETE_MARKER, PartitionedTable
from loanlake.streaming.runner import build_foreach_batch_writer
from loanlake.workspace import run_concurrently, scratch_tables


def upsert_silver(
    mart: Datamart, source: Source, raw: DataFrame, calendar: Calendar
) -> Calendar:
    """Clean raw rows, upsert them into a silver table and return the affected months.

    Deduplication keeps the smallest row per key. Incoming rows for corrected keys or erased customers are dropped.
    """
    silver_table = mart.silver(source)
    corrections_table = winning_corrections_table(mart, source)
    cleaned_df = without_erased(mart, CLEANERS[source](raw.filter(calendar.contains())))
    if corrections_table.has_any(calendar):
        cleaned_df = filter_by_keys(
            cleaned_df,
            corrections_table.read(calendar.present_in(cleaned_df)),
            source.key,
            "left_anti",
        )
    merge_fn, bulk_merge_fn = (
        partial(dedup_fn, keys=source.key)
        for dedup_fn in (keep_smallest, deduplicate_sparse)
    )
    return Calendar.of(
        silver_table.upsert_keys(cleaned_df, source.key, merge_fn, bulk_merge_fn)
    )


def silver_job(
    mart: Datamart, source: Source, stream: DataFrame, calendar: Calendar
) -> DataStreamWriter:
    """Upsert each micro-batch into the source's silver table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_silver(mart, source, batch_df, calendar)

    return build_foreach_batch_writer(
        mart, f"silver_{source.name}", stream, process_batch
    )


def gold_job(
    mart: Datamart,
    loans: DataFrame,
    calendar: Calendar,
    *,
    labels: Sequence[LabelDefinition] = (DEFAULT_LABEL,),
    features: bool = True,
) -> DataStreamWriter:
    """Incrementally update the silver loans, the labels for each definition and the feature store.

    A row at any month on book can replace a key's current row and retract its label, so all rows are retained.
    Features require the stored silver customer tables. Lookups are point-in-time as of each row's date, so
    future data never leaks into a late row. A small batch only looks up its own keys.
    """

    def rebuild_gold(months: Calendar) -> None:
        if features:
            gold.publish_features(mart, months)
        for definition in labels:
            gold.publish_labels(mart, months, definition)

    def upsert_gold(batch_df: DataFrame, months: Calendar) -> None:
        with scratch_tables(mart.spark, "batch-loans") as scratch:
            changed_loans = filter_by_keys(
                mart.silver(LOANS).read(months), _keys(batch_df, LOANS), LOANS.key
            )
            changed_loans = scratch.store(
                select_columns(changed_loans, gold.LOAN_COLUMNS)
            ).withColumn(DELETE_MARKER, lit(False))
            if features:
                gold.upsert_features(mart, changed_loans, months)
            for definition in labels:
                gold.upsert_labels(mart, changed_loans, months, definition)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        months = upsert_silver(mart, LOANS, batch_df, calendar)
        with ReleaseGate(mart).rebuilding("stream", months):
            # Check after the upsert so that a replayed batch takes the same branch.
            if mart.silver(LOANS).is_bulk(
                batch_df.filter(months.contains()).count(), months
            ):
                rebuild_gold(months)
            else:
                upsert_gold(batch_df, months)

    return build_foreach_batch_writer(mart, "gold", loans, process_batch)


def _keys(raw: DataFrame, source: Source) -> DataFrame:
    return conform_to_schema(raw, {name: source.columns[name] for name in source.key})


def get_loan_clickstream_table(mart: Datamart) -> PartitionedTable:
    """Return the output table of ``clickstream_join_job``."""
    return mart.table("gold/loan_clickstream", gather=False)


def clickstream_join_job(
    mart: Datamart, loans: DataFrame, clickstream: DataFrame, calendar: Calendar
) -> DataStreamWriter:
    """Join the two streams on customer and month, regardless of which side arrives first.

    Spark's stream-stream outer join requires a watermark and cannot retract emitted rows. Instead, both
    streams share one query, each side is upserted into its silver table, and the affected loans are rejoined.
    """
    streams = {LOANS: loans, CLICKSTREAM: clickstream}
    tagged_streams = [
        stream.select(struct("*").alias(source.name))
        for source, stream in streams.items()
    ]

    def join_clickstream(loans_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
        joined_df = gold.look_up(loans_df, gold.clickstream_history(clicks_df))
        flagged_df = joined_df.withColumn(
            "clickstream_date", col("clickstream_date").isNotNull()
        )
        return gold.zero_fill_clicks(
            flagged_df.withColumnRenamed("clickstream_date", "has_clickstream")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        def upsert_source(source: Source) -> Calendar:
            return upsert_silver(
                mart, source, batch_df.select(f"{source.name}.*"), calendar
            )

        months = Calendar.of(
            month
            for source_months in run_concurrently(mart.spark, upsert_source, streams)
            for month in source_months
        )
        loans_df = mart.silver(LOANS).read(months).select(*gold.ROW_IDS, "dpd")
        clicks_df = mart.silver(CLICKSTREAM).read(months)
        target_table = get_loan_clickstream_table(mart)
        batch_row_count = sum(
            batch_df.select(f"{source.name}.*").filter(months.contains()).count()
            for source in streams
        )
        if mart.silver(LOANS).is_bulk(batch_row_count, months):
            target_table.overwrite(join_clickstream(loans_df, clicks_df), months)
            return
        affected_loans = union_all(
            filter_by_keys(
                loans_df, _keys(batch_df.select(f"{source.name}.*"), source), source.key
            )
            for source in streams
        )
        with scratch_tables(mart.spark, "batch-loans") as scratch:
            changed_loans = scratch.store(affected_loans.distinct())
            target_table.amend(
                join_clickstream(
                    changed_loans,
                    filter_by_keys(clicks_df, changed_loans, CLICKSTREAM.key),
                ),
                LOANS.key,
                months,
            )

    return build_foreach_batch_writer(
        mart,
        "loan_clickstream",
        tagged_streams[0].unionByName(tagged_streams[1], allowMissingColumns=True),
        process_batch,
    )
