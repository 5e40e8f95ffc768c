"""Erase former borrowers from a datamart once their retention period has ended."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from loanlake.corrections.merge import get_loaded_months
from loanlake.functions.labels import LabelDefinition
from loanlake.months import Calendar, parse_date
from loanlake.operators.columns import union_all
from loanlake.operators.dedup import keep_latest, filter_by_keys
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import build_labels, publish_features, publish_labels
from loanlake.plans.release import ReleaseGate
from loanlake.plans.silver import to_silver
from loanlake.plans.suppression import (
    erasures,
    partitions_with_erased,
    person,
    without_erased,
)
from loanlake.sources.catalog import LOANS, SOURCES, Source
from loanlake.sources.partitioned import PartitionedTable
from loanlake.workspace import run_concurrently, scratch_tables

log = logging.getLogger(__name__)

RETENTION_MONTHS = 12


def expired_borrowers(
    mart: Datamart, run_date: date, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Return each ``person`` whose loan rows, both raw and corrected, all predate the retention period."""
    tables = (
        table for table in (mart.bronze(LOANS), mart.silver(LOANS)) if table.columns()
    )
    loans = union_all(
        table.read().select("customer_id", "snapshot_date") for table in tables
    )
    customers = loans.groupBy("customer_id").agg(
        F.max("snapshot_date").alias("last_seen")
    )
    borrowers = (
        customers.groupBy(person().alias("person"))
        .agg(F.max("last_seen").alias("last_seen"))
        .dropna()
    )
    return borrowers.filter(
        col("last_seen") < add_months(lit(run_date), -retention_months)
    ).select("person")


def erase_expired(
    mart: Datamart, run_date: str | date, retention_months: int = RETENTION_MONTHS
) -> int:
    """Erase expired borrowers from every table and return the number of borrowers.

    Each layer ends up as if the sources had never contained their rows, so a previously dropped duplicate may replace
    an erased row. Unaffected months are not rewritten. Borrowers are added to the suppression list first, which
    prevents reruns from reloading them and lets the next run complete an interrupted erasure.
    """
    as_of_date = parse_date(run_date)
    if retention_months < 1:
        raise ValueError(
            f"the retention period must be at least one month, got {retention_months}"
        )
    erased_through = max([as_of_date, *get_loaded_months(mart)])
    with scratch_tables(mart.spark, "expired-borrowers") as scratch:
        expired_df = scratch.store(
            expired_borrowers(mart, as_of_date, retention_months)
        )
        if expired_count := expired_df.count():
            entries = expired_df.withColumns(
                {"erased_through": lit(erased_through), "run_date": lit(as_of_date)}
            )
            erasures(mart).upsert(
                entries, lambda df: keep_latest(df, ["person"], ["erased_through"])
            )
    log.info("%d borrowers have expired by %s", expired_count, as_of_date)

    # Compact first: superseded rows are hidden from readers but still exist in the data files.
    mart.compact()
    run_concurrently(
        mart.spark, partial(_remove_rows, mart), mart.tables("corrections")
    )
    run_concurrently(mart.spark, partial(_erase_source, mart), SOURCES)
    gate = ReleaseGate(mart)
    months = Calendar.of(
        [*partitions_with_erased(mart, mart.features()), *gate.withdrawn_by("erasure")]
    )
    with gate.rebuilding("erasure", months):
        # Rebuild features last, because the next run uses their rows to detect unfinished months.
        run_concurrently(
            mart.spark,
            partial(_rebuild_stale_labels, mart, months),
            mart.label_definitions(),
        )
        if months:
            publish_features(mart, months)
    other_gold_tables = [
        table for table in mart.tables("gold") if table.path != mart.features().path
    ]
    run_concurrently(
        mart.spark,
        partial(_remove_rows, mart),
        [*other_gold_tables, *mart.tables("lookups")],
    )
    return expired_count


def _remove_rows(mart: Datamart, table: PartitionedTable) -> None:
    date_column = (
        "snapshot_date" if "snapshot_date" in table.columns() else table.partition_by
    )
    if partitions := partitions_with_erased(mart, table, date_column):
        table.update(
            partitions, lambda df: without_erased(mart, df, date_column), as_stored=True
        )


def _erase_source(mart: Datamart, source: Source) -> None:
    """Erase rows from bronze and silver, refilling each deleted silver key from its top-ranked bronze row, if any."""
    bronze = mart.bronze(source)
    silver = mart.silver(source)
    _remove_rows(mart, bronze)
    months = partitions_with_erased(mart, silver)

    def apply_erasure(existing_df: DataFrame) -> DataFrame:
        retained_df = without_erased(mart, existing_df)
        if "customer_id" in source.key or not bronze.has_any(months):
            return retained_df
        deleted_df = filter_by_keys(existing_df, retained_df, source.key, "left_anti")
        return union_all(
            [
                retained_df,
                to_silver(
                    source, filter_by_keys(bronze.read(months), deleted_df, source.key)
                ),
            ]
        )

    if months:
        silver.update(months, apply_erasure)


def _rebuild_stale_labels(
    mart: Datamart, months: Calendar, definition: LabelDefinition
) -> None:
    """Rebuild any of ``months`` whose stored labels differ from those derived from the silver loans."""
    existing_df = mart.read_labels(definition).filter(months.contains())
    combined_df = existing_df.unionByName(
        build_labels(mart.silver(LOANS).read(months), definition)
    )
    if stale_months := months.present_in(
        combined_df.groupBy(*combined_df.columns).count().filter("count = 1")
    ):
        publish_labels(mart, stale_months, definition)
