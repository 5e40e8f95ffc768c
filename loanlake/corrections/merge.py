"""Merge corrections into a stored silver table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from loanlake.functions.cleaning import has_text
from loanlake.months import Calendar
from loanlake.operators.columns import conform_to_schema, union_all
from loanlake.operators.dedup import keep_latest, filter_by_keys
from loanlake.operators.sieve import KeyBloomFilter
from loanlake.plans.datamart import Datamart
from loanlake.plans.ledger import CommitLog
from loanlake.plans.silver import CLEANERS
from loanlake.plans.suppression import without_erased
from loanlake.sources.catalog import LOANS, SOURCES, Source
from loanlake.sources.partitioned import DELETE_MARKER, PartitionedTable

log = logging.getLogger(__name__)

# For each key, the most recently received correction takes precedence. Ties are broken by the highest id.
RECEIPT_ORDER = ("received_at", "correction_id")


def winning_corrections_table(mart: Datamart, source: Source) -> PartitionedTable:
    """Return the table that stores the latest raw correction for each key.

    Voided rows are kept as tombstones so that an out-of-order older correction cannot restore a deleted row.
    """
    return mart.table(f"corrections/{source.name}")


def build_corrected_key_filter(
    mart: Datamart, source: Source, months: Calendar, key: Sequence[str]
) -> KeyBloomFilter:
    """Build a Bloom filter of the ``key`` values that have a correction in ``months``, including deletes."""
    latest_corrections = winning_corrections_table(mart, source).read(months)
    return KeyBloomFilter.of(
        conform_to_schema(
            latest_corrections, {name: source.columns[name] for name in key}
        ),
        key,
    )


def get_loaded_months(mart: Datamart) -> Calendar:
    """Return all months loaded into the datamart, including those in which a source had no rows."""
    partition_months = (
        month for source in SOURCES for month in mart.silver(source).partitions()
    )
    return Calendar.of(
        [*partition_months, *CommitLog(mart).months(f"silver_{LOANS.name}")]
    )


def count_ignored(
    source: Source, corrections: DataFrame, calendar: Calendar
) -> dict[str, int]:
    """Log and return the number of corrections that a merge ignores, by reason."""
    has_id = coalesce(has_text(col(source.id_column)), lit(False))
    reasons = {
        "without an id": ~has_id,
        "on a day that is not loaded": has_id & ~calendar.contains(),
    }
    ignored_counts = dict(
        zip(reasons, corrections.agg(*map(count_if, reasons.values())).first())
    )
    for reason, count in ignored_counts.items():
        if count:
            log.warning("%d %s corrections %s are ignored", count, source.name, reason)
    return ignored_counts


def filter_valid_corrections(
    mart: Datamart, source: Source, corrections: DataFrame, calendar: Calendar
) -> DataFrame:
    """Keep corrections with an id and a date in ``calendar``, except erased customers'. Add ``is_void`` if missing."""
    valid = without_erased(
        mart, corrections.filter(calendar.contains() & has_text(col(source.id_column)))
    )
    return (
        valid if "is_void" in valid.columns else valid.withColumn("is_void", lit(False))
    )


def find_months_with_updates(
    table: PartitionedTable, incoming: DataFrame, key: Sequence[str], calendar: Calendar
) -> Calendar:
    """Return the months in which an ``incoming`` correction is newer than every row in ``table`` for its ``key``."""
    months = calendar.present_in(incoming)
    sort_key = struct(*RECEIPT_ORDER)
    if not table.has_any(months):
        return months
    versions = incoming.select(*key, sort_key.alias("offered")), table.read(
        months
    ).select(*key, sort_key.alias("stored"))
    latest = (
        union_all(versions)
        .groupBy(*key)
        .agg(F.max("offered").alias("offered"), F.max("stored").alias("stored"))
    )
    return months.present_in(latest.filter("stored IS NULL OR offered > stored"))


def merge_corrections(
    mart: Datamart, source: Source, corrections: DataFrame, calendar: Calendar
) -> Calendar:
    """Apply ``corrections`` to silver as inserts, updates and deletes, and return the rewritten months.

    A correction is a full source row plus ``correction_id``, ``received_at`` and optionally ``is_void``.
    Corrections without an id or outside ``calendar`` are ignored. The result does not depend on how corrections are
    ordered, duplicated or batched. In silver, ``correction_id`` is set on corrected rows and is
    null on all others.
    """
    valid = filter_valid_corrections(mart, source, corrections, calendar)
    latest_table = winning_corrections_table(mart, source)
    months = Calendar.of(
        latest_table.upsert(
            valid, lambda df: keep_latest(df, source.key, RECEIPT_ORDER)
        )
    )
    _apply_winning_corrections(mart, source, months)
    return months


def amend_corrections(
    mart: Datamart, source: Source, corrections: DataFrame, calendar: Calendar
) -> DataFrame:
    """Merge a small batch like ``merge_corrections``, but write only the rows for the keys in the batch.

    Returns the current silver rows for those keys, along with deleted rows flagged by ``DELETE_MARKER``.
    """
    valid = filter_valid_corrections(mart, source, corrections, calendar)
    latest_table = winning_corrections_table(mart, source)
    months = latest_table.upsert_keys(
        valid, source.key, lambda df: keep_latest(df, source.key, RECEIPT_ORDER)
    )
    restated = CLEANERS[source](
        filter_by_keys(latest_table.read(months), valid, source.key),
        carry=["correction_id", "is_void"],
    )
    restated = restated.withColumnRenamed("is_void", DELETE_MARKER)
    mart.silver(source).amend(restated, source.key, months)
    return restated


def restore_corrections(mart: Datamart, source: Source, months: Calendar) -> None:
    """Reapply stored corrections after silver partitions have been rebuilt from the uncorrected source."""
    stored_months = Calendar.of(winning_corrections_table(mart, source).partitions())
    if corrected_months := stored_months & months:
        _apply_winning_corrections(mart, source, corrected_months)


def _apply_winning_corrections(
    mart: Datamart, source: Source, months: Calendar
) -> None:
    latest_corrections = winning_corrections_table(mart, source).read(months)
    restated = CLEANERS[source](
        latest_corrections.filter("NOT is_void"), carry=["correction_id"]
    )

    def merge_into(existing: DataFrame) -> DataFrame:
        candidates, unaffected = build_corrected_key_filter(
            mart, source, months, source.key
        ).split(existing)
        unmatched = candidates.join(
            latest_corrections, list(source.key), "left_anti"
        ).select(*existing.columns)
        return union_all([unaffected, unmatched, restated])

    mart.silver(source).update(months, merge_into)
