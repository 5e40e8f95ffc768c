"""Incrementally apply a small batch of corrections across the datamart, writing only the affected rows.

``apply_corrections`` rewrites every monthly partition that has a correction, which suits a monthly run. For a few rows
an hour, that would rewrite most of the datamart each time. This module upserts by key instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanlake.corrections import history, merge
from loanlake.corrections.refresh import reach_of_corrections, record_label_changes
from loanlake.corrections.run import JOB, UNFINISHED, apply_corrections
from loanlake.functions.labels import LabelDefinition
from loanlake.months import Calendar
from loanlake.operators.columns import select_columns, union_all
from loanlake.operators.dedup import filter_by_keys
from loanlake.plans import gold
from loanlake.plans.datamart import Datamart
from loanlake.plans.release import ReleaseGate
from loanlake.sources.catalog import FINANCIALS, LOANS, Source
from loanlake.sources.partitioned import DELETE_MARKER
from loanlake.workspace import ScratchSpace, run_concurrently, scratch_tables


def amend_datamart(
    mart: Datamart,
    corrections: Mapping[Source, DataFrame],
    calendar: Calendar | None = None,
) -> None:
    """Upsert loan and financial corrections into silver, then update the existing downstream tables.

    These are the features, the labels for every definition with their change log and history, and the release status
    of a released datamart. Corrections apply to all loaded months unless restricted by ``calendar``. The features,
    labels and history do not depend on how corrections are ordered, duplicated or batched.

    The affected months are checkpointed before the first write. If the job is interrupted, the next correction run in
    either mode recovers by rewriting them. Until then, readers do not see months with partially updated gold tables.
    """
    if unsupported := sorted(
        source.name for source in corrections if source not in (LOANS, FINANCIALS)
    ):
        raise ValueError(
            f"only loans and financials can be corrected, not {', '.join(unsupported)}"
        )
    checkpoint = mart.note(UNFINISHED)
    if checkpoint.read():
        apply_corrections(mart)
    calendar = merge.get_loaded_months(mart) if calendar is None else calendar

    with scratch_tables(mart.spark, "corrections") as scratch:
        valid_corrections, months = {}, {}
        for source, batch in corrections.items():
            merge.count_ignored(source, batch, calendar)
            valid_corrections[source] = scratch.store(
                merge.filter_valid_corrections(mart, source, batch, calendar)
            )
            if affected_months := calendar.present_in(valid_corrections[source]):
                months[source] = affected_months
        if not months:
            return
        checkpoint.write(
            {source.name: list(map(str, dates)) for source, dates in months.items()}
        )

        def amend_silver(source: Source) -> DataFrame:
            if source is LOANS:
                history.amend_runs(mart, valid_corrections[source])
            return merge.amend_corrections(
                mart, source, valid_corrections[source], months[source]
            )

        restated = dict(
            zip(
                months,
                map(scratch.store, run_concurrently(mart.spark, amend_silver, months)),
            )
        )
        _amend_gold(mart, restated, months, scratch)
    checkpoint.write({})


def _amend_gold(
    mart: Datamart,
    restated: Mapping[Source, DataFrame],
    months: Mapping[Source, Calendar],
    scratch: ScratchSpace,
) -> None:
    stale_months = months.get(LOANS, Calendar.of([]))
    jobs = []
    if LOANS in restated:
        jobs += [
            partial(_amend_labels, mart, restated[LOANS], months[LOANS], definition)
            for definition in mart.label_definitions()
        ]
    if mart.features().columns():
        stored_months = Calendar.of(mart.features().partitions())
        affected_loans = [restated[LOANS]] if LOANS in restated else []
        if FINANCIALS in restated:
            affected_loans.append(
                _find_affected_loans(
                    mart, restated[FINANCIALS], months[FINANCIALS], stored_months
                )
            )
        loans = union_all(
            select_columns(df, [*gold.LOAN_COLUMNS, DELETE_MARKER])
            for df in affected_loans
        )
        loans = scratch.store(loans.dropDuplicates(list(LOANS.key)))
        stale_months = Calendar.of([*stale_months, *stored_months.present_in(loans)])
        jobs += (
            [partial(gold.upsert_features, mart, loans, stale_months)]
            if stale_months
            else []
        )
    with ReleaseGate(mart).rebuilding(JOB, stale_months):
        run_concurrently(mart.spark, lambda job: job(), jobs)


def _find_affected_loans(
    mart: Datamart, versions: DataFrame, months: Calendar, stored_months: Calendar
) -> DataFrame:
    """Return the loan rows in ``stored_months`` within the validity intervals of the given financial ``versions``."""
    candidate_months = Calendar.of(
        month for month in stored_months if month >= months.first
    )
    stored_keys = filter_by_keys(
        mart.silver(FINANCIALS).read(), versions, ["customer_id"]
    ).select(*FINANCIALS.key)
    timeline = union_all(
        [stored_keys, versions.select(*FINANCIALS.key, "correction_id")]
    )
    timeline = timeline.groupBy(*FINANCIALS.key).agg(
        F.max("correction_id").alias("correction_id")
    )
    affected_keys = reach_of_corrections(
        timeline, months, max(candidate_months, default=date.min)
    )
    return filter_by_keys(
        mart.silver(LOANS).read(candidate_months), affected_keys, FINANCIALS.key
    ).withColumn(DELETE_MARKER, lit(False))


def _amend_labels(
    mart: Datamart, loans: DataFrame, months: Calendar, definition: LabelDefinition
) -> None:
    """Update the label history, change log and labels. Labels are last because the other two need the old values."""
    history.amend_history(mart, definition, loans, months)
    old_labels = filter_by_keys(mart.labels(definition).read(months), loans, LOANS.key)
    record_label_changes(
        mart,
        definition,
        months,
        old_labels,
        gold.build_labels(loans.filter(~col(DELETE_MARKER)), definition),
    )
    gold.upsert_labels(mart, loans, months, definition)
