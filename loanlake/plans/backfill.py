"""Entry points that build all ten persisted tables, either for a date range or for a single month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.corrections.merge import restore_corrections
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import DEFAULT_END, DEFAULT_START, Calendar, parse_date
from loanlake.plans.bronze import ingest_csv
from loanlake.plans.counts import count_by_month
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.ledger import CommitLog
from loanlake.plans.release import ReleaseGate
from loanlake.plans.silver import publish_silver
from loanlake.plans.training import (
    join_labels,
    log_sample,
    read_training_set,
    sample_training_set,
)
from loanlake.sources.catalog import ATTRIBUTES, FINANCIALS, LOANS, SOURCES
from loanlake.sources.csv import CsvSource
from loanlake.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

FEATURE_STORE = "gold_feature_store"
LABEL_STORE = "gold_label_store"


def backfill(
    spark: SparkSession,
    sources: Sequence[CsvSource],
    output: str,
    start: str | date = DEFAULT_START,
    end: str | date = DEFAULT_END,
    dpd: int = DEFAULT_LABEL.dpd,
    mob: int = DEFAULT_LABEL.mob,
    *,
    resume: bool = False,
    gold_months_per_commit: int | None = None,
) -> DataFrame:
    """Build every monthly snapshot from the month of ``start`` through ``end`` under ``output``.

    Returns the row counts per table and month. Arguments are validated before anything is written. See
    ``build_tables`` for ``resume`` and ``gold_months_per_commit``.
    """
    calendar = Calendar.between(start, end)
    definition = LabelDefinition(dpd, mob)
    if not calendar:
        raise ValueError(f"no month starts from {start} through {end}")
    mart = Datamart(spark, output)
    build_tables(
        mart,
        sources,
        calendar,
        definition,
        resume=resume,
        gold_months_per_commit=gold_months_per_commit,
    )
    return _report_row_counts(mart, calendar, definition)


def run_month(
    spark: SparkSession,
    sources: Sequence[CsvSource],
    output: str,
    snapshot_date: str | date,
    dpd: int = DEFAULT_LABEL.dpd,
    mob: int = DEFAULT_LABEL.mob,
) -> DataFrame:
    """Load or reprocess one month in all ten tables, and return its training rows unless its release is blocked.

    Earlier customer history is read from the persisted tables, and no other month is rewritten. Reprocessing
    a past month leaves later features stale until a resumed backfill refreshes them.
    """
    month = parse_date(snapshot_date)
    definition = LabelDefinition(dpd, mob)
    if month.day != 1:
        raise ValueError(f"a snapshot date is the first of a month, got {month}")
    mart = Datamart(spark, output)
    calendar = Calendar.of([month])
    build_tables(mart, sources, calendar, definition)
    return read_training_set(mart, definition, calendar)


def build_tables(
    mart: Datamart,
    sources: Sequence[CsvSource],
    calendar: Calendar,
    definition: LabelDefinition = DEFAULT_LABEL,
    *,
    resume: bool = False,
    gold_months_per_commit: int | None = None,
) -> None:
    """Write the months in ``calendar`` to all ten tables, with one write per table.

    Other stored label definitions are rebuilt for any month they cover whose loans are reloaded.
    ``resume`` skips work that the commit log marks as complete. ``gold_months_per_commit`` splits the
    expensive gold step into batches, so an interruption loses less work. If the datamart has been released,
    the affected months are withdrawn while their gold tables are written, and validated afterwards.
    """
    if sorted(csv_source.source.name for csv_source in sources) != sorted(
        source.name for source in SOURCES
    ):
        raise ValueError(
            f"need one delivery each of {', '.join(source.name for source in SOURCES)}"
        )
    gold_chunks = calendar.chunks(gold_months_per_commit)
    label_table = f"{LABEL_STORE}/{definition.name}"
    upstream_tables = [
        f"{layer}_{source.name}" for layer in ("bronze", "silver") for source in SOURCES
    ]
    commit_log = CommitLog(mart)
    attempt = commit_log.begin(
        [*upstream_tables, FEATURE_STORE, label_table], calendar, resume
    )
    # A customer version is visible to all later months, so their stored features must be invalidated too.
    changed_months = [
        *attempt.pending(f"silver_{ATTRIBUTES.name}"),
        *attempt.pending(f"silver_{FINANCIALS.name}"),
    ]
    if changed_months:
        feature_months = Calendar.of(mart.features().partitions())
        attempt.reopen(
            FEATURE_STORE,
            Calendar.of(
                month for month in feature_months if month >= min(changed_months)
            ),
        )

    # Reloading loans also invalidates the labels stored for other definitions.
    definitions = {label_table: definition}
    for other_definition in set(mart.label_definitions()) - {definition}:
        name = f"{LABEL_STORE}/{other_definition.name}"
        label_months = Calendar.of(mart.labels(other_definition).partitions())
        reloaded_months = attempt.pending(f"silver_{LOANS.name}") & Calendar.of(
            [*label_months, *commit_log.months(name)]
        )
        attempt.reopen(
            name,
            Calendar.of(
                [*reloaded_months, *commit_log.months(name, only_unfinished=True)]
            )
            & calendar,
        )
        definitions[name] = other_definition

    def run_step(
        table: str, target_months: Calendar, write: Callable[[Calendar], object]
    ) -> None:
        if months := attempt.pending(table) & target_months:
            write(months)
            attempt.complete(table, months)
            log.info(
                "attempt %d wrote %s from %s through %s",
                attempt.number,
                table,
                months.first,
                months.last,
            )

    def load_source(csv_source: CsvSource) -> None:
        source = csv_source.source

        def rebuild_silver(months: Calendar) -> None:
            publish_silver(mart, source, months)
            restore_corrections(mart, source, months)

        run_step(
            f"bronze_{source.name}",
            calendar,
            lambda months: ingest_csv(mart, csv_source, months),
        )
        run_step(f"silver_{source.name}", calendar, rebuild_silver)

    run_concurrently(mart.spark, load_source, sources)
    release_gate = ReleaseGate(mart)
    gold_tables = (FEATURE_STORE, *definitions)
    months_to_rebuild = [
        *release_gate.withdrawn_by("backfill"),
        *(month for table in gold_tables for month in attempt.pending(table)),
    ]
    for chunk in gold_chunks:
        with release_gate.rebuilding(
            "backfill", Calendar.of(months_to_rebuild) & chunk
        ):
            run_step(
                FEATURE_STORE, chunk, lambda months: publish_features(mart, months)
            )
            for name, stored_definition in definitions.items():
                run_step(
                    name,
                    chunk,
                    partial(publish_labels, mart, definition=stored_definition),
                )


def read_tables(
    mart: Datamart, calendar: Calendar, definition: LabelDefinition
) -> dict[str, DataFrame]:
    """Read the months in ``calendar`` from all ten tables, keyed by table name."""
    return {
        **{
            f"bronze_{source.name}": mart.bronze(source).read(calendar)
            for source in SOURCES
        },
        **{
            f"silver_{source.name}": mart.silver(source).read(calendar)
            for source in SOURCES
        },
        FEATURE_STORE: mart.features().read(calendar),
        LABEL_STORE: mart.read_labels(definition).filter(calendar.contains()),
    }


def _report_row_counts(
    mart: Datamart, calendar: Calendar, definition: LabelDefinition
) -> DataFrame:
    """Read the tables back, log their totals and a few sample rows, and return the monthly row counts."""
    tables = read_tables(mart, calendar, definition)
    tables["training_set"] = join_labels(
        tables[FEATURE_STORE], tables[LABEL_STORE], definition
    )
    counts = materialize(count_by_month(mart.spark, tables, calendar), "row-counts")
    for table, row_count in sorted(
        counts.groupBy("table_name").agg(F.sum("row_count")).collect()
    ):
        log.info("%s: %d rows", table, row_count)
    samples = {
        name: df.limit(3) for name, df in tables.items() if name.startswith("silver_")
    }
    samples["training_set"] = sample_training_set(mart, 5, definition)
    run_concurrently(mart.spark, lambda name: log_sample(name, samples[name]), samples)
    return counts
