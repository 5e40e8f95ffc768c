"""Loan rows that missed the export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlake.corrections.merge import restore_corrections
from loanlake.functions.cleaning import has_text
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar
from loanlake.operators.columns import union_all
from loanlake.plans.bronze import land
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_labels
from loanlake.plans.silver import publish_silver
from loanlake.sources.catalog import LOANS


def find_late_rows(
    exported: DataFrame, corrections: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the corrections whose loan-month key is missing from the export, in the loan source schema."""
    candidates = corrections.filter(
        calendar.contains() & ~col("is_void") & has_text(col("loan_id"))
    )
    existing_keys = exported.filter(calendar.contains()).select(*LOANS.key).distinct()
    late_rows = (
        candidates.select("correction_id", *LOANS.columns)
        .distinct()
        .join(existing_keys, list(LOANS.key), "left_anti")
    )
    return late_rows.select(*LOANS.columns)


def load_loan_months(
    mart: Datamart,
    source_rows: DataFrame,
    months: Calendar,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> None:
    """Load the given months of the loan source into compressed bronze, silver and the label store."""
    land(mart, LOANS, source_rows, months, gzip=True)
    publish_silver(mart, LOANS, months)
    restore_corrections(mart, LOANS, months)
    publish_labels(mart, months, definition)


def rerun_late_months(
    mart: Datamart,
    exported: DataFrame,
    late_rows: DataFrame,
    calendar: Calendar,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> Calendar:
    """Reload only the affected months from the union of the export and the late rows, and return those months."""
    months = calendar.present_in(late_rows)
    if months:
        load_loan_months(mart, union_all([exported, late_rows]), months, definition)
    return months
