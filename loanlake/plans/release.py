"""Validate monthly partitions before publishing. Missing clickstream data would otherwise look like zero activity."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar, parse_date, shift_months
from loanlake.plans.counts import count_by_month
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.ledger import CommitLog
from loanlake.quality.coverage import join_coverage
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS

log = logging.getLogger(__name__)

CHECKS = ("loan_rows", "with_attributes", "with_financials", "with_clickstream")
MIN_SHARE = 0.5
LOOKBACK_MONTHS = 3


def failed_checks(
    counts: Mapping[str, int], baseline: Sequence[Mapping[str, int]], min_share: float
) -> list[str]:
    """Return the checks whose count is 0 or below ``min_share`` of its mean over the ``baseline`` months."""
    return [
        check
        for check in CHECKS
        if not counts[check]
        or counts[check] * len(baseline)
        < min_share * sum(month[check] for month in baseline)
    ]


class ReleaseGate:
    """Controls which months of the gold tables are available for training sets, models and scoring.

    All months are visible until a datamart's first release; after that, only validated months are. A single state file
    covers the features and all labels, so a month is published to all of them at once. A job that rewrites months
    unpublishes them first and revalidates them on completion. If it fails, they stay unpublished until it is rerun.
    """

    def __init__(self, mart: Datamart, definition: LabelDefinition = DEFAULT_LABEL):
        self._mart = mart
        self._definition = definition
        self._note = mart.note("releases/verdicts")

    def check(
        self,
        calendar: Calendar,
        min_share: float = MIN_SHARE,
        lookback: int = LOOKBACK_MONTHS,
    ) -> None:
        """Validate stored months and publish those that pass, skipping any that a backfill left unfinished.

        Each month is compared with the checked months in its preceding ``lookback`` window, including held ones.
        ``min_share`` and ``lookback`` are persisted and apply to all months until they are set again.
        """
        self._close(min_share, lookback)
        unfinished = calendar & CommitLog(self._mart).months(only_unfinished=True)
        for month in unfinished:
            log.warning("%s is not checked: resume the backfill first", month)
        self._count(Calendar.of(set(calendar) - set(unfinished)))

    def build(
        self,
        calendar: Calendar,
        min_share: float = MIN_SHARE,
        lookback: int = LOOKBACK_MONTHS,
    ) -> None:
        """Build features and labels from the stored silver tables, publishing each month only after validation."""
        self._close(min_share, lookback)
        with self.rebuilding("release", calendar):
            publish_features(self._mart, calendar)
            for definition in {self._definition, *self._mart.label_definitions()}:
                publish_labels(self._mart, calendar, definition)

    @contextmanager
    def rebuilding(self, job: str, months: Calendar) -> Iterator[None]:
        """Unpublish ``months`` while ``job`` rewrites them in this context, then revalidate them."""
        if state := months and self._note.read():
            state["withdrawn"][job] = sorted(
                {*state["withdrawn"].get(job, []), *map(str, months)}
            )
            self._note.write(state)
        yield
        if state:
            self._count(months, job)

    def withdrawn_by(self, job: str) -> Calendar:
        """Return the months that an earlier run of ``job`` did not finish."""
        return Calendar.of(self._note.read().get("withdrawn", {}).get(job, []))

    def published(self, months: Calendar | None = None) -> Calendar | None:
        """Return the subset of ``months`` visible to readers. ``None`` means all months."""
        state = self._note.read()
        if not state:
            return months
        passed = Calendar.of(
            month for month, reasons in _get_hold_reasons(state).items() if not reasons
        )
        return passed if months is None else passed & months

    def read(
        self, months: Calendar | None = None, held: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Read features and labels for the published subset of ``months``, or all held months if ``held`` is set."""
        if held:
            months = Calendar.of(
                month
                for month, reasons in _get_hold_reasons(self._note.read()).items()
                if reasons
            )
        else:
            months = self.published(months)
        labels = self._mart.read_labels(self._definition)
        return self._mart.features().read(months), (
            labels if months is None else labels.filter(months.contains())
        )

    def report(self) -> DataFrame:
        """Return each month's publication status, failed checks, and published and held row counts."""
        failures = {
            parse_date(month): reasons
            for month, reasons in _get_hold_reasons(self._note.read()).items()
        }
        statuses = [
            (month, not reasons, ",".join(reasons) or None)
            for month, reasons in failures.items()
        ]
        count_columns = [
            "feature_rows",
            "label_rows",
            "held_feature_rows",
            "held_label_rows",
        ]
        tables = dict(zip(count_columns, [*self.read(), *self.read(held=True)]))
        spark = self._mart.spark
        counts = count_by_month(spark, tables, Calendar.of(failures))
        monthly_counts = (
            counts.groupBy("snapshot_date")
            .pivot("table_name", count_columns)
            .agg(F.sum("row_count"))
        )
        status_df = spark.createDataFrame(
            statuses, "snapshot_date date, published boolean, failed_checks string"
        )
        return status_df.join(monthly_counts, "snapshot_date")

    def _close(self, min_share: float, lookback: int) -> None:
        if not 0 <= min_share <= 1 or lookback < 0:
            raise ValueError(
                "min_share must lie between 0 and 1, and lookback must not be negative"
            )
        settings = {"min_share": min_share, "lookback": lookback}
        self._note.write({"counts": {}, "withdrawn": {}} | self._note.read() | settings)

    def _count(self, months: Calendar, finished_job: str | None = None) -> None:
        """Record join coverage counts for ``months``. These determine check results for those and later months."""
        loans, clickstream = (
            self._mart.silver(source).read(months) for source in (LOANS, CLICKSTREAM)
        )
        histories = (
            self._mart.silver(source).read() for source in (ATTRIBUTES, FINANCIALS)
        )
        coverage = (
            join_coverage(loans, clickstream, *histories, months)
            .select("snapshot_date", *CHECKS)
            .collect()
        )
        state = self._note.read()
        counts = {str(month): dict(zip(CHECKS, values)) for month, *values in coverage}
        state["counts"] |= counts
        if finished_job:
            state["withdrawn"][finished_job] = [
                month
                for month in state["withdrawn"][finished_job]
                if month not in counts
            ]
        self._note.write(state)
        for month, reasons in _get_hold_reasons(state).items():
            if reasons:
                log.warning("%s is held back: %s", month, ", ".join(reasons))


def _get_hold_reasons(state: dict) -> dict[str, list[str]]:
    """Map each month to its hold reasons: failed checks and unfinished jobs."""
    counts, reasons = state.get("counts", {}), {}
    for month in sorted(counts):
        prior_months = (
            str(shift_months(parse_date(month), -offset - 1))
            for offset in range(state["lookback"])
        )
        baseline = [
            counts[prior_month] for prior_month in prior_months if prior_month in counts
        ]
        reasons[month] = failed_checks(counts[month], baseline, state["min_share"])
    for job, months in state.get("withdrawn", {}).items():
        reasons |= {
            month: [*reasons.get(month, []), f"unfinished_{job}"] for month in months
        }
    return reasons
