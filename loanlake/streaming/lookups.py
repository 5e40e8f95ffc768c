"""Tables with one current row per key, where each micro-batch processes only its own rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from loanlake.features.customers import to_lookup_table, get_latest_versions
from loanlake.operators.dedup import keep_first_by
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import financial_history
from loanlake.plans.silver import clean_financials, clean_loans
from loanlake.plans.suppression import without_erased
from loanlake.sources.partitioned import Transform
from loanlake.streaming.runner import build_foreach_batch_writer

ALERT_THRESHOLDS = (30, 60, 90)
COMPACT_EVERY = 32

_BASE_BATCH_ID = -1


class MergeOnReadTable:
    """A table that stores each batch as a deduplicated delta and merges the deltas with a compacted base on read.

    ``reduce`` must be insensitive to row order and duplicates. Batches rotate through ``compact_every`` partitions,
    which are all compacted into the base before the rotation restarts, so a batch can be replayed at any point.
    """

    def __init__(self, mart: Datamart, name: str, reduce: Transform):
        self._table = mart.table(f"lookups/{name}", "turn")
        self._reduce = reduce

    def add(self, df: DataFrame, batch_id: int, compact_every: int) -> None:
        slot = batch_id % compact_every
        if slot == 0 and self._table.partitions():
            self._table.update(
                [_BASE_BATCH_ID],
                lambda _: self.read().withColumn("turn", lit(_BASE_BATCH_ID)),
            )
        self._table.overwrite(self._reduce(df).withColumn("turn", lit(slot)), [slot])

    def read(self) -> DataFrame:
        return self._reduce(self._table.read().drop("turn"))


def _get_latest_financials_table(mart: Datamart) -> MergeOnReadTable:
    return MergeOnReadTable(mart, "latest_financials", get_latest_versions)


def latest_financials_job(
    mart: Datamart, financials: DataFrame, compact_every: int = COMPACT_EVERY
) -> DataStreamWriter:
    """Upsert each customer's latest financial record. A late-arriving older version never replaces it.

    ``compact_every`` must not change for the lifetime of the job's checkpoint.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = clean_financials(batch_df).filter(
            "customer_id IS NOT NULL AND snapshot_date IS NOT NULL"
        )
        _get_latest_financials_table(mart).add(
            without_erased(mart, versions), batch_id, compact_every
        )

    return build_foreach_batch_writer(
        mart, "latest_financials", financials, upsert_batch
    )


def read_latest_financials(mart: Datamart) -> DataFrame:
    """Read the table maintained by ``latest_financials_job``."""
    return to_lookup_table(financial_history(_get_latest_financials_table(mart).read()))


def _get_alerts_table(mart: Datamart) -> MergeOnReadTable:
    def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
        return keep_first_by(alerts, ["loan_id", "threshold"], ["alert_date", "-dpd"])

    return MergeOnReadTable(mart, "delinquency_alerts", get_earliest_alerts)


def alert_job(
    mart: Datamart,
    loans: DataFrame,
    thresholds: Sequence[int] = ALERT_THRESHOLDS,
    compact_every: int = COMPACT_EVERY,
) -> DataStreamWriter:
    """Maintain one alert per loan and threshold: the first date it was reached, with that date's highest ``dpd``.

    A late-arriving row can move an alert earlier, but a loan that cures and becomes delinquent again does not raise
    a second one. ``compact_every`` must not change for the lifetime of the job's checkpoint.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = clean_loans(batch_df).filter(
            "loan_id IS NOT NULL AND snapshot_date IS NOT NULL"
        )
        candidates = valid_df.select(
            "loan_id",
            explode(lit(list(thresholds))).alias("threshold"),
            col("snapshot_date").alias("alert_date"),
            "dpd",
        )
        _get_alerts_table(mart).add(
            candidates.filter("dpd >= threshold"), batch_id, compact_every
        )

    return build_foreach_batch_writer(mart, "delinquency_alerts", loans, upsert_batch)


def read_alerts(mart: Datamart) -> DataFrame:
    """Read the table maintained by ``alert_job``."""
    return _get_alerts_table(mart).read()
