"""Monthly row counts, zero-filled for empty months."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanlake.functions.quoting import sql_literal
from loanlake.months import Calendar
from loanlake.operators.columns import union_all

log = logging.getLogger(__name__)


class WriteCounter:
    """Counts rows per month during a write, avoiding a second pass over the data.

    If ``weight`` is set, that column is summed instead and dropped from the output.
    """

    def __init__(self, calendar: Calendar, weight: str | None = None):
        self._calendar = calendar
        self._weight = weight
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        weight_sql = self._weight or "1"
        monthly_sums_sql = ", ".join(
            f"sum(IF(snapshot_date = {sql_literal(month)}, {weight_sql}, 0))"
            for month in self._calendar
        )
        observed_df = df.observe(
            self._observation,
            expr("count(*) AS total"),
            expr(f"array({monthly_sums_sql}) AS months"),
        )
        return observed_df.drop(self._weight) if self._weight else observed_df

    def report(self, log_prefix: str) -> dict[date, int]:
        """Log and return the monthly counts. Call this after the write has completed."""
        counts = {
            month: row_count or 0
            for month, row_count in zip(self._calendar, self._observation.get["months"])
        }
        for month, row_count in counts.items():
            log.info("%s %s: %d rows", log_prefix, month, row_count)
        return counts


def count_by_month(
    spark: SparkSession, tables: Mapping[str, DataFrame], calendar: Calendar
) -> DataFrame:
    """Return the ``row_count`` for each ``table_name`` and calendar date."""
    table_names_sql = ", ".join(map(sql_literal, tables))
    zero_fill_df = calendar.frame(spark).selectExpr(
        f"explode(array({table_names_sql})) AS table_name", "snapshot_date", "0L AS n"
    )
    tagged_dfs = (
        df.filter(calendar.contains()).selectExpr(
            f"{sql_literal(name)} AS table_name", "snapshot_date", "1L AS n"
        )
        for name, df in tables.items()
    )
    return (
        union_all([zero_fill_df, *tagged_dfs])
        .groupBy("table_name", "snapshot_date")
        .agg(F.sum("n").alias("row_count"))
    )
