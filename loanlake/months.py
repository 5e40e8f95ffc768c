"""Date helpers and the calendar of snapshot dates that a job processes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanlake.functions.quoting import sql_literal, in_predicate, quote_identifier


def parse_date(value: str | date) -> date:
    """Parse a date in ``yyyy-MM-dd`` format; raise ``ValueError`` for anything else."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date: {error}") from None


def shift_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and truncate to the first day of the month."""
    years, month = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month + 1, 1)


@dataclass(frozen=True)
class Calendar:
    """An ordered set of snapshot dates. Jobs process them in a single query plan rather than sequentially."""

    months: tuple[date, ...]

    @classmethod
    def between(cls, start: str | date, end: str | date) -> Calendar:
        """Return every month start from ``start``'s month through ``end``; empty if the months are reversed."""
        start_date = parse_date(start)
        end_date = parse_date(end)
        month_diff = (
            (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
        )
        return cls(
            tuple(shift_months(start_date, offset) for offset in range(month_diff + 1))
        )

    @classmethod
    def of(cls, dates: Iterable[str | date]) -> Calendar:
        """Build a sorted, deduplicated calendar from the given dates, which need not be contiguous."""
        return cls(tuple(sorted({parse_date(day) for day in dates})))

    def __iter__(self) -> Iterator[date]:
        return iter(self.months)

    def __len__(self) -> int:
        return len(self.months)

    def __and__(self, other: Calendar) -> Calendar:
        return Calendar.of(set(self) & set(other))

    @property
    def first(self) -> date:
        return self.months[0]

    @property
    def last(self) -> date:
        return self.months[-1]

    def chunks(self, size: int | None) -> list[Calendar]:
        """Split into consecutive calendars of at most ``size`` dates, or a single one if ``size`` is None."""
        if size is not None and size < 1:
            raise ValueError(f"a chunk needs at least one month, got {size}")
        step = size or max(len(self), 1)
        return [
            Calendar(self.months[start : start + step])
            for start in range(0, len(self), step)
        ]

    def contains(self, column: str = "snapshot_date") -> Column:
        """Return a filter matching exactly these dates. Supports predicate pushdown and partition pruning."""
        # Joins infer the null check on one side only. Adding it explicitly keeps both scans of a table identical,
        # so Spark can reuse their common subplan.
        return expr(
            f"{quote_identifier(column)} IS NOT NULL AND {in_predicate(column, self.months, 'date')}"
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``snapshot_date`` row per date, for reports that must include empty months."""
        dates_sql = ", ".join(sql_literal(day) for day in self.months)
        return spark.sql(
            f"SELECT explode(CAST(array({dates_sql}) AS ARRAY<DATE>)) AS snapshot_date"
        )

    def present_in(self, df: DataFrame) -> Calendar:
        """Return the dates in this calendar for which ``df`` has data."""
        date_rows = (
            df.filter(self.contains()).select("snapshot_date").distinct().collect()
        )
        return Calendar.of(row.snapshot_date for row in date_rows)


DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-01"
DEFAULT_CALENDAR = Calendar.between(DEFAULT_START, DEFAULT_END)
