"""A durable commit log of the monthly partitions that each run has completed."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import substring_index

from loanlake.months import Calendar
from loanlake.operators.dedup import keep_latest
from loanlake.plans.datamart import Datamart
from loanlake.sources.filesystem import FileSystem

_SCHEMA = "table_name string, snapshot_date date, attempt int, complete boolean"


class CommitLog:
    """An append-only log stored as a directory of JSON Lines files.

    Each attempt logs the partitions it plans to write, and marks them complete only after Spark has
    committed them. Data files are never treated as proof of completion: a partially written partition
    has files too, and a completed empty partition has none.
    """

    def __init__(self, mart: Datamart):
        self._spark = mart.spark
        self._path = mart.path("ledger")
        self._files = FileSystem(mart.spark, self._path)

    def read(self) -> DataFrame:
        """Return the latest entry per table and month, with its ``attempt`` number and ``complete`` flag."""
        entries = self._spark.read.schema(_SCHEMA).json(
            self._path, mode="DROPMALFORMED"
        )
        return keep_latest(
            entries, ["table_name", "snapshot_date"], ["attempt", "complete"]
        )

    def months(
        self, table: str | None = None, only_unfinished: bool = False
    ) -> Calendar:
        """Return the months logged for ``table``, or for all tables by default, including empty months."""
        entries = (
            entry for entry in self._entries() if table in (None, entry.table_name)
        )
        return Calendar.of(
            entry.snapshot_date
            for entry in entries
            if not (only_unfinished and entry.complete)
        )

    def _entries(self) -> list[Row]:
        return self.read().collect() if self._files.exists(self._path) else []

    def begin(
        self, tables: Sequence[str], calendar: Calendar, resume: bool
    ) -> RunAttempt:
        """Start the next attempt. If ``resume`` is set, skip months that are already complete."""
        entries = self._entries()
        completed = {
            (entry.table_name, entry.snapshot_date)
            for entry in entries
            if resume and entry.complete
        }
        pending = {
            table: Calendar.of(
                month for month in calendar if (table, month) not in completed
            )
            for table in tables
        }
        attempt_number = max((entry.attempt for entry in entries), default=0) + 1
        self.record(attempt_number, pending, complete=False)
        return RunAttempt(self, attempt_number, pending)

    def record(
        self, attempt: int, months_by_table: Mapping[str, Calendar], complete: bool
    ) -> None:
        lines = [
            json.dumps(
                {
                    "table_name": table,
                    "snapshot_date": str(month),
                    "attempt": attempt,
                    "complete": complete,
                }
            )
            for table, months in months_by_table.items()
            for month in months
        ]
        if lines:
            self._files.write_text(
                f"{self._path}/{attempt:06d}-{uuid4().hex}.json",
                "\n".join(lines) + "\n",
            )

    def attempts(self) -> DataFrame:
        """Return the attempt that wrote each completed partition. Labels are listed under the label store's name."""
        table_name = substring_index("table_name", "/", 1).alias("table_name")
        return (
            self.read()
            .filter("complete")
            .select(table_name, "snapshot_date", "attempt")
        )


class RunAttempt:
    """Tracks the partitions assigned to a single run attempt."""

    def __init__(
        self, commit_log: CommitLog, number: int, months_by_table: dict[str, Calendar]
    ):
        self.number = number
        self._ledger = commit_log
        self._work = months_by_table

    def pending(self, table: str) -> Calendar:
        """Return the months of ``table`` assigned to this attempt."""
        return self._work[table]

    def reopen(self, table: str, months: Calendar) -> None:
        """Invalidate months that this attempt makes stale. A resumed run rebuilds any that this attempt does not."""
        self._work[table] = Calendar.of([*self._work.get(table, ()), *months])
        self._ledger.record(self.number, {table: months}, complete=False)

    def complete(self, table: str, months: Calendar) -> None:
        self._ledger.record(self.number, {table: months}, complete=True)
