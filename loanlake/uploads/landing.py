"""Persistent landing zone for uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlake.operators.dedup import keep_latest
from loanlake.plans.datamart import Datamart
from loanlake.sources.partitioned import PartitionedTable
from loanlake.uploads.records import (
    get_malformed_lines,
    get_latest_file_ids,
    good_records,
    split_lines,
    summarize_files,
)
from loanlake.workspace import run_concurrently, scratch_tables


class UploadLanding:
    """Three landing tables: a delivery log, the current files' valid records as text, and their malformed lines.

    All are partitioned by ingestion batch. A batch therefore writes only its own partition, and rewrites
    an earlier one only to remove a file superseded by a new delivery.
    """

    def __init__(self, mart: Datamart):
        self._spark = mart.spark
        self.deliveries = mart.table("uploads/deliveries", "batch")
        self.records = mart.table(
            "uploads/records", "batch", split_by="feed", gather=False
        )
        self.quarantine = mart.table("uploads/quarantine", "batch")

    def land(self, uploads: DataFrame, batch_id: int = 0) -> None:
        """Ingest a batch of files. Reusing a batch ID overwrites that batch's previous output."""
        with scratch_tables(self._spark, "upload-lines") as scratch:
            self._land_lines(scratch.store(split_lines(uploads)), batch_id)

    def _land_lines(self, all_lines: DataFrame, batch_id: int) -> None:
        batch_col = lit(batch_id).cast("bigint")
        self.deliveries.overwrite(
            summarize_files(all_lines).withColumn("batch", batch_col), [batch_id]
        )

        deliveries = self.deliveries.read()
        batch_file_keys = (
            deliveries.filter(col("batch") == batch_id)
            .select("feed", "file_name")
            .distinct()
        )
        file_versions = deliveries.join(
            batch_file_keys, ["feed", "file_name"], "left_semi"
        )
        latest_ids = get_latest_file_ids(file_versions)
        superseded = file_versions.filter(col("batch") != batch_id).join(
            latest_ids, "file_id", "left_anti"
        )
        stale_batch_ids = [
            stale_id for (stale_id,) in superseded.select("batch").distinct().collect()
        ]
        lines = all_lines.join(latest_ids, "file_id", "left_semi")

        def write_table(target: tuple[PartitionedTable, DataFrame]) -> None:
            table, df = target
            table.overwrite(df.withColumn("batch", batch_col), [batch_id])
            if stale_batch_ids:
                table.update(
                    stale_batch_ids,
                    lambda existing_df: existing_df.join(
                        superseded, "file_id", "left_anti"
                    ),
                )

        run_concurrently(
            self._spark,
            write_table,
            [
                (self.records, good_records(lines)),
                (self.quarantine, get_malformed_lines(lines)),
            ],
        )

    def files(self) -> DataFrame:
        """Return every delivery with its record counts and an ``is_current`` flag."""
        deliveries = self.deliveries.read()
        flagged_df = deliveries.join(
            get_latest_file_ids(deliveries).withColumn("is_current", lit(True)),
            "file_id",
            "left",
        )
        columns = [
            "file_id",
            "feed",
            "file_name",
            "is_current",
            "header_fields",
            "good_records",
            "bad_records",
        ]
        return flagged_df.fillna({"is_current": False}).select(*columns)

    def current(self) -> DataFrame:
        """Return the latest delivery per feed and file name, with its record counts and the number of deliveries."""
        latest_df = keep_latest(
            self.deliveries.read(),
            ["feed", "file_name"],
            ["received_at", "file_id"],
            "deliveries",
        )
        return latest_df.select(
            "feed", "file_name", "file_id", "deliveries", "good_records", "bad_records"
        )
