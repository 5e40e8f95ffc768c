"""Plain Parquet or CSV tables with partition-level overwrites, usually partitioned by month."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from loanlake.functions.quoting import in_predicate, quote_identifier
from loanlake.operators.columns import conform_to_schema, select_columns, union_all
from loanlake.operators.dedup import filter_by_keys
from loanlake.sources.csv import CSV_OPTIONS
from loanlake.sources.filesystem import FileSystem, JsonStateFile

Transform = Callable[[DataFrame], DataFrame]

# Enough shuffle partitions to make hash collisions between months rare. AQE then coalesces and splits them by size.
SHUFFLE_SLOTS = 64
MAX_AMENDMENTS = 16
# A change with at least this many rows, and at least this fraction of its partitions' rows, rewrites those partitions.
BULK_ROWS = 10_000
BULK_FRACTION = 0.25
# Tombstone column: marks an amendment row that deletes its key.
DELETE_MARKER = "_removed"
PARQUET_OPTIONS = {"compression": "zstd"}


class PartitionedTable:
    """A single-writer, Hive-style partitioned table that any Spark or SQL client can read.

    It extends Spark's dynamic partition overwrite in three ways: a target partition that receives no rows is truncated
    instead of keeping stale data; the schema is persisted, so an empty table is readable and later
    writes may add columns; and a partition can be rewritten in place without losing data in a crash.

    Small changes can be stored as merge-on-read *amendments*, which leave the base files untouched. ``read`` applies
    them immediately, and other clients see them after compaction.

    Partition values are dates, numbers or simple strings. ``split_by`` names a subpartition column. Rows are
    rebalanced into a few files per partition. Disable ``gather`` if a write has only a few partitions, or enough
    rows for every task to fill a file in each. Rows within a file are sorted by the ``cluster_by`` columns.
    ``gzip`` compresses new CSV files; a table may mix compressed and uncompressed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str = "snapshot_date",
        *,
        file_format: str = "parquet",
        split_by: str | None = None,
        gather: bool = True,
        cluster_by: Sequence[str] = (),
        gzip: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._format = file_format
        csv_options = {**CSV_OPTIONS, "compression": "gzip"} if gzip else CSV_OPTIONS
        self._options = csv_options if file_format == "csv" else PARQUET_OPTIONS
        self._levels = [partition_by, split_by] if split_by else [partition_by]
        self._gather = gather
        self._cluster_by = cluster_by
        self._files = FileSystem(spark, path)
        self._columns_file = f"{path}/_columns.json"
        self._pending_file = f"{path}/_pending.json"
        self._amended_rows = f"{path}/_amended"
        self._amendments = JsonStateFile(self._files, f"{path}/_amendments")

    def columns(self) -> dict[str, str]:
        """Return column names and types in table order, or an empty dict if the table was never written."""
        return json.loads(self._files.read_text(self._columns_file) or "{}")

    def partitions(self) -> list[str]:
        """Return the partition values that have a directory or an amendment, as strings."""
        return sorted(
            set(self._folder_values()).union(*self._amendments.read().get("turns", []))
        )

    def read(
        self, partitions: Iterable[object] | None = None, as_stored: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        ``as_stored`` returns the values of a CSV table as raw strings instead of casting them.
        """
        schema = self.columns()
        if not schema:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        is_csv = self._format == "csv"
        storage_schema = {
            name: "string" if is_csv and name not in self._levels else dtype
            for name, dtype in schema.items()
        }
        reader = self.spark.read.format(self._format).options(
            basePath=self.path, **self._options
        )
        reader = reader.schema(
            ", ".join(
                f"{quote_identifier(name)} {dtype}"
                for name, dtype in storage_schema.items()
            )
        )
        if is_csv:
            reader = reader.option("multiLine", "true")
        if partitions is None:
            rows = reader.load(self.path)
        else:
            partitions = {str(value) for value in partitions}
            partition_dirs = [self._folder(value) for value in self._stored(partitions)]
            rows = (
                reader.load(partition_dirs)
                if partition_dirs
                else reader.load(self.path).limit(0)
            )
        return self._amended(
            (
                conform_to_schema(rows, schema)
                if is_csv and not as_stored
                else select_columns(rows, schema)
            ),
            partitions,
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable[object],
        types: Mapping[str, str] | None = None,
        finish: Transform | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the matching ``rows``, leaving all other partitions untouched.

        ``types`` declares the types that a CSV table's columns are cast to on read. ``finish`` is applied after
        the last shuffle: columns that it derives are never shuffled, and an observation that it adds counts
        every row once even if tasks are retried.
        """
        self._finish_update()
        self._replace(rows, list(partitions), types, finish)

    def update(
        self,
        partitions: Iterable[object],
        transform: Transform,
        as_stored: bool = False,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their existing rows.

        Spark's commit deletes a partition before moving the new one in, so a crash in between would lose
        the only copy. The new rows are therefore staged and marked pending first, so the next write can recover.
        """
        self._finish_update()
        partitions = [str(value) for value in partitions]
        with self._files.temporary_folder(f"{self.path}/_staged") as staging_dir:
            transform(self.read(partitions, as_stored)).write.parquet(
                staging_dir, **PARQUET_OPTIONS
            )
            self._files.write_text(
                self._pending_file,
                json.dumps({"rows": staging_dir, "partitions": partitions}),
            )
            self._finish_update()

    def upsert(self, rows: DataFrame, merge_fn: Transform) -> list:
        """Merge ``rows`` into their partitions and return the affected partition values.

        ``merge_fn`` reduces the union of existing and new rows to those to keep. If it is insensitive to order and
        duplicates, upserts are order-independent and idempotent.
        """
        self._finish_update()
        partitions = self._values_in(rows)
        if self.has_any(partitions):
            self.update(
                partitions, lambda existing_df: merge_fn(union_all([existing_df, rows]))
            )
        else:
            self._replace(merge_fn(rows), partitions)
        return partitions

    def upsert_keys(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Transform,
        bulk_merge_fn: Transform | None = None,
    ) -> list:
        """Upsert ``rows`` as an amendment, unless they are a bulk change. ``merge_fn`` returns one row per ``key``.

        ``bulk_merge_fn`` is an equivalent optimized for whole partitions, where most keys occur only once.
        """
        self._finish_update()
        partition_counts = dict(rows.groupBy(self.partition_by).count().collect())
        partitions = sorted(partition_counts)
        row_count = sum(partition_counts.values())
        partition_merge_fn = (
            bulk_merge_fn if bulk_merge_fn and row_count >= BULK_ROWS else merge_fn
        )
        if not self.has_any(partitions):
            self._replace(partition_merge_fn(rows), partitions)
        elif self.is_bulk(row_count, partitions):
            self.update(
                partitions,
                lambda existing_df: partition_merge_fn(union_all([existing_df, rows])),
            )
        else:
            self.amend(
                merge_fn(
                    union_all([filter_by_keys(self.read(partitions), rows, key), rows])
                ),
                key,
                partitions,
            )
        return partitions

    def is_bulk(self, changed_rows: int, partitions: Iterable[object]) -> bool:
        """Return whether rewriting the partitions is cheaper than an amendment, which adds a join to every read."""
        return (
            changed_rows >= BULK_ROWS
            and changed_rows >= BULK_FRACTION * self.read(partitions).count()
        )

    def amend(
        self, rows: DataFrame, key: Sequence[str], partitions: Iterable[object]
    ) -> None:
        """Upsert ``rows`` by ``key``, or delete keys flagged with ``DELETE_MARKER``, without rewriting base files.

        The key must include the partition column and be unique in ``rows``; matching is null-safe. If all partitions
        are new, they are written directly. After ``MAX_AMENDMENTS`` the table is compacted and the amendment
        directories are reused.
        """
        self._finish_update()
        partitions = [str(value) for value in partitions]
        is_deleted = col(DELETE_MARKER) if DELETE_MARKER in rows.columns else lit(False)
        if not self.has_any(partitions):
            self._replace(rows.filter(~is_deleted).drop(DELETE_MARKER), partitions)
            return
        self._in_table_layout(rows.drop(DELETE_MARKER), {})
        amendment_log = self._amendments.read().get("turns", [])
        amendment_df = rows.withColumn(DELETE_MARKER, is_deleted)
        amendment_df.write.parquet(
            self._amendment_folder(len(amendment_log)), "overwrite", **PARQUET_OPTIONS
        )
        self._amendments.write(
            {"key": list(key), "turns": [*amendment_log, partitions]}
        )
        if len(amendment_log) + 1 >= MAX_AMENDMENTS:
            self.compact()

    def compact(self) -> None:
        """Merge the amendments into their partitions' base files, then purge the amendment data."""
        if amended_partitions := set().union(*self._amendments.read().get("turns", [])):
            self.update(sorted(amended_partitions), lambda rows: rows)
        if any("=" in name for name in self._files.children(self._amended_rows)):
            self.spark.range(0).write.mode("overwrite").parquet(self._amended_rows)

    def declare(self, types: Mapping[str, str]) -> None:
        """Update the types that the given columns of a CSV table are cast to on read."""
        type_overrides = {name.lower(): dtype for name, dtype in types.items()}
        schema = {
            name: type_overrides.get(name.lower(), dtype)
            for name, dtype in self.columns().items()
        }
        self._files.write_text(self._columns_file, json.dumps(schema))

    def has_any(self, partitions: Iterable[object]) -> bool:
        return not set(self.partitions()).isdisjoint(map(str, partitions))

    def _amended(self, rows: DataFrame, partitions: set[str] | None) -> DataFrame:
        manifest = self._amendments.read()
        partition_type = dict(rows.dtypes)[self.partition_by]
        selected_partitions = (
            set(values) & (set(values) if partitions is None else partitions)
            for values in manifest.get("turns", [])
        )
        predicates = {
            turn: in_predicate(self.partition_by, sorted(values), partition_type)
            for turn, values in enumerate(selected_partitions)
            if values
        }
        if not predicates:
            return rows
        reader = self.spark.read.schema(
            rows.withColumns({DELETE_MARKER: lit(False), "_turn": lit(0)}).schema
        )
        changes_df = reader.option("basePath", self._amended_rows).parquet(
            *map(self._amendment_folder, predicates)
        )
        changes_df = changes_df.filter(
            " OR ".join(
                f"(_turn = {turn} AND {predicate})"
                for turn, predicate in predicates.items()
            )
        )
        # Unlike a whole-row aggregation, a window allows column pruning, so only the requested columns are shuffled.
        recency_rank = row_number().over(
            Window.partitionBy(*map(quote_identifier, manifest["key"])).orderBy(
                desc("_turn")
            )
        )
        latest_df = changes_df.withColumn("_age", recency_rank).filter(
            (col("_age") == 1) & ~col(DELETE_MARKER)
        )
        return filter_by_keys(rows, changes_df, manifest["key"], "left_anti").union(
            select_columns(latest_df, rows.columns)
        )

    def _amendment_folder(self, turn: int) -> str:
        return f"{self._amended_rows}/_turn={turn}"

    def _forget_amendments(self, partitions: Iterable[object]) -> None:
        manifest = self._amendments.read()
        overwritten = {str(value) for value in partitions}
        amendment_log = [
            [value for value in values if value not in overwritten]
            for values in manifest.get("turns", [])
        ]
        if amendment_log != manifest.get("turns", []):
            self._amendments.write(
                {**manifest, "turns": amendment_log if any(amendment_log) else []}
            )

    def _values_in(self, rows: DataFrame) -> list:
        return sorted(
            value for (value,) in rows.select(self.partition_by).distinct().collect()
        )

    def _replace(
        self,
        rows: DataFrame,
        partitions: list[object],
        types: Mapping[str, str] | None = None,
        finish: Transform | None = None,
    ) -> None:
        rows = rows.filter(
            in_predicate(
                self.partition_by, partitions, dict(rows.dtypes)[self.partition_by]
            )
        )
        # Skip the shuffle for a single output directory: with only one key, there is nothing to co-locate.
        if self._gather and (len(partitions) > 1 or len(self._levels) > 1):
            # A rebalance coalesces small partitions and splits large ones across tasks.
            rows = rows.hint("rebalance", SHUFFLE_SLOTS, *self._levels)
        # The writer requires a sort anyway, so do it before ``finish`` widens the rows.
        rows = rows.sortWithinPartitions(
            *self._levels, *(name for name in self._cluster_by if name in rows.columns)
        )
        rows = self._in_table_layout(finish(rows) if finish else rows, types or {})

        old_files = {
            leaf_dir: self._files.any_data_file(leaf_dir)
            for leaf_dir in self._leaf_folders(partitions)
        }
        self._writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy(
            *self._levels
        ).save(self.path)
        for leaf_dir, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self._writer(rows.limit(0).drop(*self._levels)).save(leaf_dir)
        self._forget_amendments(partitions)

    def _in_table_layout(self, rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
        """Add any new columns to the stored schema and align ``rows`` with it.

        Schema evolution is append-only, so existing CSV files still match by position.
        """
        stored_schema = self.columns()
        canonical_names = {name.lower(): name for name in stored_schema}
        input_schema = {
            canonical_names.get(name.lower(), name): types.get(name, dtype)
            for name, dtype in rows.dtypes
        }
        type_conflicts = [
            name
            for name, dtype in input_schema.items()
            if stored_schema.get(name, dtype) != dtype
        ]
        if type_conflicts and self._format != "csv":
            raise ValueError(
                f"{self.path} holds other types for {', '.join(type_conflicts)}"
            )
        merged_schema = {**stored_schema, **input_schema}
        if merged_schema != stored_schema:
            self._files.write_text(self._columns_file, json.dumps(merged_schema))
        if list(merged_schema) == rows.columns:
            return rows
        null_exprs = {
            name: f"CAST(NULL AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in stored_schema.items()
            if name not in input_schema
        }
        return rows.selectExpr(
            *(null_exprs.get(name, quote_identifier(name)) for name in merged_schema)
        )

    def _finish_update(self) -> None:
        pending_json = self._files.read_text(self._pending_file)
        if pending_json:
            pending = json.loads(pending_json)
            types = self.columns() if self._format == "csv" else None
            self._replace(
                self.spark.read.parquet(pending["rows"]), pending["partitions"], types
            )
            self._files.write_text(self._pending_file, "")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format(self._format).options(**self._options).mode("overwrite")
        )

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _folder_values(self) -> list[str]:
        prefix = f"{self.partition_by}="
        return [
            name.removeprefix(prefix)
            for name in self._files.children(self.path)
            if name.startswith(prefix)
        ]

    def _stored(self, partitions: Iterable[object]) -> list[str]:
        requested = {str(value) for value in partitions}
        return [value for value in self._folder_values() if value in requested]

    def _leaf_folders(self, partitions: Iterable[object]) -> list[str]:
        partition_dirs = [self._folder(value) for value in self._stored(partitions)]
        if len(self._levels) == 1:
            return partition_dirs
        return [
            f"{parent}/{name}"
            for parent in partition_dirs
            for name in self._files.children(parent)
            if "=" in name
        ]
