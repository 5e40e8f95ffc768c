"""Helpers for reading file streams and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanlake.plans.datamart import Datamart
from loanlake.workspace import make_scratch_path


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` with an explicit schema, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def build_foreach_batch_writer(
    mart: Datamart,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``process_batch`` and resumes from its checkpoint."""
    return stream.writeStream.option(
        "checkpointLocation", mart.path(f"checkpoints/{name}")
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_tables(
    tables: Sequence[DataFrame],
    build_job: Callable[..., DataStreamWriter],
    num_splits: int = 2,
) -> None:
    """Replay stored tables through a streaming job, for a backfill or a test run before deployment.

    Rows are unmodified but unordered, and randomly divided into ``num_splits`` splits. The job stops after each
    split and resumes from its checkpoint for the next. ``build_job`` receives one stream per table.
    """
    spark = tables[0].sparkSession
    input_dirs = [make_scratch_path(spark, "inbox") for _ in tables]
    table_splits = [df.randomSplit([1.0] * num_splits, seed=1) for df in tables]
    for split_dfs in zip(*table_splits):
        for df, path in zip(split_dfs, input_dirs):
            df.write.mode("append").parquet(path)
        run_available_now(
            build_job(
                *(
                    read_stream(spark, path, df.schema)
                    for df, path in zip(tables, input_dirs)
                )
            )
        )
