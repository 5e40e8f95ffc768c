"""Scratch space and job concurrency utilities. The caller owns the SparkSession."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanlake.sources.filesystem import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which all executors share and which outlives them."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/loanlake/{purpose}-{uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss, and readers get column pruning and size statistics.
    """
    return _stored(df, make_scratch_path(df.sparkSession, purpose))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Intermediate tables for one job, written as in ``materialize`` but deleted when the job ends."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._root = make_scratch_path(spark, purpose)
        self._files = FileSystem(spark, self._root)
        self._tables: list[tuple[DataFrame, ExitStack]] = []
        self._removals = ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        cleanup = self._removals.enter_context(ExitStack())
        table = _stored(
            df, cleanup.enter_context(self._files.temporary_folder(self._root))
        )
        self._tables.append((table, cleanup))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables returned by ``store``. They must not be read again."""
        for stored_table, cleanup in self._tables:
            if any(stored_table is table for table in tables):
                cleanup.close()

    def close(self) -> None:
        """Delete all tables, including partial output from failed writes."""
        self._removals.close()


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield scratch space that is deleted on exit or error. Write results elsewhere, e.g. with ``materialize``."""
    with closing(ScratchSpace(spark, purpose)) as scratch:
        yield scratch


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so that small jobs use cores left idle by large ones.

    All jobs finish before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
