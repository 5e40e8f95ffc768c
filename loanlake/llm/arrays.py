"""Arrow UDF and NumPy helpers for working with array columns.

One Spark row per token or byte position would add too much overhead. Instead, each ``block`` of text pre-aggregates
its records by key and emits one row of arrays per ``bucket`` of keys. This limits skew, since even a hot key reaches
its bucket only once per block. Group by either column to collect all rows for a bucket or a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.llm.documents import slice_batch
from loanlake.operators.columns import union_all

# Maps a table to output tables, each with a subset of the result columns. Missing columns are filled with nulls.
TableTransform = Callable[[pa.Table], Iterable[pa.Table]]

MIN_TASKS, MAX_TASKS = 8, 2**18
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With isolation enabled, each job session would start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # No row limit is needed: blocks are sliced from batches, which already have a byte limit.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "0",
    # Hashes and ranks have high cardinality, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
}


def create_job_session(spark: SparkSession) -> SparkSession:
    """Create a copy of the session that deletes shuffle files after each write instead of at garbage collection."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _JOB_SETTINGS
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to another session in the same Spark application."""
    view_name = f"rows_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def map_blocks(
    rows: DataFrame,
    column: str,
    block_bytes: int,
    func: Callable[[pa.Table], dict],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to blocks holding about ``block_bytes`` of ``column``, producing one row per block.

    Block boundaries depend on partitioning, so materialize the result before assigning block IDs.
    """
    schema = StructType.fromDDL(f"task int, turn int, {ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for idx, chunk in enumerate(
            chunk
            for batch in batches
            for chunk in slice_batch(batch, column, block_bytes)
        ):
            block = single_row_table(
                task=TaskContext.get().partitionId(), turn=idx, **func(pa.table(chunk))
            )
            yield from _concat_with_schema([block], arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def assign_block_ids(df: DataFrame, size: str) -> tuple[DataFrame, int, int]:
    """Add a ``block`` ID to materialized blocks.

    Returns the DataFrame, an exclusive upper bound on the IDs and the sum of the column named by ``size``.
    """
    stats = df.agg(F.max("task") + 1, F.max("turn") + 1, F.sum(size)).first()
    tasks, stride, total = (value or 0 for value in stats)
    return (
        df.withColumn("block", col("task") * stride + col("turn")).drop("task", "turn"),
        tasks * stride,
        total,
    )


def map_rows(rows: DataFrame, func: TableTransform, ddl: str) -> DataFrame:
    """Apply ``func`` to each row. The output schema is ``block``, ``bucket`` and the columns in ``ddl``."""
    schema = StructType.fromDDL(f"block int, bucket int, {ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            pa.table(batch.slice(idx, 1))
            for batch in batches
            for idx in range(len(batch))
        ):
            yield from _concat_with_schema(func(row), arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    tables: Sequence[DataFrame],
    key: str,
    num_tasks: float,
    func: TableTransform,
    ddl: str,
) -> DataFrame:
    """Union ``tables``, group by ``key`` and apply ``func`` to each group. The output schema is as in ``map_rows``.

    ``key`` is ``block`` or ``bucket``, and each group is sorted by the other column. Groups are few and large, so
    they are assigned to tasks round-robin to avoid the skew that hash partitioning would cause.
    """
    schema = StructType.fromDDL(f"block int, bucket int, {ddl}")
    arrow_schema = to_arrow_schema(schema)
    sort_key = "bucket" if key == "block" else "block"

    def process_group(group: pa.Table) -> pa.Table:
        return _concat_with_schema(func(group.sort_by(sort_key)), arrow_schema)

    num_partitions = min(max(math.ceil(num_tasks), MIN_TASKS), MAX_TASKS)
    df = union_all(tables).withColumn("task", col(key) % num_partitions)
    return (
        df.repartitionById(num_partitions, "task")
        .groupBy("task", key)
        .applyInArrow(process_group, schema)
    )


def _concat_with_schema(tables: Iterable[pa.Table], schema: pa.Schema) -> pa.Table:
    def align_schema(table: pa.Table) -> pa.Table:
        columns = dict(zip(table.column_names, table.columns))
        return pa.table(
            [
                columns.get(field.name, pa.nulls(len(table), field.type))
                for field in schema
            ],
            schema=schema,
        )

    return pa.concat_tables(
        [align_schema(table) for table in tables if len(table)]
        or [schema.empty_table()]
    )


def flat(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named list column into a NumPy array. Null lists are treated as empty."""
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def binary_to_numpy(rows: pa.Table, name: str, dtype: str) -> np.ndarray:
    """Read the first non-null value of a binary column as a NumPy array.

    Suitable for sequences that stay with their block, such as its tokens.
    """
    return np.frombuffer(rows[name].drop_null()[0].as_buffer(), dtype)


def single_row_table(**columns: object) -> pa.Table:
    def to_column(value: object) -> object:
        is_array = isinstance(value, (list, np.ndarray, pa.Array))
        return pa.ListArray.from_arrays([0, len(value)], value) if is_array else [value]

    return pa.table({name: to_column(value) for name, value in columns.items()})


def group_by_bucket(block: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group a block's records into one row per bucket. Records must already be sorted by ``buckets``."""
    starts = np.flatnonzero(run_start_mask(buckets))
    arrays = {
        name: pa.ListArray.from_arrays(np.append(starts, len(buckets)), data)
        for name, data in columns.items()
    }
    return pa.table(
        {"block": np.full(len(starts), block), "bucket": buckets[starts], **arrays}
    )


def build_aligned_table(rows: pa.Table, name: str, **columns: np.ndarray) -> pa.Table:
    """Build a table of ``block``, ``bucket`` and list columns aligned with the list column ``name``.

    Each array in ``columns`` holds one value, or one row of values, per list element. Null lists are skipped.
    """
    result = rows.select(["block", "bucket"]).filter(pc.is_valid(rows[name]))
    offsets = np.append(
        0, pc.list_value_length(rows[name]).drop_null().to_numpy().cumsum()
    )
    for column, values in columns.items():
        arrays = pa.ListArray.from_arrays(
            offsets * math.prod(values.shape[1:]), values.ravel()
        )
        result = result.append_column(column, arrays)
    return result


def compute_num_buckets(spark: SparkSession, records: float, per_bucket: int) -> int:
    """Return the bucket count needed for ``per_bucket`` records each, or the shuffle partition count if higher."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(records / per_bucket),
    )


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map unsigned hashes to buckets by their high bits, so sorting by hash also sorts by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first.view(np.uint64) * HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += second.view(np.uint64)
    hashes *= HASH_MULTIPLIER
    return hashes


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pairs of 64-bit values, returning the distinct pairs and each input pair's index into them.

    Sorts by ``pair_hash``, which is several times faster than a two-key sort, and resolves collisions by value.
    """
    hashes = pair_hash(first, second)
    order, is_new_hash = sort_hashes(hashes)
    first, second = first[order], second[order]
    is_new_pair = run_start_mask(first) | run_start_mask(second)
    if (is_collision := is_new_pair != is_new_hash).any():
        run_ids = is_new_hash.cumsum()
        colliding = np.flatnonzero(np.isin(run_ids, run_ids[is_collision]))
        reordered = colliding[
            np.lexsort((second[colliding], first[colliding], hashes[order[colliding]]))
        ]
        order[colliding], first[colliding], second[colliding] = (
            order[reordered],
            first[reordered],
            second[reordered],
        )
        is_new_pair = run_start_mask(first) | run_start_mask(second)
    inverse_indices = np.empty(len(order), np.int64)
    unique_indices = np.flatnonzero(is_new_pair)
    inverse_indices[order] = is_new_pair.cumsum() - 1
    return first[unique_indices], second[unique_indices], inverse_indices


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort unsigned hashes by their high bits, and a mask of where those bits change.

    The low bits are replaced with each hash's index, because sorting values is much faster than ``argsort``.
    """
    index_bits = np.uint64(len(hashes).bit_length())
    keys = hashes >> index_bits
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    is_new = run_start_mask(keys >> index_bits)
    keys &= (np.uint64(1) << index_bits) - np.uint64(1)
    return keys.view(np.int64), is_new


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[start, end)`` into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.arange(len(sizes)).repeat(sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - sizes.cumsum())[range_idx]
