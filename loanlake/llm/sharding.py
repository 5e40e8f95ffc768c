"""Deterministic shuffling and sharding without sorting by a random key. Uses built-in functions only.

Rows are numbered in id order, and a keyed Feistel network maps each row number to a shuffled position. Shard and
slot are derived from that position by modulo and integer division, so a loader can compute the location of any row.
The network follows the arbitrary-range construction in Black and Rogaway, "Ciphers with Arbitrary Finite Domains"
(2002).
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanlake.llm.documents import (
    join_results,
    document_key,
    let,
    tie_breaker,
    unique_column_name,
)
from loanlake.operators.ranking import with_running_totals
from loanlake.workspace import materialize

# Must be even so that both halves end up in their original ranges.
FEISTEL_ROUNDS = 8
# Number of most-duplicated document keys to broadcast. Any other key accounts for at most one in this many rows.
BUSIEST_DOCUMENTS = 10_000


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous ``row_number`` (in id order), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and the shuffle depends only on the input rows and ``seed``. Null ids are
    numbered last. Rows with the same id and text get consecutive numbers, regardless of the duplicate count, so every
    row has a unique position. Input columns are preserved unless they share a name with one of the three new columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_counts = docs.groupBy(document_key().alias("key")).agg(
        F.count("*").alias("rows")
    )
    offsets = with_running_totals(key_counts, [], "key", ["rows"])
    total, num_keys = offsets.agg(coalesce(F.sum("rows"), lit(0)), F.count("*")).first()

    copies = unique_column_name("copies", docs)
    row_numbers = offsets.select(
        "key", col("rows_before").alias("row_number"), col("rows").alias(copies)
    )
    df = (
        join_results(docs, row_numbers)
        if num_keys == total
        else _join_skewed_duplicates(docs, row_numbers, copies)
    )

    df = df.drop(copies).withColumn(
        "slot", shuffled_position(col("row_number"), total, seed)
    )
    return df.withColumns(
        {
            "shard": (col("slot") % num_shards).cast("int"),
            "slot": _div(col("slot"), num_shards),
        }
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write Parquet to the new directory ``path``, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, seed).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shuffled_position(row_number: Column, total: int, seed: int = 0) -> Column:
    """Map ``row_number`` to its position in a seeded permutation of ``0 .. total - 1``.

    The Feistel network permutes a grid with ``padding`` extra positions, fewer than the square root of ``total``.
    Out-of-range results are permuted again (cycle walking). No padding position can be visited twice, so ``padding``
    steps are always enough.
    """
    height = isqrt(max(total - 1, 0)) + 1
    width = max(-(-total // height), 1)
    padding = height * width - total

    def permute(pos: Column) -> Column:
        return _feistel(pos, height, width, seed)

    def cycle_walk(start: Column) -> Column:
        steps = sequence(lit(0), lit(padding))
        return aggregate(
            steps, start, lambda pos, _: when(pos < total, pos).otherwise(permute(pos))
        )

    return let(
        permute(row_number.cast("long")),
        lambda pos: when(pos < total, pos).otherwise(cycle_walk(pos)),
    )


def _join_skewed_duplicates(
    docs: DataFrame, row_numbers: DataFrame, copies: str
) -> DataFrame:
    """Join row numbers to ``docs``, giving each duplicate a unique number.

    Identical rows compress so well that Spark fails to detect the skew, so hot keys are broadcast to avoid a shuffle.
    """
    count = col(copies)
    hot_keys = (
        row_numbers.filter(count > 1)
        .orderBy(count.desc(), "key")
        .limit(BUSIEST_DOCUMENTS)
    )
    broadcast_joined_df = join_results(docs, broadcast(hot_keys))
    remaining_df = join_results(broadcast_joined_df.filter(count.isNull()), row_numbers)
    duplicates_df = broadcast_joined_df.filter(count.isNotNull()).unionByName(
        remaining_df.filter(count > 1)
    )
    return remaining_df.filter(count == 1).unionByName(
        _assign_unique_row_numbers(duplicates_df)
    )


def _assign_unique_row_numbers(repeated: DataFrame) -> DataFrame:
    """Number duplicates consecutively, starting from their shared ``row_number``.

    The running count is range-partitioned, so a heavily duplicated document does not overload a single task.
    """
    # Identical rows differ only by read position, so materialize the sort key to keep it stable.
    sort_key_col = unique_column_name("turn", repeated)
    sort_key = struct(
        tie_breaker(repeated).alias("columns"),
        monotonically_increasing_id().alias("place"),
    )
    materialized_df = materialize(
        repeated.withColumn(sort_key_col, sort_key), "repeated-rows"
    )
    offsets = materialized_df.select(
        "row_number", col(sort_key_col).alias("key"), lit(1).alias("rows")
    )
    offsets = with_running_totals(offsets, ["row_number"], "key", ["rows"])
    row_numbers = offsets.select(
        "key", (col("row_number") + col("rows_before")).alias("row_number")
    )
    return join_results(materialized_df, row_numbers, col(sort_key_col)).drop(
        sort_key_col
    )


def _feistel(pos: Column, height: int, width: int, seed: int) -> Column:
    def apply_round(halves: Column, round_number: Column) -> Column:
        modulus = when(round_number % 2 == 0, height).otherwise(width).cast("long")
        round_hash = pmod(
            xxhash64(lit(seed).cast("long"), round_number, halves["right"]), modulus
        )
        return struct(
            halves["right"].alias("left"),
            ((halves["left"] + round_hash) % modulus).alias("right"),
        )

    initial_halves = struct(
        _div(pos, width).alias("left"), (pos % width).alias("right")
    )
    rounds = sequence(lit(0), lit(FEISTEL_ROUNDS - 1))
    return aggregate(
        rounds,
        initial_halves,
        apply_round,
        lambda halves: halves["left"] * width + halves["right"],
    )


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
