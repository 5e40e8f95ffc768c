"""Deterministic deduplication that keeps one whole row per key.

These operators use aggregations, so map-side partial aggregation reduces a hot key to one row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from loanlake.functions.quoting import quote_identifier
from loanlake.operators.sieve import KeyBloomFilter

HASH_BITS = 18


def keep_smallest(
    rows: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep the smallest row per key, comparing the non-key columns in schema order.

    Nulls sort first, NaN sorts last and strings sort by code point. Null keys compare equal. ``count_as``
    names an optional output column holding the number of input rows per key.
    """
    return _keep_one_per_key(rows, keys, "min", [], count_as)


def deduplicate_sparse(
    rows: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Apply ``keep_smallest`` to materialized data with few duplicates, scanning three times but shuffling few rows."""
    candidates_df, unique_df = KeyBloomFilter.of_repeats(rows, keys).split(rows)
    unique_df = (
        unique_df.withColumn(count_as, lit(1).cast("long")) if count_as else unique_df
    )
    return unique_df.union(keep_smallest(candidates_df, keys, count_as))


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order`` values per key. Nulls sort lowest; the other columns break ties."""
    return _keep_one_per_key(rows, keys, "max", order, count_as)


def keep_first_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``keep_smallest``, but compare by the SQL expressions in ``order`` first."""
    sort_cols = [f"_rank_{i}" for i in range(len(order))]
    sortable_df = rows.selectExpr(
        *(
            f"{expression} AS {sort_col}"
            for expression, sort_col in zip(order, sort_cols)
        ),
        "*",
    )
    return keep_smallest(sortable_df, keys).drop(*sort_cols)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter rows with a null-safe join on ``key``. By default, keep those whose key appears in ``keys_df``."""
    keys = keys_df.select(
        *(col(name).alias(f"wanted_{name}") for name in key)
    ).distinct()
    return rows.join(
        keys, [col(name).eqNullSafe(col(f"wanted_{name}")) for name in key], how
    )


def _keep_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_cols: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    compare_cols = [
        *order_cols,
        *(name for name in rows.columns if name not in (*keys, *order_cols)),
    ]
    agg_exprs = [f"count(*) AS {quote_identifier(count_as)}"] if count_as else []
    if compare_cols:
        agg_exprs.append(
            f"{agg_func}(struct({', '.join(map(quote_identifier, compare_cols))})) AS _kept"
        )
    if not agg_exprs:
        return rows.distinct()
    # This sort-based aggregation compares 8-byte prefixes first. Sequential IDs share a prefix, so grouping by a
    # key hash first avoids most full comparisons. The hash is also shuffled, so it is kept short to compress well.
    key_hash = expr(
        f"shiftrightunsigned(xxhash64({', '.join(map(quote_identifier, keys))}), {64 - HASH_BITS}) AS _key_hash"
    )
    deduped_df = rows.groupBy(key_hash, *map(quote_identifier, keys)).agg(
        *map(expr, agg_exprs)
    )
    output_cols = [*rows.columns, count_as] if count_as else rows.columns
    return deduped_df.selectExpr(
        *(
            (
                f"_kept.{quote_identifier(name)}"
                if name in compare_cols
                else quote_identifier(name)
            )
            for name in output_cols
        )
    )
