"""Salting for joins and windows with skewed keys, such as a dealer account with too many rows for one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and never splits
a window. Instead, a count over the key columns finds the hot keys, their rows are distributed across salt buckets,
and matching rows on the other side are replicated to each bucket. All other keys use bucket 0 at no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from loanlake.functions.quoting import quote_identifier

SALT_COLUMN = "_slot"
ROWS_PER_SLOT = 10_000
MAX_SALT_BUCKETS = 16_384
# Limits the broadcast size. Any key beyond this limit holds at most 1/10,000 of the rows and is not salted.
MAX_HOT_KEYS = 10_000


class HotKeys:
    """The most frequent values of ``keys`` and the number of salt buckets (slots) for each.

    The counts affect only load balancing, never the result, so ``rows`` may be a cheaper proxy for the
    table being salted, such as its raw source. ``spread_by`` names columns that vary within a key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        rows_per_slot: int = ROWS_PER_SLOT,
    ):
        self._spread_by = ", ".join(map(quote_identifier, spread_by))
        self._copies = [f"_hot_{i}" for i in range(len(keys))]
        self._match = expr(
            " AND ".join(
                f"{quote_identifier(key)} <=> {alias}"
                for key, alias in zip(keys, self._copies)
            )
        )
        counts = (
            rows.groupBy(*map(quote_identifier, keys))
            .count()
            .toDF(*self._copies, "_rows")
        )
        self._hot = broadcast(
            counts.filter(f"_rows > {rows_per_slot}")
            .orderBy(desc("_rows"), *self._copies)
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                *self._copies,
                f"int(least(ceil(_rows / {rows_per_slot}), {MAX_SALT_BUCKETS})) AS _slots",
            )
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets, using a hash so that task retries are deterministic."""
        return self._with_slot(
            rows, f"int(pmod(xxhash64({self._spread_by}), coalesce(_slots, 1)))"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._with_slot(rows, "explode(sequence(0, coalesce(_slots, 1) - 1))")

    def _with_slot(self, rows: DataFrame, slot: str) -> DataFrame:
        joined_df = rows.join(self._hot, self._match, "left")
        return joined_df.withColumn(SALT_COLUMN, expr(slot)).drop(
            *self._copies, "_slots"
        )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_slot: int = ROWS_PER_SLOT,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key, salting the hot keys.

    As in a regular join, null keys never match, but they are salted like any other hot key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    hot_keys = HotKeys(rows, keys, spread_by, rows_per_slot)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.replicate(lookup_df), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )
