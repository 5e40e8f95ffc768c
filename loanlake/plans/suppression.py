"""Suppression list of erased customers, checked by every job that ingests rows into a datamart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    trim,
    unhex,
)

from loanlake.functions.cleaning import ascii_upper
from loanlake.operators.columns import select_columns
from loanlake.operators.skew import SALT_COLUMN, HotKeys
from loanlake.plans.datamart import Datamart
from loanlake.sources.partitioned import PartitionedTable


def person() -> Column:
    """Return the SHA-256 hash of the trimmed, ASCII-uppercased customer id, or null if the id is null or blank."""
    return sha2(
        nullif(ascii_upper(trim(col("customer_id").cast("string"))), lit("")), 256
    )


def erasures(mart: Datamart) -> PartitionedTable:
    """Return the table of ``person`` hashes and inclusive ``erased_through`` cutoffs, partitioned by ``run_date``.

    Rows dated after the cutoff are not suppressed, since a former borrower may take out a new loan.
    """
    return mart.table("erasures", "run_date")


def without_erased(
    mart: Datamart,
    df: DataFrame,
    date_column: str = "snapshot_date",
    like: PartitionedTable | None = None,
) -> DataFrame:
    """Filter out suppressed rows. Hot keys are detected in ``like``, if available, to avoid an extra scan of ``df``."""
    if not erasures(mart).partitions():
        return df
    reference_df = like.read() if like and like.columns() else df
    hot_keys = HotKeys(
        reference_df.select(_person_digest().alias("_person")),
        ["_person"],
        spread_by=["_task"],
    )
    salted_df = hot_keys.spread(
        df.withColumns({"_person": _person_digest(), "_task": spark_partition_id()})
    )
    salted_df = salted_df.join(
        hot_keys.replicate(_read_suppression_list(mart)),
        ["_person", SALT_COLUMN],
        "left",
    )
    return select_columns(
        salted_df.filter(
            col("_through").isNull() | (col(date_column) > col("_through"))
        ),
        df.columns,
    )


def partitions_with_erased(
    mart: Datamart, table: PartitionedTable, date_column: str = "snapshot_date"
) -> list:
    """Return the partitions of a stored table that contain rows covered by an erasure."""
    if "customer_id" not in table.columns() or not erasures(mart).partitions():
        return []
    customers = (
        table.read()
        .select(*dict.fromkeys([table.partition_by, date_column]), "customer_id")
        .distinct()
    )
    matched_df = customers.join(
        _read_suppression_list(mart),
        (_person_digest() == col("_person")) & (col(date_column) <= col("_through")),
        "semi",
    )
    return sorted(
        value for (value,) in matched_df.select(table.partition_by).distinct().collect()
    )


def _person_digest() -> Column:
    """Return the ``person`` hash as binary, which is half the shuffle size of the hex string."""
    return unhex(person())


def _read_suppression_list(mart: Datamart) -> DataFrame:
    return (
        erasures(mart)
        .read()
        .groupBy(unhex("person"))
        .agg(F.max("erased_through"))
        .toDF("_person", "_through")
    )
