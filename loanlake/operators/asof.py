"""Point-in-time (as-of) joins against versioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame

from loanlake.functions.quoting import quote_identifier
from loanlake.operators.columns import union_all
from loanlake.operators.skew import SALT_COLUMN, HotKeys

# A typical task can sort this many rows of about 50 columns twice in memory.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class History:
    """A versioned lookup table with at most one version per key and date.

    ``date_as`` names the output column for the matched version's date. Versions older than
    ``max_age_months`` do not match; 0 requires an exact date match and None disables the limit.
    """

    versions: DataFrame
    date_as: str
    max_age_months: int | None = None


def asof_join(
    rows: DataFrame,
    histories: Sequence[History],
    *,
    hot: HotKeys | None,
    key: str = "customer_id",
    on: str = "snapshot_date",
    partitions: int | None = None,
) -> DataFrame:
    """Join each row to its key's latest version in every history, as of the row's date (inclusive).

    All fields come from the matched version, including nulls. Unmatched rows are kept with null values;
    a null key or date never matches.

    Rows and versions are unioned, and the latest version is forward-filled over a window per key. This
    takes one shuffle and one sort for any number of histories and avoids join fan-out. The ``hot`` keys
    are salted across several window partitions; pass None only if ``rows`` has a single row per key and
    date. ``partitions`` sets the number of tasks, which otherwise follows the session configuration.
    """
    version_cols = [f"_version_{i}" for i in range(len(histories))]
    probes = rows.selectExpr("*", "true AS _is_probe")
    versions = union_all(
        _pack_versions(history, key, on, name)
        for history, name in zip(histories, version_cols)
    )
    partition_cols = [quote_identifier(key)]
    if hot:
        probes = hot.spread(probes)
        versions = hot.replicate(versions)
        partition_cols = [*partition_cols, SALT_COLUMN]
    combined_df = union_all([probes, versions])
    if partitions:
        combined_df = combined_df.repartition(partitions, *partition_cols)

    # Versions sort before probe rows with the same date, so same-day versions match.
    window_sql = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {quote_identifier(on)}, _is_probe ROWS UNBOUNDED PRECEDING"
    input_cols = [quote_identifier(name) for name in rows.columns]
    forward_fill_exprs = (
        f"last({name}, true) OVER ({window_sql}) AS {name}" for name in version_cols
    )
    matched_df = combined_df.selectExpr(
        *input_cols, "_is_probe", *forward_fill_exprs
    ).filter("_is_probe")
    fresh_df = matched_df.selectExpr(
        *input_cols,
        *(
            _null_if_stale_sql(history, on, name)
            for history, name in zip(histories, version_cols)
        ),
    )
    return fresh_df.selectExpr(*input_cols, *(f"{name}.*" for name in version_cols))


def estimate_partitions(tables: Sequence[DataFrame]) -> int | None:
    """Estimate the partitions ``asof_join`` needs to sort without spilling, or return None if the default suffices.

    The session's shuffle partition count does not scale with the input, and adaptive query execution (AQE) only
    lowers it. This triggers a row count, so the tables should be materialized.
    """
    required_partitions = ceil(
        union_all(table.selectExpr("1 AS one") for table in tables).count()
        / ROWS_PER_TASK
    )
    spark = tables[0].sparkSession
    # AQE coalesces small partitions down to about one per core.
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_partitions if required_partitions > min_partitions else None


def _pack_versions(history: History, key: str, on: str, name: str) -> DataFrame:
    """Pack each version into a struct so that null fields are not forward-filled from older versions."""
    value_cols = [
        quote_identifier(column)
        for column in history.versions.columns
        if column not in (key, on)
    ]
    fields = ", ".join(
        [f"{quote_identifier(on)} AS {quote_identifier(history.date_as)}", *value_cols]
    )
    return history.versions.filter(
        f"{quote_identifier(key)} IS NOT NULL AND {quote_identifier(on)} IS NOT NULL"
    ).selectExpr(
        quote_identifier(key),
        quote_identifier(on),
        "false AS _is_probe",
        f"struct({fields}) AS {name}",
    )


def _null_if_stale_sql(history: History, on: str, name: str) -> str:
    if history.max_age_months is None:
        return name
    cutoff_sql = f"add_months({quote_identifier(on)}, {-history.max_age_months})"
    return f"IF({name}.{quote_identifier(history.date_as)} >= {cutoff_sql}, {name}, NULL) AS {name}"
