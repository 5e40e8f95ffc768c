"""Approximate aggregations using mergeable sketches. Each scans its input once and shuffles only sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_get_n_double,
    least,
    spark_partition_id,
    theta_sketch_agg,
    trunc,
    when,
)

from loanlake.functions.cleaning import has_text
from loanlake.functions.delinquency import LATE_DPD
from loanlake.functions.quoting import double_array_literal, sql_literal, nan_to_null
from loanlake.operators.columns import map_positions_to_names, union_all

# Standard error is 0.8% with 2**14 HyperLogLog buckets, and 0.4% with 64 shards of 2**10 theta entries.
HLL_PRECISION = 14
THETA_SHARDS = 64
THETA_PRECISION = 10
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8_000
MERGE_SHARDS = 64
PERCENTILES = (1, 25, 50, 75, 99)
# The count error is less than 3.5 / MAX_TRACKED_CUSTOMERS times the month's row count.
MAX_TRACKED_CUSTOMERS = 4_000


def monthly_borrower_sketches(loans: DataFrame, late_dpd: int = LATE_DPD) -> DataFrame:
    """Build monthly row counts and HLL sketches of all and of delinquent borrowers, for storage and rollup."""
    delinquent_customer_id = when(col("dpd") >= late_dpd, col("customer_id"))
    return (
        loans.filter("customer_id IS NOT NULL")
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("loan_rows"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("borrowers"),
            hll_sketch_agg(delinquent_customer_id, HLL_PRECISION).alias(
                "late_borrowers"
            ),
        )
    )


def borrowers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct borrowers per month, quarter, year and overall by merging the monthly sketches."""
    periods = expr("""explode(array(date_format(snapshot_date, 'yyyy-MM'),
                         concat(year(snapshot_date), '-Q', quarter(snapshot_date)),
                         string(year(snapshot_date)),
                         'all'))""")
    return (
        sketches.withColumn("period_name", periods)
        .groupBy("period_name")
        .agg(
            F.sum("loan_rows").alias("loan_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("borrowers", "late_borrowers")
            ),
        )
    )


def monthly_percentiles(
    features: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per month and column. Each estimate is an observed value."""
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double({nan_to_null(name)}, {KLL_SIZE})" for name in columns
    )
    # Each task has only one group per month, few enough to avoid sort-based aggregation. Each month's
    # sketches are then merged in two stages: within each shard of partitions, then across shards per column.
    sharded = features.groupBy(
        "snapshot_date", (spark_partition_id() % MERGE_SHARDS).alias("share")
    )
    partial_sketches = sharded.agg(expr(f"array({sketches_sql}) AS sketches"))
    partial_sketches = partial_sketches.selectExpr(
        "snapshot_date", "posexplode(sketches) AS (position, sketch)"
    )
    merge_sql = "reduce(slice(parts, 2, size(parts)), parts[0], (a, b) -> kll_sketch_merge_double(a, b)) AS sketch"
    column_sketches = partial_sketches.groupBy("snapshot_date", "position").agg(
        collect_list("sketch").alias("parts")
    )
    column_sketches = column_sketches.selectExpr("snapshot_date", "position", merge_sql)
    non_empty_sketches = column_sketches.withColumn(
        "value_count", kll_sketch_get_n_double("sketch")
    ).filter("value_count > 0")
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, {double_array_literal(percentile / 100 for percentile in percentiles)})"
    percentile = f"array({', '.join(map(sql_literal, percentiles))})[n] AS percentile"
    estimates = non_empty_sketches.selectExpr(
        "*", f"posexplode_outer({quantiles_sql}) AS (n, estimate)"
    )
    result = estimates.selectExpr(
        "snapshot_date", "position", percentile, "value_count", "estimate"
    )
    return map_positions_to_names(result, columns)


def find_heavy_hitters(raw_loans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with at least ``min_share`` of a month's rows.

    Counts are approximate, so customers with a share as low as ``0.75 * min_share`` may also be returned.
    """
    reporting_threshold = 0.75 * min_share
    top_k = int(1 / reporting_threshold) + 1
    valid_rows = raw_loans.filter(
        has_text(col("customer_id")) & col("snapshot_date").isNotNull()
    )
    monthly_top_k = valid_rows.groupBy(
        trunc("snapshot_date", "month").alias("snapshot_month")
    ).agg(
        count("*").alias("month_rows"),
        expr(
            f"approx_top_k(customer_id, {top_k}, {max(MAX_TRACKED_CUSTOMERS, 30 * top_k)}) AS top"
        ),
    )
    return (
        monthly_top_k.selectExpr(
            "snapshot_month",
            "month_rows",
            "inline(top) AS (customer_id, estimated_rows)",
        )
        .filter(col("estimated_rows") >= reporting_threshold * col("month_rows"))
        .select("snapshot_month", "customer_id", "month_rows", "estimated_rows")
    )


def estimate_customer_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct customer counts and their intersection for each pair of tables.

    IDs are hashed into disjoint shards whose estimates are summed, so no single task merges all sketches.
    """
    names = sorted(tables)
    shard = expr(f"pmod(xxhash64(customer_id), {THETA_SHARDS}) AS shard")

    def build_shard_sketches(index: int, name: str) -> DataFrame:
        valid_rows = tables[name].filter(has_text(col("customer_id")))
        return valid_rows.groupBy(shard).agg(
            theta_sketch_agg("customer_id", THETA_PRECISION).alias(f"s{index}")
        )

    def total_estimate_sql(sketch: str) -> str:
        return f"coalesce(sum(theta_sketch_estimate({sketch})), 0)"

    shard_sketches = union_all(
        build_shard_sketches(index, name) for index, name in enumerate(names)
    )
    pivoted_sketches = shard_sketches.groupBy("shard").agg(
        *(expr(f"first(s{n}, true) AS s{n}") for n in range(len(names)))
    )
    pair_exprs = (
        f"""struct({sql_literal(names[a])} AS source_a, {sql_literal(names[b])} AS source_b,
                   {total_estimate_sql(f's{a}')} AS customers_a, {total_estimate_sql(f's{b}')} AS customers_b,
                   {total_estimate_sql(f'theta_intersection(s{a}, s{b})')} AS shared)"""
        for a, b in combinations(range(len(names)), 2)
    )
    overlap = pivoted_sketches.selectExpr(
        f"array({', '.join(pair_exprs)}) AS pairs"
    ).selectExpr("inline(pairs)")
    return overlap.withColumn("shared", least("shared", "customers_a", "customers_b"))
