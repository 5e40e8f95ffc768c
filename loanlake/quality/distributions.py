"""Feature distribution checks: monthly profiles, drift from a baseline and pairwise correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from loanlake.functions.quoting import double_array_literal, finite_or_null, nan_to_null
from loanlake.operators.columns import melt, map_positions_to_names
from loanlake.operators.correlation import pairwise_correlations
from loanlake.operators.ranking import with_running_totals

DRIFT_BINS = 10
# Lower bound on a bin's share, so an empty bin contributes a large but finite PSI term.
MIN_BIN_SHARE = 0.0001


def profile_features(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute finite, missing and zero counts, min, max, mean and standard deviation per month and column."""
    column_stats = (
        melt(features, ["snapshot_date"], columns, finite_or_null)
        .groupBy("snapshot_date", "position")
        .agg(
            expr("count(value) AS present"),
            expr("count(*) - count(value) AS missing"),
            expr("count_if(value = 0) AS zeros"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean"),
            expr("IF(min(value) = max(value), 0, stddev_pop(value)) AS stddev"),
        )
    )
    return map_positions_to_names(column_stats, columns)


def compute_correlations(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, using rows where both values are finite."""
    names = sorted(columns)
    pairs = pairwise_correlations(features, names).filter("a < b")
    with_feature_a = map_positions_to_names(
        pairs.withColumnRenamed("a", "position"), names, "feature_a"
    )
    return map_positions_to_names(
        with_feature_a.withColumnRenamed("b", "position"), names, "feature_b"
    )


def compute_decile_edges(df: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Return each column's distinct exact deciles: the smallest values whose cumulative share reaches k/10."""
    counts = (
        melt(df, [], columns, nan_to_null)
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    cumulative_counts = with_running_totals(counts, ["position"], "value", ["count"])
    start_decile = f"{DRIFT_BINS} * count_before DIV count_total"
    end_decile = f"least({DRIFT_BINS} * (count_before + count) DIV count_total, {DRIFT_BINS - 1})"
    edge_rows = sorted(
        cumulative_counts.filter(f"{end_decile} > {start_decile}")
        .select("position", "value")
        .collect()
    )
    return [
        [row.value for row in edge_rows if row.position == position]
        for position in range(len(columns))
    ]


def compute_psi(
    features: DataFrame, columns: Sequence[str], monitoring_start: date
) -> DataFrame:
    """Compute the population stability index (PSI) per column and month from ``monitoring_start`` onwards.

    All earlier rows form the baseline, whose deciles define the bin edges. Missing values get a separate bin.
    """
    is_baseline = col("snapshot_date") < monitoring_start
    bin_edges = compute_decile_edges(features.filter(is_baseline), columns)

    def exceeds_edge_sql(index: int) -> str:
        edge_per_column = (
            edges[index] if index < len(edges) else math.inf for edges in bin_edges
        )
        return f"int(value > {double_array_literal(edge_per_column)}[position])"

    bin_index = expr(
        f"coalesce({' + '.join(map(exceeds_edge_sql, range(DRIFT_BINS - 1)))}, {DRIFT_BINS}) AS bin"
    )
    period_features = features.withColumn(
        "snapshot_date", when(~is_baseline, col("snapshot_date"))
    )
    counts = (
        melt(period_features, ["snapshot_date"], columns, nan_to_null)
        .groupBy("position", "snapshot_date", bin_index)
        .count()
    )
    share_exprs = (
        f"greatest(sum(IF(bin = {n}, count, 0)) / sum(count), {MIN_BIN_SHARE})"
        for n in range(DRIFT_BINS + 1)
    )
    period_shares = counts.groupBy("position", "snapshot_date").agg(
        F.sum("count").alias("row_count"),
        expr(f"array({', '.join(share_exprs)}) AS actual"),
    )
    expected = F.max(when(col("snapshot_date").isNull(), col("actual"))).over(
        Window.partitionBy("position")
    )
    psi = "aggregate(zip_with(actual, expected, (a, e) -> (a - e) * ln(a / e)), 0D, (total, term) -> total + term)"
    monthly_shares = period_shares.withColumn("expected", expected).filter(
        "snapshot_date IS NOT NULL"
    )
    return map_positions_to_names(
        monthly_shares.selectExpr(
            "position", "snapshot_date", "row_count", f"{psi} AS psi"
        ),
        columns,
    )
