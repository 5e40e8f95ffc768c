"""Exact ranking within groups of any size, and rank-based metrics (AUC and KS)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from loanlake.workspace import ScratchSpace, materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add each weight's exclusive running sum (``<weight>_before``) and total (``<weight>_total``) per group.

    ``df`` must have one row per group and ``order_col`` value, and no nulls in ``group_cols``. A window per
    group would put the whole group in one task. Instead, the rows are range-partitioned, and each partition's
    running sum is offset by the totals of the preceding partitions. The result reads from a materialized copy
    of the input, which is cleaned up with the job's ``scratch`` space if one is provided.
    """
    # Range boundaries are sampled, so materialize the partition IDs to keep them consistent across both plans.
    partitioned_df = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = (
        scratch.store(partitioned_df)
        if scratch
        else materialize(partitioned_df, "ranges")
    )

    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_sums = partitioned_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets = partition_sums.select(
        *group_cols,
        "_range",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_before")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(local_window)
        - col(name)
        for name in weight_cols
    }
    return (
        partitioned_df.join(offsets, [*group_cols, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def count_labels(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the ``goods`` (label 0) and ``bads`` (label 1) in each group."""
    return df.groupBy(*group_cols).agg(
        expr("count_if(label = 0) AS goods"), expr("count_if(label = 1) AS bads")
    )


def compute_auc_ks(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Compute ``goods``, ``bads``, ``auc`` and ``ks`` per group, where a higher ``score_col`` predicts label 1.

    Both metrics are exact and are null if either class is absent. Ties count as half in the AUC. Null scores are ignored.
    """
    counts = count_labels(
        df.filter(col(score_col).isNotNull()), [*group_cols, score_col]
    )
    cumulative_counts = with_running_totals(
        counts, group_cols, score_col, ["goods", "bads"], scratch
    )
    cdf_diff_sql = "try_divide(goods_before + goods, goods_total) - try_divide(bads_before + bads, bads_total)"
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("goods").alias("goods"),
        F.sum("bads").alias("bads"),
        expr(
            "try_divide(sum(bads * (goods_before + goods / 2)), double(sum(goods)) * sum(bads)) AS auc"
        ),
        expr(f"max(abs({cdf_diff_sql})) AS ks"),
    )
