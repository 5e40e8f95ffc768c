"""Univariate measures of predictive power, used to detect label leakage and uninformative features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, try_divide

from loanlake.functions.quoting import nan_to_null
from loanlake.operators.columns import melt, map_positions_to_names
from loanlake.operators.ranking import count_labels, compute_auc_ks, with_running_totals

SUSPICIOUS_AUC = (0.05, 0.95)
WOE_BINS = 10
MISSING_BIN = -1


def detect_leakage(training_set: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact AUC against the label and flag near-perfect predictors as ``suspicious``."""
    scores = compute_auc_ks(
        melt(training_set, ["label"], columns, nan_to_null), ["position"], "value"
    )
    column_positions = training_set.sparkSession.range(len(columns)).selectExpr(
        "int(id) AS position"
    )
    low, high = SUSPICIOUS_AUC
    audit = column_positions.join(scores, "position", "left").selectExpr(
        "position",
        "coalesce(goods + bads, 0) AS used_rows",
        "coalesce(bads, 0) AS defaults",
        "auc",
        f"coalesce(auc <= {low} OR auc >= {high}, false) AS suspicious",
    )
    return map_positions_to_names(audit, columns)


def weight_of_evidence(training_set: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute goods, bads and ``woe`` per column and decile, plus each column's information value (``iv``).

    Tied values share a bin, and missing values get a separate bin. Counts are smoothed by adding 0.5 to keep
    the logarithm finite.
    """
    counts = count_labels(
        melt(training_set, ["label"], columns, nan_to_null), ["position", "value"]
    )
    counts = counts.selectExpr(
        "*", "value IS NULL AS is_missing", "goods + bads AS rows"
    )
    cumulative_counts = with_running_totals(
        counts, ["position", "is_missing"], "value", ["rows"]
    )
    bin_index = expr(
        f"int(IF(is_missing, {MISSING_BIN}, {WOE_BINS} * rows_before DIV rows_total)) AS bin"
    )
    bins = cumulative_counts.groupBy("position", bin_index).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("goods").alias("goods"),
        F.sum("bads").alias("bads"),
    )
    feature_window = Window.partitionBy("position")
    good_share, bad_share = (
        try_divide(col(name) + 0.5, F.sum(name).over(feature_window))
        for name in ("goods", "bads")
    )
    with_woe = bins.withColumns(
        {"woe": log(good_share / bad_share), "gap": good_share - bad_share}
    )
    with_iv = with_woe.withColumn(
        "iv", F.sum(col("gap") * col("woe")).over(feature_window)
    ).drop("gap")
    return map_positions_to_names(with_iv, columns)
