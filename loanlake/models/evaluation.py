"""Out-of-time evaluation of loan default models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, try_divide

from loanlake.models.scorecard import Scorecard
from loanlake.models.trees import TreeEnsemble
from loanlake.months import shift_months
from loanlake.operators.columns import union_all
from loanlake.operators.ranking import count_labels, compute_auc_ks, with_running_totals
from loanlake.workspace import run_concurrently

Model = Scorecard | TreeEnsemble
Trainer = Callable[[DataFrame], Model | None]


@dataclass(frozen=True)
class TimeSplit:
    """A split on label date: train before ``start``, test on the next ``months`` (unbounded if None)."""

    start: date
    months: int | None = None

    def is_training(self) -> Column:
        return col("label_date") < self.start

    def is_test(self) -> Column:
        from_start = col("label_date") >= self.start
        return (
            from_start & (col("label_date") < shift_months(self.start, self.months))
            if self.months
            else from_start
        )


def score(model: Model | None, df: DataFrame) -> DataFrame:
    """Add a ``probability`` column, or return an empty DataFrame if no model could be trained."""
    return (
        model.score(df)
        if model
        else df.limit(0).withColumn("probability", lit(None).cast("double"))
    )


def compute_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute calibration (mean probability, Brier score) and ranking (AUC, KS) metrics per group."""
    calibration_df = scored_df.groupBy(*group_cols).agg(
        expr("avg(probability) AS mean_probability"),
        expr("avg(pow(probability - label, 2)) AS brier"),
    )
    auc_ks_df = compute_auc_ks(scored_df, group_cols, "probability").drop(
        "goods", "bads"
    )
    return calibration_df.join(auc_ks_df, list(group_cols))


def auc(scored_df: DataFrame) -> float | None:
    """Return the exact AUC over all rows, or None if either class is missing."""
    return compute_auc_ks(scored_df, [], "probability").first().auc


def backtest(df: DataFrame, trainer: Trainer, quarters: Sequence[date]) -> DataFrame:
    """Retrain from scratch before each quarter and evaluate the model on that quarter's labels."""

    def score_quarter(start: date) -> DataFrame:
        split = TimeSplit(start, months=3)
        scored_df = score(
            trainer(df.filter(split.is_training())), df.filter(split.is_test())
        )
        return scored_df.select(
            lit(start).alias("quarter_start"), "label", "probability"
        )

    def count_split_rows(start: date) -> DataFrame:
        split = TimeSplit(start, months=3)
        return df.agg(
            lit(start).alias("quarter_start"),
            count_if(split.is_training()).alias("train_rows"),
            count_if(split.is_test()).alias("test_rows"),
            count_if(split.is_test() & (col("label") == 1)).alias("defaults"),
        )

    metrics_df = compute_metrics(
        union_all(run_concurrently(df.sparkSession, score_quarter, quarters)),
        ["quarter_start"],
    )
    return union_all(map(count_split_rows, quarters)).join(
        metrics_df, "quarter_start", "left"
    )


def build_calibration_table(scored_df: DataFrame, bands: int = 10) -> DataFrame:
    """Compare predicted and observed default rates in equal-frequency score bands, numbered from the lowest.

    Tied scores share a band. ``z_score`` is observed minus expected defaults, in standard deviations, assuming
    calibrated scores. An absolute value above about 2 indicates significant miscalibration.
    """
    counts_df = count_labels(scored_df, ["probability"]).selectExpr(
        "*", "goods + bads AS loans"
    )
    cumulative_df = with_running_totals(counts_df, [], "probability", ["loans"])
    variance_sql = "sum(loans * probability * (1 - probability))"
    return cumulative_df.groupBy(
        expr(f"int({bands} * loans_before DIV loans_total) + 1 AS band")
    ).agg(
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.sum("loans").alias("loans"),
        F.sum("bads").alias("defaults"),
        expr("sum(loans * probability) / sum(loans) AS predicted_rate"),
        expr("sum(bads) / sum(loans) AS default_rate"),
        expr(
            f"try_divide(sum(bads - loans * probability), sqrt({variance_sql})) AS z_score"
        ),
    )


def build_cutoff_table(scored_df: DataFrame, step_percent: int = 5) -> DataFrame:
    """For each cut-off, count the loans and defaults that would be approved with a score at or below it."""
    min_cutoff_sql = f"int(least(greatest(ceil(100 * probability / {step_percent}), 1) * {step_percent}, 100))"
    bands_df = scored_df.groupBy(expr(f"{min_cutoff_sql} AS cutoff_percent")).agg(
        count("*").alias("loans"), F.sum("label").alias("defaults")
    )
    cutoffs = sorted({*range(step_percent, 100, step_percent), 100})
    cutoffs_df = scored_df.sparkSession.range(1).select(
        explode(lit(cutoffs)).alias("cutoff_percent")
    )
    # Unpartitioned windows are safe here: there is only one row per cut-off.
    cumulative_window = Window.orderBy("cutoff_percent")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    approvals_df = (
        cutoffs_df.join(bands_df, "cutoff_percent", "left")
        .fillna(0)
        .select(
            "cutoff_percent",
            F.sum("loans").over(total_window).alias("test_rows"),
            F.sum("defaults").over(total_window).alias("test_defaults"),
            F.sum("loans").over(cumulative_window).alias("approved"),
            F.sum("defaults").over(cumulative_window).alias("approved_defaults"),
        )
    )
    return approvals_df.withColumn(
        "default_rate", try_divide("approved_defaults", "approved")
    )
