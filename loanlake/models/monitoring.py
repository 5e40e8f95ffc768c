"""Monitoring of deployed models, comparing stored predictions with labels that arrive months later."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, broadcast, count, expr, lit

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.models.versions import ModelStore
from loanlake.months import Calendar, shift_months
from loanlake.operators.columns import union_all
from loanlake.operators.ranking import compute_auc_ks, with_running_totals
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import ROW_IDS
from loanlake.plans.release import ReleaseGate
from loanlake.workspace import ScratchSpace, scratch_tables

_MONTH = ["snapshot_date"]
_VERSION_ORDER_SCHEMA = "snapshot_date date, model_version date, turn int"


def monitor_scores(
    mart: Datamart,
    family: str = "logistic",
    definition: LabelDefinition = DEFAULT_LABEL,
    months: Calendar | None = None,
) -> DataFrame:
    """Write and return one metrics row for each of the ``months`` (by default, all) that has predictions.

    ``scored`` counts all scored loans, and ``labelled`` those with an outcome in a published month. ``defaults``,
    ``expected_defaults`` and ``auc`` cover labelled loans only. Missing labels are never treated as 0, so a later run
    backfills the month. ``score_drift`` needs no labels: it is the KS statistic between the month's score
    distribution and the model's training score distribution.
    """
    store = ModelStore(mart, family, definition)
    table = mart.table(f"monitoring/scores/{store.name}")
    if months is None:
        months = Calendar.of([*store.predictions().partitions(), *table.partitions()])
    predictions_df = store.predictions().read(months)
    _, labels_df = ReleaseGate(mart, definition).read(
        Calendar.of(shift_months(day, definition.mob) for day in months)
    )
    outcomes_df = labels_df.withColumn(
        "snapshot_date", add_months("snapshot_date", -definition.mob)
    )

    with scratch_tables(mart.spark, "score-monitoring") as scratch:
        joined_df = predictions_df.join(outcomes_df, list(ROW_IDS), "left")
        joined_df = scratch.store(
            joined_df.select(*_MONTH, "model_version", "probability", "label")
        )
        totals_df = joined_df.groupBy(*_MONTH, "model_version").agg(
            count("*").alias("scored"),
            count("label").alias("labelled"),
            expr("count_if(label = 1) AS defaults"),
            expr("sum(IF(label IS NULL, 0D, probability)) AS expected_defaults"),
        )
        auc_df = compute_auc_ks(
            joined_df.filter("label IS NOT NULL"), _MONTH, "probability", scratch
        ).select(*_MONTH, "auc")
        report_df = totals_df.join(auc_df, _MONTH, "left").join(
            _compute_score_drift(joined_df, store, scratch), _MONTH, "left"
        )
        table.overwrite(report_df, months)
    return table.read(months)


def _compute_score_drift(
    predictions_df: DataFrame, store: ModelStore, scratch: ScratchSpace
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic of each month's scores and its version's training scores.

    Each version's training scores are ranked once, together with all months it scored. Each month has its own count
    column, so scores from other months only repeat an existing CDF difference and cannot change the maximum.
    """
    months_by_version = defaultdict(list)
    for month, cutoff in sorted(
        predictions_df.select(*_MONTH, "model_version").distinct().collect()
    ):
        months_by_version[cutoff].append(month)
    month_indices = [
        (month, cutoff, i)
        for cutoff, months in months_by_version.items()
        for i, month in enumerate(months)
    ]
    month_index_df = broadcast(
        predictions_df.sparkSession.createDataFrame(
            month_indices, _VERSION_ORDER_SCHEMA
        )
    )
    score_dfs = [
        predictions_df.join(month_index_df, [*_MONTH, "model_version"]).select(
            "model_version", "probability", "turn"
        )
    ]
    score_dfs += [
        store.training_scores(cutoff).withColumn("model_version", lit(cutoff))
        for cutoff in months_by_version
    ]

    weight_cols = [
        f"month_{i}"
        for i in range(max(map(len, months_by_version.values()), default=1))
    ]
    counts_df = (
        union_all(score_dfs)
        .filter("probability IS NOT NULL")
        .groupBy("model_version", "probability")
        .agg(
            expr("count_if(turn IS NULL) AS training"),
            *(
                expr(f"count_if(turn = {i}) AS {name}")
                for i, name in enumerate(weight_cols)
            ),
        )
    )
    cumulative_df = with_running_totals(
        counts_df, ["model_version"], "probability", ["training", *weight_cols], scratch
    )
    ks_sql = ", ".join(
        f"max(abs({_cumulative_share_sql('training')} - {_cumulative_share_sql(name)}))"
        for name in weight_cols
    )
    ks_df = cumulative_df.groupBy("model_version").agg(expr(f"array({ks_sql}) AS gaps"))
    return ks_df.join(month_index_df, "model_version").selectExpr(
        *_MONTH, "gaps[turn] AS score_drift"
    )


def _cumulative_share_sql(weight_col: str) -> str:
    return f"try_divide({weight_col}_before + {weight_col}, {weight_col}_total)"
