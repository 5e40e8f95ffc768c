"""Queries that train and apply the models on a directory of raw tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loanlake.models import anomalies, behaviour, clickstream, evaluation, tuning
from loanlake.models.evaluation import Model, TimeSplit, score
from loanlake.models.monitoring import monitor_scores
from loanlake.models.scorecard import Scorecard
from loanlake.models.versions import ORIGINATION_INPUTS, ModelStore
from loanlake.months import Calendar, shift_months
from loanlake.operators.columns import select_columns
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import ROW_IDS, clickstream_feature_columns
from loanlake.plans.loading import store_gold
from loanlake.plans.release import ReleaseGate
from loanlake.plans.training import read_origination_set
from loanlake.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

HOLDOUT = TimeSplit(date(2024, 7, 1))
VALIDATION_FOLDS = (
    TimeSplit(date(2024, 1, 1), months=3),
    TimeSplit(date(2024, 4, 1), months=3),
)
BACKTEST_QUARTERS = tuple(date(2024, month, 1) for month in (1, 4, 7, 10))
FIRST_BEHAVIOUR_SCORE = date(2024, 6, 1)

_LABELLED_LOAN_COLUMNS = ("loan_id", "customer_id", "label_date", "label")


def _materialize_origination_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Materialize the origination set for repeated training passes and return it with its feature columns."""
    df = LoanBook(spark, data_dir).origination_set()
    feature_cols = [*ORIGINATION_INPUTS, *clickstream_feature_columns(df)]
    return (
        materialize(
            select_columns(df, [*_LABELLED_LOAN_COLUMNS, *feature_cols]),
            "origination-set",
        ),
        feature_cols,
    )


def _train_and_reload(df: DataFrame, family: str, cutoff: date) -> Model | None:
    """Train on labels before ``cutoff`` and return the model reloaded from a scratch datamart's model store."""
    version = ModelStore(Datamart.scratch(df.sparkSession), family).fit(df, cutoff)
    return version and version.model


def _train_with_holdout(
    spark: SparkSession, data_dir: str, family: str
) -> tuple[Model | None, DataFrame]:
    """Train on labels before the holdout period and return the model and the holdout set."""
    df, _ = _materialize_origination_set(spark, data_dir)
    return _train_and_reload(df, family, HOLDOUT.start), df.filter(HOLDOUT.is_test())


def _model_path(spark: SparkSession, name: str) -> str:
    path = Datamart.scratch(spark).path(f"models/{name}")
    log.info("the %s model is saved at %s", name, path)
    return path


def default_model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic default model, then score the out-of-time holdout set."""
    return score(*_train_with_holdout(spark, data_dir, "logistic")).select(
        *_LABELLED_LOAN_COLUMNS, "probability"
    )


def default_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest challenger, score the same holdout set, and log the test AUC."""
    scored_df = score(*_train_with_holdout(spark, data_dir, "trees")).select(
        *_LABELLED_LOAN_COLUMNS, "probability"
    )
    log.info("test AUC of the tree ensemble: %s", evaluation.auc(scored_df))
    return scored_df


def score_cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans and defaults that would be approved at each cut-off on the logistic score."""
    return evaluation.build_cutoff_table(
        default_model_logistic(spark, data_dir), step_percent=5
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logistic model's calibration by comparing predicted and observed default rates by decile."""
    return evaluation.build_calibration_table(
        default_model_logistic(spark, data_dir), bands=10
    )


def new_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the logistic model on all available labels and score the loans too recent to be labelled."""
    book, (df, _) = LoanBook(spark, data_dir), _materialize_origination_set(
        spark, data_dir
    )
    scored_df = score(
        _train_and_reload(df, "logistic", shift_months(book.calendar.last, 1)),
        book.unlabelled_openings(),
    )
    return scored_df.selectExpr(
        "loan_id",
        "customer_id",
        "snapshot_date AS feature_date",
        "loan_amt",
        "probability",
    )


def _build_scored_datamart(spark: SparkSession, data_dir: str) -> Datamart:
    """Build a scratch datamart with a model version for each quarter of 2024 and that year's predictions."""
    book = LoanBook(spark, data_dir)
    mart = store_gold(book)
    run_concurrently(spark, ModelStore(mart).train, BACKTEST_QUARTERS)
    ModelStore(mart).score(Calendar.between(BACKTEST_QUARTERS[0], book.calendar.last))
    return mart


def monthly_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored predictions for 2024 originations, each from the quarterly model version active at the time."""
    return ModelStore(_build_scored_datamart(spark, data_dir)).predictions().read()


def score_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly performance and score drift for 2024's stored predictions, using the labels available."""
    return monitor_scores(_build_scored_datamart(spark, data_dir))


def released_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the originations of all published months, excluding held months from both training and scoring."""
    book = LoanBook(spark, data_dir)
    cutoff = HOLDOUT.start
    join_keys = list(ROW_IDS)
    mart = store_gold(book)
    ReleaseGate(mart).check(book.calendar)
    version = ModelStore(mart).train(cutoff)
    scores_df = ModelStore(mart).score(book.calendar, pinned=version and version.cutoff)

    originations_df = (
        ReleaseGate(mart).read()[0].filter("mob = 0").select(join_keys).dropna()
    )
    labels_df = read_origination_set(mart).withColumnRenamed(
        "feature_date", "snapshot_date"
    )
    trained_on = coalesce(col("label_date") < cutoff, lit(False)).alias("trained_on")
    return (
        originations_df.join(labels_df, join_keys, "left")
        .join(scores_df, join_keys, "left")
        .select(*join_keys, "label", trained_on, "probability")
    )


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each logistic score the most."""
    model, test_df = _train_with_holdout(spark, data_dir, "logistic")
    if model is None:
        schema = "loan_id string, label_date date, reason_no int, feature string, contribution double"
        return spark.createDataFrame([], schema)
    return model.reasons(test_df, keep=["loan_id", "label_date"], count=3)


def default_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model over 2024, retraining before each quarter."""
    df, feature_cols = _materialize_origination_set(spark, data_dir)
    return evaluation.backtest(
        df, lambda train_df: Scorecard.fit(train_df, feature_cols), BACKTEST_QUARTERS
    )


def default_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families and hyperparameters by out-of-time validation, then refit and save the best."""
    df, feature_cols = _materialize_origination_set(spark, data_dir)
    return tuning.tune(
        df, feature_cols, VALIDATION_FOLDS, HOLDOUT, _model_path(spark, "tuned")
    )


def behaviour_default_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each performing loan's risk of reaching 30 days past due within three months, with its outcome to date."""
    book = LoanBook(spark, data_dir)
    horizon = behaviour.ScoringHorizon(FIRST_BEHAVIOUR_SCORE, as_of=book.calendar.last)
    performing_df = book.with_customer_data(
        behaviour.build_performing_months(book.loans, horizon)
    )
    features_df = materialize(
        behaviour.select_model_inputs(performing_df, horizon), "behaviour-set"
    )
    scored_df = behaviour.fit(features_df.filter(horizon.is_training())).score(
        features_df.filter(horizon.is_scored())
    )
    return scored_df.selectExpr(
        "loan_id", "customer_id", "snapshot_date", "label AS outcome", "probability"
    )


def clickstream_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by mean clickstream features and save the model for new customers."""
    model, assignments_df = clickstream.fit_segments(
        LoanBook(spark, data_dir).clickstream, count=4
    )
    model.save(spark, _model_path(spark, "segments"))
    return assignments_df


def clickstream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five principal components of the clickstream features."""
    return clickstream.compute_principal_components(
        LoanBook(spark, data_dir).clickstream, count=5
    )


def unusual_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financial record versions that are internally inconsistent or outliers, with the reasons."""
    return anomalies.detect_anomalies(
        materialize(LoanBook(spark, data_dir).financials, "financials")
    )
