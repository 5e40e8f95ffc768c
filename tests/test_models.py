"""Test the loan default models against a NumPy reference implementation and on holdout months."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr

from loanlake.models import behaviour, evaluation, queries, tuning
from loanlake.models.evaluation import TimeSplit
from loanlake.models.scorecard import Scorecard
from loanlake.models.trees import TreeEnsemble, random_forest
from loanlake.months import shift_months
from loanlake.plans.silver import clean_loans
from loanlake.sources.catalog import LOANS
from loanlake.sql_definitions import expand_sql_references, load_sql
from tests.compare import assert_tables_equal, connect_duckdb, records
from tests.frames import column, frame, source_rows, collect_sorted_rows
from tests.odd_rows import INF, NAN, make_loan_row, month

INPUTS = [*queries.ORIGINATION_INPUTS, *(f"fe_{number}" for number in range(1, 21))]
KEY = ["loan_id", "label_date"]


def auc(labels, scores) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_default = np.asarray(labels) == 1
    return (ranks[is_default].mean() - (is_default.sum() + 1) / 2) / (~is_default).sum()


def fit_reference_model(
    train: pd.DataFrame, test: pd.DataFrame, feature_cols: list[str]
) -> tuple[np.ndarray, pd.DataFrame]:
    """Fit the scorecard's objective with Newton's method and return test probabilities and feature contributions."""
    train_features, test_features = (
        pdf[feature_cols].astype(float).replace([INF, -INF], NAN)
        for pdf in (train, test)
    )
    std = train_features.std(ddof=0).where(train_features.nunique() > 1)
    x, x_test = (
        ((pdf - train_features.mean()) / std).fillna(0)
        for pdf in (train_features, test_features)
    )
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([0.01] * len(feature_cols) + [0])
    weights = np.zeros(len(feature_cols) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - train.label.to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * p * (1 - p)) @ design / len(x) + ridge, gradient
        )
    contributions = x_test * weights[:-1]
    return (
        1 / (1 + np.exp(-contributions.sum(axis=1).to_numpy() - weights[-1])),
        contributions,
    )


@pytest.fixture(scope="module")
def origination(sample_dir) -> pd.DataFrame:
    pdf = (
        connect_duckdb(sample_dir)
        .sql(load_sql("origination_training_set"))
        .to_arrow_table()
        .to_pandas()
    )
    return pdf.sort_values(KEY, ignore_index=True)


@pytest.fixture(scope="module")
def holdout(origination) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the holdout rows with reference probabilities, and their feature contributions."""
    is_test = origination.label_date >= queries.HOLDOUT.start
    probabilities, contributions = fit_reference_model(
        origination[~is_test], origination[is_test], INPUTS
    )
    return origination[is_test].assign(probability=probabilities), contributions


@pytest.fixture(scope="module")
def small_set(spark):
    """Return a year of labels that depend on ``signal``, plus constant, all-null and non-finite features."""
    rng = np.random.default_rng(1)
    signal = rng.normal(size=720)
    labels = (rng.random(720) < 1 / (1 + np.exp(1 - 2 * signal))).astype(int)
    partly_missing = rng.choice([None, NAN, INF, 1.0, 2.0], 720)
    rows = [
        (n, month(n % 12), int(labels[n]), signal[n], 0.1, None, partly_missing[n])
        for n in range(720)
    ]
    schema = "id int, label_date date, label int, signal double, flat double, absent int, holed double"
    return frame(spark, schema, rows)


SMALL_INPUTS = ["signal", "flat", "absent", "holed"]


def test_logistic_scores_match_reference_model(spark, sample_dir, holdout):
    scored = (
        queries.default_model_logistic(spark, sample_dir).toPandas().sort_values(KEY)
    )
    assert (
        scored[[*KEY, "label"]].values.tolist()
        == holdout[0][[*KEY, "label"]].values.tolist()
    )
    assert scored.probability.to_numpy() == pytest.approx(
        holdout[0].probability.to_numpy(), rel=1e-3
    )


def test_reason_codes_are_the_largest_contributions(spark, sample_dir, holdout):
    reasons = (
        queries.score_reason_codes(spark, sample_dir)
        .toPandas()
        .sort_values([*KEY, "reason_no"])
    )
    contributions = holdout[1].to_numpy()
    top_contributions = -np.sort(-contributions, axis=1)[:, :3].ravel()
    reason_contributions = contributions[
        np.arange(len(reasons)) // 3, reasons.feature.map(INPUTS.index)
    ]
    assert reasons.contribution.to_numpy() == pytest.approx(top_contributions, abs=1e-3)
    assert reason_contributions == pytest.approx(top_contributions, abs=1e-3)
    assert not reasons.duplicated([*KEY, "feature"]).any()


def test_cutoff_table_counts_approved_loans(spark, sample_dir, holdout):
    test = holdout[0]
    table = sorted(collect_sorted_rows(queries.score_cutoff_table(spark, sample_dir)))
    assert [row[0] for row in table] == list(range(5, 101, 5))
    for cutoff, row_count, defaults, approved, approved_defaults, rate in table:
        min_approved, max_approved = (
            test[test.probability <= cutoff / 100 * margin] for margin in (0.999, 1.001)
        )
        assert (row_count, defaults) == (len(test), test.label.sum())
        assert len(min_approved) <= approved <= len(max_approved)
        assert min_approved.label.sum() <= approved_defaults <= max_approved.label.sum()
        assert rate == (approved_defaults / approved if approved else None)


def test_calibration_compares_predicted_and_observed_rates_by_decile(
    spark, sample_dir, holdout
):
    test = holdout[0]
    bands = test.groupby(10 * (test.probability.rank(method="min") - 1) // len(test))
    table = queries.score_calibration(spark, sample_dir).toPandas().sort_values("band")
    assert table.band.tolist() == list(range(1, 11))
    assert table.loans.tolist() == bands.size().tolist()
    assert table.defaults.tolist() == bands.label.sum().tolist()
    assert table.predicted_rate.to_numpy() == pytest.approx(
        bands.probability.mean().to_numpy(), rel=1e-3
    )
    std = bands.probability.agg(lambda p: np.sqrt((p * (1 - p)).sum()))
    residual = bands.label.sum() - bands.probability.sum()
    assert table.z_score.to_numpy() == pytest.approx(
        (residual / std).to_numpy(), abs=1e-2
    )


def test_new_loans_are_scored_by_model_trained_on_all_labels(
    spark, sample_dir, origination
):
    query = """SELECT * FROM (${feature_rows})
               WHERE mob = 0 AND loan_id IS NOT NULL AND snapshot_date > DATE '2024-06-01'
               ORDER BY loan_id, snapshot_date"""
    new_loans = (
        connect_duckdb(sample_dir)
        .sql(expand_sql_references(query))
        .to_arrow_table()
        .to_pandas()
    )
    scored = (
        queries.new_loan_scores(spark, sample_dir)
        .toPandas()
        .sort_values(["loan_id", "feature_date"])
    )
    assert scored.loan_id.tolist() == new_loans.loan_id.tolist()
    assert scored.probability.to_numpy() == pytest.approx(
        fit_reference_model(origination, new_loans, INPUTS)[0], rel=1e-3
    )


def test_backtest_refits_before_each_quarter(spark, sample_dir, origination):
    actual = {
        row.pop("quarter_start"): row
        for row in records(queries.default_model_backtest(spark, sample_dir))
    }
    assert sorted(actual) == list(queries.BACKTEST_QUARTERS)
    for start, row in actual.items():
        train = origination[origination.label_date < start]
        test = origination[
            origination.label_date.between(
                start, shift_months(start, 3), inclusive="left"
            )
        ]
        scores, labels = (
            fit_reference_model(train, test, INPUTS)[0],
            test.label.to_numpy(),
        )
        ks = max(
            abs(
                (scores[labels == 0] <= score).mean()
                - (scores[labels == 1] <= score).mean()
            )
            for score in scores
        )
        brier = ((scores - labels) ** 2).mean()
        expected = [
            len(train),
            len(test),
            labels.sum(),
            scores.mean(),
            brier,
            auc(labels, scores),
            ks,
        ]
        assert list(row.values()) == pytest.approx(expected, abs=1e-3)


def test_random_forest_performs_comparably_to_logistic_model(
    spark, sample_dir, holdout
):
    scored = queries.default_model_trees(spark, sample_dir).toPandas()
    test = holdout[0]
    assert len(scored) == len(test) and scored.probability.between(0, 1).all()
    assert (
        auc(scored.label, scored.probability)
        >= auc(test.label, test.probability) - 0.05
    )
    assert scored.probability.mean() == pytest.approx(test.probability.mean(), abs=0.05)


def test_scorecard_mean_imputes_invalid_values_and_reloads_unchanged(
    spark, small_set, tmp_path
):
    model = Scorecard.fit(small_set, SMALL_INPUTS, path=str(tmp_path / "model"))
    assert Scorecard.load(spark, str(tmp_path / "model")) == model
    pdf = small_set.toPandas()
    expected, _ = fit_reference_model(pdf, pdf, SMALL_INPUTS)
    assert column(model.score(small_set), "probability") == pytest.approx(
        expected, rel=1e-3
    )


def test_random_forest_is_independent_of_row_order(small_set):
    shuffled_df = small_set.orderBy(desc("signal")).repartition(3)
    first, second = (
        TreeEnsemble.fit(df, SMALL_INPUTS, random_forest(trees=3))
        for df in (small_set, shuffled_df)
    )
    scores = column(first.score(small_set), "probability")
    assert scores == column(second.score(small_set), "probability")
    assert auc(column(small_set, "label"), scores) > 0.8


def test_random_forest_on_large_input_is_independent_of_shuffle_partitions(spark):
    df = spark.range(12_000).selectExpr(
        "sin(id) AS x", "cos(3 * id) AS y", "int(sin(id) + sin(7 * id) > 1) AS label"
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for partitions in (2, 5):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append(
                column(
                    TreeEnsemble.fit(df, ["x", "y"], random_forest(trees=3)).score(df),
                    "probability",
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert scores[0] == scores[1]


@pytest.mark.parametrize("family", [Scorecard, TreeEnsemble])
def test_single_class_or_empty_training_set_yields_no_scores(small_set, family):
    for train_df in (small_set.where("label = 1"), small_set.limit(0)):
        assert evaluation.score(family.fit(train_df, SMALL_INPUTS), small_set).isEmpty()


def test_quarter_without_training_or_test_rows_has_counts_and_null_metrics(small_set):
    actual = collect_sorted_rows(
        evaluation.backtest(
            small_set, lambda df: Scorecard.fit(df, ["signal"]), [month(0), month(12)]
        )
    )
    assert [(row[1], row[2], *row[4:]) for row in actual] == [
        (0, 180, *[None] * 4),
        (720, 0, *[None] * 4),
    ]


def test_tuning_saves_best_model_without_holdout_leakage(spark, small_set, tmp_path):
    stump = tuning.Candidate("boosted_trees", {"trees": 1, "depth": 1})
    candidates = [stump, tuning.Candidate("logistic", {"penalty": 0.01})]
    folds = [TimeSplit(month(0), 1), TimeSplit(month(5), 4)]
    holdout = TimeSplit(month(9))
    inverted_df = small_set.withColumn(
        "label", expr("IF(label_date >= DATE'2023-10-01', 1 - label, label)")
    )
    best, runner_up = records(
        tuning.tune(
            inverted_df,
            SMALL_INPUTS,
            folds,
            holdout,
            str(tmp_path / "best"),
            candidates,
        )
    )
    assert (best["family"], best["is_best"], best["folds"], runner_up["is_best"]) == (
        "logistic",
        True,
        1,
        False,
    )
    assert best["validation_auc"] > runner_up["validation_auc"] > 0.5 > best["test_auc"]
    assert Scorecard.load(spark, str(tmp_path / "best")).weights[0] > 1


def test_leaderboard_ranks_all_candidates_by_validation_auc(
    spark, sample_dir, origination
):
    leaderboard = records(queries.default_model_tuning(spark, sample_dir))
    assert {(row["family"], row["settings"]) for row in leaderboard} == {
        (c.family, c.describe()) for c in tuning.CANDIDATES
    }
    assert [(row["rank_no"], row["is_best"], row["folds"]) for row in leaderboard] == [
        (n, n == 1, 2) for n in range(1, 7)
    ]
    assert [row["validation_auc"] for row in leaderboard] == sorted(
        (row["validation_auc"] for row in leaderboard), reverse=True
    )
    assert leaderboard[0]["test_auc"] > 0.6 and all(
        row["test_auc"] is None for row in leaderboard[1:]
    )

    def compute_validation_auc(fold):
        train = origination[origination.label_date < fold.start]
        test = origination[
            origination.label_date.between(fold.start, shift_months(fold.start, 2))
        ]
        return auc(test.label, fit_reference_model(train, test, INPUTS)[0])

    (baseline,) = [row for row in leaderboard if row["settings"] == "penalty=0.005"]
    expected = np.mean(
        [compute_validation_auc(fold) for fold in queries.VALIDATION_FOLDS]
    )
    assert baseline["validation_auc"] == pytest.approx(expected, abs=1e-3)


def test_monthly_scoring_uses_quarterly_model_version(spark, sample_dir, origination):
    query = "FROM (${feature_rows}) WHERE mob = 0 AND loan_id IS NOT NULL AND customer_id IS NOT NULL"
    originated_loans = (
        connect_duckdb(sample_dir)
        .sql(expand_sql_references(query))
        .to_arrow_table()
        .to_pandas()
        .sort_values(list(LOANS.key))
    )
    predictions = (
        queries.monthly_scoring_run(spark, sample_dir)
        .toPandas()
        .sort_values(list(LOANS.key))
    )
    assert (
        len(predictions)
        == (originated_loans.snapshot_date >= queries.BACKTEST_QUARTERS[0]).sum()
    )
    for start in queries.BACKTEST_QUARTERS:
        train = origination[origination.label_date < start]
        scored = predictions[predictions.model_version == start]
        new_loans = originated_loans[
            originated_loans.snapshot_date.between(start, shift_months(start, 2))
        ]
        assert scored.loan_id.tolist() == new_loans.loan_id.tolist() and set(
            scored.train_rows
        ) == {len(train)}
        assert scored.probability.to_numpy() == pytest.approx(
            fit_reference_model(train, new_loans, INPUTS)[0], abs=1e-3
        )


def test_behaviour_scores_cover_performing_loans_and_beat_interest_rate_baseline(
    spark, sample_dir
):
    query = """
        WITH features AS (${feature_rows})
        SELECT loan_id, snapshot_date, interest_rate, CASE WHEN snapshot_date <= DATE '2024-09-01' THEN EXISTS (
            FROM features AS later WHERE later.loan_id = present.loan_id AND later.dpd >= 30
                AND date_diff('month', present.snapshot_date, later.snapshot_date) BETWEEN 1 AND 3
        )::INT END AS outcome
        FROM features AS present
        WHERE loan_id IS NOT NULL AND dpd < 30 AND balance > 0 AND snapshot_date >= DATE '2024-06-01'
        ORDER BY loan_id, snapshot_date"""
    expected = (
        connect_duckdb(sample_dir)
        .sql(expand_sql_references(query))
        .to_arrow_table()
        .to_pandas()
    )
    key = ["loan_id", "snapshot_date"]
    scored = (
        queries.behaviour_default_scoring(spark, sample_dir)
        .toPandas()
        .sort_values(key, ignore_index=True)
    )
    pd.testing.assert_frame_equal(
        scored[[*key, "outcome"]], expected[[*key, "outcome"]]
    )
    has_outcome = scored.outcome.notna()
    assert scored.probability.between(0, 1).all()
    outcomes = scored.outcome[has_outcome]
    assert auc(outcomes, scored.probability[has_outcome]) > auc(
        outcomes, expected.interest_rate[has_outcome].fillna(-1)
    )


def test_behaviour_training_labels_exclude_data_after_first_scored_month(spark):
    horizon = behaviour.ScoringHorizon(first_scored=month(6), as_of=month(11))
    rows = [
        make_loan_row(
            f"late in {overdue_mob}", mob, overdue_amt=200.0 * (mob == overdue_mob)
        )
        for overdue_mob in (6, 7)
        for mob in range(12)
    ]
    performing_df = behaviour.build_performing_months(
        clean_loans(source_rows(spark, LOANS, rows)), horizon
    )
    assert collect_sorted_rows(
        performing_df.where(horizon.is_training())
        .where("label = 1")
        .select("loan_id", "mob")
    ) == [("late in 6", 3)]
    assert set(column(performing_df.where("label IS NULL"), "snapshot_date")) == {
        month(9),
        month(10),
        month(11),
    }


def test_portfolio_without_defaults_is_still_scored(spark):
    df = spark.range(8).selectExpr(
        "0 AS label", *(f"id AS {name}" for name in behaviour.BEHAVIOUR_INPUTS)
    )
    assert column(behaviour.fit(df).score(df), "probability") == pytest.approx(
        [0.1] * 8
    )


def test_released_model_matches_reference_fit_on_published_months(
    spark, sample_dir, origination
):
    result = queries.released_model_run(spark, sample_dir).toArrow()
    originated_loans = (
        connect_duckdb(sample_dir).sql(load_sql("released_openings")).to_arrow_table()
    )
    assert_tables_equal(result.drop_columns("probability"), originated_loans)
    assert result["probability"].null_count == 0
    scored = (
        result.drop_columns("label")
        .to_pandas()
        .rename(columns={"snapshot_date": "feature_date"})
    )
    joined = origination.merge(scored, on=["loan_id", "customer_id", "feature_date"])
    assert (
        0
        < joined.trained_on.sum()
        < (origination.label_date < queries.HOLDOUT.start).sum()
    )
    assert joined.probability.to_numpy() == pytest.approx(
        fit_reference_model(joined[joined.trained_on], joined, INPUTS)[0], abs=1e-3
    )
