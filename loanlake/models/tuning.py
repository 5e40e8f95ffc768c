"""Model selection and hyperparameter tuning with out-of-time validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from loanlake.models.evaluation import Model, TimeSplit, auc, compute_metrics, score
from loanlake.models.scorecard import Scorecard
from loanlake.models.trees import PARTITIONS, TreeEnsemble, boosted_trees, random_forest
from loanlake.operators.columns import union_all
from loanlake.sources.filesystem import FileSystem
from loanlake.workspace import materialize, run_concurrently, make_scratch_path

_TREE_LEARNERS = {"random_forest": random_forest, "boosted_trees": boosted_trees}
_LEADERBOARD_SCHEMA = (
    "rank_no int, family string, settings string, folds bigint, validation_auc double, validation_brier double, "
    "is_best boolean, test_auc double"
)


@dataclass(frozen=True)
class Candidate:
    """A model family (``logistic``, ``random_forest`` or ``boosted_trees``) and its hyperparameters."""

    family: str
    settings: dict[str, float]

    def fit(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        path: str | None = None,
        partitions: int = PARTITIONS,
    ) -> Model | None:
        if self.family == "logistic":
            return Scorecard.fit(rows, columns, **self.settings, path=path)
        return TreeEnsemble.fit(
            rows,
            columns,
            _TREE_LEARNERS[self.family](**self.settings),
            path,
            partitions,
        )

    def describe(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())


# Ordered by complexity, so ties go to the simpler candidate.
CANDIDATES = (
    Candidate("logistic", {"penalty": 0.5}),
    Candidate("logistic", {"penalty": 0.05}),
    Candidate("logistic", {"penalty": 0.005}),
    Candidate("random_forest", {"trees": 30, "depth": 4}),
    Candidate("random_forest", {"trees": 30, "depth": 7}),
    Candidate("boosted_trees", {"trees": 20, "depth": 2}),
)


def tune(
    rows: DataFrame,
    columns: Sequence[str],
    folds: Sequence[TimeSplit],
    holdout: TimeSplit,
    model_path: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Rank the candidates by their mean AUC over the folds, then refit the best and save it at ``model_path``.

    Validation and refitting use only the training side of ``holdout``. The test side provides the best model's
    ``test_auc`` and does not affect selection. No candidate is selected unless some fold has both classes in its
    training and validation sets. ``partitions`` is the partition count for training tree models.
    """
    spark = rows.sparkSession
    train_df = rows.filter(holdout.is_training())

    def run_trial(trial: tuple[int, int], temp_dir: str) -> DataFrame:
        candidate_idx, fold_idx = trial
        fold_train_df = train_df.filter(folds[fold_idx].is_training())
        model = candidates[candidate_idx].fit(
            fold_train_df, columns, f"{temp_dir}/{candidate_idx}-{fold_idx}", partitions
        )
        scored_df = score(model, train_df.filter(folds[fold_idx].is_test()))
        return scored_df.selectExpr(
            f"{candidate_idx} AS candidate",
            f"{fold_idx} AS fold",
            "label",
            "probability",
        )

    trials = product(range(len(candidates)), range(len(folds)))
    parent_dir = make_scratch_path(spark, "trial-models")
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        trial_dfs = run_concurrently(
            spark, partial(run_trial, temp_dir=temp_dir), trials
        )
        scores_df = materialize(union_all(trial_dfs), "validation-scores")
    fold_metrics_df = compute_metrics(scores_df, ["candidate", "fold"])
    mean_metrics_df = fold_metrics_df.groupBy("candidate").agg(
        count("auc"), avg("auc"), avg("brier")
    )
    results = {i: (0, None, None) for i in range(len(candidates))}
    results.update({i: tuple(metrics) for i, *metrics in mean_metrics_df.collect()})
    ranking = sorted(
        results, key=lambda i: (results[i][1] is None, -(results[i][1] or 0), i)
    )

    best_idx, test_auc = None, None
    if results[ranking[0]][1] is not None:
        best_idx = ranking[0]
        best_model = candidates[best_idx].fit(train_df, columns, model_path, partitions)
        test_auc = auc(score(best_model, rows.filter(holdout.is_test())))
    leaderboard = [
        (
            rank,
            candidates[i].family,
            candidates[i].describe(),
            *results[i],
            i == best_idx,
            test_auc if i == best_idx else None,
        )
        for rank, i in enumerate(ranking, start=1)
    ]
    return spark.createDataFrame(leaderboard, _LEADERBOARD_SCHEMA)
