"""Date-versioned default models in the datamart, the only state shared between training and scoring runs."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.models.evaluation import Model
from loanlake.models.scorecard import Scorecard
from loanlake.models.trees import TreeEnsemble
from loanlake.months import Calendar, parse_date
from loanlake.operators.columns import select_columns, union_all
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import ROW_IDS, clickstream_feature_columns
from loanlake.plans.release import ReleaseGate
from loanlake.plans.training import read_origination_set
from loanlake.sources.filesystem import FileSystem
from loanlake.sources.partitioned import PartitionedTable
from loanlake.workspace import scratch_tables

log = logging.getLogger(__name__)

FAMILIES: dict[str, type[Model]] = {"logistic": Scorecard, "trees": TreeEnsemble}

# Origination features used by the default models, in addition to all clickstream features.
ORIGINATION_INPUTS = (
    "loan_amt",
    "tenure",
    "age",
    "annual_income",
    "num_bank_accounts",
    "interest_rate",
    "delay_from_due_date",
    "monthly_balance",
)

_PREDICTIONS_SCHEMA = "loan_id string, customer_id string, snapshot_date date, model_version date, train_rows bigint, probability double"


@dataclass(frozen=True)
class ModelVersion:
    """A saved model trained only on labels dated before ``cutoff``."""

    cutoff: date
    model: Model
    train_rows: int


class ModelStore:
    """Stores the model versions of one family and label definition under ``models/<definition>/<family>``.

    A version is committed by writing its manifest last, so an interrupted training run exposes no partial version.
    """

    def __init__(
        self,
        mart: Datamart,
        family: str = "logistic",
        definition: LabelDefinition = DEFAULT_LABEL,
    ):
        self._mart = mart
        self._family = FAMILIES[family]
        self._definition = definition
        self.name = f"{definition.name}/{family}"
        self._path = mart.path(f"models/{self.name}")
        self._files = FileSystem(mart.spark, self._path)

    def fit(
        self, origination_df: DataFrame, cutoff: date, **fit_params
    ) -> ModelVersion | None:
        """Train and save a version on labels dated before ``cutoff``; return None if a class is missing.

        ``fit_params`` are forwarded to the model family's ``fit``, e.g. ``partitions`` for tree models.
        """
        feature_cols = [
            *ORIGINATION_INPUTS,
            *clickstream_feature_columns(origination_df),
        ]
        train_df = origination_df.filter(col("label_date") < cutoff)
        run_dir = f"{cutoff}/{uuid4().hex}"
        model = self._family.fit(
            train_df, feature_cols, path=f"{self._path}/{run_dir}", **fit_params
        )
        observation = Observation()
        if model is None:
            log.warning(
                "no %s model for %s: the labels before it are not of both kinds",
                self.name,
                cutoff,
            )
            return None
        scores_df = (
            model.score(train_df)
            .select("probability")
            .observe(observation, count("*").alias("train_rows"))
        )
        scores_df.write.parquet(f"{self._path}/{run_dir}/training_scores")
        self._files.write_text(
            self._note(cutoff), json.dumps({"folder": run_dir, **observation.get})
        )
        log.info(
            "saved the %s model for %s at %s/%s", self.name, cutoff, self._path, run_dir
        )
        return ModelVersion(cutoff, model, **observation.get)

    def train(self, cutoff: str | date, **fit_params) -> ModelVersion | None:
        """Run ``fit`` on the published features and labels."""
        cutoff_date = parse_date(cutoff)
        df = read_origination_set(self._mart, self._definition)
        df = select_columns(
            df,
            [
                "label_date",
                "label",
                *ORIGINATION_INPUTS,
                *clickstream_feature_columns(df),
            ],
        )
        with scratch_tables(self._mart.spark, "origination-set") as scratch:
            return self.fit(
                scratch.store(df.filter(col("label_date") < cutoff_date)),
                cutoff_date,
                **fit_params,
            )

    def cutoffs(self) -> Calendar:
        return Calendar.of(
            day
            for day in self._files.children(self._path)
            if self._files.read_text(self._note(day))
        )

    def load(self, cutoff: date) -> ModelVersion:
        manifest = json.loads(self._files.read_text(self._note(cutoff)))
        model = self._family.load(
            self._mart.spark, f"{self._path}/{manifest['folder']}"
        )
        return ModelVersion(cutoff, model, manifest["train_rows"])

    def training_scores(self, cutoff: date) -> DataFrame:
        """Read the ``probability`` of each of a version's training rows, as saved at training time."""
        run_dir = json.loads(self._files.read_text(self._note(cutoff)))["folder"]
        return self._mart.spark.read.schema("probability double").parquet(
            f"{self._path}/{run_dir}/training_scores"
        )

    def predictions(self) -> PartitionedTable:
        return self._mart.table(f"gold/predictions/{self.name}")

    def score(self, months: Calendar, pinned: date | None = None) -> DataFrame:
        """Score each month's new loans with the latest version up to that month; store and return the predictions.

        Only these months are replaced. One that has no version yet, or is held back, gets no rows. A ``pinned`` version
        scores all of them, also months whose labels it was trained on.
        """
        cutoffs = self.cutoffs()
        published_months = ReleaseGate(self._mart).published(months)
        if pinned and pinned not in cutoffs:
            raise ValueError(f"there is no {self.name} model for {pinned}")
        cutoff_by_month = {
            month: pinned or max((day for day in cutoffs if day <= month), default=None)
            for month in published_months
        }
        scored_dfs = [self._mart.spark.createDataFrame([], _PREDICTIONS_SCHEMA)]
        for cutoff in sorted(set(cutoff_by_month.values()) - {None}):
            version = self.load(cutoff)
            scoring_months = [
                month for month in published_months if cutoff_by_month[month] == cutoff
            ]
            originations_df = (
                self._mart.features()
                .read(scoring_months)
                .filter("mob = 0")
                .dropna(subset=list(ROW_IDS))
            )
            metadata_cols = lit(cutoff).alias("model_version"), lit(
                version.train_rows
            ).cast("bigint").alias("train_rows")
            scored_dfs.append(
                version.model.score(originations_df).select(
                    *ROW_IDS, *metadata_cols, "probability"
                )
            )
        self.predictions().overwrite(union_all(scored_dfs), months)
        return self.predictions().read(months)

    def _note(self, cutoff: str | date) -> str:
        return f"{self._path}/{cutoff}/version.json"
