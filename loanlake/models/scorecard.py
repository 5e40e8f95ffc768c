"""A logistic regression default model with reason codes for every score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, exp, expr, lit, zip_with

from loanlake.functions.quoting import double_array_literal
from loanlake.models.inputs import (
    Standardizer,
    count_classes,
    read_parameters,
    write_parameters,
)
from loanlake.operators.columns import map_positions_to_names
from loanlake.workspace import make_scratch_path


@dataclass(frozen=True)
class Scorecard:
    """A logistic model with an intercept and one weight per standardised feature, scored in one column expression."""

    inputs: Standardizer
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        penalty: float = 0.005,
        path: str | None = None,
    ) -> Scorecard | None:
        """Minimise mean log-loss plus ``penalty`` times the squared weights (L2); return None if a class is missing."""
        num_goods, num_bads = count_classes(rows)
        if not (num_goods and num_bads):
            return None
        standardizer = Standardizer.fit(rows, columns)
        train_df = rows.select("label", standardizer.vector().alias("features"))
        # Double the penalty because Spark halves regParam. The features are already standardised.
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-7, maxIter=200
        )
        model = estimator.fit(train_df)
        return cls(
            standardizer, model.coefficients.toArray().tolist(), model.intercept
        ).save(rows.sparkSession, path)

    def save(self, spark: SparkSession, path: str | None = None) -> Scorecard:
        """Save the weights and standardisation statistics, and return the reloaded model."""
        path = path or make_scratch_path(spark, "model")
        write_parameters(spark, path, asdict(self))
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        parameters = read_parameters(spark, path)
        return cls(
            Standardizer(**parameters["inputs"]),
            parameters["weights"],
            parameters["intercept"],
        )

    def _contributions(self) -> Column:
        return zip_with(
            self.inputs.array(),
            expr(double_array_literal(self.weights)),
            lambda value, weight: value * weight,
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1."""
        log_odds = aggregate(
            self._contributions(), lit(self.intercept), lambda acc, x: acc + x
        )
        return rows.withColumn("probability", 1 / (1 + exp(-log_odds)))

    def reasons(
        self, rows: DataFrame, keep: Sequence[str], count: int = 3
    ) -> DataFrame:
        """Return each row's top ``count`` features by log-odds contribution, in descending order."""
        indexed_sql = "transform(contributions, (contribution, position) -> struct(contribution, position))"
        top_df = rows.withColumn("contributions", self._contributions()).selectExpr(
            *keep,
            f"posexplode(slice(sort_array({indexed_sql}, false), 1, {count})) AS (n, top)",
        )
        ranked_df = top_df.selectExpr(
            *keep, "n + 1 AS reason_no", "top.position", "top.contribution"
        )
        return map_positions_to_names(ranked_df, self.inputs.columns)
