"""Tree ensemble challenger models that can capture threshold effects and feature interactions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from loanlake.functions.quoting import is_finite, sql_literal
from loanlake.models.inputs import (
    feature_array_sql,
    count_classes,
    read_parameters,
    write_parameters,
)
from loanlake.operators.columns import melt
from loanlake.workspace import make_scratch_path

Learner = RandomForestRegressor | GBTClassifier

# Impute missing values with a sentinel below all real values, so trees can split on it and no rows are dropped.
MISSING_SENTINEL = -1e30
# Default partition count for training data. Pass a higher count for large tables; it is saved with the model.
PARTITIONS = 4

_COMMON_PARAMS = {
    "featuresCol": "_inputs",
    "predictionCol": "_prediction",
    "minInstancesPerNode": 20,
    "seed": 1,
}


def random_forest(trees: int = 40, depth: int = 6) -> RandomForestRegressor:
    """Build a random forest regressor for the 0/1 label, so that leaves predict default rates.

    Spark merges classification leaves that predict the same class, making a 2% risk indistinguishable from 40%.
    """
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="onethird",
        **_COMMON_PARAMS,
    )


def boosted_trees(trees: int = 20, depth: int = 2) -> GBTClassifier:
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, **_COMMON_PARAMS)


def _fill_missing_sql(value: str) -> str:
    return f"IF({is_finite(value)}, {value}, {sql_literal(MISSING_SENTINEL)})"


def _feature_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(
        expr(f"transform({feature_array_sql(columns)}, x -> {_fill_missing_sql('x')})")
    )


def _find_non_constant_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the non-constant columns, falling back to the first column if all are constant.

    A random forest node splits on a random feature subset, and becomes a leaf if those features are all constant.
    """
    variation_df = (
        melt(rows, [], columns, _fill_missing_sql)
        .groupBy("position")
        .agg(expr("min(value) < max(value) AS varies"))
    )
    return [
        columns[position]
        for position, varies in sorted(variation_df.collect())
        if varies
    ] or list(columns[:1])


def _with_fixed_feature_subset(learner: Learner, num_features: int) -> Learner:
    """Resolve ``onethird`` against the original feature count, so dropping constant features doesn't shrink it."""
    if learner.getFeatureSubsetStrategy() != "onethird":
        return learner
    return learner.copy(
        {learner.featureSubsetStrategy: str(math.ceil(num_features / 3))}
    )


def _repartition_deterministically(rows: DataFrame, partitions: int) -> DataFrame:
    """Partition and sort by row hash for reproducible training, since Spark samples each tree by row position."""
    return (
        rows.withColumn("_order", xxhash64("*"))
        .repartition(partitions, "_order")
        .sortWithinPartitions("_order")
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble and its numeric feature columns."""

    columns: list[str]
    trees: PipelineModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        learner: Learner | None = None,
        path: str | None = None,
        partitions: int = PARTITIONS,
    ) -> TreeEnsemble | None:
        """Train ``learner`` (default: random forest) and save it to a new directory; return None if a class is missing.

        The result depends on the data, the learner and ``partitions``, but not on the session configuration.
        """
        num_goods, num_bads = count_classes(rows)
        if not (num_goods and num_bads):
            return None
        learner = _with_fixed_feature_subset(learner or random_forest(), len(columns))
        spark = rows.sparkSession
        columns = _find_non_constant_columns(rows, columns)
        path = path or make_scratch_path(spark, "model")
        train_df = _repartition_deterministically(rows, partitions).select(
            "label", _feature_vector(columns).alias("_inputs")
        )
        Pipeline(stages=[learner]).fit(train_df).save(f"{path}/trees")
        write_parameters(spark, path, {"columns": columns, "partitions": partitions})
        # Only the reloaded model is safe to send to executors. A newly fitted forest references its session,
        # which Spark 4.1 cannot serialise once any write in it has used an Observation.
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        return cls(
            read_parameters(spark, path)["columns"], PipelineModel.load(f"{path}/trees")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1."""
        scored_df = self.trees.transform(
            rows.withColumn("_inputs", _feature_vector(self.columns))
        )
        is_forest = isinstance(self.trees.stages[0], RandomForestRegressionModel)
        probability = (
            col("_prediction") if is_forest else vector_to_array("probability")[1]
        )
        return scored_df.select(*rows.columns, probability.alias("probability"))
