"""Feature standardisation and JSON persistence of model parameters."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from loanlake.functions.quoting import (
    double_array_literal,
    finite_or_null,
    is_finite,
    quote_identifier,
)
from loanlake.operators.columns import melt
from loanlake.operators.ranking import count_labels
from loanlake.sources.filesystem import FileSystem


def feature_array_sql(columns: Sequence[str]) -> str:
    """Return SQL that assembles the columns into an array of doubles."""
    return f"CAST(array({', '.join(f'double({quote_identifier(name)})' for name in columns)}) AS ARRAY<DOUBLE>)"


@dataclass(frozen=True)
class Standardizer:
    """Scales each feature by the mean and population standard deviation of its finite training values."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Standardizer:
        stddev_col = expr("IF(min(value) < max(value), stddev_pop(value), 0D)")
        by_feature = (
            melt(rows, [], columns, finite_or_null)
            .filter("value IS NOT NULL")
            .groupBy("position")
        )
        stats_by_position = {
            position: stats
            for position, *stats in by_feature.agg(avg("value"), stddev_col).collect()
        }
        stats = [
            stats_by_position.get(position, (0.0, 0.0))
            for position in range(len(columns))
        ]
        return cls(
            list(columns), [mean for mean, _ in stats], [stddev for _, stddev in stats]
        )

    def array(self) -> Column:
        """Return the standardised features. Missing values and zero-variance features map to 0 (the mean)."""
        scales_sql = double_array_literal(
            1 / stddev if stddev else 0 for stddev in self.deviations
        )
        # A single lambda keeps the generated code small regardless of the number of features.
        scaled_sql = f"(x - {double_array_literal(self.means)}[n]) * {scales_sql}[n]"
        return expr(
            f"transform({feature_array_sql(self.columns)}, (x, n) -> IF({is_finite('x')}, {scaled_sql}, 0D))"
        )

    def vector(self) -> Column:
        return array_to_vector(self.array())


def count_classes(rows: DataFrame) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1. Training a classifier requires both classes."""
    return tuple(count_labels(rows, []).first())


def write_parameters(spark: SparkSession, path: str, parameters: dict) -> None:
    FileSystem(spark, path).write_text(
        f"{path}/parameters.json", json.dumps(parameters, indent=1)
    )


def read_parameters(spark: SparkSession, path: str) -> dict:
    text = FileSystem(spark, path).read_text(f"{path}/parameters.json")
    if not text:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return json.loads(text)
