"""Customer segmentation (k-means) and principal component analysis on the anonymous clickstream features."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr

from loanlake.functions.quoting import (
    double_array_literal,
    finite_or_null,
    is_finite,
    quote_identifier,
)
from loanlake.models.inputs import Standardizer, read_parameters, write_parameters
from loanlake.operators.correlation import pairwise_correlations
from loanlake.plans.gold import clickstream_feature_columns
from loanlake.workspace import materialize

log = logging.getLogger(__name__)

Centroids = list[list[float]]

# Clustering has converged once at most this fraction of customers is closer to another segment's centroid.
CONVERGENCE_FRACTION = 0.005
MAX_ITERATIONS = 300
# Distances to a centroid below this value are floating-point noise and are treated as zero.
DISTANCE_TOLERANCE = 1e-9


def customer_means(clickstream: DataFrame) -> DataFrame:
    """Return each customer's ``months_seen`` and feature means, ignoring non-finite values."""
    means = (
        expr(f"avg({finite_or_null(name)}) AS {quote_identifier(name)}")
        for name in clickstream_feature_columns(clickstream)
    )
    by_customer = clickstream.filter("customer_id IS NOT NULL").groupBy("customer_id")
    return by_customer.agg(F.count("*").alias("months_seen"), *means)


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from the array column ``point`` to each centroid."""
    centroid_literals = ", ".join(map(double_array_literal, centroids))
    squared_diffs = "zip_with(point, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(array({centroid_literals}), centre -> sqrt(aggregate({squared_diffs}, 0D, (sum, term) -> sum + term)))"
    )


def _with_nearest_centroid(
    points: DataFrame, centroids: Centroids, output_col: str = "segment"
) -> DataFrame:
    """Add the ``distances`` to all centroids and the index of the nearest one, breaking ties by lowest index."""
    with_distances = points.withColumn("distances", _centroid_distances(centroids))
    return with_distances.withColumn(
        output_col, expr("int(array_position(distances, array_min(distances))) - 1")
    )


@dataclass(frozen=True)
class SegmentModel:
    """Segment centroids in standardised units, together with the fitted ``Standardizer``."""

    inputs: Standardizer
    centres: Centroids

    def save(self, spark: SparkSession, path: str) -> None:
        write_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        params = read_parameters(spark, path)
        return cls(Standardizer(**params["inputs"]), params["centres"])

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and its ``distance`` to the output of ``customer_means``."""
        assignments = _with_nearest_centroid(
            customers.withColumn("point", self.inputs.array()), self.centres
        )
        return assignments.withColumn("distance", array_min("distances")).drop(
            "point", "distances"
        )


def fit_segments(
    clickstream: DataFrame, count: int = 4
) -> tuple[SegmentModel, DataFrame]:
    """Cluster customers with k-means and return the model along with each customer's segment and distance.

    Spark ML provides an approximate solution. Further iterations ensure that each centroid is the mean of its
    members, that assignments have converged, and that no segment is empty if there are enough distinct points.
    """
    customers = materialize(customer_means(clickstream), "customer-means")
    standardizer = Standardizer.fit(customers, clickstream_feature_columns(customers))
    points = materialize(
        customers.select(
            "customer_id", "months_seen", standardizer.array().alias("point")
        ),
        "points",
    )
    if points.isEmpty():
        return SegmentModel(standardizer, []), points.selectExpr(
            "customer_id", "months_seen", "0 AS segment", "0D AS distance"
        )

    vectors = points.select(array_to_vector("point").alias("features"))
    kmeans = KMeans(k=count, seed=1, tol=0.01, maxIter=50).fit(vectors)
    centroids = [centroid.tolist() for centroid in kmeans.clusterCenters()]
    for iteration in range(MAX_ITERATIONS):
        means = _recompute_centroids(points, centroids)
        if len(means) < len(centroids):
            centroids = means
            continue
        assignments = _with_nearest_centroid(
            _with_nearest_centroid(points, centroids), means, "nearest"
        )
        assignments = assignments.withColumn("distance", expr("distances[segment]"))
        reassigned_fraction, farthest = assignments.selectExpr(
            "avg(int(nearest != segment))", "max((distance, point))"
        ).first()
        log.info(
            "pass %d: %d segments, %.2f%% of the customers would move",
            iteration + 1,
            len(means),
            100 * reassigned_fraction,
        )
        if len(means) < count and farthest.distance > DISTANCE_TOLERANCE:
            centroids = [*means, farthest.point]
        elif reassigned_fraction > CONVERGENCE_FRACTION:
            centroids = means
        else:
            return SegmentModel(standardizer, means), assignments.select(
                "customer_id", "months_seen", "segment", "distance"
            )
    raise RuntimeError(f"the segments did not settle within {MAX_ITERATIONS} passes")


def _recompute_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean of the points assigned to each centroid, dropping empty clusters."""
    mean = expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in range(len(centroids[0])))})"
    )
    return [
        centroid
        for _, centroid in sorted(
            _with_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(mean)
            .collect()
        )
    ]


def compute_principal_components(clickstream: DataFrame, count: int = 5) -> DataFrame:
    """Return the loadings and explained variance ratios of the correlation matrix's leading eigenvectors.

    Only rows where all features are finite are used. Spark computes the matrix, whose size depends only on the
    number of features. Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    feature_columns = clickstream_feature_columns(clickstream)
    complete_cases = clickstream.filter(" AND ".join(map(is_finite, feature_columns)))
    corr_matrix = np.zeros((len(feature_columns), len(feature_columns)))
    row_count = 0
    for i, j, row_count, correlation in pairwise_correlations(
        complete_cases, feature_columns
    ).collect():
        corr_matrix[i, j] = corr_matrix[j, i] = correlation or 0.0

    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    total_variance = float(np.trace(corr_matrix))
    loadings = []
    top_indices = np.argsort(-eigenvalues, kind="stable")[
        : count if row_count > 1 else 0
    ]
    for component, index in enumerate(top_indices, start=1):
        vector = eigenvectors[:, index]
        max_loading_index = np.argmax(
            np.isclose(np.abs(vector), np.abs(vector).max(), rtol=1e-10)
        )
        vector = vector * np.sign(vector[max_loading_index])
        variance_ratio = (
            max(float(eigenvalues[index]), 0.0) / total_variance
            if total_variance
            else None
        )
        loadings += [
            (component, name, float(loading), variance_ratio)
            for name, loading in zip(feature_columns, vector)
        ]
    schema = "component int, feature string, loading double, variance_share double"
    return clickstream.sparkSession.createDataFrame(loadings, schema)
