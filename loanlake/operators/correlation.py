"""Pairwise Pearson correlations for many columns in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from loanlake.functions.quoting import finite_or_null

_COLUMN_STATS_TEMPLATE = (
    "mean_{0} double, squares_{0} double, low_{0} double, high_{0} double"
)
_MOMENTS_SCHEMA = f"a int, b int, n double, products double, {_COLUMN_STATS_TEMPLATE.format('a')}, {_COLUMN_STATS_TEMPLATE.format('b')}"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_rows`` and ``correlation`` for each pair of indices ``a <= b`` in ``columns``.

    Each pair uses the rows where both values are finite, regardless of other columns (pairwise deletion).
    The correlation is null if either column is constant over those rows or there are fewer than two rows.

    Hundreds of ``corr`` aggregates would exceed code generation limits, so each task computes partial
    moments for every pair with a few matrix products, and Spark merges the results.
    """
    values_df = df.selectExpr(
        *(f"{finite_or_null(name)} AS v{i}" for i, name in enumerate(columns))
    )
    moments_df = values_df.mapInArrow(_make_moments_mapper(), _MOMENTS_SCHEMA)

    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(col("n") * col(f"mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    norm_template = "sqrt(sum(squares_{0} + n * offset_{0} * offset_{0}))"
    coefficient_sql = f"try_divide(sum(products + n * offset_a * offset_b), {norm_template.format('a')} * {norm_template.format('b')})"
    pair_stats = (
        moments_df.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            expr("bigint(sum(n)) AS pair_rows"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
            expr(f"{coefficient_sql} AS coefficient"),
        )
    )
    all_pairs = df.sparkSession.range(len(columns)).selectExpr(
        "int(id) AS b", "explode(sequence(0, int(id))) AS a"
    )
    return all_pairs.join(pair_stats, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "IF(varies AND coefficient IS NOT NULL, least(greatest(coefficient, -1), 1), NULL) AS correlation",
    )


def _make_moments_mapper() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a self-contained ``mapInArrow`` function, so executors do not need this package installed."""

    def compute_extrema(
        values: np.ndarray, is_valid: np.ndarray, reducer: np.ufunc, initial: float
    ) -> np.ndarray:
        column_extrema = reducer.reduce(values, axis=0, initial=initial)
        return np.column_stack(
            [
                (
                    column_extrema
                    if mask.all()
                    else reducer.reduce(values[mask], axis=0, initial=initial)
                )
                for mask in is_valid.T
            ]
        )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In every matrix, entry [i, j] describes column i over the rows where columns i and j are both non-null.
        shift = None
        n = sums = squares = products = 0.0
        mins, maxs = np.inf, -np.inf
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            if not len(values):
                continue
            is_valid = ~np.isnan(values)
            if shift is None:
                # Centre on the first batch's median to avoid catastrophic cancellation.
                shift = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
            weights = is_valid.astype(float)
            centred = np.where(is_valid, values - shift, 0.0)
            n = n + weights.T @ weights
            sums = sums + centred.T @ weights
            squares = squares + (centred * centred).T @ weights
            products = products + centred.T @ centred
            mins = np.fmin(mins, compute_extrema(values, is_valid, np.fmin, np.inf))
            maxs = np.fmax(maxs, compute_extrema(values, is_valid, np.fmax, -np.inf))
        if shift is None:
            return
        means = sums / np.maximum(n, 1)
        column_stats = {
            "mean": means + shift[:, None],
            "squares": squares - means * sums,
            "low": mins,
            "high": maxs,
        }
        a, b = np.triu_indices(len(shift))
        yield pa.record_batch(
            {
                "a": a.astype("int32"),
                "b": b.astype("int32"),
                "n": n[a, b],
                "products": (products - means * sums.T)[a, b],
                **{f"{name}_a": matrix[a, b] for name, matrix in column_stats.items()},
                **{f"{name}_b": matrix[b, a] for name, matrix in column_stats.items()},
            }
        )

    return compute_moments
