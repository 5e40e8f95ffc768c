"""Tests for k-means segmentation, PCA and anomaly detection, using NumPy references and synthetic cases."""

import numpy as np
import pandas as pd
import pytest

from loanlake.models import queries
from loanlake.models.anomalies import detect_anomalies
from loanlake.models.clickstream import (
    SegmentModel,
    customer_means,
    fit_segments,
    compute_principal_components,
)
from loanlake.plans.silver import clean_financials
from loanlake.sources.catalog import FINANCIALS
from loanlake.sql_definitions import load_sql
from tests.compare import connect_duckdb, records
from tests.frames import column, frame, source_rows, collect_sorted_rows
from tests.odd_rows import INF, NAN, month

SCHEMA = "customer_id string, fe_1 float, fe_2 float"


def silver_clickstream(data_dir: str) -> pd.DataFrame:
    clickstream_pdf = (
        connect_duckdb(data_dir)
        .sql(load_sql("silver_clickstream"))
        .to_arrow_table()
        .to_pandas()
    )
    return (
        clickstream_pdf.set_index("customer_id")
        .drop(columns="snapshot_date")
        .astype(float)
        .replace([INF, -INF], NAN)
    )


def test_segments_are_a_converged_k_means_solution(spark, sample_dir):
    by_customer = silver_clickstream(sample_dir).groupby("customer_id")
    means = by_customer.mean()
    scaled_means = ((means - means.mean()) / means.std(ddof=0)).fillna(0)
    segments_pdf = (
        queries.clickstream_segments(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert segments_pdf.months_seen.to_dict() == by_customer.size().to_dict()

    centroids = scaled_means.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        scaled_means.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_segment_count_matches_distinct_feature_vector_count(spark, distinct):
    rare_rows = [(f"rare {n}", 1e-3 * n, INF) for n in range(1, distinct)]
    rows = [
        *((f"common {n}", 0.0, None) for n in range(300 * bool(distinct))),
        *rare_rows,
        (None, 9.0, 9.0),
    ]
    _, assignments_df = fit_segments(frame(spark, SCHEMA, rows))
    assert set(column(assignments_df, "segment")) == set(range(distinct))
    assert column(assignments_df, "distance") == pytest.approx(
        [0] * (len(rows) - 1), abs=1e-9
    )


def test_reloaded_model_assigns_segments_to_new_customers(spark, tmp_path):
    training_rows = [
        (f"{x}{y}-{n}", 100.0 * x + n, 100.0 * y - n)
        for x in (0, 1)
        for y in (0, 1)
        for n in range(5)
    ]
    model, assignments_df = fit_segments(frame(spark, SCHEMA, training_rows))
    model.save(spark, str(tmp_path))
    new_customer_df = customer_means(
        frame(spark, SCHEMA, [("new", 90.0, 5.0), ("new", 110.0, NAN)])
    )
    predictions_df = SegmentModel.load(spark, str(tmp_path)).assign(new_customer_df)
    assert set(column(predictions_df, "segment")) == set(
        column(assignments_df.where("customer_id LIKE '10-%'"), "segment")
    )


def test_components_are_the_leading_eigenvectors(spark, odd_dir):
    eigenvalues, eigenvectors = np.linalg.eigh(
        silver_clickstream(odd_dir).dropna().corr().to_numpy()
    )
    components_pdf = queries.clickstream_components(spark, odd_dir).toPandas()
    assert len(components_pdf) == 100
    for component, loadings_pdf in components_pdf.groupby("component"):
        vector = eigenvectors[:, -component]
        assert list(loadings_pdf.feature) == [f"fe_{n}" for n in range(1, 21)]
        assert loadings_pdf.loading.to_numpy() == pytest.approx(
            vector * np.sign(vector[np.abs(vector).argmax()]), abs=1e-6
        )
        assert loadings_pdf.variance_share.to_numpy() == pytest.approx(
            eigenvalues[-component] / 20
        )


def test_pca_handles_degenerate_inputs(spark):
    def compute_first_component(*rows):
        return [
            row[2:]
            for row in collect_sorted_rows(
                compute_principal_components(frame(spark, SCHEMA, rows), count=1)
            )
        ]

    assert compute_first_component(("a", 1.0, 1.0), ("b", 2.0, NAN)) == []
    assert compute_first_component(("a", 1.0, 5.0), ("b", 2.0, 5.0)) == [(1, 1), (0, 1)]
    anticorrelated_result = compute_first_component(("a", 1.0, 2.0), ("b", 2.0, 1.0))
    assert [loading for loading, _ in anticorrelated_result] == pytest.approx(
        [0.5**0.5, -(0.5**0.5)]
    )
    assert [
        share for _, share in compute_first_component(("a", 1.0, 5.0), ("b", 1.0, 5.0))
    ] == [None, None]


def test_flags_only_injected_anomalies(spark):
    def make_financials_row(customer_id, salary=3000.0, **overrides):
        amounts = {
            "annual_income": str(15 * salary),
            "monthly_inhand_salary": salary,
            "monthly_balance": "300",
        }
        counts = {
            "num_bank_accounts": 2,
            "num_credit_card": int(salary) % 5,
            "num_of_loan": "2",
        }
        loan_types = "Auto Loan, and Payday Loan"
        return {
            "customer_id": customer_id,
            "snapshot_date": month(0),
            "type_of_loan": loan_types,
            **amounts,
            **counts,
            **overrides,
        }

    normal_rows = [
        make_financials_row(f"ordinary {n}", 1500.0 + 23 * n) for n in range(200)
    ]
    normal_rows += [
        {"customer_id": "blank"},
        make_financials_row("no pay", monthly_inhand_salary=NAN),
    ]
    anomalous_rows = [
        make_financials_row("salary in cents", monthly_inhand_salary=300_000.0),
        make_financials_row("saves more than is paid", monthly_balance="4000"),
        make_financials_row("dot read as a digit", num_of_loan="2.0"),
        make_financials_row("hundreds of cards", num_credit_card=700),
        make_financials_row("minus one card", num_credit_card=-1),
    ]
    flagged_rows = records(
        detect_anomalies(
            clean_financials(
                source_rows(spark, FINANCIALS, normal_rows + anomalous_rows)
            )
        )
    )
    assert {row["customer_id"]: row["reasons"] for row in flagged_rows} == {
        "salary in cents": "salary_above_income,extreme_salary,extreme_income_to_salary",
        "saves more than is paid": "balance_above_salary",
        "dot read as a digit": "loan_count_differs_from_list,extreme_loans",
        "hundreds of cards": "extreme_credit_cards",
        "minus one card": "negative_card_count",
    }


def test_sample_anomaly_rate_is_low_but_nonzero(spark, sample_dir):
    [(row_count,)] = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT count(*) FROM ({load_sql('silver_financials')})")
        .fetchall()
    )
    assert 0 < queries.unusual_financials(spark, sample_dir).count() < 0.15 * row_count
