"""Test sketch estimates against exact counts at cardinalities too high for the sketches to represent exactly."""

import numpy as np
import pytest

from loanlake.quality import queries, sketches
from loanlake.sql_definitions import expand_sql_references
from tests.compare import connect_duckdb, records
from tests.frames import frame, collect_sorted_rows
from tests.odd_rows import NAN, month


def test_distinct_borrowers_per_period(spark):
    loans_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'dealer', nullif(string(id % 70001), '1')) AS customer_id",
        "add_months(DATE'2023-11-01', int(id DIV 100000)) AS snapshot_date",
        "CASE WHEN id >= 200000 THEN NULL WHEN id % 5 = 0 THEN 30 ELSE 29 END AS dpd",
    )
    loans_pdf = loans_df.toPandas().dropna(subset="customer_id")
    periods = {
        "2023-11": [10],
        "2023-12": [11],
        "2024-01": [12],
        "2023-Q4": [10, 11],
        "2024-Q1": [12],
    }
    periods |= {"2023": [10, 11], "2024": [12], "all": [10, 11, 12]}
    estimates_df = sketches.borrowers_by_period(
        sketches.monthly_borrower_sketches(loans_df)
    )
    actual = {row["period_name"]: row for row in records(estimates_df)}
    assert set(actual) == set(periods)
    for name, months in periods.items():
        period_pdf = loans_pdf[loans_pdf.snapshot_date.isin(list(map(month, months)))]
        assert actual[name]["loan_rows"] == len(period_pdf)
        assert actual[name]["borrowers"] == pytest.approx(
            period_pdf.customer_id.nunique(), rel=0.05
        )
        assert actual[name]["late_borrowers"] == pytest.approx(
            period_pdf[period_pdf.dpd >= 30].customer_id.nunique(), rel=0.05
        )


def test_percentile_estimates_are_input_values_within_rank_error(spark):
    rng = np.random.default_rng(1)
    skewed = np.where(rng.random(80_000) < 0.3, 0.0, rng.lognormal(size=80_000))
    skewed[::50] = NAN
    df = frame(
        spark,
        "snapshot_date date, x double, never int",
        [(month(0), x, None) for x in skewed.tolist()],
    )
    actual = records(sketches.monthly_percentiles(df.repartition(16), ["never", "x"]))
    values = skewed[~np.isnan(skewed)]
    assert [(row["feature"], row["percentile"]) for row in actual] == [
        ("x", p) for p in sketches.PERCENTILES
    ]
    for row in actual:
        quantile = row["percentile"] / 100
        estimate = row["estimate"]
        assert row["value_count"] == len(values) and estimate in values
        assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    expected_counts = {"dealer": 60_000, "just in": 2_000}
    when_clauses = "WHEN slot < 60000 THEN 'dealer' WHEN slot < 62000 THEN 'just in' WHEN slot < 62999 THEN 'just out'"
    df = (
        spark.range(210_000)
        .selectExpr("id * 7919 % 210000 AS slot")
        .selectExpr(
            f"CASE {when_clauses} WHEN slot < 200000 THEN string(slot) WHEN slot < 205000 THEN '' END AS customer_id",
            "date_add(DATE'2023-01-01', int(slot % 31)) AS snapshot_date",
        )
    )
    actual = records(sketches.find_heavy_hitters(df))
    assert {(row["snapshot_month"], row["month_rows"]) for row in actual} == {
        (month(0), 200_000)
    }
    assert {
        row["customer_id"]: row["estimated_rows"] for row in actual
    } == pytest.approx(expected_counts, abs=1_000)


def test_overlap_of_large_disjoint_and_empty_tables(spark):
    ranges = {
        "a": range(200_000),
        "b": range(150_000, 300_000),
        "c": range(300_000, 300_005),
        "d": range(0),
    }
    tables = {
        name: spark.range(ids.start, ids.stop).selectExpr("string(id) AS customer_id")
        for name, ids in ranges.items()
    }
    actual = records(sketches.estimate_customer_overlap(tables))
    assert len(actual) == 6
    for row in actual:
        ids_a = set(ranges[row["source_a"]])
        ids_b = set(ranges[row["source_b"]])
        assert row["source_a"] < row["source_b"]
        assert [row["customers_a"], row["customers_b"]] == pytest.approx(
            [len(ids_a), len(ids_b)], rel=0.03
        )
        assert row["shared"] == pytest.approx(
            len(ids_a & ids_b), abs=0.05 * len(ids_a | ids_b)
        )


def test_approximate_reports_match_exact_results_on_small_tables(spark, odd_dir):
    def run_reference_query(query):
        return connect_duckdb(odd_dir).sql(expand_sql_references(query)).fetchall()

    (overall,) = records(
        queries.approx_distinct_borrowers(spark, odd_dir).where("period_name = 'all'")
    )
    [(borrowers,)] = run_reference_query(
        "SELECT count(DISTINCT customer_id) FROM (${silver_loans})"
    )
    assert overall["borrowers"] == pytest.approx(borrowers, abs=2)

    reported = {
        row[:2]
        for row in collect_sorted_rows(queries.approx_heavy_customers(spark, odd_dir))
    }
    shares = run_reference_query(
        """SELECT date_trunc('month', snapshot_date)::DATE AS month, customer_id,
               count(*) / sum(count(*)) OVER (PARTITION BY month)
           FROM loan_daily WHERE customer_id != '' AND snapshot_date IS NOT NULL GROUP BY month, customer_id"""
    )
    assert (
        {row[:2] for row in shares if row[2] >= 0.01}
        <= reported
        <= {row[:2] for row in shares if row[2] >= 0.005}
    )

    for row in records(queries.approx_source_overlap(spark, odd_dir)):
        id_queries = [
            f"SELECT customer_id FROM {row[side]} WHERE customer_id != ''"
            for side in ("source_a", "source_b")
        ]
        assert [(row["shared"],)] == run_reference_query(
            f"SELECT count(*) FROM ({' INTERSECT '.join(id_queries)})"
        )

    values_query = """SELECT snapshot_date, feature, list(value ORDER BY value)
                FROM (${feature_values}) WHERE NOT isnan(value) GROUP BY ALL"""
    values_by_group = {
        (day, feature): sorted_values
        for day, feature, sorted_values in run_reference_query(values_query)
    }
    estimates = records(queries.approx_feature_quantiles(spark, odd_dir))
    assert len({row["feature"] for row in estimates}) == 29
    for row in estimates:
        sorted_values = values_by_group[row["snapshot_date"], row["feature"]]
        rank = row["percentile"] * len(sorted_values) // 100
        assert (
            row["value_count"] == len(sorted_values)
            and row["estimate"] in sorted_values[max(rank - 1, 0) : rank + 2]
        )
