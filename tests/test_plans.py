"""Test physical plan properties that affect performance at scale but are not noticeable on small tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from loanlake.cli import find_queries
from loanlake.operators import dedup
from loanlake.plans.loading import store_silver
from loanlake.plans.suppression import erasures, person, without_erased
from loanlake.sources.catalog import LOANS
from tests.frames import frame
from tests.odd_rows import month

LAZY_QUERIES = [
    "origination_training_set",
    "asof_join_clickstream",
    "prior_loan_history",
    "pre_loan_clickstream_features",
    "feature_store_profile",
    "default_rate_by_loan_type",
    "top_exposures",
    "unmatched_customers",
]


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive (AQE) physical plan."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_repeated_loan_deduplication_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    plan = get_final_plan(find_queries()[name](spark, sample_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    loan_month_shuffle_pattern = (
        r"[-:] Exchange hashpartitioning\(_groupingexpression#\w+, loan_id"
    )
    assert len(re.findall(loan_month_shuffle_pattern, plan.split("Subquery")[0])) <= 1


def test_all_three_lookups_share_one_shuffle_and_one_window(book):
    plan = get_final_plan(book.features())
    assert plan.count("Window [") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+, _slot", plan)) == 1
    )


@pytest.mark.parametrize(
    ("name", "history"),
    [
        ("default_rate_by_segment", "customer_attributes"),
        ("default_rate_by_loan_type", "customer_financials"),
    ],
)
def test_default_rate_queries_scan_only_required_tables(
    spark, sample_dir, name, history
):
    files = find_queries()[name](spark, sample_dir).inputFiles()
    assert {re.search(r"(\w+)\.parquet", path)[1] for path in files} == {
        "loan_daily",
        history,
    }


def test_sketches_are_merged_by_month_and_column(spark, sample_dir):
    plan = get_final_plan(find_queries()["approx_feature_quantiles"](spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning\(snapshot_date#\d+, position", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(book):
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*partial_min",
        get_final_plan(book.loans),
    )


def test_scan_pushes_down_calendar_filter_and_prunes_columns(book):
    (scan,) = [
        line
        for line in get_final_plan(book.attributes).splitlines()
        if "FileScan" in line
    ]
    assert "In(snapshot_date" in scan and "remarks" not in scan


def test_top_exposures_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit[^\n]*Partial",
        get_final_plan(find_queries()["top_exposures"](spark, sample_dir)),
    )


def test_date_filter_on_stored_table_prunes_partitions(book):
    filtered_df = (
        store_silver(book, [LOANS])
        .silver(LOANS)
        .read()
        .filter("snapshot_date = DATE'2024-01-01'")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-01-01", get_final_plan(filtered_df)
    )


def test_erasure_filter_uses_binary_digest_as_join_key(spark, mart):
    df = frame(
        spark,
        "customer_id string, snapshot_date date",
        [("a", month(0)), (" A", month(0)), ("b", month(0))],
    )
    erasure_cols = (
        person().alias("person"),
        df.snapshot_date.alias("erased_through"),
        df.snapshot_date.alias("run_date"),
    )
    erasures(mart).overwrite(
        df.filter("customer_id = 'a'").select(*erasure_cols), [month(0)]
    )
    filtered_df = without_erased(mart, df)
    assert "unhex(" in get_final_plan(filtered_df)
    assert filtered_df.collect() == [("b", month(0))]


def test_reading_amendments_prunes_unused_columns(spark, mart):
    table = mart.table("table")
    schema = "snapshot_date date, id string, amount int, remark string"
    for amount in range(3):
        table.amend(
            frame(spark, schema, [(month(0), "a", amount, "long")]),
            ["id", "snapshot_date"],
            [month(0)],
        )
    amounts_df = table.read().select("amount")
    assert not re.search(r"FileScan parquet \[[^\]]*remark", get_final_plan(amounts_df))
    assert amounts_df.collect() == [(2,)]


def test_deduplication_preserves_distinct_keys_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(dedup, "HASH_BITS", 1)
    deduplicated_df = dedup.keep_smallest(
        spark.range(100).selectExpr("id % 50 AS key", "id"), ["key"]
    )
    assert sorted(deduplicated_df.collect()) == [(n, n) for n in range(50)]
