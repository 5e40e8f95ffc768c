"""Test that jobs shuffle only rows that may change and that Bloom filter size does not affect results."""

import pytest
from pyspark.sql.functions import lit, nullif
from loanlake.months import Calendar
from loanlake.operators import dedup, sieve
from loanlake.plans.gold import publish_features
from loanlake.plans.silver import to_silver, write_silver
from loanlake.sources import partitioned
from loanlake.sources.catalog import CLICKSTREAM, LOANS, SOURCES
from loanlake.streaming.layers import upsert_silver
from tests.compare import assert_tables_equal
from tests.frames import frame, source_rows, collect_sorted_rows
from tests.odd_rows import at, make_loan_row, month

CALENDAR = Calendar.between(month(6), month(7))
NUM_ROWS = 500


def capture_input_dataframes(monkeypatch, module, name):
    """Spy on a function that shuffles its first argument and return a list that records that DataFrame per call."""
    captured_dfs = []
    original_func = getattr(module, name)

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return captured_dfs


@pytest.fixture
def built(spark, mart):
    loans = [make_loan_row(f"L{n}", 6, f"C{n}") for n in range(NUM_ROWS)] + [
        make_loan_row("ALONE", 7),
        make_loan_row(None, 6, None),
    ]
    for source in SOURCES:
        write_silver(
            mart,
            source,
            source_rows(spark, source, loans if source is LOANS else []),
            CALENDAR,
        )
    publish_features(mart, CALENDAR)
    return mart


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 10")
    matched_df, unmatched_df = sieve.KeyBloomFilter.of(keys_df, ["key"]).split(df)
    assert (
        set(collect_sorted_rows(keys_df)) <= set(collect_sorted_rows(matched_df))
        and matched_df.count() < 200
    )
    assert collect_sorted_rows(matched_df.union(unmatched_df)) == collect_sorted_rows(
        df
    )


def test_write_silver_shuffles_full_rows_only_for_duplicate_keys(
    spark, mart, monkeypatch
):
    feature_exprs = [f"double(hash(id, {n})) AS fe_{n}" for n in range(3)]
    key_exprs = [
        f"nullif(string(id % {NUM_ROWS}), '0') AS customer_id",
        f"date '{month(6)}' AS snapshot_date",
    ]
    raw_df = spark.range(NUM_ROWS + 50).selectExpr(*key_exprs, *feature_exprs)
    dedup_inputs = capture_input_dataframes(monkeypatch, dedup, "keep_smallest")
    assert write_silver(mart, CLICKSTREAM, raw_df, CALENDAR) == {
        month(6): NUM_ROWS + 50,
        month(7): 0,
    }
    assert [df.count() for df in dedup_inputs] == [100]
    assert_tables_equal(mart.silver(CLICKSTREAM).read(), to_silver(CLICKSTREAM, raw_df))


def test_bulk_streaming_upsert_shuffles_full_rows_only_for_duplicate_keys(
    spark, mart, monkeypatch
):
    monkeypatch.setattr(partitioned, "BULK_ROWS", 10)
    first_batch = [
        make_loan_row(f"L{n}", 6, balance=2.0) for n in [*range(NUM_ROWS), 0]
    ] + [make_loan_row(None, 6, "b")]
    second_batch = [
        make_loan_row(f"L{n}", 6, balance=float(n % 4))
        for n in range(NUM_ROWS - 10, 2 * NUM_ROWS)
    ] + [make_loan_row(None, 6, "a")]
    dedup_inputs = capture_input_dataframes(monkeypatch, dedup, "keep_smallest")
    row_counts = []

    def update_spy(
        table,
        partitions,
        transform,
        original_update=partitioned.PartitionedTable.update,
    ):
        transform(table.read(partitions))
        row_counts.append(dedup_inputs[-1].count())
        original_update(table, partitions, transform)

    monkeypatch.setattr(partitioned.PartitionedTable, "update", update_spy)
    upsert_silver(mart, LOANS, source_rows(spark, LOANS, first_batch), CALENDAR)
    assert [df.count() for df in dedup_inputs] == [2]
    upsert_silver(mart, LOANS, source_rows(spark, LOANS, second_batch), CALENDAR)
    assert row_counts == [22]
    assert_tables_equal(
        mart.silver(LOANS).read(),
        to_silver(LOANS, source_rows(spark, LOANS, first_batch + second_batch)),
    )
