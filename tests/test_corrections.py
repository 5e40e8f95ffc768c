"""Tests that corrections update only the affected rows and partitions, regardless of delivery order."""

from itertools import permutations

import pytest
from loanlake.corrections.late_rows import (
    find_late_rows,
    load_loan_months,
    rerun_late_months,
)
from loanlake.corrections.merge import merge_corrections, restore_corrections
from loanlake.months import Calendar
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.silver import write_silver
from loanlake.sources.catalog import LOANS
from loanlake.workspace import run_concurrently
from tests.compare import assert_tables_equal
from tests.frames import (
    list_data_files,
    frame,
    get_rewritten_months,
    source_rows,
    collect_sorted_rows,
)
from tests.odd_rows import at, make_loan_row, month

CALENDAR = Calendar.between(month(4), month(8))


def loan_corrections(spark, *corrections):
    rows = [
        {
            "correction_id": correction_id,
            "received_at": received_at,
            "is_void": False,
            **row,
        }
        for correction_id, received_at, row in corrections
    ]
    return frame(
        spark,
        f"correction_id bigint, received_at timestamp, is_void boolean, {LOANS.schema}",
        rows,
    )


@pytest.fixture
def exported(spark):
    return source_rows(
        spark,
        LOANS,
        [
            make_loan_row(loan_id, mob)
            for loan_id in ("A", "B", None)
            for mob in (5, 6, 7)
        ],
    )


def test_latest_correction_wins_regardless_of_batch_order(spark, exported, tmp_path):
    batches = [
        [
            (1, at(1), make_loan_row("A", 6, balance=1.0)),
            (6, at(1), make_loan_row("B", 6, is_void=True)),
        ],
        [
            (2, at(2), make_loan_row("A", 6, is_void=True)),
            (5, at(1), make_loan_row("B", 6, balance=5.0)),
        ],
        [
            (3, at(1), make_loan_row("A", 6, balance=3.0)),
            (4, at(3), make_loan_row("B", 6, None, balance=None)),
        ],
    ]

    def merge_batches(order):
        mart = Datamart(spark, str(tmp_path / "".join(map(str, order))))
        write_silver(mart, LOANS, exported, CALENDAR)
        for batch_index in order:
            merge_corrections(
                mart, LOANS, loan_corrections(spark, *batches[batch_index]), CALENDAR
            )
        return collect_sorted_rows(
            mart.silver(LOANS)
            .read([month(6)])
            .select("loan_id", "customer_id", "balance", "correction_id")
        )

    for rows in run_concurrently(spark, merge_batches, permutations(range(3))):
        assert rows == [("B", None, 0.0, 4), (None, "ODD", 600.0, None)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent_and_restorable(
    spark, mart, exported
):
    write_silver(mart, LOANS, exported, CALENDAR)
    table = mart.silver(LOANS)
    files_before = list_data_files(mart.silver(LOANS).path)
    correction_rows = [
        make_loan_row("C", 8),
        make_loan_row("A", 5, is_void=True),
        make_loan_row("A", 9),
    ]
    corrections_df = loan_corrections(
        spark, *((n, at(1), row) for n, row in enumerate(correction_rows))
    )
    assert list(merge_corrections(mart, LOANS, corrections_df, CALENDAR)) == [
        month(5),
        month(8),
    ]
    assert get_rewritten_months(files_before, list_data_files(table.path)) == {
        str(month(5)),
        str(month(8)),
    }

    after_first_merge = table.read().toArrow()
    merge_corrections(mart, LOANS, corrections_df, CALENDAR)
    assert_tables_equal(table.read(), after_first_merge)
    write_silver(mart, LOANS, exported, CALENDAR)
    restore_corrections(mart, LOANS, CALENDAR)
    assert_tables_equal(table.read(), after_first_merge)


def test_merge_without_valid_corrections_leaves_files_unchanged(spark, mart, exported):
    write_silver(mart, LOANS, exported, CALENDAR)
    files_before = list_data_files(mart.root)
    assert not merge_corrections(
        mart, LOANS, loan_corrections(spark, (1, at(1), make_loan_row("", 6))), CALENDAR
    )
    assert list_data_files(mart.root) == files_before
    assert mart.silver(LOANS).read().filter("correction_id IS NULL").count() == 9


def test_late_arriving_rows_reprocess_only_affected_partitions(
    spark, mart, exported, tmp_path
):
    load_loan_months(mart, exported, CALENDAR)
    files_before = list_data_files(mart.root)
    late_arrival = (1, at(1), make_loan_row("C", 6))
    restatement = (2, at(1), make_loan_row("A", 5, balance=1.0))
    late_df = find_late_rows(
        exported,
        loan_corrections(spark, late_arrival, late_arrival, restatement),
        CALENDAR,
    )
    assert list(rerun_late_months(mart, exported, late_df, CALENDAR)) == [month(6)]
    assert get_rewritten_months(files_before, list_data_files(mart.root)) == {
        str(month(6))
    }

    expected_mart = Datamart(spark, str(tmp_path / "fresh"))
    load_loan_months(
        expected_mart,
        exported.union(source_rows(spark, LOANS, [make_loan_row("C", 6)])),
        CALENDAR,
    )
    assert_tables_equal(mart.bronze(LOANS).read(), expected_mart.bronze(LOANS).read())
    assert_tables_equal(mart.silver(LOANS).read(), expected_mart.silver(LOANS).read())
    assert_tables_equal(mart.read_labels(), expected_mart.read_labels())
