"""Tests for gold feature encodings, ratios and cross-layer invariants."""

from datetime import date

import pytest
from pyspark.sql.functions import col, struct, to_json

from loanlake.functions.encodings import LOAN_KINDS, AgeBands, loan_type_column
from loanlake.functions.labels import LabelDefinition
from loanlake.functions.ratios import product_columns
from loanlake.months import Calendar
from loanlake.plans import gold
from loanlake.plans.book import LoanBook
from loanlake.plans.queries import preview_rows
from loanlake.plans.silver import clean_loans
from loanlake.plans.training import join_labels, join_origination_labels
from loanlake.sources.catalog import LOANS, SOURCES
from tests.compare import assert_tables_equal, records
from tests.frames import frame, source_rows
from tests.odd_rows import make_loan_row


def get_active_flags(row: dict, flag_columns: list[str]) -> set[str] | None:
    return (
        None
        if all(row[name] is None for name in flag_columns)
        else {name for name in flag_columns if row[name] == 1}
    )


@pytest.mark.parametrize(
    ("listed", "found", "found_by_trimming"),
    [
        (
            "Auto Loan, Payday Loan, and Student Loan",
            ["Auto Loan", "Student Loan"],
            ["Payday Loan"],
        ),
        (
            "Payday Loan and Credit-Builder Loan",
            ["Payday Loan", "Credit-Builder Loan"],
            [],
        ),
        ("Personal Loan,auto loan,\tAuto Loan", [], []),
    ],
)
def test_loan_type_flags(spark, listed, found, found_by_trimming):
    df = frame(spark, "type_of_loan string", [(listed,), (None,)])
    flag_columns = [loan_type_column(loan_type) for loan_type in LOAN_KINDS]
    for trim, expected_types in ((False, found), (True, found + found_by_trimming)):
        flags = [
            get_active_flags(row, flag_columns)
            for row in records(gold.with_loan_type_flags(df, trim))
        ]
        assert flags == [set(map(loan_type_column, expected_types)), None]


@pytest.mark.parametrize(
    ("bands", "missing"),
    [(AgeBands(), "50_plus"), (AgeBands(unknown_band=True), "unknown")],
)
def test_exactly_one_age_flag_is_set(spark, bands, missing):
    cases = {
        24: "lt_25",
        25: "25_34",
        34: "25_34",
        35: "35_49",
        49: "35_49",
        50: "50_plus",
        None: missing,
    }
    rows = records(
        gold.with_age_flags(frame(spark, "age int", [(age,) for age in cases]), bands)
    )
    assert [get_active_flags(row, bands.columns) for row in rows] == [
        {f"age_bin_{band}"} for band in cases.values()
    ]


@pytest.mark.usefixtures("any_ansi_mode")
def test_ratio_and_interaction_features(spark):
    rows = [
        make_loan_row("tiny due", 6, due_amt=0.5, paid_amt=50.0),
        make_loan_row("undated arrears", 6, due_amt=0.0, overdue_amt=9.0),
    ]
    loans_df = clean_loans(source_rows(spark, LOANS, rows)).selectExpr(
        "*", "int(NULL) AS age", "'' AS type_of_loan"
    )
    features_df = gold.derive_features(loans_df)
    small_due_row, null_dpd_row = records(features_df)
    assert [small_due_row[name] for name in gold.RATIO_COLUMNS] == [50, 0.5, 0, 3, 0]
    assert (
        small_due_row["pay_ratio_x_cum_paid"]
        == small_due_row["cum_paid_x_pay_ratio"]
        == 150
    )
    interaction_columns = product_columns(gold.RATIO_COLUMNS)
    assert all(
        (null_dpd_row[name] is None) == ("late_per_miss" in name)
        for name in interaction_columns
    )
    float_columns = [
        name
        for name, dtype in features_df.select(
            *gold.RATIO_COLUMNS, *interaction_columns
        ).dtypes
        if dtype != "double"
    ]
    assert float_columns == ["cum_paid", "cum_paid_x_cum_paid"]


def test_feature_store_has_one_row_per_loan_month_and_67_non_clickstream_columns(book):
    features_df = book.features()
    assert len(features_df.columns) == 67 + len(
        gold.clickstream_feature_columns(features_df)
    )
    assert_tables_equal(
        features_df.select(*gold.LOAN_COLUMNS), book.loans.select(*gold.LOAN_COLUMNS)
    )


def test_features_are_point_in_time_correct(spark, book):
    first_year_book = LoanBook(
        spark, book.data_dir, Calendar.between("2023-01-01", "2023-12-01")
    )
    assert_tables_equal(
        first_year_book.features(),
        book.features().filter(col("snapshot_date") <= date(2023, 12, 1)),
    )


@pytest.mark.parametrize(
    "definition",
    [LabelDefinition(), LabelDefinition(dpd=1, mob=0)],
    ids=lambda value: value.name,
)
def test_lazy_training_sets_match_feature_label_joins(spark, odd_dir, definition):
    book = LoanBook(spark, odd_dir, definition=definition)
    assert_tables_equal(
        book.training_set(), join_labels(book.features(), book.labels(), definition)
    )
    assert_tables_equal(
        book.origination_set(),
        join_origination_labels(book.features(), book.labels(), definition),
    )


def test_previews_contain_distinct_rows_from_each_table(spark, book):
    previews = records(preview_rows(spark, book.data_dir))
    tables = {f"silver_{source.name}": book.silver(source) for source in SOURCES}
    tables["training_set"] = book.training_set()
    for name, df in tables.items():
        table_preview = [row for row in previews if row["table_name"] == name]
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        assert sorted(row["row_no"] for row in table_preview) == list(
            range(1, 6 if name == "training_set" else 4)
        )
        assert df.filter(
            row_json.isin([row["row_json"] for row in table_preview])
        ).count() == len(table_preview)
        assert all(
            (row["loan_id"] is None) == ("loan_id" not in df.columns)
            for row in table_preview
        )
