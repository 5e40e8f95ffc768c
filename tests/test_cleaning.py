"""Value-level tests for the silver cleaning rules. All malformed input is synthetic."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from loanlake.functions.labels import LabelDefinition
from loanlake.functions.parsing import extract_digits, to_date, to_float, to_int
from loanlake.operators.columns import conform_to_schema
from loanlake.plans import silver
from loanlake.sources.catalog import ATTRIBUTES, FINANCIALS, LOANS
from tests.compare import records
from tests.frames import column, frame, source_rows, collect_sorted_rows
from tests.odd_rows import NAN, make_loan_row, month

pytestmark = pytest.mark.usefixtures("any_ansi_mode")

JULY = date(2023, 7, 1)


def test_derives_delinquency_columns_and_label(spark):
    cases = [
        # snapshot date, due, overdue -> installments missed, first missed date, days past due, label
        ((JULY, 0.0, 0.0), (0, None, 0, 0)),
        ((JULY, 1000.0, 1000.0), (1, date(2023, 6, 1), 30, 1)),
        ((JULY, 1000.0, 1.0), (1, date(2023, 6, 1), 30, 1)),
        ((JULY, 1000.0, 2500.0), (3, date(2023, 4, 1), 91, 1)),
        ((date(2023, 3, 1), 1000.0, 1000.0), (1, date(2023, 2, 1), 28, 0)),
        ((date(2024, 3, 1), 1000.0, 1000.0), (1, date(2024, 2, 1), 29, 0)),
        ((date(2023, 3, 31), 1000.0, 1000.0), (1, date(2023, 2, 28), 31, 1)),
        ((JULY, 0.0, 500.0), (0, None, None, 0)),
        ((JULY, None, 500.0), (0, None, None, 0)),
        ((JULY, NAN, 500.0), (0, None, None, 0)),
        ((JULY, 1000.0, None), (0, None, 0, 0)),
        ((JULY, 1000.0, NAN), (0, None, 0, 0)),
        ((JULY, 1000.0, -1500.0), (-1, None, 0, 0)),
        ((JULY, 0.1, 0.3), (4, date(2023, 3, 1), 122, 1)),
        ((JULY, 1.0, 24_270.0), (24_270, date(1, 1, 1), 738_701, 1)),
        ((JULY, 1.0, 24_271.0), (24_271, None, None, 0)),
        ((JULY, 1.0, 1e300), (0, None, None, 0)),
        ((JULY, 0.01, 1e12), (0, None, None, 0)),
    ]
    rows = [
        make_loan_row("L", 6, snapshot_date=day, due_amt=due, overdue_amt=overdue)
        for (day, due, overdue), _ in cases
    ]
    cleaned_df = silver.clean_loans(source_rows(spark, LOANS, rows)).withColumns(
        LabelDefinition().columns()
    )
    actual_rows = records(
        cleaned_df.select("installments_missed", "first_missed_date", "dpd", "label")
    )
    assert [tuple(row.values()) for row in actual_rows] == [
        expected for _, expected in cases
    ]


def test_missing_loan_numerics_default_to_zero_and_other_columns_stay_null(spark):
    (row,) = records(
        silver.clean_loans(source_rows(spark, LOANS, [{"loan_id": "", "balance": NAN}]))
    )
    assert {name for name, value in row.items() if value is None} == {
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "first_missed_date",
    }
    assert {value for value in row.values() if value is not None} == {0}


@pytest.mark.parametrize(
    ("source", "name", "cases"),
    [
        (
            ATTRIBUTES,
            "age",
            {
                "0": 0,
                "120": 120,
                "121": None,
                "-1": None,
                "23_": None,
                "23.7": 23,
                " +7.\t": 7,
            },
        ),
        (
            ATTRIBUTES,
            "age",
            {
                "1e2": None,
                ".5": None,
                "３５": None,
                "9" * 12: None,
                "": None,
                None: None,
            },
        ),
        (
            ATTRIBUTES,
            "occupation",
            {
                "Media_Manager": "Media Manager",
                "a__b": "a  b",
                "___": "Unknown",
                "Café": "Caf",
            },
        ),
        (
            ATTRIBUTES,
            "occupation",
            {"a🍳b": "a b", "\t": "\t", " ": "Unknown", "": None, None: None},
        ),
        (
            FINANCIALS,
            "type_of_loan",
            {None: "Unknown", "": "Unknown", " Auto Loan ": "Auto Loan"},
        ),
        (FINANCIALS, "type_of_loan", {"  ": "", "\tx": "\tx"}),
        (
            FINANCIALS,
            "annual_income",
            {"52000.5_": 52000.5, "-3000": 3000, "$1,000.50": 1000.5, "10000000": 1e7},
        ),
        (
            FINANCIALS,
            "annual_income",
            {"10000001": None, "1.2.3": None, "_": None, ".": None, "9" * 50: None},
        ),
        (
            FINANCIALS,
            "num_of_loan",
            {"3_": 3, "-100": 100, "4.0": 40, "_": None, "9" * 12: None},
        ),
        (
            FINANCIALS,
            "interest_rate",
            {0.0: 0, 100.0: 100, -1.0: None, 101.0: None, NAN: None},
        ),
        (FINANCIALS, "num_bank_accounts", {0: 0, 100: 100, -1: None, 101: None}),
        (FINANCIALS, "num_credit_card", {-1: -1, 1400: 1400}),
        (FINANCIALS, "delay_from_due_date", {0.0: 0, -1.0: None, 5000.0: 5000}),
        (
            FINANCIALS,
            "monthly_balance",
            {"0": 0, "-1": None, " 1e3 ": 1000, "1,204.50": None, "NaN": None},
        ),
        (
            FINANCIALS,
            "payment_behaviour",
            {"#7%!": "Unknown", "Low_spend": "Low spend", None: None},
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_cleans_customer_column(spark, source, name, cases):
    cleaned_df = silver.CLEANERS[source](
        source_rows(spark, source, [{name: raw_value} for raw_value in cases])
    )
    assert column(cleaned_df, name) == list(cases.values())


def test_rule_override_preserves_sign(spark):
    signed_rule = replace(
        silver.FINANCIAL_RULES["num_of_loan"],
        strip=partial(extract_digits, keep_sign=True),
    )
    raw_df = source_rows(spark, FINANCIALS, [{"num_of_loan": "-100_"}])
    cleaned_df = silver.clean_financials(
        raw_df, rules={**silver.FINANCIAL_RULES, "num_of_loan": signed_rule}
    )
    assert column(cleaned_df, "num_of_loan") == [-100]


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (to_float, {"5.": 5, ".5": 0.5, "\x0b-1.5E1\n": -15}),
        (to_float, {"1e99": None, "1d": None, "0x1p3": None, "Infinity": None}),
        (
            to_int,
            {
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "-0.9": 0,
                "6.0.0": None,
                "6\u2028": None,
            },
        ),
        (
            to_date,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "2023-02-30": None,
                "2023-1-01": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_string_parsers(spark, read, cases):
    raw_df = frame(spark, "text string", [(text,) for text in cases])
    assert column(raw_df.select(read(col("text")).alias("value")), "value") == list(
        cases.values()
    )


def test_conform_to_schema_is_case_insensitive_and_nulls_invalid_values(spark):
    raw_df = frame(
        spark,
        "Extra string, COUNT string, Day string",
        [("x", "6.7", "2023-07-01"), ("x", "ten", "soon")],
    )
    assert collect_sorted_rows(
        conform_to_schema(raw_df, {"day": "date", "count": "int"})
    ) == [(None, None), (JULY, 6)]
    with pytest.raises(ValueError, match="amount"):
        conform_to_schema(raw_df, {"amount": "float"})


@pytest.mark.parametrize("count", [0, 150])
def test_clickstream_features_are_selected_by_prefix(spark, count):
    feature_columns = [f"fe_{i}" for i in range(count)]
    base_schema = "FE_BUILD int, feed string, Customer_ID string, snapshot_date date"
    schema = ", ".join([base_schema, *(f"{name} int" for name in feature_columns)])
    cleaned_df = silver.clean_clickstream(
        frame(
            spark, schema, [{"Customer_ID": "C", **dict.fromkeys(feature_columns, 1)}]
        )
    )
    assert cleaned_df.columns == ["customer_id", "snapshot_date", *feature_columns]
    assert [dtype for _, dtype in cleaned_df.dtypes] == [
        "string",
        "date",
        *["float"] * count,
    ]
    assert collect_sorted_rows(cleaned_df) == [("C", None, *[1.0] * count)]


def test_deduplicates_after_cleaning(spark):
    key = {"customer_id": "C", "snapshot_date": month(0)}
    rows = [
        {**key, "age": "30", "occupation": "a"},
        {**key, "age": "999", "occupation": "b"},
    ]
    assert collect_sorted_rows(
        silver.to_silver(ATTRIBUTES, source_rows(spark, ATTRIBUTES, rows))
    ) == [("C", None, "b", month(0))]


@pytest.mark.parametrize("arguments", [(-1, 6), (30, "6"), (30.5, 6)])
def test_malformed_label_definitions_are_rejected(arguments):
    with pytest.raises(ValueError):
        LabelDefinition(*arguments)
