"""End-to-end CLI tests covering CSV ingestion, corrections, monthly releases, training and scoring.

All IDs and values, including the malformed dates, are synthetic.
"""

import logging
import math
import random

import pytest

from loanlake import cli
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.models.versions import ModelStore
from loanlake.months import Calendar
from loanlake.plans.backfill import read_tables
from loanlake.plans.datamart import Datamart
from loanlake.plans.discovery import discover_and_load
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.release import ReleaseGate, failed_checks
from loanlake.plans.silver import write_silver
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS, SOURCES
from loanlake.sources.records import has_multiline_values
from loanlake.workspace import run_concurrently
from tests.compare import assert_tables_equal, records
from tests.frames import (
    column,
    list_data_files,
    frame,
    get_rewritten_months,
    source_rows,
    collect_sorted_rows,
)
from tests.odd_rows import at, make_loan_row, month

MULTILINE_ID = "L2\nsecond line"
MALFORMED_DATES = ("2024", "2024-12", "2024-12-01 junk", "2024-12-01T17:45:00")
FILES = {
    LOANS: ",".join(LOANS.columns)
    + "\nL1,C1,2024-06-01,10,6,1000,100,100,0,400,2024-12-01\nL1,C1,2024-06-01,10,7,1000,100,100,0,300,2025-01-01\n"
    + f'"{MULTILINE_ID}",C2,2024-07-01,10,6,1000,100,100,0,400,2025-01-01\n'
    + "".join(
        f"L3,C1,2024-06-01,10,6,1000,100,0,100,500,{day}\n" for day in MALFORMED_DATES
    ),
    CLICKSTREAM: "customer_id,snapshot_date,fe_1,fe_2,note\n"
    + 'C1,2024-12-01,NaN,NaN,"two\nlines"\nC2,2025-01-01,1.5,n/a,\n',
    ATTRIBUTES: "Customer_ID,Age,Occupation,snapshot_date\nC1,31,Site_Manager,2024-12-01\n",
    FINANCIALS: ",".join(FINANCIALS.columns)
    + '\nC1,"Auto Loan, Payday Loan",52000,3000,1,2,7,2,4,Low,250,2024-12-01\n',
}
CALENDAR = Calendar.between("2024-12-01", "2025-01-01")
STRICT_LABEL_DEFINITION = LabelDefinition(dpd=60, mob=6)


@pytest.fixture
def paths(tmp_path):
    for source, text in FILES.items():
        (tmp_path / f"{source.name}.csv").write_text(text)
    return {source: str(tmp_path / f"{source.name}.csv") for source in FILES}


def backfill(mart, paths, *options):
    source_args = [
        arg for source, path in paths.items() for arg in (f"--{source.name}", path)
    ]
    cli.main(
        [
            "backfill",
            "--output",
            mart.root,
            "--start",
            "2024-12-01",
            "--end",
            "2025-01-01",
            *source_args,
            *options,
        ]
    )


def correct(mart, source, folder, *rows):
    schema = (
        f"correction_id bigint, received_at timestamp, is_void boolean, {source.schema}"
    )
    corrections = [
        {"correction_id": n, "received_at": at(1), "is_void": False, **row}
        for n, row in enumerate(rows)
    ]
    frame(mart.spark, schema, corrections).write.parquet(str(folder))
    cli.main(["correct", source.name, str(folder), "--output", mart.root])


def test_backfill_and_corrections_keep_all_tables_consistent(
    mart, paths, tmp_path, caplog
):
    backfill(mart, paths, "--dpd", "60")
    tables = read_tables(mart, CALENDAR, STRICT_LABEL_DEFINITION)
    assert [df.count() for df in tables.values()] == [3, 2, 1, 1, 3, 2, 1, 1, 3, 2]
    assert collect_sorted_rows(
        tables["gold_label_store"].select("loan_id", "label")
    ) == [("L1", 0), (MULTILINE_ID, 0)]
    assert column(
        tables["bronze_clickstream"].filter("customer_id = 'C1'"), "note"
    ) == ["two\nlines"]
    (clickstream_row,) = records(
        tables["silver_clickstream"].filter("customer_id = 'C1'")
    )
    assert math.isnan(clickstream_row["fe_1"]) and clickstream_row["fe_2"] is None

    publish_labels(mart, CALENDAR, DEFAULT_LABEL)
    overdue_correction = make_loan_row(
        MULTILINE_ID, 6, "C2", start=18, overdue_amt=300.0
    )
    with caplog.at_level(logging.WARNING):
        correct(
            mart,
            LOANS,
            tmp_path / "loans",
            overdue_correction,
            make_loan_row("L1", 8, start=17),
            make_loan_row(None, 6, start=17),
        )
    assert (
        "1 loans corrections without an id" in caplog.text
        and "1 loans corrections on a day that" in caplog.text
    )
    income_correction = {
        "customer_id": "C1",
        "annual_income": "61000",
        "snapshot_date": month(23),
    }
    correct(mart, FINANCIALS, tmp_path / "financials", income_correction)
    features_df = (
        mart.features()
        .read()
        .select("loan_id", "snapshot_date", "dpd", "annual_income")
    )
    assert collect_sorted_rows(features_df) == [
        ("L1", month(23), 0, 61000),
        ("L1", month(24), 0, 61000),
        (MULTILINE_ID, month(24), 92, None),
    ]
    assert collect_sorted_rows(
        mart.read_labels().filter("label = 1").select("label_def")
    ) == [("30dpd_6mob",), ("60dpd_6mob",)]

    (tmp_path / "loans.csv").write_text(
        FILES[LOANS].replace("100,100,0,400,2024-12-01", "100,0,300,400,2024-12-01")
    )
    backfill(
        mart, paths, "--dpd", "60", "--loans-multiline", "--feature-type", "fe_2=double"
    )
    assert column(mart.read_labels(), "label") == [1, 1, 1, 1]
    assert math.isnan(column(mart.silver(CLICKSTREAM).read([month(23)]), "fe_2")[0])


def test_detects_multiline_values(spark, paths):
    multiline_by_source = {
        source: has_multiline_values(spark, path) for source, path in paths.items()
    }
    assert multiline_by_source == {
        LOANS: True,
        CLICKSTREAM: True,
        ATTRIBUTES: False,
        FINANCIALS: False,
    }


def test_discovery_reports_inferred_types_and_null_counts(spark, mart, paths):
    report_df = discover_and_load(
        spark, paths, mart.root, CALENDAR.first, CALENDAR.last
    )
    assert collect_sorted_rows(
        report_df.filter("source = 'customer_clickstream'").drop("source")
    ) == [
        (1, "customer_id", "string", 2, 2, 0, 0),
        (2, "snapshot_date", "date", 2, 2, 0, 0),
        (3, "fe_1", "double", 2, 2, 0, 1),
        (4, "fe_2", "string", 2, 2, 2, 0),
        (5, "note", "string", 2, 1, None, None),
    ]
    assert collect_sorted_rows(
        report_df.filter("column_name = 'Age'").select("inferred_type", "silver_nulls")
    ) == [("int", 0)]
    assert collect_sorted_rows(
        report_df.filter("source = 'loan_daily'").select("source_rows").distinct()
    ) == [(7,)]


def store_silver_rows(mart, rows_by_source, calendar):
    def write_source(source):
        write_silver(
            mart,
            source,
            source_rows(mart.spark, source, rows_by_source.get(source, [])),
            calendar,
        )

    run_concurrently(mart.spark, write_source, SOURCES)


def test_train_saves_model_and_score_uses_effective_version(mart):
    rng = random.Random(1)
    calendar = Calendar.between(month(0), month(9))
    rows = []
    for n in range(200):
        amount, start = rng.uniform(1000, 5000), n % 10
        overdue = 200.0 * (rng.uniform(1000, 5000) < amount)
        rows += [
            make_loan_row(f"L{n}", 0, start=start, loan_amt=amount),
            make_loan_row(f"L{n}", 6, start=start, overdue_amt=overdue),
        ]
    store_silver_rows(mart, {LOANS: rows}, calendar)
    publish_features(mart, calendar)
    publish_labels(mart, calendar)

    def run_command(*args):
        cli.main([*map(str, args), "--output", mart.root])
        return ModelStore(Datamart(mart.spark, mart.root)).predictions()

    with pytest.raises(SystemExit, match="no model was saved"):
        run_command("train", "--cutoff", month(6))
    run_command("train", "--cutoff", month(7))
    initial_predictions = (
        run_command("score", "--start", month(6), "--end", month(8)).read().toArrow()
    )
    run_command("train", "--cutoff", month(9))
    predictions_table = run_command("score", "--start", month(6), "--end", month(9))
    version_counts_df = (
        predictions_table.read()
        .groupBy("snapshot_date", "model_version", "train_rows")
        .count()
    )
    expected = [
        (month(7), month(7), 20, 20),
        (month(8), month(7), 20, 20),
        (month(9), month(9), 60, 20),
    ]
    assert sorted(collect_sorted_rows(version_counts_df)) == expected
    assert_tables_equal(
        predictions_table.read([month(7), month(8)]), initial_predictions
    )

    files_before = list_data_files(predictions_table.path)
    scored_df = (
        run_command("score", "--start", month(9))
        .read([month(9)])
        .join(mart.features().read(), list(LOANS.key))
    )
    assert get_rewritten_months(
        files_before, list_data_files(predictions_table.path)
    ) == {str(month(9))}
    scores_by_amount = column(scored_df.orderBy("loan_amt"), "probability")
    assert (
        scores_by_amount == sorted(scores_by_amount)
        and scores_by_amount[-1] - scores_by_amount[0] > 0.3
    )


def test_month_without_clickstream_is_held_until_rerun_with_data(mart):
    calendar = Calendar.between(month(5), month(7))
    gate = ReleaseGate(mart)
    customer_rows = [{"customer_id": "ODD", "snapshot_date": day} for day in calendar]
    rows_by_source = {
        LOANS: [make_loan_row("A", mob) for mob in (5, 6, 7)],
        ATTRIBUTES: customer_rows[:1],
        FINANCIALS: customer_rows[:1],
    }
    store_silver_rows(
        mart, {**rows_by_source, CLICKSTREAM: customer_rows[::2]}, calendar
    )
    gate.build(calendar)
    passed = (True, None, 1, 0, 0, 0)
    held = (False, "with_clickstream", 0, 0, 1, 1)
    assert collect_sorted_rows(gate.report()) == [
        (month(5), *passed),
        (month(6), *held),
        (month(7), *passed),
    ]

    write_silver(
        mart, CLICKSTREAM, source_rows(mart.spark, CLICKSTREAM, customer_rows), calendar
    )
    cli.main(
        [
            "release",
            "--start",
            str(month(6)),
            "--end",
            str(month(6)),
            "--output",
            mart.root,
        ]
    )
    assert [df.count() for df in (*gate.read(), *gate.read(held=True))] == [3, 1, 0, 0]


def test_release_check_fails_when_count_is_zero_or_below_half_of_mean():
    def make_counts(*values):
        return dict(
            zip(
                ("loan_rows", "with_attributes", "with_financials", "with_clickstream"),
                values,
            )
        )

    previous_counts = [make_counts(30, 30, 0, 0), make_counts(10, 10, 0, 0)]
    assert failed_checks(make_counts(10, 9, 1, 0), previous_counts, 0.5) == [
        "with_attributes",
        "with_clickstream",
    ]
    assert failed_checks(make_counts(1, 1, 0, 1), [], 0.5) == ["with_financials"]
