"""Test the pipeline entry points on a few months of sample data."""

from pathlib import Path

import pytest

from loanlake import cli
from loanlake.functions.labels import LabelDefinition
from loanlake.months import Calendar
from loanlake.plans import backfill as jobs
from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.ledger import CommitLog
from loanlake.plans.loading import export_sources
from loanlake.plans.training import (
    read_origination_set,
    read_training_set,
    sample_training_set,
)
from loanlake.sources.catalog import FINANCIALS, LOANS
from loanlake.workspace import run_concurrently
from tests.compare import assert_tables_equal, records
from tests.frames import (
    list_data_files,
    frame,
    get_rewritten_months,
    collect_sorted_rows,
)
from tests.odd_rows import at, make_loan_row, month

START, END = "2023-01-15", "2023-03-01"
CALENDAR = Calendar.between(START, END)
DEFINITION = LabelDefinition(dpd=1, mob=2)


@pytest.fixture(scope="module")
def sources(book):
    return export_sources(book)


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    """Run an uninterrupted backfill and return the datamart and reported row counts."""
    mart = Datamart(spark, str(tmp_path_factory.mktemp("built")))
    return mart, records(
        jobs.backfill(
            spark, sources, mart.root, START, END, DEFINITION.dpd, DEFINITION.mob
        )
    )


def assert_marts_equal(actual: Datamart, expected: Datamart) -> None:
    actual_tables, expected_tables = (
        jobs.read_tables(mart, CALENDAR, DEFINITION) for mart in (actual, expected)
    )
    run_concurrently(
        actual.spark,
        lambda name: assert_tables_equal(actual_tables[name], expected_tables[name]),
        expected_tables,
    )


def test_backfill_output_matches_lazy_views(spark, odd_dir, built):
    mart, counts = built
    book = LoanBook(spark, odd_dir, CALENDAR, DEFINITION)
    assert_tables_equal(mart.features().read(), book.features())
    assert_tables_equal(read_training_set(mart, DEFINITION), book.training_set())
    assert_tables_equal(read_origination_set(mart, DEFINITION), book.origination_set())
    sample_df = sample_training_set(mart, 5, DEFINITION)
    assert sample_df.intersect(read_training_set(mart, DEFINITION)).count() == 5
    assert len(counts) == 11 * len(CALENDAR)
    assert (
        sum(row["row_count"] for row in counts if row["table_name"] == "training_set")
        == book.training_set().count()
    )


def test_monthly_runs_match_backfill_and_write_only_their_partitions(
    spark, sources, built, mart
):
    for snapshot_date in [*CALENDAR, CALENDAR.last]:
        files_before = list_data_files(mart.root)
        jobs.run_month(
            spark, sources, mart.root, snapshot_date, DEFINITION.dpd, DEFINITION.mob
        )
        assert get_rewritten_months(files_before, list_data_files(mart.root)) == {
            str(snapshot_date)
        }
    assert_marts_equal(mart, built[0])


def test_resumed_backfill_reprocesses_only_uncommitted_partitions(
    sources, built, mart, monkeypatch
):
    def run_backfill():
        jobs.build_tables(
            mart, sources, CALENDAR, DEFINITION, resume=True, gold_months_per_commit=2
        )

    def fail_on_last_month(target, months, publish=jobs.publish_features):
        publish(target, months)
        if CALENDAR.last in months:
            duplicate_df = target.features().read([CALENDAR.last]).drop("snapshot_date")
            duplicate_df.write.mode("append").parquet(
                f"{target.features().path}/snapshot_date={CALENDAR.last}"
            )
            raise ConnectionError("stopped with stray files in the month")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(jobs, "publish_features", fail_on_last_month)
        run_backfill()
    files_after_failure = list_data_files(mart.root)
    run_backfill()
    assert_marts_equal(mart, built[0])
    assert all(
        "gold" in path.parts
        for path in files_after_failure ^ list_data_files(mart.root)
    )
    retry_commits = records(CommitLog(mart).attempts().filter("attempt = 2"))
    reprocessed_partitions = {
        (row["table_name"], row["snapshot_date"]) for row in retry_commits
    }
    assert reprocessed_partitions == {
        (jobs.FEATURE_STORE, CALENDAR.last),
        (jobs.LABEL_STORE, CALENDAR.last),
    }

    paths_after_success = set(Path(mart.root).rglob("*"))
    run_backfill()
    assert set(Path(mart.root).rglob("*")) == paths_after_success


def test_resume_propagates_late_arriving_history_to_later_months(sources, built, mart):
    first_month, *later_months = CALENDAR
    jobs.build_tables(mart, sources, Calendar.of(later_months), DEFINITION)
    jobs.build_tables(mart, sources, Calendar.of([first_month]), DEFINITION)
    files_before = list_data_files(mart.root)
    jobs.build_tables(mart, sources, CALENDAR, DEFINITION, resume=True)
    assert get_rewritten_months(files_before, list_data_files(mart.root)) == set(
        map(str, later_months)
    )
    assert all(
        "feature_store" in path.parts
        for path in files_before ^ list_data_files(mart.root)
    )
    assert_marts_equal(mart, built[0])


def test_attempt_without_resume_invalidates_earlier_commits(mart):
    commit_log = CommitLog(mart)
    commit_log.begin(["bronze", "silver"], CALENDAR, resume=False).complete(
        "silver", CALENDAR
    )
    commit_log.begin(["bronze", "silver"], Calendar.of([CALENDAR.last]), resume=False)
    resumed_attempt = commit_log.begin(["bronze", "silver"], CALENDAR, resume=True)
    assert resumed_attempt.number == 3
    assert resumed_attempt.pending("bronze") == CALENDAR
    assert list(resumed_attempt.pending("silver")) == [CALENDAR.last]


@pytest.mark.parametrize(
    "run",
    [
        lambda spark, sources, root: jobs.backfill(spark, sources, root, "2023-13-01"),
        lambda spark, sources, root: jobs.backfill(
            spark, sources, root, "2023-03-01", "2023-01-01"
        ),
        lambda spark, sources, root: jobs.backfill(spark, sources, root, mob=-1),
        lambda spark, sources, root: jobs.backfill(spark, sources[:3], root),
        lambda spark, sources, root: jobs.run_month(spark, sources, root, "1/12/2024"),
        lambda spark, sources, root: jobs.run_month(spark, sources, root, "2024-12-15"),
    ],
    ids=[
        "no such date",
        "reversed range",
        "negative mob",
        "missing source",
        "other format",
        "mid-month",
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(spark, sources, mart, run):
    with pytest.raises(ValueError):
        run(spark, sources, mart.root)
    assert not Path(mart.root).exists()


def test_cli_builds_datamart_and_preserves_corrections_on_rerun(spark, mart, tmp_path):
    files = {
        "loans": "loan_id,Customer_ID,loan_start_date,tenure,installment_num,loan_amt,due_amt,paid_amt,overdue_amt,"
        "balance,snapshot_date\nL1,C1,2022-07-01,10,6.0,1000,100,0,100,500,2023-01-01\n",
        "clickstream": "fe_1,Customer_ID,snapshot_date\n7,C1,2023-01-01\n",
        "attributes": "Customer_ID,Age,Occupation,snapshot_date\nC1,31,Site_Manager,2023-01-01\n",
        "financials": "Customer_ID,Annual_Income,Monthly_Inhand_Salary,Num_Bank_Accounts,Num_Credit_Card,Interest_Rate,"
        "Num_of_Loan,Type_of_Loan,Delay_from_due_date,Payment_Behaviour,Monthly_Balance,snapshot_date\n"
        'C1,52000_,3000,1,2,7,2,"Auto Loan, and Student Loan",4,Low_spend,250,2023-01-01\n',
    }
    cli_args = ["--output", mart.root]
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
        cli_args += [f"--{name}", str(tmp_path / f"{name}.csv")]
    cli.main(["backfill", "--end", "2023-01-31", *cli_args])
    (row,) = records(read_training_set(mart))
    columns = [
        "label",
        "dpd",
        "fe_1",
        "occupation",
        "annual_income",
        "loan_type_Student_Loan",
        "age_bin_25_34",
    ]
    assert [row[name] for name in columns] == [1, 31, 7, "Site Manager", 52000, 1, 1]

    common_fields = {
        "correction_id": 1,
        "received_at": at(1),
        "is_void": False,
        "customer_id": "C1",
    }
    corrections = {
        LOANS: make_loan_row("L1", 6, start=-6),
        FINANCIALS: {"annual_income": "61000", "snapshot_date": month(0)},
    }
    for source, values in corrections.items():
        schema = f"correction_id bigint, received_at timestamp, is_void boolean, {source.schema}"
        frame(spark, schema, [{**values, **common_fields}]).write.parquet(
            str(tmp_path / source.name)
        )
        cli.main(
            ["correct", source.name, str(tmp_path / source.name), "--output", mart.root]
        )
    assert collect_sorted_rows(
        read_training_set(mart).select("label", "dpd", "annual_income")
    ) == [(0, 0, 61000)]

    cli.main(["monthly", "--date", "2023-01-01", *cli_args])
    assert collect_sorted_rows(
        read_training_set(mart).select("label", "dpd", "annual_income")
    ) == [(0, 0, 61000)]


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "vintage_curves: Each month's new loans" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "label_definition_grid",
            "--tables",
            odd_dir,
            "--output",
            str(tmp_path / "grid"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 48
