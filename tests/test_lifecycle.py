"""End-to-end datamart lifecycle tests driven by the CLI. All customers, loans and corrections are synthetic."""

import csv
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlake import cli
from loanlake.functions.labels import DEFAULT_LABEL
from loanlake.models.inputs import read_parameters
from loanlake.models.versions import ModelStore
from loanlake.months import Calendar, shift_months
from loanlake.plans import erasure, gold
from loanlake.plans.backfill import read_tables
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.release import ReleaseGate
from loanlake.plans.training import read_origination_set, read_training_set
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from tests.compare import assert_tables_equal, records
from tests.frames import (
    column,
    list_data_files,
    frame,
    get_rewritten_months,
    collect_sorted_rows,
)
from tests.odd_rows import at, make_loan_row, month

CALENDAR = Calendar.between(month(0), month(9))
# These months have no clickstream data. The first contains loan originations and the second contains labels.
HELD_MONTHS = {month(1), month(8)}


def make_synthetic_sources():
    rng = random.Random(1)
    loans = []
    customer_ids = [f"C{n}" for n in range(60)]
    for n, customer_id in enumerate(customer_ids):
        amount, start = rng.uniform(1000, 5000), n % 5
        monthly_overdue = 200.0 * (rng.uniform(1000, 5000) < amount)
        loans += [
            make_loan_row(
                f"L{n}",
                mob,
                customer_id,
                start,
                loan_amt=amount,
                overdue_amt=monthly_overdue * mob,
            )
            for mob in range(10 - start)
        ]
    # Edge cases: a former borrower with two ID spellings, whose row displaces another customer's
    # during deduplication, and a loan with a blank customer ID.
    loans += [
        make_loan_row("OLD", 0, "gone "),
        make_loan_row("TIED", 5, "GONE", -3),
        make_loan_row("TIED", 6, "KEPT", -4),
        make_loan_row("X", 0, " "),
    ]
    loans += [make_loan_row("NEW", 0, "KEPT", 9)]
    customer_rows = [
        {"customer_id": customer_id, "snapshot_date": month(0)}
        for customer_id in [*customer_ids, "Gone", "NO LOAN"]
    ]
    clickstream_rows = [
        {**row, "snapshot_date": day, "fe_1": "1.50"}
        for row in customer_rows[:60]
        for day in set(CALENDAR) - HELD_MONTHS
    ]
    clickstream_rows.append(
        {"customer_id": "GONE", "snapshot_date": month(4), "fe_1": "2"}
    )
    return {
        LOANS: loans,
        CLICKSTREAM: clickstream_rows,
        ATTRIBUTES: customer_rows,
        FINANCIALS: customer_rows,
    }


def run_cli(mart, *args):
    cli.main([*map(str, args), "--output", mart.root])


def write_source_csvs(folder, sources):
    """Write one CSV file per source and return the CLI arguments for their paths."""
    for source, rows in sources.items():
        with open(folder / f"{source.name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(
                file, [*source.columns, *["fe_1"] * (source is CLICKSTREAM)]
            )
            writer.writeheader()
            writer.writerows(rows)
    return [
        arg
        for source in sources
        for arg in (f"--{source.name}", folder / f"{source.name}.csv")
    ]


def built(spark, folder, sources):
    mart = Datamart(spark, str(folder / "built"))
    run_cli(
        mart,
        "backfill",
        "--start",
        CALENDAR.first,
        "--end",
        CALENDAR.last,
        *write_source_csvs(folder, sources),
    )
    return mart


def write_source_input(spark, folder, source, *rows):
    schema = (
        f"correction_id bigint, received_at timestamp, is_void boolean, {source.schema}"
    )
    rows = [
        {"correction_id": n, "received_at": at(1), "is_void": False, **row}
        for n, row in enumerate(rows)
    ]
    frame(spark, schema, rows).write.parquet(str(folder / source.name))
    return f"--{source.name}", folder / source.name


def stop(*_):
    raise ConnectionError("stopped midway")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    mart = built(spark, tmp_path_factory.mktemp("lifecycle"), make_synthetic_sources())
    run_cli(mart, "release", "--start", CALENDAR.first, "--end", CALENDAR.last)
    return mart


@pytest.fixture
def released(original, mart):
    shutil.copytree(original.root, mart.root)
    return mart


def test_held_months_are_excluded_from_training_scoring_and_monitoring(
    released, tmp_path
):
    mart, store = released, ModelStore(released)
    assert set(ReleaseGate(mart).published()) == set(CALENDAR) - HELD_MONTHS
    assert set(column(read_training_set(mart), "snapshot_date")) == {
        month(6),
        month(7),
        month(9),
    }
    assert set(column(read_origination_set(mart), "feature_date")) == {
        month(0),
        month(3),
    }
    run_cli(mart, "train", "--cutoff", month(10))
    run_cli(
        mart,
        "score",
        "--start",
        CALENDAR.first,
        "--end",
        CALENDAR.last,
        "--version",
        month(10),
    )
    scored_df = (
        store.predictions().read().select("snapshot_date", "train_rows").distinct()
    )
    assert set(collect_sorted_rows(scored_df)) == {
        (month(n), 24) for n in (0, 2, 3, 4, 9)
    }

    def run_monitoring():
        run_cli(mart, "monitor")
        return {
            row["snapshot_date"]: row
            for row in records(mart.table(f"monitoring/scores/{store.name}").read())
        }

    assert [metrics["labelled"] for _, metrics in sorted(run_monitoring().items())] == [
        12,
        0,
        12,
        0,
        0,
    ]
    sources = make_synthetic_sources()
    sources[CLICKSTREAM] = [
        {**row, "snapshot_date": month(8)} for row in sources[CLICKSTREAM]
    ]
    run_cli(mart, "monthly", "--date", month(8), *write_source_csvs(tmp_path, sources))
    assert set(ReleaseGate(mart).published()) == set(CALENDAR) - {month(1)}

    labels_by_key = {
        (row["loan_id"], row["snapshot_date"]): row["label"]
        for row in records(mart.read_labels())
    }
    predictions = records(store.predictions().read())
    training_scores = column(store.training_scores(month(10)), "probability")
    for day, metrics in run_monitoring().items():
        month_predictions = [row for row in predictions if row["snapshot_date"] == day]
        scores = [
            (
                row["probability"],
                labels_by_key.get((row["loan_id"], shift_months(day, 6))),
            )
            for row in month_predictions
        ]
        good_scores, bad_scores = (
            [score for score, label in scores if label == target_label]
            for target_label in (0, 1)
        )
        concordance = [
            (bad > good) + (bad == good) / 2
            for bad in bad_scores
            for good in good_scores
        ]
        cdf_distances = [
            abs(
                sum(score <= threshold for score, _ in scores) / len(month_predictions)
                - sum(score <= threshold for score in training_scores)
                / len(training_scores)
            )
            for threshold in [*training_scores, *(score for score, _ in scores)]
        ]
        auc = sum(concordance) / len(concordance) if concordance else None
        expected = [
            len(month_predictions),
            len(good_scores + bad_scores),
            len(bad_scores),
            sum(good_scores + bad_scores),
            auc,
            max(cdf_distances),
        ]
        assert list(metrics.values())[2:] == pytest.approx(expected)


def test_tree_training_uses_requested_partition_count(spark, released):
    run_cli(
        released, "train", "--cutoff", month(10), "--family", "trees", "--partitions", 9
    )
    (parameters_path,) = Path(released.path("models")).rglob("parameters.json")
    assert read_parameters(spark, str(parameters_path.parent))["partitions"] == 9


def test_erased_borrower_is_absent_from_all_files_after_reruns(
    spark, released, tmp_path, monkeypatch
):
    mart, sources = released, make_synthetic_sources()
    correction_args = write_source_input(
        spark, tmp_path, LOANS, make_loan_row("OLD", 0, "GONE", balance=1.0)
    )
    run_cli(mart, "correct", *correction_args)
    files_before = {
        layer: list_data_files(mart.path(layer))
        for layer in ("bronze", "silver", "gold/label_store")
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(erasure, "publish_features", stop)
        run_cli(mart, "erase", "--date", month(9), "--retention", 6)
    run_cli(mart, "erase", "--date", month(9), "--retention", 6)
    rewritten_months = [
        get_rewritten_months(files, list_data_files(mart.path(layer)))
        for layer, files in files_before.items()
    ]
    assert rewritten_months == [
        {str(month(n)) for n in months} for months in ((0, 2, 4), (0, 2, 4), (2,))
    ]
    assert set(ReleaseGate(mart).published()) == set(CALENDAR) - HELD_MONTHS

    files_after_erasure = list_data_files(mart.root)
    assert (
        erasure.erase_expired(mart, month(9), 6) == 0
        and list_data_files(mart.root) == files_after_erasure
    )
    run_cli(mart, "monthly", "--date", month(0), *write_source_csvs(tmp_path, sources))
    run_cli(mart, "correct", *correction_args)
    for path in list_data_files(mart.root):
        content = (
            path.read_text()
            if path.suffix == ".csv"
            else str(pq.ParquetFile(path).read().to_pylist())
        )
        assert "GONE" not in content.upper(), path
        assert "1.50" in content or "bronze/clickstream" not in str(path)

    retained_sources = {
        source: [row for row in rows if "GONE" not in row["customer_id"].upper()]
        for source, rows in sources.items()
    }
    expected = read_tables(
        built(spark, tmp_path, retained_sources), CALENDAR, DEFAULT_LABEL
    )
    for name, df in read_tables(mart, CALENDAR, DEFAULT_LABEL).items():
        assert_tables_equal(df.drop("correction_id"), expected[name])
    assert column(mart.read_labels().filter("loan_id = 'TIED'"), "customer_id") == [
        "KEPT"
    ]
