"""Tests for reports on small loan datasets, with expected values derived by hand from each report's definition."""

import math

import pytest

from loanlake.features.borrowing import prior_loan_history
from loanlake.plans.silver import clean_loans
from loanlake.portfolio import cohorts, losses, migration
from loanlake.quality.distributions import compute_psi
from loanlake.quality.signal import weight_of_evidence
from loanlake.sources.catalog import LOANS
from tests.compare import records
from tests.frames import frame, source_rows, collect_sorted_rows
from tests.odd_rows import INF, NAN, make_loan_row, month

LEDGER_SCHEMA = (
    "entry_id bigint, loan_id string, entry_type string, entry_date date, amount double"
)


def silver(spark, rows):
    return clean_loans(source_rows(spark, LOANS, rows))


def history(loan_id, overdue_amounts, **overrides):
    """Build a loan's monthly snapshots from origination, one per overdue amount. None skips that month."""
    return [
        make_loan_row(loan_id, mob, overdue_amt=float(amount), **overrides)
        for mob, amount in enumerate(overdue_amounts)
        if amount is not None
    ]


def assert_rows_approx_equal(actual_df, expected):
    assert collect_sorted_rows(actual_df) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]


@pytest.fixture(scope="module")
def moving(spark):
    """Return silver loans with these state transitions: one 0 -> 0, one 0 -> 1, two 0 -> off-book and one 1 -> default."""
    histories = {
        "A": [0, 100, 900],
        "B": [0, 0],
        "C": [-150, None, 0],
        "D": [None, None, 200],
        None: [0, 300, 0],
    }
    return silver(
        spark,
        [
            row
            for loan_id, overdue_amounts in histories.items()
            for row in history(loan_id, overdue_amounts)
        ],
    )


def test_survival_curves_count_first_90_dpd_event_and_censor_other_loans(spark):
    histories = {
        "defaults, then recovers": [0, 0, 0, 0, 400, 0],
        "exactly 90 days": [0, 0, 0, 300],
        "ends at 59 days": [0, 0, 200],
        "ends as another defaults": [0, 0, 0, 0, 0],
        "has a gap": [0, None, None, None, None, None, 0],
        "lacks its first row": [None, 900],
        None: [0, 900],
    }
    rows = [
        row
        for loan_id, overdue_amounts in histories.items()
        for row in history(loan_id, overdue_amounts)
    ] + [make_loan_row("short", 0, tenure=6)]
    expected = [
        (12, 2, 5, 0, 1, 1),
        (12, 3, 4, 1, 0, 0.75),
        (12, 4, 3, 1, 1, 0.5),
        (12, 6, 1, 0, 1, 0.5),
    ]
    assert_rows_approx_equal(
        cohorts.survival_curves(silver(spark, rows)), [*expected, (6, 0, 1, 0, 1, 1)]
    )


def test_roll_rates_treat_missing_next_snapshot_as_off_book(moving):
    expected_month_0 = [
        (month(0), 0, to_state, 1, 1200, 1 / 3) for to_state in (-1, 0, 1)
    ]
    expected_month_1 = [(month(1), 0, -1, 1, 1100, 1), (month(1), 1, 4, 1, 1100, 1)]
    assert_rows_approx_equal(
        migration.roll_rates(moving, month(2)), expected_month_0 + expected_month_1
    )


def test_projection_applies_pooled_transitions_and_treats_unobserved_states_as_absorbing(
    moving,
):
    projection_df = migration.MigrationModel.fit(moving, month(2)).project(
        moving, month(2), months=2
    )
    expected_state_counts = [
        [0, 1, 0, 1, 0, 1],
        [1 / 2, 1 / 4, 1 / 4, 1, 0, 1],
        [5 / 8, 1 / 16, 1 / 16, 1, 0, 5 / 4],
    ]
    assert_rows_approx_equal(
        projection_df,
        [
            (n, state, counts[state + 1])
            for n, counts in enumerate(expected_state_counts)
            for state in range(-1, 5)
        ],
    )


def test_provisions_by_stage_without_a_mature_default(spark, mart, moving):
    provisions_df = losses.write_provisions(
        mart, moving, frame(spark, LEDGER_SCHEMA, []), month(2)
    )
    ten_month_pd = sum(0.25**months for months in range(1, 10))
    expected = [
        ("A", 3, 1, 1, 1000),
        ("C", 1, ten_month_pd, 1, 1000 * ten_month_pd),
        ("D", 2, 0, 1, 0),
    ]
    assert_rows_approx_equal(
        provisions_df.select(
            "loan_id", "stage", "default_probability", "lgd", "provision"
        ),
        expected,
    )
    assert mart.table("gold/provisions", "reporting_date").partitions() == [
        str(month(2))
    ]


def test_losses_count_each_valid_ledger_entry_once_from_default_to_reporting_date(
    spark,
):
    rows = (
        history("lost", [0, 300, 400, 500])
        + history("young", [0, 0, 0, 400])
        + history("over", [0, 0, 400])
    )
    rows += history("no balance", [0, 400], balance=0.0) + history("fine", [0, 300])
    entries = [
        ("write_off", 2, 900.0),
        ("write_off", 1, 7.0),
        ("recovery", 14, 300.0),
        ("recovery", 5, -50.0),
    ]
    entries += [
        ("recovery", 15, 7.0),
        ("recovery", 5, NAN),
        ("recovery", 5, INF),
        ("Recovery", 5, 7.0),
    ]
    ledger = [
        (n, "lost", entry_type, month(month_index), amount)
        for n, (entry_type, month_index, amount) in enumerate(entries)
    ]
    ledger += [
        ledger[0],
        (20, "over", "recovery", month(4), 10.0),
        (21, "lost ", "recovery", month(4), 7.0),
    ]
    losses_df = losses.compute_default_losses(
        silver(spark, rows), frame(spark, LEDGER_SCHEMA, ledger), month(14)
    ).drop("customer_id")
    expected = [
        ("lost", month(2), 1000, 900, 250, 0.65, True),
        ("over", month(2), 1000, 0, 10, 0, True),
    ]
    expected += [
        ("young", month(3), 900, 0, 0, 0, False),
        ("no balance", month(1), 0, 0, 0, None, True),
    ]
    assert_rows_approx_equal(losses_df, expected)


def test_psi_uses_baseline_deciles_with_share_floor_and_missing_value_bin(spark):
    baseline_rows = [
        (month(n), value) for n, value in enumerate([1.0] * 4 + [2.0] * 4 + [None, NAN])
    ]
    comparison_rows = [(month(12), value) for value in (1.0, 3.0, 3.0, NAN)] + [
        (month(13), value) for _, value in baseline_rows
    ]
    shares = [(0.4, 0.25), (0.4, 0.0001), (0.0001, 0.5), (0.2, 0.25)]
    expected_psi = sum(
        (actual - baseline) * math.log(actual / baseline) for baseline, actual in shares
    )
    psi_df = compute_psi(
        frame(spark, "snapshot_date date, x double", baseline_rows + comparison_rows),
        ["x"],
        month(12),
    )
    assert_rows_approx_equal(
        psi_df, [("x", month(12), 4, expected_psi), ("x", month(13), 10, 0)]
    )


def test_weight_of_evidence_bins_ties_together_and_applies_additive_smoothing(spark):
    labeled_df = frame(
        spark,
        "x double, label int",
        [(1.0, 0), (1.0, 1), (2.0, 0), (3.0, 1), (None, 0), (NAN, 0)],
    )
    bins = {-1: (None, 2, 0), 0: (1, 1, 1), 5: (2, 1, 0), 7: (3, 0, 1)}
    shares = {
        bin_id: ((goods + 0.5) / 4, (bads + 0.5) / 2)
        for bin_id, (_, goods, bads) in bins.items()
    }
    woe = {
        bin_id: math.log(good_share / bad_share)
        for bin_id, (good_share, bad_share) in shares.items()
    }
    iv = sum(
        (good_share - bad_share) * woe[bin_id]
        for bin_id, (good_share, bad_share) in shares.items()
    )
    expected = [
        ("x", bin_id, value, value, goods, bads, woe[bin_id], iv)
        for bin_id, (value, goods, bads) in bins.items()
    ]
    assert_rows_approx_equal(weight_of_evidence(labeled_df, ["x"]), expected)


def test_prior_loan_history_uses_only_earlier_snapshots_of_same_borrower(spark):
    rows = (
        history("old", [0, 100, 0, 900])
        + history("repaid", [0])
        + history("other", [0, 900], customer_id="else")
    )
    rows += [
        make_loan_row("twin 1", 0, start=3),
        make_loan_row("twin 2", 0, start=3),
        make_loan_row("nobody's", 0, None, start=3),
    ]
    features_by_loan = {
        row.pop("loan_id"): tuple(row.values())[2:]
        for row in records(prior_loan_history(silver(spark, rows)))
    }
    no_history = (0, 0, None, 0)
    with_history = (2, 1, 31, 1000)
    assert features_by_loan == {
        "old": no_history,
        "repaid": no_history,
        "other": no_history,
        "twin 1": with_history,
        "twin 2": with_history,
    }
