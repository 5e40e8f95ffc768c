"""Test that per-task sort size stays bounded as tables grow, without changing the results."""

import pyarrow.parquet as pq
import pytest

from loanlake.months import Calendar
from loanlake.operators import asof
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.release import ReleaseGate
from loanlake.plans.silver import write_silver
from loanlake.plans.training import read_training_set
from loanlake.sources.catalog import ATTRIBUTES, LOANS, SOURCES
from tests.compare import assert_tables_equal
from tests.frames import list_data_files, source_rows, collect_sorted_rows
from tests.odd_rows import make_loan_row, month

CALENDAR = Calendar.between(month(5), month(6))
NUM_ROWS = 1000


@pytest.fixture
def silver(spark, mart):
    rows_by_source = {
        LOANS: [make_loan_row(f"L{n}", 6, f"C{n}") for n in range(NUM_ROWS)]
        + [make_loan_row(None, 6, None)],
        ATTRIBUTES: [
            {"customer_id": f"C{n}", "snapshot_date": month(5), "age": str(n % 90)}
            for n in range(NUM_ROWS)
        ],
    }
    for source in SOURCES:
        write_silver(
            mart,
            source,
            source_rows(spark, source, rows_by_source.get(source, [])),
            CALENDAR,
        )
    return mart


def get_max_rows_per_task(table):
    """Return the maximum row count per data file, since each task writes one file per month partition."""
    return max(pq.read_metadata(path).num_rows for path in list_data_files(table.path))


def test_feature_task_count_scales_with_row_count(silver, monkeypatch):
    publish_features(silver, CALENDAR)
    expected = silver.features().read().toArrow()
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 100, raising=False)
    publish_features(silver, CALENDAR)
    assert get_max_rows_per_task(silver.features()) <= 100
    assert_tables_equal(silver.features().read(), expected)


def test_training_set_has_one_row_per_label_when_features_span_multiple_files(
    silver, monkeypatch
):
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 100, raising=False)
    publish_features(silver, CALENDAR)
    publish_labels(silver, CALENDAR)
    assert get_max_rows_per_task(silver.features()) <= 100
    actual = collect_sorted_rows(read_training_set(silver).select("loan_id", "age"))
    assert actual == sorted(((f"L{n}", n % 90) for n in range(NUM_ROWS)), key=repr)


def test_release_build_limits_feature_rows_per_task(silver, monkeypatch):
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 100, raising=False)
    release_gate = ReleaseGate(silver)
    release_gate.build(CALENDAR)
    assert get_max_rows_per_task(silver.features()) <= 100
    held_counts_df = release_gate.report().select("snapshot_date", "held_feature_rows")
    assert collect_sorted_rows(held_counts_df) == [
        (month(5), 0),
        (month(6), NUM_ROWS + 1),
    ]
