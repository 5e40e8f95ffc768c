"""Test that score drift is exact and that training scores are not reprocessed for each scored month."""

import random

import pytest

from loanlake.models.monitoring import monitor_scores
from loanlake.models.versions import ModelStore
from loanlake.months import Calendar
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.silver import write_silver
from loanlake.sources.catalog import SOURCES
from loanlake.workspace import ScratchSpace
from tests.frames import frame, source_rows, collect_sorted_rows
from tests.odd_rows import month

CALENDAR = Calendar.between(month(0), month(5))
PREDICTIONS_SCHEMA = "loan_id string, customer_id string, snapshot_date date, model_version date, probability double"


@pytest.fixture
def store(spark, mart):
    for source in SOURCES:
        write_silver(mart, source, source_rows(spark, source, []), CALENDAR)
    publish_features(mart, CALENDAR)
    publish_labels(mart, CALENDAR)
    return ModelStore(mart)


def reference_ks_statistic(sample_a, sample_b):
    def ecdf(sample, point):
        return sum(value <= point for value in sample) / len(sample)

    return max(
        abs(ecdf(sample_a, point) - ecdf(sample_b, point))
        for point in [*sample_a, *sample_b]
    )


def test_training_scores_are_ranked_once_per_model_version(
    spark, mart, store, monkeypatch
):
    rng = random.Random(1)
    training_scores = {
        cutoff: [round(rng.random(), 3) for _ in range(200)]
        for cutoff in (month(0), month(4))
    }
    version_by_month = {
        day: month(0) if day < month(4) else month(4) for day in CALENDAR
    }
    scores = {
        month(n): [round(rng.random() ** (n + 1), 2) for _ in range(10 + n)]
        for n in range(5)
    }
    rows = [
        (f"L{n}", "C", day, version_by_month[day], value)
        for day in scores
        for n, value in enumerate(scores[day])
    ]
    rows += [
        ("unscored", "C", day, version_by_month[day], None)
        for day in (month(1), month(5))
    ]
    store.predictions().overwrite(frame(spark, PREDICTIONS_SCHEMA, rows), CALENDAR)
    row_counts = []

    def store_spy(scratch, df, original_store=ScratchSpace.store):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    def fake_training_scores(_, cutoff):
        return frame(spark, "probability double", zip(training_scores[cutoff]))

    monkeypatch.setattr(ScratchSpace, "store", store_spy)
    monkeypatch.setattr(ModelStore, "training_scores", fake_training_scores)
    drift = dict(
        collect_sorted_rows(monitor_scores(mart).select("snapshot_date", "score_drift"))
    )
    assert drift.pop(month(5)) is None
    assert drift == pytest.approx(
        {
            day: reference_ks_statistic(
                scores[day], training_scores[version_by_month[day]]
            )
            for day in scores
        }
    )
    assert max(row_counts) <= 400 + len(rows)


def test_report_is_empty_without_predictions(spark, mart, store):
    store.predictions().overwrite(frame(spark, PREDICTIONS_SCHEMA, []), CALENDAR)
    assert monitor_scores(mart, months=CALENDAR).count() == 0
