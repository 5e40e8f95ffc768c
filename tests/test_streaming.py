"""Tests that streaming jobs produce the same tables regardless of batching, arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from loanlake.months import DEFAULT_CALENDAR
from loanlake.plans import gold
from loanlake.plans.silver import write_silver
from loanlake.sources import partitioned
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from loanlake.streaming import deliveries, layers, lookups
from loanlake.streaming.runner import read_stream, run_available_now
from tests.compare import assert_tables_equal
from tests.frames import list_data_files, frame, source_rows, collect_sorted_rows
from tests.odd_rows import at, make_loan_row, month


class StreamInputDirectory:
    """Input directory for a file stream that reads each file as a separate micro-batch."""

    def __init__(self, spark, folder, schema):
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        folder.mkdir()

    def deliver(self, *rows):
        frame(self._spark, self._schema, rows).coalesce(1).write.mode("append").parquet(
            self._folder
        )

    def stream(self):
        return read_stream(
            self._spark, self._folder, self._schema, max_files_per_batch=1
        )


@pytest.fixture
def loans(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "loans", LOANS.schema)


def test_duplicate_key_can_update_or_delete_label(mart, loans):
    def ingest_and_collect_labels(*rows):
        loans.deliver(*rows)
        run_available_now(
            layers.gold_job(mart, loans.stream(), DEFAULT_CALENDAR, features=False)
        )
        return collect_sorted_rows(mart.read_labels().select("loan_id", "label"))

    assert ingest_and_collect_labels(
        make_loan_row("A", 6, overdue_amt=100.0), make_loan_row("B", 6)
    ) == [("A", 1), ("B", 0)]
    assert ingest_and_collect_labels(
        make_loan_row("A", 6), make_loan_row("B", 6, overdue_amt=100.0)
    ) == [("A", 0), ("B", 0)]
    assert (
        ingest_and_collect_labels(
            make_loan_row("A", 6, installment_num=5),
            make_loan_row("B", 6, installment_num=5),
        )
        == []
    )


def test_replay_of_uncommitted_batch_is_idempotent(mart, loans, monkeypatch):
    def run_silver_job():
        run_available_now(
            layers.silver_job(mart, LOANS, loans.stream(), DEFAULT_CALENDAR)
        )

    def write_then_fail(*args, upsert=layers.upsert_silver):
        upsert(*args)
        raise ConnectionError("stopped before the batch was committed")

    loans.deliver(make_loan_row("A", 1), make_loan_row(None, 1, "b"))
    run_silver_job()
    loans.deliver(
        make_loan_row("B", 1), make_loan_row(None, 1, "a"), make_loan_row("A", 2)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "upsert_silver", write_then_fail)
        run_silver_job()
    run_silver_job()
    silver_df = mart.silver(LOANS).read().select("loan_id", "customer_id", "mob")
    assert collect_sorted_rows(silver_df) == [
        ("A", "ODD", 1),
        ("A", "ODD", 2),
        ("B", "ODD", 1),
        (None, "a", 1),
    ]

    files_after_replay = list_data_files(mart.root)
    run_silver_job()
    assert list_data_files(mart.root) == files_after_replay


def test_clickstream_join_matches_regardless_of_arrival_order(
    spark, mart, loans, tmp_path
):
    clicks = StreamInputDirectory(
        spark, tmp_path / "clicks", "customer_id string, snapshot_date date, fe_1 int"
    )

    def run_join_and_collect():
        run_available_now(
            layers.clickstream_join_job(
                mart, loans.stream(), clicks.stream(), DEFAULT_CALENDAR
            )
        )
        return collect_sorted_rows(
            layers.get_loan_clickstream_table(mart)
            .read()
            .select("loan_id", "has_clickstream", "fe_1")
        )

    loans.deliver(make_loan_row("early", 1, "C1"))
    clicks.deliver(("C2", month(2), 5), ("no loan", month(1), 1))
    assert run_join_and_collect() == [("early", False, 0)]
    clicks.deliver(("C1", month(1), 7))
    loans.deliver(make_loan_row("late", 2, "C2"))
    assert run_join_and_collect() == [("early", True, 7), ("late", True, 5)]


def test_late_row_backdates_alert_and_repeat_delinquency_adds_no_alert(mart, loans):
    loans.deliver(make_loan_row("A", 8, overdue_amt=200.0))
    loans.deliver(
        make_loan_row("A", 6, overdue_amt=100.0),
        make_loan_row("A", 7),
        make_loan_row("A", 11, overdue_amt=200.0),
    )
    run_available_now(lookups.alert_job(mart, loans.stream(), compact_every=2))
    assert collect_sorted_rows(lookups.read_alerts(mart)) == [
        ("A", 30, month(6), 30),
        ("A", 60, month(8), 62),
    ]


def test_small_batch_is_append_only_and_compaction_preserves_latest_records(
    spark, mart, tmp_path
):
    input_dir = StreamInputDirectory(spark, tmp_path / "financials", FINANCIALS.schema)

    def ingest_and_count_by_income(customer_indices, month_index):
        snapshot_fields = {
            "snapshot_date": month(month_index),
            "annual_income": str(month_index),
        }
        input_dir.deliver(
            *({"customer_id": f"C{n}", **snapshot_fields} for n in customer_indices)
        )
        run_available_now(
            lookups.latest_financials_job(mart, input_dir.stream(), compact_every=2)
        )
        return dict(
            collect_sorted_rows(
                lookups.read_latest_financials(mart).groupBy("annual_income").count()
            )
        )

    ingest_and_count_by_income(range(1000), 5)
    files_before = list_data_files(mart.path("lookups"))
    assert ingest_and_count_by_income(range(50), 6) == {5: 950, 6: 50}
    assert files_before < list_data_files(mart.path("lookups"))
    ingest_and_count_by_income(range(100), 4)
    assert ingest_and_count_by_income(range(10), 7) == {5: 950, 6: 40, 7: 10}


def test_feature_lookup_is_limited_to_batch_keys(spark, mart, loans, monkeypatch):
    attribute_rows = [
        {"customer_id": f"C{n}", "snapshot_date": month(0), "age": str(20 + n)}
        for n in range(30)
    ]
    for source in (CLICKSTREAM, ATTRIBUTES, FINANCIALS):
        write_silver(
            mart,
            source,
            source_rows(spark, source, attribute_rows if source is ATTRIBUTES else []),
            DEFAULT_CALENDAR,
        )
    join_input_counts = []

    def spy_on_join(
        loans_df,
        clickstream,
        attributes,
        financials,
        original_join=gold.join_customer_data,
    ):
        join_input_counts.append((loans_df.count(), attributes.count()))
        return original_join(loans_df, clickstream, attributes, financials)

    loans.deliver(
        *(make_loan_row(f"L{n}", 1, f"C{n}") for n in range(30)),
        make_loan_row(None, 1, "C9"),
    )
    loans.deliver(make_loan_row("L5", 1, "C1"), make_loan_row(None, 1, "C2"))
    with monkeypatch.context() as patch:
        patch.setattr(gold, "join_customer_data", spy_on_join)
        run_available_now(
            layers.gold_job(mart, loans.stream(), DEFAULT_CALENDAR, labels=[])
        )
    assert join_input_counts == [(31, 30), (2, 2)]
    streaming_features = mart.features().read().toArrow()
    gold.publish_features(mart, DEFAULT_CALENDAR)
    assert_tables_equal(mart.features().read(), streaming_features)


def test_correction_is_counted_once_in_each_of_seven_sliding_windows(
    spark, mart, tmp_path
):
    schema = "correction_id bigint, received_at timestamp, is_void boolean, snapshot_date date"
    input_dir = StreamInputDirectory(spark, tmp_path / "corrections", schema)
    input_dir.deliver((1, at(10, 23), True, None), (1, at(10, 23), True, None))
    input_dir.deliver((1, at(10, 23), True, None), (2, at(4), False, month(0)))
    run_available_now(deliveries.correction_volume_job(mart, input_dir.stream()))
    metrics_by_window = {
        start: metrics
        for start, *metrics in collect_sorted_rows(
            deliveries.read_correction_volume(mart)
        )
    }
    assert (
        sum(correction_count for correction_count, _, _ in metrics_by_window.values())
        == 14
    )
    assert metrics_by_window[at(4).date()] == [2, 1, month(0)]
    assert metrics_by_window[at(10).date()] == [1, 1, None]


def test_large_loan_batch_rewrites_partitions_without_amendment_files(
    spark, mart, loans, monkeypatch
):
    monkeypatch.setattr(partitioned, "BULK_ROWS", 10)
    for source in (CLICKSTREAM, ATTRIBUTES, FINANCIALS):
        write_silver(mart, source, source_rows(spark, source, []), DEFAULT_CALENDAR)
    loans.deliver(
        *(make_loan_row(f"L{n}", 6, overdue_amt=100.0) for n in range(20)),
        make_loan_row("other month", 5),
    )
    loans.deliver(
        *(make_loan_row(f"L{n}", 6) for n in range(15, 35)),
        make_loan_row("L0", 6, installment_num=5),
        make_loan_row(None, 6),
    )
    run_available_now(layers.gold_job(mart, loans.stream(), DEFAULT_CALENDAR))
    assert not [path for path in list_data_files(mart.root) if "_amended" in path.parts]
    assert collect_sorted_rows(mart.read_labels().groupBy("label").count()) == [
        (0, 21),
        (1, 14),
    ]
    assert collect_sorted_rows(mart.features().read().groupBy("dpd").count()) == [
        (0, 23),
        (30, 14),
    ]


def test_clickstream_backlog_join_rewrites_partitions_without_amendment_files(
    spark, mart, loans, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "BULK_ROWS", 10)
    clicks = StreamInputDirectory(
        spark, tmp_path / "clicks", "customer_id string, snapshot_date date, fe_1 int"
    )
    loans.deliver(*(make_loan_row(f"L{n}", 1, f"C{n}") for n in range(20)))
    for customer_indices, value in [(range(5), 9), (range(3, 18), 7)]:
        clicks.deliver(*((f"C{n}", month(1), value) for n in customer_indices))
        run_available_now(
            layers.clickstream_join_job(
                mart, loans.stream(), clicks.stream(), DEFAULT_CALENDAR
            )
        )
    assert not [path for path in list_data_files(mart.root) if "_amended" in path.parts]
    counts_df = (
        layers.get_loan_clickstream_table(mart)
        .read()
        .groupBy("has_clickstream", "fe_1")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (False, 0, 2),
        (True, 7, 15),
        (True, 9, 3),
    ]
