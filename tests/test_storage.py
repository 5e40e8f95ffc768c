"""Tests for partitioned tables, CSV ingestion and scratch storage. Edge-case strings are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from loanlake.months import Calendar
from loanlake.operators.dedup import keep_smallest
from loanlake.plans.bronze import land, ingest_csv
from loanlake.plans.silver import publish_silver
from loanlake.sources import partitioned
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM, LOANS
from loanlake.sources.csv import CsvSource
from loanlake.sources.partitioned import DELETE_MARKER, PartitionedTable
from loanlake.workspace import run_concurrently, make_scratch_path, scratch_tables
from tests.frames import (
    column,
    list_data_files,
    frame,
    get_rewritten_months,
    source_rows,
    collect_sorted_rows,
)
from tests.odd_rows import make_loan_row, month

SCHEMA = "snapshot_date date, id string, amount int"
QUARTER = Calendar.of(map(month, range(3)))


@pytest.fixture(params=["parquet", "csv"])
def table(request, spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), file_format=request.param
    )
    partitioned_table.overwrite(
        frame(
            spark, SCHEMA, [(month(n), row_id, n) for n in range(4) for row_id in "ab"]
        ),
        QUARTER,
    )
    return partitioned_table


def test_overwrite_is_idempotent_and_replaces_target_partitions_even_without_new_rows(
    spark, table
):
    files_before = list_data_files(table.path)
    for _ in range(2):
        table.overwrite(
            frame(spark, SCHEMA, [(month(0), "x", 9), (month(1), "c", 9)]),
            [month(1), month(2)],
        )
        assert collect_sorted_rows(table.read()) == [
            (month(0), "a", 0),
            (month(0), "b", 0),
            (month(1), "c", 9),
        ]
    assert get_rewritten_months(files_before, list_data_files(table.path)) == {
        "2023-02-01",
        "2023-03-01",
    }


def test_empty_and_missing_partitions_read_as_empty(spark, table):
    table.overwrite(frame(spark, SCHEMA, []), [month(2)])
    for months in ([month(2)], [month(3)], []):
        assert table.read(months).isEmpty()
        assert table.read(months).dtypes == table.read().dtypes


def test_read_prunes_partitions(table):
    assert {Path(path).parent.name for path in table.read([month(1)]).inputFiles()} == {
        "snapshot_date=2023-02-01"
    }


def test_schema_evolution_allows_added_dropped_and_reordered_columns(spark, table):
    table.overwrite(
        frame(
            spark, "extra double, ID string, snapshot_date date", [(0.5, "c", month(2))]
        ),
        [month(2)],
    )
    assert table.read().columns == ["snapshot_date", "id", "amount", "extra"]
    assert collect_sorted_rows(table.read([month(1)])) == [
        (month(1), "a", 1, None),
        (month(1), "b", 1, None),
    ]
    assert collect_sorted_rows(table.read([month(2)])) == [(month(2), "c", None, 0.5)]


def test_overwrite_rejects_parquet_column_type_change(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"))
    table.overwrite(frame(spark, SCHEMA, [(month(0), "a", 1)]), QUARTER)
    with pytest.raises(ValueError, match="amount"):
        table.overwrite(
            frame(spark, "snapshot_date date, amount double", [(month(1), 0.5)]),
            [month(1)],
        )


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, str(tmp_path / "nothing")).read()


def test_failed_write_preserves_existing_rows(spark, table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            table.read().withColumn("amount", raise_error("disk on fire").cast("int")),
            QUARTER,
        )
    assert collect_sorted_rows(table.read()) == rows_before


def test_next_write_recovers_upsert_interrupted_during_publish(
    spark, table, monkeypatch
):
    updates_df = frame(spark, SCHEMA, [(month(1), "a", -1), (month(1), "c", 5)])

    def run_upsert():
        return table.upsert(
            updates_df, lambda df: keep_smallest(df, ["snapshot_date", "id"])
        )

    def truncate_partition_then_fail(*_):
        frame(spark, "id string", []).write.mode("overwrite").csv(
            f"{table.path}/snapshot_date={month(1)}"
        )
        raise ConnectionError(
            "stopped between deleting the old files and moving the new ones in"
        )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "_replace", truncate_partition_then_fail)
        run_upsert()
    assert run_upsert() == [month(1)]
    assert collect_sorted_rows(table.read([month(1)])) == [
        (month(1), "a", -1),
        (month(1), "b", 1),
        (month(1), "c", 5),
    ]


def test_single_month_write_does_not_shuffle(spark, table):
    select_exprs = f"DATE'{month(0)}' AS snapshot_date", "'a' AS id", "1 AS amount"
    table.overwrite(
        spark.range(0, 30, numPartitions=3).selectExpr(*select_exprs), [month(0)]
    )
    assert len(list_data_files(f"{table.path}/snapshot_date={month(0)}")) == 3


def test_successful_update_cleans_up_staged_files(table):
    table.update([month(0)], lambda df: df.filter("id = 'a'"))
    assert collect_sorted_rows(table.read([month(0)])) == [(month(0), "a", 0)]
    assert not list_data_files(f"{table.path}/_staged")


def test_overwrite_clears_stale_subpartitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), split_by="id")
    table.overwrite(
        frame(
            spark,
            SCHEMA,
            [(month(0), "a/b", 1), (month(0), "c", 2), (month(1), "a/b", 3)],
        ),
        QUARTER,
    )
    table.overwrite(frame(spark, SCHEMA, [(month(0), "c", 4)]), [month(0)])
    assert collect_sorted_rows(table.read()) == [
        (month(0), "c", 4),
        (month(1), "a/b", 3),
    ]


def test_strings_round_trip_through_csv_export_and_ingestion(spark, mart, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        " \n ",
        "a\\",
        '\\"',
        '""',
        "#x",
        "\x00",
        " ",
        "\t",
        "\ufeff",
        "a,b",
        "é🍳",
        "4",
    ]
    texts.append("x" * 100_000)
    rows = [
        {"customer_id": text, "occupation": text, "snapshot_date": month(0)}
        for text in [*texts, "", None]
    ]
    ingest_csv(
        mart,
        CsvSource.export(
            ATTRIBUTES, source_rows(spark, ATTRIBUTES, rows), str(tmp_path / "in")
        ),
        QUARTER,
    )
    expected = [(text, None, text, month(0)) for text in [*texts, None, None]]
    assert collect_sorted_rows(mart.bronze(ATTRIBUTES).read()) == sorted(
        expected, key=repr
    )


def test_ingest_csv_maps_columns_by_header_and_preserves_raw_values(mart, tmp_path):
    path = tmp_path / "clicks.csv"
    path.write_bytes(
        b"fe_b,FE_A,snapshot_date,Customer_ID,fe_c\r\n1.50,x,2023-01-01,C1,ten\r\n2,y,01/02/2023,C2,3\r\n"
    )
    counts = ingest_csv(
        mart, CsvSource(CLICKSTREAM, str(path), types={"fe_c": "int"}), QUARTER
    )
    assert counts == {month(0): 1, month(1): 0, month(2): 0}
    (bronze_file,) = list_data_files(mart.bronze(CLICKSTREAM).path)
    assert bronze_file.read_text() == "fe_b,FE_A,customer_id,fe_c\n1.50,x,C1,ten\n"
    publish_silver(mart, CLICKSTREAM, QUARTER)
    assert collect_sorted_rows(mart.silver(CLICKSTREAM).read()) == [
        ("C1", month(0), 1.5, None)
    ]


def test_ingest_csv_rejects_files_with_mismatched_headers(mart, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "customer_id,fe_1,fe_2,snapshot_date\nC1,1,2,2023-01-01\n"
    )
    (tmp_path / "in" / "b.csv").write_text(
        "customer_id,fe_2,fe_1,snapshot_date\nC2,2,1,2023-01-01\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        ingest_csv(mart, CsvSource(CLICKSTREAM, str(tmp_path / "in")), QUARTER)


def test_ingest_csv_rejects_missing_required_column(mart, tmp_path):
    path = tmp_path / "attributes.csv"
    path.write_text("customer_id,age,snapshot_date\nC1,30,2023-01-01\n")
    with pytest.raises(ValueError, match="occupation"):
        ingest_csv(mart, CsvSource(ATTRIBUTES, str(path)), QUARTER)


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        (
            [make_loan_row("L", 0), make_loan_row("L", 0), make_loan_row("L", 2)],
            [2, 0, 1],
        ),
        ([], [0, 0, 0]),
    ],
)
def test_layers_report_input_row_counts_per_month(spark, mart, rows, counts):
    assert (
        list(land(mart, LOANS, source_rows(spark, LOANS, rows), QUARTER).values())
        == counts
    )
    assert list(publish_silver(mart, LOANS, QUARTER).values()) == counts
    assert sorted(column(mart.silver(LOANS).read(), "snapshot_date")) == [
        snapshot_date for snapshot_date, n in zip(QUARTER, counts) if n
    ]


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert make_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "work"
    ).startswith("hdfs:///shared/loanlake/work-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(make_stub_session("yarn", None), "work")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: results.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]


def test_amendments_are_merged_on_read_and_cleared_by_compaction_or_overwrite(
    spark, table, monkeypatch
):
    def amend(*rows):
        changes_df = frame(spark, f"{SCHEMA}, {DELETE_MARKER} boolean", rows)
        table.amend(changes_df, ["id", "snapshot_date"], {row[0] for row in rows})

    monkeypatch.setattr(partitioned, "MAX_AMENDMENTS", 3)
    files_before = list_data_files(table.path)
    amend(
        (month(0), "a", 7, False),
        (month(0), None, 1, False),
        (month(1), "a", 0, True),
        (month(5), "z", 5, False),
    )
    amend((month(0), "b", 0, True), (month(0), None, 2, False))
    assert (
        files_before < list_data_files(table.path)
        and str(month(5)) in table.partitions()
    )
    assert collect_sorted_rows(table.read([month(0), month(1)])) == [
        (month(0), "a", 7),
        (month(0), None, 2),
        (month(1), "b", 1),
    ]

    table.overwrite(frame(spark, SCHEMA, [(month(1), "a", 9)]), [month(1), month(2)])
    amend((month(0), "b", 3, False))
    expected = [
        (month(0), "a", 7),
        (month(0), "b", 3),
        (month(0), None, 2),
        (month(1), "a", 9),
        (month(5), "z", 5),
    ]
    assert collect_sorted_rows(table.read()) == expected and "_amended" not in str(
        table.read().inputFiles()
    )
    assert spark.read.parquet(
        *map(str, list_data_files(f"{table.path}/_amended"))
    ).isEmpty()
    amend((month(5), "z", 0, True))
    assert collect_sorted_rows(table.read()) == expected[:-1]


def test_truncated_metadata_file_falls_back_to_previous_version(mart):
    metadata_store = mart.note("note")
    metadata_store.write({"turn": 0})
    Path(mart.path("note.1.json")).write_text('[1, {"tu')
    assert metadata_store.read() == {"turn": 0}
    metadata_store.write({"turn": 1})
    assert metadata_store.read() == {"turn": 1}


def test_failed_job_cleans_up_scratch_tables(spark):
    with pytest.raises(Exception, match="disk on fire"), scratch_tables(
        spark, "failing"
    ) as scratch:
        (file_uri,) = scratch.store(spark.range(3).coalesce(1)).inputFiles()
        scratch.store(
            spark.range(3).select(raise_error("disk on fire").cast("int").alias("id"))
        )
    assert not list(Path(file_uri.removeprefix("file:")).parents[1].iterdir())


def test_silver_and_feature_files_are_sorted_and_compressed_without_shuffle(
    spark, mart
):
    select_exprs = (
        f"add_months(DATE'{month(0)}', int(id % 2)) AS snapshot_date",
        "int(id % 7) AS dpd",
    )
    for target_table in (mart.silver(LOANS), mart.features()):
        target_table.overwrite(
            spark.range(0, 60, numPartitions=3).selectExpr(*select_exprs), QUARTER
        )
        files = [pq.ParquetFile(path) for path in list_data_files(target_table.path)]
        assert len(files) == 6
        for file in files:
            dpd_values = file.read()["dpd"].to_pylist()
            assert (
                dpd_values == sorted(dpd_values)
                and file.metadata.row_group(0).column(0).compression == "ZSTD"
            )


def test_bronze_write_preserves_input_partitioning(spark, mart):
    loans_df = source_rows(
        spark, LOANS, [make_loan_row(f"L{n}", n % 2) for n in range(60)]
    ).repartition(3, "loan_id")
    assert list(land(mart, LOANS, loans_df, QUARTER).values()) == [30, 30, 0]
    assert len(list_data_files(mart.bronze(LOANS).path)) == 6


def test_compressed_csv_export_matches_uncompressed(spark, tmp_path):
    rows = [
        {"customer_id": text, "occupation": text, "snapshot_date": month(0)}
        for text in ["a\r\nb", 'é,"', "c"]
    ]
    attributes_df = source_rows(spark, ATTRIBUTES, rows)
    plain_source = CsvSource.export(ATTRIBUTES, attributes_df, str(tmp_path / "plain"))
    gzip_source = CsvSource.export(
        ATTRIBUTES, attributes_df, str(tmp_path / "packed"), compressed=True
    )
    assert {path.suffix for path in list_data_files(gzip_source.path)} == {".gz"}
    assert collect_sorted_rows(
        CsvSource(ATTRIBUTES, gzip_source.path).read(spark)
    ) == collect_sorted_rows(plain_source.read(spark))
