"""Tests that bronze output is compressed to avoid outgrowing a compressed source, with values unchanged."""

import gzip

from loanlake.corrections.late_rows import load_loan_months
from loanlake.months import Calendar
from loanlake.plans.bronze import ingest_csv
from loanlake.plans.discovery import discover_and_load
from loanlake.sources.catalog import ATTRIBUTES, LOANS
from loanlake.sources.csv import CsvSource
from tests.frames import list_data_files, source_rows, collect_sorted_rows
from tests.odd_rows import make_loan_row, month

CALENDAR = Calendar.between(month(0), month(1))


def make_compressed_source(spark, folder):
    rows = [
        {"customer_id": text, "occupation": text, "snapshot_date": month(0)}
        for text in ["a\r\nb", 'é,"', "c"]
    ]
    source_df = source_rows(spark, ATTRIBUTES, rows)
    return source_df, CsvSource.export(
        ATTRIBUTES, source_df, str(folder / "packed"), compressed=True
    )


def assert_compressed(table, expected_df):
    assert all(
        b"customer_id" in gzip.decompress(path.read_bytes())
        for path in list_data_files(table.path)
    )
    assert collect_sorted_rows(
        table.read().select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_ingest_csv_preserves_compression(spark, mart, tmp_path):
    source_df, compressed_source = make_compressed_source(spark, tmp_path)
    ingest_csv(mart, compressed_source, CALENDAR)
    assert_compressed(mart.bronze(ATTRIBUTES), source_df)


def test_schema_discovery_preserves_compression(spark, mart, tmp_path):
    source_df, compressed_source = make_compressed_source(spark, tmp_path)
    discover_and_load(
        spark,
        {ATTRIBUTES: compressed_source.path},
        mart.root,
        CALENDAR.first,
        CALENDAR.last,
    )
    assert_compressed(mart.bronze(ATTRIBUTES), source_df)


def test_load_loan_months_writes_compressed_bronze(spark, mart):
    loans_df = source_rows(
        spark,
        LOANS,
        [make_loan_row("A", 0), make_loan_row("A", 1), make_loan_row(None, 1)],
    )
    load_loan_months(mart, loans_df, CALENDAR)
    assert_compressed(mart.bronze(LOANS), loans_df)
