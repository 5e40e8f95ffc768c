"""Tests for parsing and ingesting uploaded CSV files. The malformed files are synthetic."""

import csv
import io
from itertools import product

from pyspark.sql.functions import col

from loanlake.uploads.landing import UploadLanding
from loanlake.uploads.records import (
    LINES_PER_CHUNK,
    good_records,
    split_fields,
    split_lines,
)
from tests.compare import records
from tests.frames import list_data_files, frame, collect_sorted_rows
from tests.odd_rows import at

SCHEMA = "file_id bigint, feed string, file_name string, received_at timestamp, csv_text string"


def parse_csv_line_strict(line: str) -> list[str | None] | None:
    """Parse a CSV line, or return None if malformed. Also reject quotes in unquoted fields, which Python's strict reader allows."""
    try:
        (fields,) = csv.reader(io.StringIO(line), strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"', *([] if '"' in field else [field])]
        for field in fields
    ]
    return (
        [field or None for field in fields]
        if line in map(",".join, product(*quoting_variants))
        else None
    )


def test_split_fields_matches_strict_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('a,"', repeat=length)
    ]
    parsed_df = frame(spark, "line string", [(line,) for line in lines]).withColumn(
        "fields", split_fields(col("line"))
    )
    assert {row["line"]: row["fields"] for row in records(parsed_df)} == {
        line: parse_csv_line_strict(line) for line in lines
    }


def test_line_numbers_are_contiguous_across_chunks(spark):
    first_record_line = LINES_PER_CHUNK + 3
    line_numbers = range(first_record_line, 3 * LINES_PER_CHUNK + 1)
    csv_text = (
        "\n" * (first_record_line - 2)
        + "own_line_no\n"
        + "\n".join(map(str, line_numbers))
    )
    valid_df = good_records(
        split_lines(frame(spark, SCHEMA, [(1, "loans", "large.csv", at(1), csv_text)]))
    )
    assert sorted(collect_sorted_rows(valid_df.select("line_no", "fields"))) == [
        (line_no, [str(line_no)]) for line_no in line_numbers
    ]


def test_valid_records_are_partitioned_by_feed_and_malformed_lines_are_quarantined(
    spark, mart
):
    landing = UploadLanding(mart)
    csv_text = '\nx,y\r\n1,"2,3"\n\ncut\n"open,4\n,'
    files = [
        (1, "loans", "a.csv", at(1), csv_text),
        (2, "other", "a.csv", at(1), "z\n5\n"),
    ]
    landing.land(frame(spark, SCHEMA, files))
    assert collect_sorted_rows(
        landing.records.read().select("feed", "line_no", "header", "fields")
    ) == [
        ("loans", 3, ["x", "y"], ["1", "2,3"]),
        ("loans", 7, ["x", "y"], [None, None]),
        ("other", 2, ["z"], ["5"]),
    ]
    assert collect_sorted_rows(
        landing.quarantine.read().select("file_id", "line_no", "line")
    ) == [(1, 5, "cut"), (1, 6, '"open,4')]
    assert {path.parent.name for path in list_data_files(landing.records.path)} == {
        "feed=loans",
        "feed=other",
    }


def test_superseded_upload_is_removed_from_records_and_quarantine(spark, mart):
    landing = UploadLanding(mart)
    batches = [
        [(1, "loans", "a.csv", at(2), 'x\nold\n"bad\n')],
        [(2, "loans", "b.csv", at(1), "x\nother\n")],
        [(3, "loans", "a.csv", at(3), "x\nnew\n")],
        [(4, "loans", "a.csv", at(1), "x\noldest, and sent last\n")],
    ]
    for batch_id, files in enumerate(batches[:2]):
        landing.land(frame(spark, SCHEMA, files), batch_id)
    unaffected_files = list_data_files(f"{landing.records.path}/batch=1")
    for batch_id in (2, 2, 3):
        landing.land(frame(spark, SCHEMA, batches[batch_id]), batch_id)

    assert collect_sorted_rows(landing.records.read().select("file_id", "fields")) == [
        (2, ["other"]),
        (3, ["new"]),
    ]
    assert landing.quarantine.read().isEmpty()
    assert collect_sorted_rows(landing.current()) == [
        ("loans", "a.csv", 3, 3, 1, 0),
        ("loans", "b.csv", 2, 1, 1, 0),
    ]
    assert list_data_files(f"{landing.records.path}/batch=1") == unaffected_files
