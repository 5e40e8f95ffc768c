"""Tests for reading large multiline CSV files. All data is synthetic, and the malformed quoting is intentional."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from loanlake.months import Calendar
from loanlake.plans.bronze import ingest_csv
from loanlake.sources import records
from loanlake.sources.catalog import ATTRIBUTES, CLICKSTREAM
from loanlake.sources.csv import CSV_OPTIONS, CsvSource, read_csv
from tests.compare import assert_tables_equal
from tests.conftest import settings
from tests.frames import list_data_files, collect_sorted_rows
from tests.odd_rows import month

JANUARY = Calendar.of([month(0)])
CSV_FRAGMENTS = [
    "a",
    "é🍳",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    '",',
    ',"',
    '"\n',
    '\n"',
    "\\",
    "#",
    "id,text,more\n",
]
CSV_FRAGMENTS += ["\uffff", "\ufeff", "\x00", "\u2028", "%1", "%0"]


@pytest.fixture
def small_ranges(spark):
    """Use 2 KB input splits and disable partition coalescing so a small file is split like a large one."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(
        spark, split_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def write(path, rows, ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows(rows)
    return str(path)


def random_csv_value(rng):
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 20]))) or None


def get_bytes_read(spark):
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


def test_parallel_read_of_single_file_matches_spark_multiline_read(
    spark, tmp_path, small_ranges
):
    rng = random.Random(1)
    rows = [(random_csv_value(rng), str(n), random_csv_value(rng)) for n in range(1500)]
    # These values span several splits: one has no quotes, one resembles CSV records, and one has no line breaks.
    rows[500:500] = [
        ("x", "no quote\n" * 900, '"'),
        ("y", '1,"",2\n' * 900, None),
        ("z", "z" * 9000, "\n"),
    ]
    path = write(tmp_path / "one.csv", [("id", "text", "more"), *rows])
    result = read_csv(spark, path).withColumn("task", spark_partition_id()).toArrow()
    assert_tables_equal(
        result.drop_columns("task"),
        spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True),
    )
    assert sorted(
        zip(*result.drop_columns("task").to_pydict().values()), key=repr
    ) == sorted(rows, key=repr)
    assert (
        max(result["task"].value_counts().field("counts").to_pylist()) < len(rows) / 4
    )


def test_handles_line_endings_blank_lines_and_headers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbf"i\nd",odd.name\r\n\r\n1,"a\r\n\r\nb\r"\r\n2\r\n3,x,surplus'
    )
    (tmp_path / "b.csv").write_bytes(
        b'\n"I\nD","odd.name"\n"i\nd",odd.name\n\n4,"cut\noff'
    )
    (tmp_path / "c.csv").write_bytes(b"")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["i\nd", "odd.name"]
    assert collect_sorted_rows(df) == [
        ("1", "a\r\n\r\nb\r"),
        ("2", None),
        ("3", "x"),
        ("4", "cut\noff"),
        ("i\nd", "odd.name"),
    ]
    (tmp_path / "c.csv").write_bytes(b'"i\nd",odd.name,more\n')
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).count()


def test_quote_in_unquoted_field_does_not_merge_lines_or_trigger_shuffle(
    spark, tmp_path
):
    path = tmp_path / "stray.csv"
    path.write_text('id,text\n1,5" disk\n2,"a,b"\n3,it is 7"\n4,x"\n')
    assert (
        "Repartition"
        not in read_csv(spark, str(path))._jdf.queryExecution().analyzed().toString()
    )
    path.write_text(path.read_text() + '5,"two\nlines"\n6,end\n')
    assert_tables_equal(
        read_csv(spark, str(path)),
        spark.read.options(**CSV_OPTIONS).csv(str(path), multiLine=True),
    )


def test_unclosed_quote_fails_when_record_exceeds_size_limit(
    spark, tmp_path, small_ranges, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 5000)
    (tmp_path / "open.csv").write_text('id,text\n1,"open\n' + "2,plain\n" * 2000)
    with pytest.raises(Exception, match="is a quote left open"):
        read_csv(spark, str(tmp_path)).collect()


def test_parallel_ingestion_of_single_attributes_file_preserves_values(
    mart, tmp_path, small_ranges
):
    rng = random.Random(2)
    rows = [(f"C{n}", " 041.0", random_csv_value(rng), month(0)) for n in range(800)]
    path = write(
        tmp_path / "attributes.csv", [list(ATTRIBUTES.columns), *rows], ending="\r\n"
    )
    assert ingest_csv(mart, CsvSource(ATTRIBUTES, path), JANUARY) == {
        month(0): len(rows)
    }
    assert collect_sorted_rows(mart.bronze(ATTRIBUTES).read()) == sorted(rows, key=repr)
    assert len(list_data_files(mart.bronze(ATTRIBUTES).path)) >= 8


@pytest.mark.parametrize(
    ("note", "multiline", "scans"),
    [("a b", False, 1), ("a\nb", None, 1), ("a b", None, 2)],
)
def test_ingestion_infers_feature_types_without_extra_scan(
    spark, mart, tmp_path, note, multiline, scans
):
    """The second scan in the last case only checks for multiline values and does not parse the file."""
    rows = [
        (f"C{n}", month(0), n, "NaN", n, None, note + "x" * 400) for n in range(20_000)
    ]
    header = [
        "customer_id",
        "snapshot_date",
        "fe_int",
        "fe_nan",
        "fe_dirty",
        "fe_empty",
        "note",
    ]
    path = write(
        tmp_path / "clicks.csv",
        [header, *rows, ("not landed", month(5), 1, 1.5, "n/a", None, None)],
    )
    bytes_before = get_bytes_read(spark)
    ingest_csv(mart, CsvSource(CLICKSTREAM, path, multiline=multiline), JANUARY)
    assert (
        round(
            (get_bytes_read(spark) - bytes_before)
            / (tmp_path / "clicks.csv").stat().st_size
        )
        == scans
    )
    assert [dtype for _, dtype in mart.bronze(CLICKSTREAM).read().dtypes[2:6]] == [
        "double",
        "double",
        "string",
        "string",
    ]


def test_infers_types_when_no_rows_are_ingested(mart, tmp_path):
    path = write(
        tmp_path / "clicks.csv",
        [("customer_id", "snapshot_date", "fe_1"), ("C1", month(9), 2)],
    )
    ingest_csv(mart, CsvSource(CLICKSTREAM, path), Calendar.of([month(0), month(1)]))
    assert mart.bronze(CLICKSTREAM).columns()["fe_1"] == "double"


def test_ingests_wide_multiline_file(mart, tmp_path):
    header = ["customer_id", "snapshot_date", *(f"fe_{n}" for n in range(60))]
    path = write(
        tmp_path / "clicks.csv", [header, ["two\nlines", month(0), *range(60)]]
    )
    ingest_csv(mart, CsvSource(CLICKSTREAM, path), JANUARY)
    assert collect_sorted_rows(mart.bronze(CLICKSTREAM).read()) == [
        ("two\nlines", month(0), *range(60))
    ]
