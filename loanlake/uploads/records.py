"""Split files into numbered lines and validate each line against its file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from loanlake.functions.cleaning import ascii_upper
from loanlake.functions.parsing import matches_pattern
from loanlake.operators.dedup import keep_latest

FILE_COLUMNS = ("file_id", "feed", "file_name", "received_at")
# The header is also uppercased once per file, for case-insensitive column lookup.
_HEADER_COLUMNS = ("header", "upper_header")
LINES_PER_CHUNK = 1_000

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# prevent recursion in the regex engine, so lines can be of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest delivery per feed and file name, without reading file contents."""
    return keep_latest(
        files.select(*FILE_COLUMNS), ["feed", "file_name"], ["received_at", "file_id"]
    ).select("file_id")


def _pieces(line: Column) -> Column:
    """Split a line into raw fields, or return null if its quoting is malformed. Unquoted lines skip the regex."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_valid = matches_pattern(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return when(~line.contains('"'), split(line, ",")).when(is_valid, regex_fields)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, with null for empty ones. Return null for malformed quoting."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return transform(_pieces(line), parse_field)


def split_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per line, numbered from 1, with its file's ``header``, its ``fields`` and a ``status``.

    The first non-empty line is the ``header`` and empty lines are ``blank``. Any other line is ``good`` if
    its field count matches the header's, and ``bad`` otherwise.
    """
    files = (
        uploads.select(*FILE_COLUMNS, split("csv_text", r"\r?\n").alias("lines"))
        .withColumn("header_line", expr("get(filter(lines, line -> line != ''), 0)"))
        .withColumns(
            {
                "header": split_fields(col("header_line")),
                "header_no": expr("array_position(lines, header_line)"),
            }
        )
        .withColumn("upper_header", transform("header", ascii_upper))
    )
    # Repartition by chunk so that a very large file is parsed in parallel across all cores.
    chunks_sql = f"transform(sequence(1, size(lines), {LINES_PER_CHUNK}), start -> slice(lines, start, {LINES_PER_CHUNK}))"
    metadata_columns = [*FILE_COLUMNS, *_HEADER_COLUMNS, "header_no"]
    lines = (
        files.selectExpr(
            *metadata_columns, f"posexplode_outer({chunks_sql}) AS (chunk_no, chunk)"
        )
        .repartition("file_id", "chunk_no")
        .selectExpr(
            *metadata_columns, "chunk_no", "posexplode_outer(chunk) AS (position, line)"
        )
    )
    # The status depends only on the field count, so queries that never read the fields skip unquoting them.
    line = col("line")
    numbered_lines = lines.withColumns(
        {
            "line_no": expr(f"chunk_no * {LINES_PER_CHUNK} + position + 1"),
            "fields": split_fields(line),
            "width": array_size(_pieces(line)),
        }
    )
    status_sql = """CASE WHEN line = '' THEN 'blank'
                     WHEN line_no = header_no THEN 'header'
                     WHEN width = array_size(header) THEN 'good'
                     ELSE 'bad' END"""
    return numbered_lines.selectExpr(
        *FILE_COLUMNS,
        "line_no",
        "line",
        *_HEADER_COLUMNS,
        "fields",
        f"{status_sql} AS status",
    )


def get_latest_file_lines(uploads: DataFrame) -> DataFrame:
    """Return the lines from the latest delivery of each file."""
    return split_lines(
        uploads.join(get_latest_file_ids(uploads), "file_id", "left_semi")
    )


def good_records(lines: DataFrame) -> DataFrame:
    """Return the lines whose field count matches their header, as arrays of strings."""
    return lines.filter("status = 'good'").select(
        "file_id", "feed", "line_no", *_HEADER_COLUMNS, "fields"
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text of each malformed line, with its file and line number."""
    return lines.filter("status = 'bad'").select(
        "file_id", "feed", "file_name", "line_no", "line"
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Count each file's header fields (0 if the header is missing or malformed), good records and bad records."""
    return lines.groupBy(*FILE_COLUMNS).agg(
        expr("coalesce(max(array_size(header)), 0) AS header_fields"),
        expr("count_if(status = 'good') AS good_records"),
        expr("count_if(status = 'bad') AS bad_records"),
    )
