"""Split CSV files into records in parallel, even when quoted values contain line breaks.

Whether a line break ends a record depends on the quote state of all preceding text. A line can affect that one bit in
only four ways: preserve, toggle, set or clear it. The same holds for any sequence of lines. Each byte range of a file
is therefore scanned for both initial states, and a prefix scan over the ranges resolves the actual one.

A quote only starts a quoted value at the beginning of a field, so a stray one, as in ``5" disk``, is a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Fail the job instead of letting an unclosed quote turn the rest of a file into one record.
MAX_RECORD_BYTES = 2**28

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
_BYTE_RANGE_COLUMNS = ["file", "start", "length"]
# The two possible states at the start of a line or byte range: outside or inside a quoted value.
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted value spans lines. Scans raw text without parsing and stops at the first match."""
    return not spark.read.text(path).filter(_has_unclosed_quote(col("value"))).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw ``record`` with its zero-based ``number`` within its file. Supports LF and CRLF line endings.

    Empty lines between records are skipped. The files are scanned once, and their lines shuffled once, by byte range.
    Only multiline records are shuffled again.
    """
    lines = _scan_lines(spark, path)
    lines = lines.join(_compute_range_start_states(lines), _BYTE_RANGE_COLUMNS, "left")
    file_changed_error = raise_error(f"{path} changed while it was being read")
    state = when(col("starts_inside"), col("inside")).when(
        ~col("starts_inside"), col("outside")
    )
    lines = (
        lines.withColumn("state", state.otherwise(file_changed_error))
        .select("*", "state.*")
        .filter("is_open OR is_filled")
    )
    lines = lines.withColumn(
        "number", expr("records_before + ended - int(NOT is_open)")
    )

    is_multiline = col("was_open") | col("is_open")
    sorted_lines = sort_array(collect_list(struct("start", "line", "value")))["value"]
    multiline_records = (
        lines.filter(is_multiline)
        .groupBy("file", "number")
        .agg(array_join(sorted_lines, "\n").alias("value"))
    )
    records = (
        lines.filter(~is_multiline)
        .select("number", "value")
        .union(multiline_records.drop("file"))
    )
    return records.selectExpr(
        "number",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS record",
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line with its parser state for both possible initial states of its byte range.

    The state holds whether a quote ``was_open`` before the line and ``is_open`` after it, and the running count of
    records ``ended`` in the range.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    line = col("value")
    range_window = Window.partitionBy(*_BYTE_RANGE_COLUMNS).orderBy("line")
    stays_quoted = ~line.contains('"') | _has_unclosed_quote(concat(lit('"'), line))
    line_flags = {
        "outside": _has_unclosed_quote(line),
        "inside": stays_quoted,
        "is_filled": ~line.isin("", "\r"),
    }
    lines = _accumulate_quote_state(
        lines.repartition(*_BYTE_RANGE_COLUMNS).withColumns(line_flags), range_window
    )

    def build_state(initial_state: str) -> Column:
        completed_records = count_if(col("is_filled") & ~col(initial_state)).over(
            _cumulative_window(range_window)
        )
        was_open = lag(initial_state, 1, _INITIAL_QUOTE_STATES[initial_state]).over(
            range_window
        )
        return struct(
            was_open.alias("was_open"),
            col(initial_state).alias("is_open"),
            completed_records.alias("ended"),
        )

    return lines.withColumns(
        {state: build_state(state) for state in _INITIAL_QUOTE_STATES}
    )


def _compute_range_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each byte range ``starts_inside`` quotes, and the number of ``records_before`` it."""
    last_state = max_by(struct(*_INITIAL_QUOTE_STATES), "line").alias("last")
    ranges = lines.groupBy(*_BYTE_RANGE_COLUMNS).agg(
        last_state, F.sum(octet_length("value") + 1).alias("bytes")
    )
    file_window = Window.partitionBy("file").orderBy("start")
    ranges = _accumulate_quote_state(
        ranges.withColumns(
            {state: col(f"last.{state}.is_open") for state in _INITIAL_QUOTE_STATES}
        ),
        file_window,
    )
    ranges = ranges.withColumn(
        "starts_inside", lag("outside", 1, False).over(file_window)
    )
    ranges = ranges.withColumn(
        "records", expr("IF(starts_inside, last.inside.ended, last.outside.ended)")
    )
    ranges = ranges.withColumn(
        "records_before",
        F.sum("records").over(_cumulative_window(file_window)) - col("records"),
    )

    unterminated_bytes = expr(
        "sum(IF(records = 0, bytes, 0)) OVER (PARTITION BY file, records_before)"
    )
    size_error = raise_error(
        f"a CSV record is longer than {MAX_RECORD_BYTES} bytes; is a quote left open?"
    )
    validated_state = when(unterminated_bytes > MAX_RECORD_BYTES, size_error).otherwise(
        col("starts_inside")
    )
    return ranges.select(
        *_BYTE_RANGE_COLUMNS, validated_state.alias("starts_inside"), "records_before"
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _accumulate_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote transitions into the cumulative state over ``window``, for both initial states.

    The state follows from the parity of toggles since the last row that sets or clears it, or since the window start.
    """
    outside = col("outside")
    inside = col("inside")
    toggle_parity = col("flipped")
    rows = rows.withColumn(
        "flipped", count_if(outside & ~inside).over(_cumulative_window(window)) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != toggle_parity), ignorenulls=True
    ).over(_cumulative_window(window))
    end_states = {
        state: coalesce("settled", lit(is_inside)) != toggle_parity
        for state, is_inside in _INITIAL_QUOTE_STATES.items()
    }
    return (
        rows.withColumn("settled", last_reset)
        .withColumns(end_states)
        .drop("flipped", "settled")
    )
