"""Read and write RFC 4180 CSV files with a header row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    replace,
    struct,
    transform,
    when,
)

from loanlake.functions.quoting import quote_identifier
from loanlake.operators.columns import conform_to_schema, columns_with_prefix
from loanlake.sources.catalog import FEATURE_PREFIX, Source
from loanlake.sources.inference import profile_columns
from loanlake.sources.records import has_multiline_values, read_records

# Quotes are escaped by doubling, so backslash and NUL are ordinary characters. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip is not splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}

# ``from_csv`` treats U+FFFF as a line terminator and drops a leading BOM (U+FEFF), so escape both before parsing.
_ESCAPES = {"%": "%0", "\uffff": "%1", "\ufeff": "%2"}


def read_csv(
    spark: SparkSession,
    path: str,
    multiline: bool | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as string columns. The job fails if the files' headers differ.

    Large files are split across tasks even if quoted values contain line breaks, though that requires a shuffle. Line
    breaks are auto-detected unless ``multiline`` is set. ``infer_types`` adds an extra pass, and a single malformed
    value makes a column fall back to string.
    """
    multiline = has_multiline_values(spark, path) if multiline is None else multiline
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=multiline, enforceSchema=False
    )
    if multiline:
        raw_df = _parse_records(
            read_records(spark, path),
            [name.removesuffix("\r") for name in raw_df.columns],
        )
    if infer_types:
        return conform_to_schema(
            raw_df,
            {
                name: dtype
                for name, dtype, _, _ in profile_columns(raw_df, raw_df.columns)
            },
        )
    return raw_df


def _parse_records(records: DataFrame, header: list[str]) -> DataFrame:
    expected_header = struct(*(lower(lit(name)) for name in [*header, None]))
    header_matches = (
        _parse_fields(lower("record"), len(header) + 1)[0] == expected_header
    )
    header_error = raise_error(
        concat(lit(f"CSV header does not conform to {','.join(header)}: "), "record")
    )
    data_df = records.filter(
        when(col("number") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    # Use a generator so each record is parsed once, however many downstream filters reference its fields.
    return data_df.select(inline(_parse_fields(col("record"), len(header)))).toDF(
        *header
    )


def _parse_fields(record: Column, num_fields: int) -> Column:
    """Parse a CSV record into a single-element array containing a struct of its fields."""
    field_names = [f"field_{position}" for position in range(num_fields)]

    def parse(text: Column) -> Column:
        return array(
            from_csv(
                text, ", ".join(f"{name} string" for name in field_names), CSV_OPTIONS
            )
        )

    def replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
        return reduce(
            lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text
        )

    def unescape_fields(row: Column) -> Column:
        unescapes = [pair[::-1] for pair in reversed(_ESCAPES.items())]
        return struct(
            *(replace_all(row[name], unescapes).alias(name) for name in field_names)
        )

    parsed_with_escaping = transform(
        parse(replace_all(record, _ESCAPES.items())), unescape_fields
    )
    return when(
        record.contains("\uffff") | record.startswith("\ufeff"), parsed_with_escaping
    ).otherwise(parse(record))


def is_gzipped(df: DataFrame) -> bool:
    """Return whether any input file of ``df`` is gzip-compressed."""
    return any(name.endswith(".gz") for name in df.inputFiles())


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV to a new directory: one file per task, or gzip files with a capped row count if ``compressed``."""
    df.write.options(**CSV_OPTIONS, **(_COMPRESSION_OPTIONS if compressed else {})).csv(
        path
    )


@dataclass(frozen=True)
class CsvSource:
    """The location and optional read settings of a source's CSV delivery.

    ``types`` declares columns beyond the source's schema. An undeclared feature is numeric if all its values are.
    ``multiline`` specifies whether quoted values contain line breaks, which skips the detection scan.
    """

    source: Source
    path: str
    types: Mapping[str, str] = field(default_factory=dict)
    multiline: bool | None = None

    @classmethod
    def export(
        cls, source: Source, df: DataFrame, path: str, compressed: bool = False
    ) -> CsvSource:
        """Write ``df`` as a CSV delivery of ``source``, recording its types and whether it has multiline values."""
        string_cols = (
            col(quote_identifier(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        observation = Observation()
        row_text = concat_ws("", *string_cols)
        observed_df = df.observe(
            observation,
            count_if(row_text.contains("\n") | row_text.contains("\r")).alias("rows"),
        )
        write_csv(observed_df, path, compressed)
        return cls(source, path, dict(df.dtypes), multiline=observation.get["rows"] > 0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all columns as raw strings, matching header names case-insensitively and in any order."""
        return self.respelled(read_csv(spark, self.path, self.multiline))

    def respelled(self, raw_df: DataFrame) -> DataFrame:
        """Normalize column names to their declared case. Raises ``ValueError`` if a required column is missing."""
        self.source.check_columns(raw_df.columns)
        declared_types = {**self.source.columns, **self.types}
        canonical_names = {
            name.lower(): name
            for name in declared_types
            if not name.startswith(FEATURE_PREFIX)
        }
        return raw_df.toDF(
            *(canonical_names.get(name.lower(), name) for name in raw_df.columns)
        )

    def untyped_features(self, raw_df: DataFrame) -> list[str]:
        return [
            name
            for name in columns_with_prefix(raw_df, FEATURE_PREFIX)
            if name not in self.types
        ]


def feature_type(inferred_type: str) -> str:
    """Return a feature's bronze type. Numbers widen to double so a later delivery cannot narrow earlier months."""
    return "double" if inferred_type in ("int", "bigint", "double") else "string"
