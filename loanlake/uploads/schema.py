"""Apply a schema to uploaded records, regardless of each file's column order and header casing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, transform

from loanlake.functions.parsing import to_date, to_float, to_int
from loanlake.functions.quoting import sql_literal, quote_identifier
from loanlake.sources.catalog import CLICKSTREAM, FEATURE_PREFIX
from loanlake.sources.inference import infer_column_types

RECORD_KEY_COLUMNS = ("file_id", "line_no")

# Parser for each target type. Unparseable values become null.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "int": to_int,
    "float": lambda text: to_float(text, allow_nan=True),
    "date": to_date,
}


def select_fields(
    records: DataFrame, names: Sequence[str], carry: Sequence[str] = RECORD_KEY_COLUMNS
) -> DataFrame:
    """Select the named columns as strings, using null for missing columns and the first match for duplicates.

    Names are matched ignoring ASCII case, except for clickstream features, whose prefix is case-sensitive.
    """

    def build_field_expr(name: str) -> str:
        header_col, lookup_name = (
            ("header", name)
            if name.startswith(FEATURE_PREFIX)
            else ("upper_header", name.upper())
        )
        return f"get(fields, int(array_position({header_col}, {sql_literal(lookup_name)})) - 1) AS {quote_identifier(name)}"

    return records.selectExpr(*carry, *map(build_field_expr, names))


def conform_records(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse records into the given columns and types, counting each record's parse failures in ``unreadable``."""
    # Parse all columns of a type with one lambda to keep the generated code small for wide files.
    cols_by_type = {
        dtype: [name for name in types if types[name] == dtype]
        for dtype in dict.fromkeys(types.values())
    }
    parsed_df = select_fields(records, list(types)).withColumns(
        {
            f"_{dtype}": transform(
                array(*map(quote_identifier, cols)), TYPE_PARSERS[dtype]
            )
            for dtype, cols in cols_by_type.items()
        }
    )
    value_exprs = {
        quote_identifier(name): f"_{dtype}[{cols_by_type[dtype].index(name)}]"
        for name, dtype in types.items()
    }
    error_count_sql = " + ".join(
        f"int({raw} IS NOT NULL AND {parsed} IS NULL)"
        for raw, parsed in value_exprs.items()
    )
    typed_exprs = (f"{parsed} AS {name}" for name, parsed in value_exprs.items())
    return parsed_df.selectExpr(
        *RECORD_KEY_COLUMNS, *typed_exprs, f"{error_count_sql} AS unreadable"
    )


def unpivot_clickstream(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and feature in its file, so that new features need no schema change."""
    keyed_df = select_fields(
        records,
        list(CLICKSTREAM.columns),
        carry=[*RECORD_KEY_COLUMNS, "header", "fields"],
    )
    parsed_df = keyed_df.withColumn("snapshot_date", to_date(col("snapshot_date")))
    exploded_df = parsed_df.selectExpr("*", "posexplode(header) AS (position, feature)")
    is_first_occurrence = expr("array_position(header, feature) = position + 1")
    return exploded_df.filter(
        col("feature").startswith(FEATURE_PREFIX) & is_first_occurrence
    ).select(
        *RECORD_KEY_COLUMNS,
        "feature",
        "customer_id",
        "snapshot_date",
        TYPE_PARSERS["float"](expr("fields[position]")).alias("feature_value"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column that fits every non-empty value in the valid records."""
    exploded_df = lines.filter("status IN ('header', 'good')").selectExpr(
        "file_id",
        "IF(status = 'good', fields, NULL) AS fields",
        "posexplode(header) AS (position, column_name)",
    )
    exploded_df = exploded_df.withColumn("value", expr("fields[position]"))
    inferred_df = infer_column_types(
        exploded_df, ["file_id", "position", "column_name"]
    )
    return inferred_df.selectExpr(
        "file_id", "position + 1 AS column_no", "column_name", "inferred_type", "filled"
    )
