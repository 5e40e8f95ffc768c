"""Infer the narrowest type that fits every value of a string column. One malformed value forces the string type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    posexplode,
    when,
)

from loanlake.functions.parsing import DECIMAL, INTEGER, ISO_DATE, matches_pattern
from loanlake.functions.quoting import quote_identifier

NOT_A_NUMBER = "NaN"
NOT_FINITE = "NaN|-?Infinity"


def infer_column_types(
    cells_df: DataFrame, group_cols: Sequence[str], special_doubles: str = NOT_A_NUMBER
) -> DataFrame:
    """Return each group's ``inferred_type`` for ``value``, row count (``cells``) and non-null count (``filled``).

    The types are int, bigint, double, date and string. Whitespace is significant, and an all-null group is a string.
    """
    value = col("value")
    value_type = (
        when(value.isNull(), None)
        .when(col("whole").between(-(2**31), 2**31 - 1), "int")
        .when(col("whole").isNotNull(), "bigint")
        .when(matches_pattern(value, f"{DECIMAL}|{special_doubles}"), "double")
        .when(
            matches_pattern(value, ISO_DATE) & value.try_cast("date").isNotNull(),
            "date",
        )
        .otherwise("string")
    )
    integer_value = when(matches_pattern(value, INTEGER), value.try_cast("bigint"))
    classified_df = cells_df.withColumn("whole", integer_value).withColumn(
        "kind", value_type
    )
    type_counts = classified_df.groupBy(*group_cols).agg(
        count("*").alias("cells"),
        count("kind").alias("filled"),
        *(
            expr(f"count_if(kind = '{dtype}') AS {dtype}s")
            for dtype in ("int", "bigint", "double", "date")
        ),
    )
    type_sql = """CASE WHEN filled = 0 THEN 'string'
                       WHEN filled = ints THEN 'int'
                       WHEN filled = ints + bigints THEN 'bigint'
                       WHEN filled = ints + bigints + doubles THEN 'double'
                       WHEN filled = dates THEN 'date'
                       ELSE 'string' END AS inferred_type"""
    return type_counts.selectExpr(*group_cols, type_sql, "cells", "filled")


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str]
) -> list[tuple[str, str, int, int]]:
    """Return each column's name, inferred type, row count and non-empty count, computed in a single pass."""
    values = array(*(nullif(col(quote_identifier(name)), lit("")) for name in columns))
    cells_df = raw_df.select(posexplode(values).alias("position", "value"))
    profiles = {
        position: stats
        for position, *stats in infer_column_types(
            cells_df, ["position"], NOT_FINITE
        ).collect()
    }
    return [
        (name, *profiles.get(position, ("string", 0, 0)))
        for position, name in enumerate(columns)
    ]


def numeric_column_flags(columns: Sequence[str]) -> Column:
    """Build an aggregate that flags each string column that has values, all numeric. Duplicates do not affect it."""
    numeric_checks = (
        matches_pattern(col(quote_identifier(name)), f"{DECIMAL}|{NOT_FINITE}")
        for name in columns
    )
    return array(
        *(coalesce(bool_and(is_numeric), lit(False)) for is_numeric in numeric_checks)
    )
