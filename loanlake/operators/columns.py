"""Helpers for selecting, casting and reshaping columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from loanlake.functions.parsing import to_date, to_int
from loanlake.functions.quoting import sql_literal, quote_identifier

# A plain cast would accept ``1e2`` as an int and ``2023`` as a date.
_STRICT_PARSERS = {"int": to_int, "date": to_date}


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by their exact names, including names with dots or spaces."""
    return df.selectExpr(*map(quote_identifier, columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-sensitive), in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``schema`` order, then append ``passthrough_cols`` unchanged.

    Empty strings and values that cannot be cast become null; strings such as ``'6.0'`` still parse as ints.
    """
    input_fields = {name.lower(): (name, data_type) for name, data_type in df.dtypes}
    missing = [name for name in schema if name.lower() not in input_fields]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cast_cols = [
        _cast_column(*input_fields[name.lower()], target_type).alias(name)
        for name, target_type in schema.items()
    ]
    return df.select(*cast_cols, *map(quote_identifier, passthrough_cols))


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = quote_identifier(name)
    if target_type == "string":
        return expr(f"nullif(string({column}), '')")
    if source_type == "string" and target_type in _STRICT_PARSERS:
        return _STRICT_PARSERS[target_type](col(column))
    return expr(f"try_cast({column} AS {target_type})")


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    value_sql: Callable[[str], str],
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``position`` (the index in ``value_cols``) and ``value``.

    ``value_sql`` builds the SQL that cleans a column of doubles, e.g. ``finite_or_null``. It is applied once,
    after unpivoting: applying it per column makes the generated code too large for the JVM to compile.
    Positions are cheap to group by, and ``map_positions_to_names`` converts them to names afterwards.
    """
    casts_sql = ", ".join(f"double({quote_identifier(name)})" for name in value_cols)
    long_df = df.selectExpr(
        *map(quote_identifier, id_cols),
        f"posexplode(array({casts_sql})) AS (position, value)",
    )
    return long_df.selectExpr(
        *map(quote_identifier, id_cols), "position", f"{value_sql('value')} AS value"
    )


def map_positions_to_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace the ``position`` column produced by ``melt`` with the original column name."""
    name_expr = f"array({', '.join(map(sql_literal, columns))})[position] AS {quote_identifier(output_col)}"
    return df.selectExpr(
        *(
            name_expr if column == "position" else quote_identifier(column)
            for column in df.columns
        )
    )
