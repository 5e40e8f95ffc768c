"""Test helpers for building small DataFrames and listing data files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.sources.catalog import Source


def frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema=arrow_schema))


def source_rows(
    spark: SparkSession, source: Source, rows: Iterable[Mapping]
) -> DataFrame:
    return frame(spark, source.schema, rows)


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[0].to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def list_data_files(folder: str) -> set[Path]:
    """List part files. Spark uses new file names for every write, so equal sets mean nothing was rewritten."""
    return set(Path(folder).rglob("part-*"))


def get_rewritten_months(before: set[Path], after: set[Path]) -> set[str]:
    return {path.parent.name.removeprefix("snapshot_date=") for path in before ^ after}
