"""Load sources using schema inference and report a profile of each column."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanlake.corrections.merge import restore_corrections
from loanlake.functions.quoting import quote_identifier
from loanlake.months import DEFAULT_END, DEFAULT_START, Calendar
from loanlake.operators.columns import columns_with_prefix
from loanlake.plans.bronze import land
from loanlake.plans.datamart import Datamart
from loanlake.plans.silver import publish_silver
from loanlake.sources.catalog import FEATURE_PREFIX, Source
from loanlake.sources.csv import CsvSource, feature_type, is_gzipped, read_csv
from loanlake.sources.inference import profile_columns
from loanlake.workspace import run_concurrently, scratch_tables

_REPORT_SCHEMA = (
    "source string, column_no int, column_name string, inferred_type string, source_rows bigint, filled bigint, "
    "silver_nulls bigint, silver_nans bigint"
)


def discover_and_load(
    spark: SparkSession,
    paths: Mapping[Source, str],
    output: str,
    start: str | date = DEFAULT_START,
    end: str | date = DEFAULT_END,
) -> DataFrame:
    """Infer each CSV source's schema from all its records, then write its bronze and silver tables under ``output``.

    Returns one row per source column: its inferred type, its count of populated values, and the null and NaN counts
    of the silver column with the same name, if any. Row counts per month are logged.
    """
    mart = Datamart(spark, output)
    calendar = Calendar.between(start, end)

    def load_source(source: Source) -> list[tuple]:
        with scratch_tables(spark, "parsed-source") as scratch:
            csv_df = read_csv(spark, paths[source])
            raw_df = scratch.store(csv_df)
            profiles = profile_columns(raw_df, raw_df.columns)
            features = columns_with_prefix(raw_df, FEATURE_PREFIX)
            feature_types = {
                name: feature_type(dtype)
                for name, dtype, _, _ in profiles
                if name in features
            }
            normalized_df = CsvSource(source, paths[source]).respelled(raw_df)
            land(
                mart,
                source,
                normalized_df,
                calendar,
                {**source.columns, **feature_types},
                is_gzipped(csv_df),
            )
        publish_silver(mart, source, calendar)
        restore_corrections(mart, source, calendar)
        missing_counts = _count_missing_values(mart.silver(source).read(calendar))
        return [
            (
                source.table,
                column_no,
                *profile,
                *missing_counts.get(profile[0].lower(), (None, None)),
            )
            for column_no, profile in enumerate(profiles, start=1)
        ]

    return spark.createDataFrame(
        [row for rows in run_concurrently(spark, load_source, paths) for row in rows],
        _REPORT_SCHEMA,
    )


def _count_missing_values(df: DataFrame) -> dict[str, list[int]]:
    """Return the null and NaN counts of each column, keyed by lowercase column name."""

    def build_count_expr(name: str, dtype: str) -> str:
        is_nan = (
            f"isnan({quote_identifier(name)})"
            if dtype in ("float", "double")
            else "false"
        )
        return f"array(count_if({quote_identifier(name)} IS NULL), count_if({is_nan}))"

    counts = df.agg(
        *(expr(build_count_expr(name, dtype)) for name, dtype in df.dtypes)
    ).first()
    return dict(zip(map(str.lower, df.columns), counts))
