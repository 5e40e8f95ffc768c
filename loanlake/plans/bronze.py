"""Bronze layer: raw source data stored as CSV and partitioned by month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from loanlake.functions.parsing import to_date
from loanlake.months import Calendar
from loanlake.plans.counts import WriteCounter
from loanlake.plans.datamart import Datamart
from loanlake.plans.suppression import without_erased
from loanlake.sources.catalog import Source
from loanlake.sources.csv import CsvSource, is_gzipped
from loanlake.sources.inference import numeric_column_flags


def land(
    mart: Datamart,
    source: Source,
    df: DataFrame,
    calendar: Calendar,
    column_types: Mapping[str, str] | None = None,
    gzip: bool = False,
) -> dict[date, int]:
    """Overwrite a bronze table's partitions for the months in ``calendar`` and return their row counts.

    Only rows whose snapshot date exactly matches a calendar date are written, and erased customers are excluded.
    No cleaning or deduplication is applied.
    """
    counter = WriteCounter(calendar)
    is_date_type = dict(df.dtypes).get("snapshot_date") == "date"
    parsed_df = (
        df
        if is_date_type
        else df.withColumn(
            "snapshot_date", to_date(col("snapshot_date").cast("string"))
        )
    )
    filtered_df = without_erased(
        mart, parsed_df.filter(calendar.contains()), like=mart.silver(source)
    )
    mart.bronze(source, gzip).overwrite(
        filtered_df, calendar, column_types, counter.watch
    )
    return counter.report(f"bronze_{source.name}")


def ingest_csv(
    mart: Datamart, csv_source: CsvSource, calendar: Calendar
) -> dict[date, int]:
    """Ingest a CSV source into bronze. Values are stored as raw strings and cast on read.

    A feature with no declared type is inferred as numeric if all its values are numeric, across all dates.
    Inference uses metrics observed during the write. Compressed input is stored compressed.
    """
    raw_df = csv_source.read(mart.spark)
    table = mart.bronze(csv_source.source)
    untyped_cols = csv_source.untyped_features(raw_df)
    declared_types = {**csv_source.source.columns, **csv_source.types}
    gzip = is_gzipped(raw_df)
    if not untyped_cols:
        return land(mart, csv_source.source, raw_df, calendar, declared_types, gzip)
    observation = Observation()
    flags_expr = numeric_column_flags(untyped_cols).alias("numeric")
    existing_types = {
        name: data_type
        for name, data_type in table.columns().items()
        if name in untyped_cols
    }
    counts = land(
        mart,
        csv_source.source,
        raw_df.observe(observation, flags_expr),
        calendar,
        existing_types | declared_types,
        gzip,
    )
    # Spark drops observed metrics from a stage that outputs no rows, so fall back to a separate aggregation.
    numeric_flags = (
        observation.get["numeric"]
        if any(counts.values())
        else raw_df.agg(flags_expr).first()[0]
    )
    table.declare(
        {
            name: "double" if is_numeric else "string"
            for name, is_numeric in zip(untyped_cols, numeric_flags)
        }
    )
    return counts
