"""Data quality checks for raw sources, including data lost during ingestion and cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    dayofmonth,
    expr,
    inline,
    lit,
    struct,
    trim,
    trunc,
    when,
)

from loanlake.functions.cleaning import has_text
from loanlake.functions.dates import utc_date
from loanlake.functions.quoting import sql_literal, quote_identifier
from loanlake.months import Calendar
from loanlake.operators.columns import conform_to_schema, union_all
from loanlake.plans.datamart import Datamart
from loanlake.plans.silver import NumberRule, silver_types
from loanlake.sources.catalog import Source
from loanlake.workspace import materialize

VALIDATION_STATUSES = (
    "no_date",
    "outside_range",
    "not_month_start",
    "no_id",
    "accepted",
)
CLEANING_OUTCOMES = ("missing", "unreadable", "out_of_range", "kept")


def reconcile_row_counts(
    source: Source, raw: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count rows per month that are landed, skipped for a mid-month date, and kept or dropped in silver."""
    row_keys = raw.selectExpr(
        "trunc(snapshot_date, 'month') AS snapshot_date",
        "day(snapshot_date) = 1 AS is_landed",
        f"IF(day(snapshot_date) = 1, nullif({source.id_column}, ''), NULL) AS id",
    )
    id_counts = (
        row_keys.filter(calendar.contains())
        .groupBy("snapshot_date", "is_landed", "id")
        .count()
    )
    monthly_counts = (
        union_all([id_counts, calendar.frame(raw.sparkSession)])
        .groupBy("snapshot_date")
        .agg(
            expr("sum(IF(is_landed, count, 0)) AS landed_rows"),
            expr("sum(IF(NOT is_landed, count, 0)) AS skipped_rows"),
            expr("count_if(is_landed) AS silver_rows"),
        )
    )
    return monthly_counts.selectExpr(
        f"{sql_literal(source.table)} AS source",
        "*",
        "landed_rows - silver_rows AS dropped_rows",
    )


def with_validation_status(
    source: Source, raw: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add a ``verdict`` column with the first failed date or ID check, or ``accepted`` if all pass."""
    source.check_columns(raw.columns)
    snapshot_date = col("snapshot_date")
    has_ids = has_text(trim("customer_id")) & has_text(trim(source.id_column))
    status = (
        when(snapshot_date.isNull(), "no_date")
        .when(~snapshot_date.between(calendar.first, calendar.last), "outside_range")
        .when(dayofmonth(snapshot_date) != 1, "not_month_start")
        .when(~has_ids, "no_id")
        .otherwise("accepted")
    )
    return raw.withColumn("verdict", status)


def quarantine(
    mart: Datamart, source: Source, raw: DataFrame, calendar: Calendar
) -> DataFrame:
    """Write all rows unchanged, partitioned by validation status, and return the count and share per status."""
    validated_table = mart.table(
        f"screened/{source.name}", partition_by="verdict", gather=False
    )
    validated_table.overwrite(
        with_validation_status(source, raw, calendar), VALIDATION_STATUSES
    )
    all_statuses = mart.spark.sql(
        f"SELECT explode(array({', '.join(map(sql_literal, VALIDATION_STATUSES))})) AS verdict"
    )
    written_rows = validated_table.read().selectExpr("verdict", "true AS is_row")
    counts = (
        union_all([written_rows, all_statuses])
        .groupBy("verdict")
        .agg(count("is_row").alias("row_count"))
    )
    return counts.selectExpr(
        f"{sql_literal(source.table)} AS source",
        "*",
        "try_divide(row_count, sum(row_count) OVER ()) AS share",
    )


def repeated_keys(source: Source, raw: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and conflicting columns."""
    valid_rows = raw.filter(
        has_text(col(source.id_column)) & col("snapshot_date").isNotNull()
    )
    # Duplicate keys are rare, so compare only their rows. Materializing the keys gives Spark their size, so
    # it can broadcast them if they are small, or otherwise split skewed partitions in the join.
    duplicate_keys = materialize(
        valid_rows.groupBy(*source.key).count().filter("count > 1").drop("count"),
        "repeated-keys",
    )
    duplicate_rows = valid_rows.join(duplicate_keys, list(source.key), "left_semi")
    variants = duplicate_rows.groupBy(*map(quote_identifier, raw.columns)).agg(
        count("*").alias("_copies")
    )

    def conflicting_column_sql(name: str) -> str:
        column = quote_identifier(name)
        return f"IF(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)), {sql_literal(name)}, NULL)"

    conflicts_sql = ", ".join(
        conflicting_column_sql(name) for name in raw.columns if name not in source.key
    )
    key_stats = variants.groupBy(*source.key).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("variants"),
        expr(f"concat_ws(',', {conflicts_sql}) AS differing_columns"),
    )
    return key_stats.withColumnRenamed(source.id_column, "key_id").selectExpr(
        f"{sql_literal(source.table)} AS source", "*"
    )


def count_cleaning_outcomes(
    source: Source, raw: DataFrame, rules: Mapping[str, NumberRule]
) -> DataFrame:
    """Count silver cleaning outcomes per column and date, including kept values that were ``stripped`` first."""
    typed = conform_to_schema(raw, silver_types(source))
    parsed = typed.withColumns(
        {f"{name}_read": rule.read(col(name)) for name, rule in rules.items()}
    )

    def classify_value(name: str, rule: NumberRule) -> Column:
        raw_value = col(name)
        parsed_value = col(f"{name}_read")
        outcome = (
            when(raw_value.isNull(), "missing")
            .when(parsed_value.isNull(), "unreadable")
            .when(rule.check(parsed_value).isNull(), "out_of_range")
            .otherwise("kept")
        )
        return struct(
            lit(name).alias("column_name"),
            outcome.alias("outcome"),
            (rule.strip(raw_value) != raw_value if rule.strip else lit(False)).alias(
                "was_stripped"
            ),
        )

    outcomes = parsed.select(
        "snapshot_date",
        inline(array(*(classify_value(name, rule) for name, rule in rules.items()))),
    )
    return outcomes.groupBy("column_name", "snapshot_date").agg(
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in CLEANING_OUTCOMES
        ),
        expr("count_if(outcome = 'kept' AND was_stripped) AS stripped"),
    )


def compute_correction_lags(source_name: str, corrections: DataFrame) -> DataFrame:
    """Summarize the lag in days between snapshots and their corrections, per snapshot month.

    Exact percentiles are computed from a histogram of whole days, which avoids collecting each group's lags.
    """
    lags = corrections.filter("snapshot_date IS NOT NULL").select(
        "correction_id",
        trunc("snapshot_date", "month").alias("snapshot_month"),
        datediff(utc_date("received_at"), "snapshot_date").alias("lag"),
    )
    month_window = Window.partitionBy("snapshot_month")
    histogram = lags.distinct().groupBy("snapshot_month", "lag").count()
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(month_window.orderBy("lag")),
            "total": F.sum("count").over(month_window),
        }
    )
    monthly_stats = cumulative_counts.groupBy("snapshot_month").agg(
        expr("sum(count) AS corrections"),
        expr("sum(IF(lag > 30, count, 0)) AS over_30_days"),
        expr("min(IF(100 * at_or_below >= 50 * total, lag, NULL)) AS median_lag"),
        expr("min(IF(100 * at_or_below >= 95 * total, lag, NULL)) AS p95_lag"),
        expr("max(lag) AS max_lag"),
    )
    return monthly_stats.selectExpr(f"{sql_literal(source_name)} AS source", "*")
