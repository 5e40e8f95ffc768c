"""Default rates by borrower segment and by default definition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    lit,
    try_divide,
)

from loanlake.functions.encodings import AgeBands, split_loan_types
from loanlake.functions.labels import LabelDefinition

SEGMENTS = ("label_month", "age_band", "occupation")


def default_rates_by_segment(training_set: DataFrame) -> DataFrame:
    """Compute default rates by label month, age band and occupation, marking subtotals with ``(all)``."""
    segmented_df = training_set.withColumns(
        {
            "label_month": date_format("snapshot_date", "yyyy-MM"),
            "age_band": AgeBands().band(col("age")),
            "occupation": coalesce("occupation", lit("(none)")),
        }
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    segment_totals = segmented_df.groupBy(*SEGMENTS).agg(
        expr("count(*) AS loans"),
        expr("sum(label) AS defaults"),
        expr("sum(IF(label = 1, double(balance), 0)) AS defaulted_balance"),
    )
    cube = segment_totals.cube(*SEGMENTS).agg(
        expr("sum(loans) AS loans"),
        expr("sum(defaults) AS defaults"),
        expr("sum(defaults) / sum(loans) AS default_rate"),
        expr("sum(defaulted_balance) AS defaulted_balance"),
    )
    return cube.filter("loans > 0").fillna("(all)", subset=list(SEGMENTS))


def default_rates_by_loan_type(training_set: DataFrame) -> DataFrame:
    """Compute default rates by the borrower's other loan types, with their ``lift`` over the overall rate."""
    agg_exprs = [F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults")]
    by_type_list = training_set.filter("type_of_loan IS NOT NULL").groupBy(
        "type_of_loan"
    )
    type_list_totals = by_type_list.agg(
        count("*").alias("loans"), F.sum("label").alias("defaults")
    )
    overall_rate = type_list_totals.agg(
        try_divide(F.sum("defaults"), F.sum("loans"))
    ).scalar()
    loan_types = array_distinct(
        array_remove(split_loan_types(col("type_of_loan"), trim=True), "")
    )
    loan_type_totals = (
        type_list_totals.withColumn("loan_type", explode(loan_types))
        .groupBy("loan_type")
        .agg(*agg_exprs)
    )
    rates_df = loan_type_totals.withColumn(
        "default_rate", col("defaults") / col("loans")
    )
    return rates_df.withColumn("lift", try_divide("default_rate", overall_rate))


def default_rates_by_definition(
    loans: DataFrame, thresholds: Sequence[int], mobs: Sequence[int]
) -> DataFrame:
    """Compute label counts, default counts and default rates for each DPD threshold and month on book."""
    definitions = [LabelDefinition(dpd, mob) for dpd in thresholds for mob in mobs]
    definitions_df = loans.sparkSession.createDataFrame(
        [
            (definition.dpd, definition.mob, definition.name)
            for definition in definitions
        ],
        "dpd_threshold int, mob int, label_def string",
    )
    histogram = loans.filter(col("mob").isin(list(mobs))).groupBy("mob", "dpd").count()
    counts = (
        definitions_df.join(histogram, "mob", "left")
        .groupBy(*definitions_df.columns)
        .agg(
            expr("coalesce(sum(count), 0) AS labelled"),
            expr("sum(IF(dpd >= dpd_threshold, count, 0)) AS defaults"),
        )
    )
    return counts.withColumn("default_rate", try_divide("defaults", "labelled"))
