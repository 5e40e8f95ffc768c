"""Training sets: features joined to labels."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    lit,
    row_number,
    struct,
    to_json,
)

from loanlake.functions.encodings import LOAN_KINDS, AgeBands, loan_type_column
from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.functions.quoting import quote_identifier
from loanlake.months import Calendar
from loanlake.operators.columns import select_columns, union_all
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import (
    ATTRIBUTE_COLUMNS,
    FINANCIAL_COLUMNS,
    ROW_IDS,
    clickstream_feature_columns,
)
from loanlake.plans.release import ReleaseGate

log = logging.getLogger(__name__)


def join_labels(
    features: DataFrame, labels: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Join features to labels on loan, customer and snapshot date. Labels with a null join key are dropped.

    Both sides share a date, so ``dpd`` leaks the label. Models should use ``join_origination_labels``.
    """
    # Only rows at the label's month on book can match, so filter before the join to shuffle less data.
    joined_df = features.filter(definition.observed()).join(labels, list(ROW_IDS))
    return select_columns(joined_df, [*features.columns, "label", "label_def"])


def select_origination_columns(
    originations_df: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Select the ids, dates, label and non-repayment features from labelled rows at origination (month 0)."""
    feature_columns = [
        "tenure",
        "loan_amt",
        *clickstream_feature_columns(originations_df),
        *ATTRIBUTE_COLUMNS,
        *FINANCIAL_COLUMNS,
        *map(loan_type_column, LOAN_KINDS),
        *AgeBands().columns,
    ]
    date_exprs = [
        "snapshot_date AS feature_date",
        f"add_months(snapshot_date, {definition.mob}) AS label_date",
    ]
    return originations_df.selectExpr(
        "loan_id",
        "customer_id",
        *date_exprs,
        *map(quote_identifier, feature_columns),
        "label",
        "label_def",
    )


def join_origination_labels(
    features: DataFrame, labels: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Join each label to the features available at loan origination.

    Loans are excluded if their origination row is missing or their customer has changed since origination.
    """
    backdated_labels = labels.withColumn(
        "snapshot_date", add_months("snapshot_date", -definition.mob)
    )
    return select_origination_columns(
        features.filter("mob = 0").join(backdated_labels, list(ROW_IDS)), definition
    )


def read_training_set(
    mart: Datamart,
    definition: LabelDefinition = DEFAULT_LABEL,
    months: Calendar | None = None,
) -> DataFrame:
    """Join the published features and labels for one label definition, optionally limited to the given months."""
    return join_labels(*ReleaseGate(mart, definition).read(months), definition)


def sample_training_set(
    mart: Datamart, num_rows: int, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Return a small training sample. Labels are selected first so only the matching feature partitions are read."""
    labels = mart.read_labels(definition).dropna(subset=list(ROW_IDS))
    published_months = ReleaseGate(mart).published()
    sampled_labels = (
        (
            labels
            if published_months is None
            else labels.filter(published_months.contains())
        )
        .limit(num_rows)
        .collect()
    )
    features = mart.features().read({label.snapshot_date for label in sampled_labels})
    return join_labels(
        features, mart.spark.createDataFrame(sampled_labels, labels.schema), definition
    )


def read_origination_set(
    mart: Datamart, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Join the published labels for one definition to the published origination features."""
    return join_origination_labels(*ReleaseGate(mart, definition).read(), definition)


def preview(tables: Mapping[str, tuple[DataFrame, int]]) -> DataFrame:
    """Return the first rows of each table in key order, with each row serialized as a JSON object."""
    return union_all(
        _first_rows(table_name, df, num_rows)
        for table_name, (df, num_rows) in tables.items()
    )


def _first_rows(table_name: str, df: DataFrame, num_rows: int) -> DataFrame:
    sort_keys = [asc_nulls_last(column) for column in ROW_IDS if column in df.columns]
    # Apply the limit first so the unpartitioned window only processes a few rows.
    return (
        df.orderBy(*sort_keys)
        .limit(num_rows)
        .select(
            lit(table_name).alias("table_name"),
            row_number().over(Window.orderBy(*sort_keys)).alias("row_no"),
            (
                col("loan_id")
                if "loan_id" in df.columns
                else lit(None).cast("string").alias("loan_id")
            ),
            "customer_id",
            "snapshot_date",
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
        )
    )


def log_sample(table_name: str, sample_df: DataFrame) -> None:
    """Log sampled rows from a table for a manual spot check after a run."""
    for row in sample_df.collect():
        log.info("%s sample: %s", table_name, row.asDict())


def log_training_set(
    mart: Datamart, definition: LabelDefinition = DEFAULT_LABEL
) -> None:
    """Log the stored training set's row count and five sample rows."""
    log.info("training_set: %d rows", read_training_set(mart, definition).count())
    log_sample("training_set", sample_training_set(mart, 5, definition))
