"""Upload queries over the ``branch_uploads`` table in a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.months import DEFAULT_CALENDAR
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import with_feature_arrays
from loanlake.plans.silver import silver_types
from loanlake.plans.training import read_training_set
from loanlake.sources.catalog import (
    BRANCH_UPLOADS,
    CLICKSTREAM,
    FEATURE_PREFIX,
    LOANS,
    Source,
    read_table,
)
from loanlake.uploads.flow import build_from_uploads
from loanlake.uploads.landing import UploadLanding
from loanlake.uploads.records import get_latest_file_lines, good_records
from loanlake.uploads.schema import unpivot_clickstream, conform_records, infer_types

# Clickstream features in the widest file layout used by branches.
BRANCH_FEATURES = tuple(f"{FEATURE_PREFIX}{number}" for number in range(1, 23))


def _read_current_records(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    uploads = read_table(spark, data_dir, BRANCH_UPLOADS).filter(
        col("feed") == source.name
    )
    return good_records(get_latest_file_lines(uploads))


def csv_upload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records from current files, quarantine their malformed lines, and summarize every file."""
    landing = UploadLanding(Datamart.scratch(spark))
    landing.land(read_table(spark, data_dir, BRANCH_UPLOADS))
    return landing.files()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each current file, showing where dirty values force a fallback to string."""
    return infer_types(
        get_latest_file_lines(read_table(spark, data_dir, BRANCH_UPLOADS))
    )


def csv_loans_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid records from current loan files to the loan schema. Unparseable values become null."""
    return conform_records(
        _read_current_records(spark, data_dir, LOANS), silver_types(LOANS)
    )


def csv_clickstream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all current clickstream files into a long-format history, even if their feature columns differ."""
    history = unpivot_clickstream(_read_current_records(spark, data_dir, CLICKSTREAM))
    return Datamart.scratch(spark).replace("uploads/clickstream_history", history)


def uploads_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from the uploaded files alone, persisting every layer."""
    mart = Datamart.scratch(spark)
    build_from_uploads(
        mart,
        read_table(spark, data_dir, BRANCH_UPLOADS),
        DEFAULT_CALENDAR,
        BRANCH_FEATURES,
    )
    return with_feature_arrays(read_training_set(mart))
