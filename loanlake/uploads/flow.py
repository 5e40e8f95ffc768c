"""Load uploads as the four sources of the feature and label stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import Calendar
from loanlake.plans.bronze import land
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.silver import publish_silver, silver_types
from loanlake.sources.catalog import CLICKSTREAM, SOURCES, Source
from loanlake.uploads.landing import UploadLanding
from loanlake.uploads.schema import conform_records
from loanlake.workspace import run_concurrently


def source_rows(
    records: DataFrame, source: Source, features: Sequence[str]
) -> DataFrame:
    """Conform the records in the source's feed to its schema, adding ``features`` for the clickstream."""
    column_types = silver_types(source) | (
        dict.fromkeys(features, "float") if source is CLICKSTREAM else {}
    )
    return conform_records(
        records.filter(col("feed") == source.name), column_types
    ).select(*column_types)


def build_from_uploads(
    mart: Datamart,
    uploads: DataFrame,
    calendar: Calendar,
    features: Sequence[str],
    definition: LabelDefinition = DEFAULT_LABEL,
) -> None:
    """Ingest the files, quarantine malformed lines, and build all ten tables from the valid records."""
    landing = UploadLanding(mart)
    landing.land(uploads)
    records = landing.records.read()

    def load_source(source: Source) -> None:
        land(mart, source, source_rows(records, source, features), calendar)
        publish_silver(mart, source, calendar)

    run_concurrently(mart.spark, load_source, SOURCES)
    publish_features(mart, calendar)
    publish_labels(mart, calendar, definition)
