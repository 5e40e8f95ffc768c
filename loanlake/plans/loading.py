"""Stage a directory of raw tables as the CSV files or datamart tables that jobs take as input."""

from __future__ import annotations

from collections.abc import Sequence

from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.plans.gold import publish_features, publish_labels
from loanlake.plans.silver import write_silver
from loanlake.sources.catalog import SOURCES, Source
from loanlake.sources.csv import CsvSource
from loanlake.workspace import run_concurrently, make_scratch_path


def export_sources(
    book: LoanBook, sources: Sequence[Source] = SOURCES
) -> list[CsvSource]:
    """Export raw tables as compressed CSV files, the input format of the layer jobs."""
    export_dir = make_scratch_path(book.spark, "sources")

    def export(source: Source) -> CsvSource:
        return CsvSource.export(
            source, book.raw(source), f"{export_dir}/{source.table}", compressed=True
        )

    return run_concurrently(book.spark, export, sources)


def export_files(book: LoanBook) -> list[CsvSource]:
    """Export raw tables and return them as the CLI receives them: CSV paths with no declared schema."""
    return [
        CsvSource(csv_source.source, csv_source.path)
        for csv_source in export_sources(book)
    ]


def store_silver(book: LoanBook, sources: Sequence[Source] = SOURCES) -> Datamart:
    """Create a scratch datamart with the silver tables of ``sources``, for jobs that read from silver."""
    mart = Datamart.scratch(book.spark)
    run_concurrently(
        book.spark,
        lambda source: write_silver(mart, source, book.raw(source), book.calendar),
        sources,
    )
    return mart


def store_gold(book: LoanBook) -> Datamart:
    """Create a scratch datamart with all silver tables, the feature store and the standard labels."""
    mart = store_silver(book)
    run_concurrently(
        book.spark,
        lambda publish: publish(mart, book.calendar),
        [publish_features, publish_labels],
    )
    return mart
