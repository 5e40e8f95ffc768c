"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from loanlake.llm import bpe, mixing, quality_classifier
from loanlake.llm.documents import apply_preserving_columns, unique_column_name
from loanlake.llm.line_dedup import drop_repeated_lines
from loanlake.llm.queries import SOURCE_WEIGHTS, TOKENIZER
from loanlake.llm.simhash import drop_near_duplicates
from loanlake.sources.catalog import read_table
from loanlake.workspace import materialize, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the nearest-neighbour classifier predicts are high quality, or all if there are no labels."""
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: quality_classifier.score(df, model).filter("predicted = 1")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and recompute ``n_chars``. No document is dropped."""
    deduplicated = apply_preserving_columns(docs, drop_repeated_lines)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents emptied by the previous stage form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and a hash of the decoded text for round-trip validation.

    Existing ``token_ids``, ``n_tokens`` and ``decoded_sha256`` columns are overwritten; all others are preserved.
    """
    temp_column = unique_column_name("own_decoded", docs)
    encoded = bpe.encode(
        docs.withColumnRenamed("decoded", temp_column),
        bpe.get_tokenizer_path(TOKENIZER),
        round_trip=True,
    )
    encoded = encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )
    return encoded.withColumnRenamed(temp_column, "decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *preprocessing_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with scratch_tables(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            previous, docs = docs, scratch.store(stage(spark, docs, data_dir))
            scratch.release(previous)
        return materialize(last_stage(spark, docs, data_dir), last_name)
