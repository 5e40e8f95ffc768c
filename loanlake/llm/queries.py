"""Queries that run each operator with production settings on a directory's ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from loanlake.llm import bpe, mixing, quality_classifier, quality_rules, sharding
from loanlake.llm.documents import in_fold, text
from loanlake.llm.exact_dedup import find_exact_duplicates
from loanlake.llm.language_model import score_documents
from loanlake.llm.licenses import distinct_labels, scan_licenses
from loanlake.llm.line_dedup import drop_repeated_lines
from loanlake.llm.simhash import find_near_copies
from loanlake.llm.substring_dedup import drop_repeated_passages
from loanlake.sources.catalog import read_table
from loanlake.workspace import materialize

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 24
# Per-row storage overhead, in addition to the text.
ROW_BYTES = 8


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    df = find_exact_duplicates(_read_documents(spark, data_dir))
    return df.select(
        "doc_id", "keep_id", "group_size", "kept", _hex("digest").alias("text_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Pitman-Yor model trained on the corpus with 10% held out."""
    held_out = in_fold(0, 10)
    df = score_documents(_read_documents(spark, data_dir), train=~held_out).withColumn(
        "held_out", held_out
    )
    return df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    docs = _read_documents(spark, data_dir).select("doc_id", "lang", "text")
    stats = materialize(
        quality_rules.compute_text_stats(docs).drop("text"), "text-counts"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        stats, read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    df = quality_rules.apply_cutoffs(stats, cutoffs)
    return df.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the positions of those runs."""
    df = drop_repeated_lines(_read_documents(spark, data_dir))
    return df.select("doc_id", "text", "n_removed_lines", "removed_runs")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return bpe.encode(docs, bpe.get_tokenizer_path(TOKENIZER), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle into 24 shards balanced by row count."""
    docs = _read_documents(spark, data_dir).withColumns(
        {
            "size": octet_length(text()).cast("long") + ROW_BYTES,
            "text_crc32": crc32(text().cast("binary")),
        }
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    df = sharding.assign_shards(docs, NUM_SHARDS)
    return df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte passages from earlier documents, and hash the remaining bytes."""
    df = drop_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = octet_length(text()).cast("long")
    return df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, at Hamming distance <= 4."""
    df = find_near_copies(_read_documents(spark, data_dir))
    return df.select(
        "doc_id",
        lpad(_hex("fingerprint"), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its labelled neighbours, holding out a third of the labels."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(1, 3)
    model = quality_classifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of license names in each document, and the labels of licenses matched by name or notice."""
    df = scan_licenses(_read_documents(spark, data_dir).select("doc_id", "text"))
    name_matches = F.filter("license_matches", lambda match: ~match["is_notice"])
    return df.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        array_join(distinct_labels(name_matches), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _hex(column: str) -> Column:
    return lower(F.hex(column))
