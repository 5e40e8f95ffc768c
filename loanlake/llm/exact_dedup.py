"""Exact deduplication in three stages, so that no single task has to process a whole duplicate group.

1. Deduplicate each batch locally, before any shuffle.
2. Salt the remaining rows by input partition, and deduplicate within each digest and salt.
3. Deduplicate across salts, with at most one row per salt and text.

The digest is only used to route rows. Every stage compares full texts, so hash collisions cause no false matches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    lit,
    posexplode,
    row_number,
    size,
    spark_partition_id,
    when,
)

from loanlake.llm.documents import MAX_DOC_ID, slice_batch, to_utf8_bytes
from loanlake.workspace import materialize, scratch_tables

NUM_SALTS = 1024
LOCAL_BYTES = 2**24

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES = re.compile(b"  +")


def sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_exact_duplicates(
    docs: DataFrame,
    num_salts: int = NUM_SALTS,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per group is kept, even if rows are repeated: the one with the smallest id, nulls last.
    Other columns are not read. Empty input produces empty output.
    """
    batch_groups = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_deduplicate_batches, digest=digest),
        "digest binary, content binary, members array<long>",
    )
    with scratch_tables(docs.sparkSession, "copies") as scratch:
        salted_groups = scratch.store(
            _deduplicate_within_salts(batch_groups, num_salts)
        )
        global_groups = _deduplicate_across_salts(
            salted_groups.filter("content IS NOT NULL")
        )
        df = salted_groups.drop("content").join(
            global_groups, ["digest", "salt", "rival"]
        )
        df = df.select("*", posexplode("members").alias("position", "doc_id"))
        is_kept = col("wins_overall") & col("wins_salt") & (col("position") == 0)
        return materialize(
            df.select(
                "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
            ),
            "copies",
        )


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], digest: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct texts with sorted ids. Texts are compressed for the shuffle, which preserves equality."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        for rows in slice_batch(batch, "text", LOCAL_BYTES):
            rows, groups = rows.sort_by("doc_id"), {}
            for doc_id, content in zip(
                rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"])
            ):
                groups.setdefault(
                    _REPEATED_SPACES.sub(b" ", content.translate(_WHITESPACE_TO_SPACE)),
                    [],
                ).append(doc_id)
            yield pa.record_batch(
                {
                    "digest": pa.array(map(digest, groups), pa.binary()),
                    "content": pa.array(map(compress, groups), pa.binary()),
                    "members": pa.array(groups.values(), pa.list_(pa.int64())),
                }
            )


def _deduplicate_within_salts(batch_groups: DataFrame, num_salts: int) -> DataFrame:
    """Keep ``content`` only on the first row per salt and text. ``rival`` ranks distinct texts whose digests collide."""
    min_doc_id = col("members")[0]
    # Salt by partition id: a retried task may batch its rows differently, but they must get the same salt.
    salted_df = batch_groups.withColumn(
        "salt", spark_partition_id() % num_salts
    ).repartition("digest", "salt")
    text_window = Window.partitionBy("digest", "salt", "content").orderBy(
        min_doc_id.asc_nulls_last()
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = salted_df.withColumns(
        {
            "rival": dense_rank().over(
                Window.partitionBy("digest", "salt").orderBy("content")
            ),
            "wins_salt": row_number().over(text_window) == 1,
            "copies": F.sum(size("members")).over(unbounded_window),
        }
    )
    return ranked_df.withColumn("content", when(col("wins_salt"), col("content")))


def _deduplicate_across_salts(candidates: DataFrame) -> DataFrame:
    candidates = candidates.select(
        "digest",
        "salt",
        "rival",
        "content",
        "copies",
        col("members")[0].alias("winner"),
    )
    text_window = Window.partitionBy("digest", "content").orderBy(
        coalesce("winner", lit(MAX_DOC_ID)), "salt"
    )
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return candidates.select(
        "digest",
        "salt",
        "rival",
        F.min("winner").over(unbounded_window).alias("keep_id"),
        F.sum("copies").over(unbounded_window).alias("group_size"),
        (row_number().over(text_window) == 1).alias("wins_overall"),
    )
