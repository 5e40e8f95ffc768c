"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle neighbour search.

Two fingerprints within a Hamming radius share a variant within half that radius of each. Every fingerprint therefore
emits all such variants, the variants are shuffled, and colliding pairs are deduplicated, verified and linked.

There are 2,081 variants at radius 4, too many to shuffle individually. Instead, one row represents all of a
fingerprint's variants with the same bit prefix, and the receiving task enumerates them. Oversized buckets, which are
common among near duplicates, are split using a longer prefix. No variant is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    row_number,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from loanlake.llm.documents import (
    MAX_DOC_ID,
    join_results_salted,
    document_key,
    slice_batch,
    tie_breaker,
    unique_column_name,
    to_utf8_bytes,
    add_columns_in_batches,
)
from loanlake.operators.columns import union_all
from loanlake.operators.components import connected_components
from loanlake.operators.skew import salted_join
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
BITS_PER_LEVEL = 4
VARIANTS_PER_GROUP = 4_000_000


def fingerprint(content: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lower-cased. A text shorter than a shingle is treated as one shingle, and one with no words returns 0.
    """
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8")[0]
    )


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``leads``, which flags each component's canonical document.

    Fingerprints that differ in at most ``max_distance`` bits are linked. The component id is the smallest ``doc_id``
    in the connected component, or null if all its ids are null. Null and empty texts have fingerprint 0 and are linked
    like any other. Duplicate rows get the same result. Existing columns with these names are overwritten; the rest
    are preserved.
    """
    return join_results_salted(
        docs, _cluster_near_duplicates(docs, shingle_words, max_distance)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, breaking ties deterministically."""
    canonical_keys = (
        _cluster_near_duplicates(docs, shingle_words, max_distance)
        .filter("leads")
        .select("key")
    )
    key_col = unique_column_name("document", docs)
    rank_col = unique_column_name("copy", docs)
    # Each task deduplicates a document's rows before the shuffle. A semi join would be pushed down below that step.
    dedup_window = Window.partitionBy(key_col).orderBy(tie_breaker(docs))
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys.toDF(key_col), key_col)
        .drop(key_col, rank_col)
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute the columns that ``find_near_copies`` adds, with one row per document ``key``."""

    def hash_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "text")
        ):
            yield chunk, [
                [
                    fingerprint(content, shingle_words)
                    for content in to_utf8_bytes(chunk["text"])
                ]
            ]

    with scratch_tables(docs.sparkSession, "simhash") as scratch:
        hashes = add_columns_in_batches(
            docs.select(document_key().alias("key"), "text"),
            "fingerprint long",
            hash_texts,
        )
        hashes = scratch.store(hashes.select("key", "fingerprint").distinct())
        nodes = scratch.store(
            hashes.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        components = connected_components(
            find_close_pairs(nodes.select("fingerprint"), max_distance, scratch)
        )
        nodes = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        nodes = scratch.store(
            nodes.withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_keys = nodes.groupBy("component").agg(F.min("first").alias("leader"))
        labelled_nodes = salted_join(
            nodes, canonical_keys, ["component"], spread_by=["fingerprint"]
        )
        clusters = salted_join(
            hashes, labelled_nodes, ["fingerprint"], spread_by=["key"]
        ).select(
            "key",
            "fingerprint",
            nullif(col("leader.doc"), lit(MAX_DOC_ID)).alias("component_id"),
            (col("key") == col("leader")).alias("leads"),
        )
        return materialize(clusters, "near-copies")


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    group_size: int = VARIANTS_PER_GROUP,
) -> DataFrame:
    """Return enough pairs ``(a, b)`` of distinct fingerprints within ``max_distance`` to connect all such pairs."""
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    max_flips = (max_distance + 1) // 2
    # ``variant`` has its prefix bit flips applied; up to ``flips_left`` more can be applied to the suffix.
    pending = fingerprints.withColumn("variant", col("fingerprint"))
    bucketed_dfs = []
    flips_left = max_flips - _hamming_distance("fingerprint", "variant")
    for suffix_bits in range(BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        masks = array(
            *(
                _mask_array_literal(
                    _bit_flip_masks(BITS_PER_LEVEL, n) << np.uint64(suffix_bits)
                )
                for n in range(max_flips + 1)
            )
        )
        df = pending.select(
            "fingerprint", "variant", explode(masks[flips_left]).alias("mask")
        )
        df = df.select(
            "fingerprint", col("variant").bitwiseXOR(col("mask")).alias("variant")
        )
        df = df.withColumn("lead", shiftrightunsigned("variant", suffix_bits))
        n_variants = array(
            *(
                lit(sum(comb(suffix_bits, k) for k in range(n + 1)))
                for n in range(max_flips + 1)
            )
        )[flips_left]
        oversized = (
            df.groupBy("lead")
            .agg(F.sum(n_variants).alias("variants"))
            .filter(col("variants") > group_size)
        )
        oversized = scratch.store(oversized.select("lead").filter(lit(suffix_bits > 0)))
        bucketed_dfs.append(
            df.join(oversized, "lead", "left_anti").withColumn(
                "open_bits", lit(suffix_bits)
            )
        )
        if oversized.isEmpty():
            break
        pending = df.join(oversized, "lead", "left_semi").drop("lead")

    def find_candidates(group: pa.Table) -> pa.Table:
        return _pair_colliding_fingerprints(group, max_flips)

    pairs = (
        union_all(bucketed_dfs)
        .groupBy("open_bits", "lead")
        .applyInArrow(find_candidates, "a long, b long")
    )
    return pairs.distinct().filter(_hamming_distance("a", "b") <= max_distance)


def _hamming_distance(a: str, b: str) -> Column:
    return bit_count(col(a).bitwiseXOR(col(b)))


def _mask_array_literal(masks: np.ndarray) -> Column:
    return array(*(lit(mask).cast("long") for mask in masks.view(np.int64).tolist()))


def _bit_flip_masks(n_bits: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` of the lowest ``n_bits`` bits."""
    bit_sets = (
        positions
        for count in range(max_flips + 1)
        for positions in combinations(range(n_bits), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in bit_sets],
        np.uint64,
    )


def _pair_colliding_fingerprints(group: pa.Table, max_flips: int) -> pa.Table:
    """Pair the fingerprints that share a variant with the fingerprint nearest to that variant.

    If two fingerprints are within range via this variant, both are also within range of the nearest one. A star
    graph therefore preserves connectivity without emitting all pairs.
    """
    hashes, partial_variants = (
        group[name].to_numpy().view(np.uint64) for name in ("fingerprint", "variant")
    )
    flips_left = max_flips - np.bitwise_count(hashes ^ partial_variants)
    variants, row_ids = [], []
    for count in np.unique(flips_left).tolist():
        rows = np.flatnonzero(flips_left == count).astype(np.int32)
        masks = _bit_flip_masks(group["open_bits"][0].as_py(), count)
        variants.append((partial_variants[rows, None] ^ masks).ravel())
        row_ids.append(rows.repeat(len(masks)))
    variants = np.concatenate(variants)
    row_ids = np.concatenate(row_ids)

    order = variants.argsort()
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    variants = variants[is_shared]
    row_ids = row_ids[order[is_shared]].astype(np.int64)
    _, starts, sizes = np.unique(variants, return_index=True, return_counts=True)
    distance_keys = (
        np.bitwise_count(hashes[row_ids] ^ variants).astype(np.int64) << 32 | row_ids
    )
    nearest_ids = (np.minimum.reduceat(distance_keys, starts) & 0xFFFFFFFF).repeat(
        sizes
    )
    pairs = np.unique((nearest_ids << 32 | row_ids)[nearest_ids != row_ids])
    a = hashes.view(np.int64)[pairs >> 32]
    b = hashes.view(np.int64)[pairs & 0xFFFFFFFF]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
