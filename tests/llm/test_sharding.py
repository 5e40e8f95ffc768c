import math
import struct
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id
from xxhash import xxh64_intdigest

from loanlake.llm import queries, sharding
from loanlake.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.compare import assert_tables_equal, records
from tests.frames import column
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    doc_id_sort_key,
    make_skewed_documents,
    with_conflicting_columns,
)

ROWS = (
    [(7 * n, "same text") for n in range(500)]
    + [(1, "long " * 100_000)]
    + EDGE_CASE_ROWS
)


def reference_position(index, total, seed):
    """Compute the shuffled position without Spark, as a data loader would.

    Spark seeds the hash of each argument with the hash of the previous argument.
    """
    height = math.isqrt(total - 1) + 1
    width = math.ceil(total / height)
    while True:
        left, right = divmod(index, width)
        for round_index in range(8):
            digest = 42
            for argument in (
                struct.pack("<q", seed),
                struct.pack("<i", round_index),
                struct.pack("<q", right),
            ):
                digest = xxh64_intdigest(argument, digest)
            left, right = right, (left + digest - (digest >> 63 << 64)) % (
                width if round_index % 2 else height
            )
        if (index := left * width + right) < total:
            return index


def test_shard_and_slot_can_be_computed_without_spark(spark):
    for row in records(
        assign_shards(
            documents(spark, [(3 * n, "text") for n in range(407)]), 6, seed=9
        )
    ):
        assert (row["slot"], row["shard"]) == divmod(
            reference_position(row["doc_id"] // 3, 407, 9), 6
        )


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 100, 1025])
def test_positions_are_a_permutation(spark, total):
    positions = column(
        spark.range(total).select(shuffled_position(col("id"), total).alias("at")), "at"
    )
    assert sorted(positions) == list(range(total))


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "slot", "row_number")
    sharded_df = assign_shards(docs, 24)
    result = sorted(records(sharded_df), key=lambda row: row["row_number"])
    assert [row["row_number"] for row in result] == list(range(len(ROWS)))
    assert [row["doc_id"] for row in result] == sorted(
        (row[0] for row in ROWS), key=doc_id_sort_key
    )
    positions = [24 * row["slot"] + row["shard"] for row in result]
    assert sorted(positions) == list(range(len(ROWS)))
    assert abs(np.corrcoef(positions, range(len(ROWS)))[0, 1]) < 0.15
    assert_columns_preserved(result)
    assert_tables_equal(assign_shards(docs.repartition(5), 24), sharded_df)
    reseeded_shards = column(
        assign_shards(docs, 24, seed=1).orderBy("row_number"), "shard"
    )
    assert (
        sum(shard == row["shard"] for shard, row in zip(reseeded_shards, result)) < 50
    )
    assert assign_shards(docs.limit(0), 24).count() == 0


def test_hot_key_row_numbering_is_distributed_and_order_independent(
    spark, planned_as_if_large
):
    docs = with_conflicting_columns(
        make_skewed_documents(spark, 3000), "turn", "copies"
    )
    sharded_df = assign_shards(docs, 24)
    result = records(sharded_df.withColumn("task", spark_partition_id()))
    assert sorted(24 * row["slot"] + row["shard"] for row in result) == list(
        range(3000)
    )
    assert max(Counter(row["task"] for row in result).values()) < 1000
    scratch_files = [
        urlparse(path).path
        for path in sharded_df.inputFiles()
        if "repeated-rows" in path
    ]
    assert max(pq.read_metadata(path).num_rows for path in scratch_files) < 1000
    assert {(row["turn"], row["copies"]) for row in result} == {("mine", "mine")}
    assert_tables_equal(
        sharded_df.select("doc_id", "text", "source"),
        docs.select("doc_id", "text", "source"),
    )
    assert_tables_equal(assign_shards(docs.orderBy(desc("source")), 24), sharded_df)


def test_duplicates_beyond_broadcast_limit_get_unique_row_numbers(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUSIEST_DOCUMENTS", 1)
    ids = [1, 2, 2, 3, 3, 3, 4, 4, 5]
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "text") for doc_id in ids]), 2
    )
    assert sorted(
        (row["row_number"], row["doc_id"]) for row in records(sharded_df)
    ) == list(enumerate(ids))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(range(shard, len(ROWS), 3))))


def test_query_reports_sizes_and_checksums(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    result = records(queries.shard_assignment(spark, str(tmp_path)))
    expected = Counter(
        (row[0], len(content(row[1])) + 8, zlib.crc32(content(row[1])))
        for row in EDGE_CASE_ROWS
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in result)
        == expected
    )
