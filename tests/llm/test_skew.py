"""Test that joins spread hot keys (lines, passages, fingerprints, rows) across tasks and clean up scratch tables."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from loanlake.llm import documents, line_dedup, simhash, substring_dedup
from loanlake.operators.skew import HotKeys, salted_join
from loanlake.workspace import make_scratch_path
from tests.frames import list_data_files

NUM_ROWS = 1500


def get_partition_sizes(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (line_dedup, "repeated_runs"),
        (substring_dedup, "repeated_spans"),
        (simhash, "find_near_copies"),
    ],
)
def test_salted_join_distributes_hot_keys_across_tasks(
    spark, planned_as_if_large, monkeypatch, module, operator
):
    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs, rows_per_slot=50)
        sizes_per_join.append(get_partition_sizes(joined_df))
        return joined_df

    def list_scratch_tables():
        return {
            path.parent
            for path in list_data_files(
                Path(make_scratch_path(spark, "any").removeprefix("file:")).parent
            )
        }

    sizes_per_join = []
    tables_before = list_scratch_tables()
    monkeypatch.setattr(module, "salted_join", salted_join_spy)
    text = lit(
        "This one made-up line, of well over fifty bytes, is all that each of the documents says."
    )
    getattr(module, operator)(
        spark.range(0, NUM_ROWS, 1, 8).select(
            col("id").alias("doc_id"), text.alias("text")
        )
    )
    large_join_sizes = [sizes for sizes in sizes_per_join if sum(sizes) >= NUM_ROWS]
    assert large_join_sizes and all(
        max(sizes) < 0.4 * sum(sizes) for sizes in large_join_sizes
    )
    assert len(list_scratch_tables() - tables_before) <= 1 + (module is simhash)


def test_results_join_distributes_hot_document_key_across_tasks(
    spark, planned_as_if_large, monkeypatch
):
    monkeypatch.setattr(documents, "HotKeys", partial(HotKeys, rows_per_slot=50))
    docs = spark.range(0, NUM_ROWS, 1, 32).selectExpr(
        "bigint(NULL) AS doc_id", "IF(id < 0, '', 'not found') AS text"
    )
    results_df = (
        docs.select(documents.document_key().alias("key"))
        .distinct()
        .withColumn("found", lit(1))
    )
    sizes = get_partition_sizes(
        documents.join_results_salted(docs, results_df).filter("found <=> 1")
    )
    assert sum(sizes) == NUM_ROWS and max(sizes) < 0.4 * NUM_ROWS
