import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from loanlake.workspace import materialize, run_concurrently
from tests.compare import assert_tables_equal, records
from tests.frames import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "This line closes many of the texts."


def write_tables(spark, folder, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    stage_columns = (
        "score",
        "predicted",
        "removed_runs",
        "fingerprint",
        "leads",
        "copies",
        "decoded",
    )
    docs = with_conflicting_columns(docs, *stage_columns)
    docs.write.parquet(str(folder / "documents.parquet"))
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = {n: generate_text(rng, 20_000 if n == 0 else 200) for n in range(60)}
    rows = [
        (n, f"{text}\n{FOOTER}", "en", "ab"[n % 2]) for n, text in clean_texts.items()
    ]
    rows += [
        (n, generate_text(rng, 80).replace(" ", "$$$ "), "en", "a")
        for n in range(100, 130)
    ]
    rows += [(200, clean_texts[7].replace(" ", "  "), "en", "a"), *EDGE_CASE_ROWS]
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 120)]
    docs = write_tables(spark, tmp_path, rows, labels)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert name == "bpe_encoding" or result.dtypes == docs.dtypes
        docs, outputs[name] = result, records(result)
        assert_columns_preserved(outputs[name])
    id_counts = {
        name: Counter(row["doc_id"] for row in result)
        for name, result in outputs.items()
    }

    assert set(id_counts["quality_classifier"]) & set(range(201)) == {*clean_texts, 200}
    assert id_counts["line_dedup"] == id_counts["quality_classifier"]
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if FOOTER in (row["text"] or "")
    ] == [0]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs["line_dedup"]
        if row["text"]
    )
    assert set(id_counts["simhash_near_dedup"]) & set(range(201)) == set(clean_texts)
    assert id_counts["simhash_near_dedup"][9006] <= 1
    assert (
        set(id_counts["source_mixing"]) <= set(id_counts["simhash_near_dedup"])
        and max(id_counts["source_mixing"].values()) > 1
    )
    assert id_counts["bpe_encoding"] == id_counts["source_mixing"]
    assert {row["decoded"] for row in outputs["bpe_encoding"]} == {"mine"}
    assert_tables_equal(corpus_pipeline.run(spark, str(tmp_path)), docs)
    assert all(
        row["n_tokens"] >= 200
        for row in outputs["bpe_encoding"]
        if row["doc_id"] in clean_texts
    )


def test_each_stage_handles_all_edge_case_rows(spark, tmp_path):
    docs = write_tables(spark, tmp_path, EDGE_CASE_ROWS, [])
    results = run_concurrently(
        spark,
        lambda stage: records(stage[1](spark, docs, str(tmp_path))),
        corpus_pipeline.STAGES,
    )
    filtered, line_deduped, near_deduped, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )
    assert (
        filtered == line_deduped == encoded == Counter(row[0] for row in EDGE_CASE_ROWS)
    )
    assert filtered - near_deduped == {9002: 1, 9003: 1, 9006: 1}
    assert mixed and set(mixed) <= set(filtered)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and {"doc_id", "token_ids", "n_tokens"} <= set(
        result.columns
    )
