import random
from hashlib import sha256

import numpy as np
import pytest

from loanlake.llm import arrays, queries, substring_dedup
from loanlake.llm.substring_dedup import drop_repeated_passages
from tests.compare import records
from tests.frames import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    doc_id_sort_key,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)


def reference_substring_dedup(rows, length):
    """Return the removed spans and remaining bytes for each (doc_id, text), computed by brute force."""
    first_seen, expected = {}, {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        data = content(text)
        sort_key = doc_id_sort_key(doc_id)
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_seen.setdefault(data[start : start + length], sort_key) < sort_key:
                removed_mask[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected[doc_id, text] = (
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return expected


def generate_overlapping_texts(rng):
    """Generate (doc_id, text) rows that combine shared lines, substrings of earlier texts and random words."""
    lines = [generate_text(rng, rng.randint(3, 40)) for _ in range(12)]
    texts = [generate_text(rng, 30_000), "ab" * 200, "a" * 300]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        parts = [
            rng.choice(lines),
            source[start : start + rng.randint(30, 200)],
            generate_text(rng, rng.randint(1, 30)),
        ]
        texts.append(
            rng.choice(["\n", " ", ""]).join(rng.sample(parts, rng.randint(1, 3)))
        )
    texts += [
        texts[0][:70_000] + "x" + texts[0][70_000:],
        texts[5],
        "a" * 50,
        "a" * 49,
        "ba" * 30,
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "per_bucket"), [(50, 1_000_000), (13, 1_000_000), (20, 3000)]
)
def test_matches_brute_force_across_many_blocks(spark, monkeypatch, length, per_bucket):
    monkeypatch.setattr(substring_dedup, "RECORDS_PER_BUCKET", per_bucket)
    monkeypatch.setattr(substring_dedup, "SEED_BLOCK_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "SORT_BLOCK_BYTES", 3000)
    rows = generate_overlapping_texts(random.Random(length)) + EDGE_CASE_ROWS
    docs = with_conflicting_columns(
        documents(spark, rows), "kept_bytes", "removed_spans"
    )
    result = records(drop_repeated_passages(docs, length))
    expected = reference_substring_dedup(rows, length)
    assert len(result) == len(rows)
    for row in result:
        spans = [[span["start"], span["end"]] for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["doc_id"], row["text"]], row[
            "doc_id"
        ]
    assert sum(bool(row["removed_spans"]) for row in result) > 50
    assert_columns_preserved(result)


def test_matches_do_not_cross_document_boundaries(spark):
    passage = (
        generate_text(random.Random(1), 40)[:60].encode("ascii", "replace").decode()
    )
    docs = documents(
        spark, [(1, passage[:30]), (2, passage[30:]), (3, passage)]
    ).coalesce(1)
    assert [row["removed_spans"] for row in records(drop_repeated_passages(docs))] == [
        [],
        [],
        [],
    ]


def test_empty_table_returns_no_rows_and_preserves_session_config(spark):
    conf_before = spark.conf.getAll
    assert drop_repeated_passages(documents(spark, [])).count() == 0
    assert spark.conf.getAll == conf_before


def test_distinct_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(arrays, "pair_hash", lambda first, second: first % np.uint64(2))
    first, second = np.random.default_rng(0).integers(
        2**40, 2**40 + 5, (2, 200), np.uint64
    )
    distinct_first, distinct_second, inverse_indices = arrays.distinct_pairs(
        first, second
    )
    assert len(distinct_first) == len(set(zip(first, second)))
    assert (distinct_first[inverse_indices] == first).all() and (
        distinct_second[inverse_indices] == second
    ).all()


def test_query_matches_brute_force(spark, corpus_dir):
    expected = []
    for (doc_id, text), (spans, kept_bytes) in reference_substring_dedup(
        read_stored_texts(corpus_dir), 50
    ).items():
        size = len(content(text))
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
