import random
import re
from itertools import combinations

import pytest
import xxhash

from loanlake.llm import queries
from loanlake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_copies,
)
from loanlake.workspace import scratch_tables
from tests.compare import records
from tests.frames import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    doc_id_sort_key,
    make_skewed_documents,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)
from tests.test_plans import get_final_plan

MASK = 2**64 - 1


def reference_fingerprint(text):
    words = content(text).lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate chains of near-duplicate texts, each differing from the previous one by a small edit."""
    rng = random.Random(9)
    texts = [generate_text(random.Random(1), 20_000)]
    for _ in range(8):
        words = generate_text(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [texts[1].replace("an", "AN"), "two words", "Two\twords"]
    return [*zip(rng.sample(range(500), len(texts)), texts), *EDGE_CASE_ROWS]


def test_components_match_brute_force(spark, rows):
    result = records(
        find_near_copies(
            with_conflicting_columns(documents(spark, rows), "fingerprint")
        )
    )
    fingerprints = {row[:2]: reference_fingerprint(row[1]) for row in rows}
    component_by_node = components(
        fingerprints.values(), find_pairs_within_distance(set(fingerprints.values()), 4)
    )
    assert len(result) == len(rows) and max(map(len, component_by_node.values())) > 3
    for row in result:
        fingerprint = fingerprints[row["doc_id"], row["text"]]
        reachable_ids = [
            doc_id
            for (doc_id, _), other in fingerprints.items()
            if other in component_by_node[fingerprint]
        ]
        assert (row["fingerprint"] & MASK, row["component_id"]) == (
            fingerprint,
            min(reachable_ids, key=doc_id_sort_key),
        )
    assert_columns_preserved(result)

    deduped_rows = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(deduped_rows) == len(set(component_by_node.values()))
    assert {row["doc_id"] for row in deduped_rows} == {
        row["component_id"] for row in result
    }
    assert_columns_preserved(deduped_rows)


@pytest.mark.parametrize(
    ("distance", "group_size"), [(4, 30_000), (3, 10**6), (0, 10**6)]
)
def test_splitting_oversized_groups_preserves_connected_components(
    spark, distance, group_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
            fingerprints.add(value - 2**63)
    with scratch_tables(spark, "test") as scratch:
        fingerprints_df = frame(
            spark, "fingerprint long", [(value,) for value in fingerprints]
        )
        pairs = collect_sorted_rows(
            find_close_pairs(fingerprints_df, distance, scratch, group_size)
        )
    assert set(pairs) <= set(find_pairs_within_distance(sorted(fingerprints), distance))
    assert components(fingerprints, pairs) == components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_hot_key_dedup_prunes_rows_before_shuffle_and_is_order_independent(spark):
    docs = make_skewed_documents(spark, 300)
    deduped_df = drop_near_duplicates(docs)
    assert re.search(
        r"WindowGroupLimit.*Partial\n.*Sort.*\n(.*(Project|Filter).*\n)+.*Range",
        get_final_plan(deduped_df),
    )
    assert deduped_df.columns == docs.columns
    (retained_row,) = collect_sorted_rows(deduped_df.filter("doc_id IS NULL"))
    assert collect_sorted_rows(
        drop_near_duplicates(docs.orderBy("source", ascending=False)).filter(
            "doc_id IS NULL"
        )
    ) == [retained_row]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_stored_texts(corpus_dir)
    }
    component_by_node = components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", min(component_by_node[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
