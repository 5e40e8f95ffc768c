import random
import re
from collections import Counter, defaultdict

import pytest

from loanlake.llm import queries
from loanlake.llm.exact_dedup import find_exact_duplicates, sha256
from loanlake.sql_definitions import load_sql
from tests.compare import assert_tables_equal, connect_duckdb, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    doc_id_sort_key,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: content[:1]], ids=["sha256", "colliding"]
)
def test_matches_brute_force_on_skewed_data(spark, digest):
    rng = random.Random(2)
    texts = [generate_text(rng, 6) for _ in range(30)] + [generate_text(rng, 100_000)]
    rows = [
        (
            i,
            rng.choice(texts[:1] * 15 + texts).replace(
                " ", rng.choice([" ", "\t", " \r\n"])
            ),
        )
        for i in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (300, texts[0] + " "),
        (301, texts[-1]),
        (302, texts[-1] + "x"),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter(
        (
            doc_id,
            min(ids, key=doc_id_sort_key),
            len(ids),
            position == 0,
            digest(text.encode()),
        )
        for text, ids in ids_by_text.items()
        for position, doc_id in enumerate(sorted(ids, key=doc_id_sort_key))
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "members"
    ).repartition(7)
    assert (
        Counter(
            tuple(row.values())
            for row in records(find_exact_duplicates(docs, 3, digest))
        )
        == expected
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql_definition(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir).sql(load_sql("exact_duplicates")).to_arrow_table()
    )
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)
