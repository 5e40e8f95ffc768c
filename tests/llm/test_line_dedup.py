import random

import pytest

from loanlake.llm import queries
from loanlake.llm.line_dedup import drop_repeated_lines
from tests.compare import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    doc_id_sort_key,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)


def reference_line_dedup(rows, min_chars, min_lines=1):
    """Deduplicate by brute force, comparing each run of lines with every run that starts earlier."""
    seen, expected = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: doc_id_sort_key(row[0])
    ):
        lines, removed = (text or "").split("\n"), set()
        for start in range(len(lines)):
            runs = [tuple(lines[start:end]) for end in range(start + 1, len(lines) + 1)]
            for run in runs[min_lines - 1 :]:
                has_word = any(map(str.isalnum, "".join(run)))
                if run in seen and (
                    has_word or sum(len(line) + 1 for line in run) >= min_chars
                ):
                    removed.update(range(start, start + len(run)))
            seen.update(runs)
        expected[doc_id, text] = (
            removed,
            text
            and "\n".join(line for n, line in enumerate(lines) if n not in removed),
        )
    return expected


@pytest.mark.parametrize(("min_chars", "min_lines"), [(16, 1), (3, 1), (4, 2), (1, 3)])
def test_matches_brute_force(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    line_pool = [
        "",
        "",
        "}",
        "ok",
        "yes!",
        generate_text(rng, 2),
        generate_text(rng, 8),
        generate_text(rng, 12),
        "é" * 15,
        "é" * 14,
    ]
    texts = [
        [
            rng.choice([*line_pool, generate_text(rng, 5)])
            for _ in range(rng.randint(1, 30))
        ]
        for _ in range(50)
    ]
    texts += [
        texts[3],
        texts[4][2:] + texts[5],
        [""] * 40,
        ["x"] * 21,
        [generate_text(rng, 30_000)] * 2,
    ]
    rows = [
        *zip(rng.sample(range(500), len(texts)), map("\n".join, texts)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_runs")
    result = records(
        drop_repeated_lines(docs.withColumn("before", docs.text), min_chars, min_lines)
    )
    expected = reference_line_dedup(rows, min_chars, min_lines)

    assert len(result) == len(rows)
    for row in result:
        removed, text = expected[row["doc_id"], row["before"]]
        assert (row["text"], row["n_removed_lines"]) == (text, len(removed)), row[
            "doc_id"
        ]
        runs = [(run["start"], run["end"]) for run in row["removed_runs"]]
        assert runs == list(
            zip(
                sorted(removed - {n + 1 for n in removed}),
                sorted({n + 1 for n in removed} - removed),
            )
        )
    assert_columns_preserved(result)


def test_removes_short_duplicate_lines_and_preserves_layout(spark):
    # Synthetic texts: unique lines alternate with short lines shared by all 300 documents or by only two.
    def make_lines(n):
        return [
            f"a{n}",
            "Read on.",
            f"b{n}",
            "",
            f"c{n}",
            "}",
            f"d{n}",
            "続く",
            f"e{n}",
            str(n // 2),
            f"f{n}",
            "-" * 15,
        ]

    result = records(
        drop_repeated_lines(
            documents(spark, [(n, "\n".join(make_lines(n))) for n in range(300)])
        )
    )

    assert len(result) == 300
    for row in result:
        n = row["doc_id"]
        removed = (
            {"Read on.", "続く", "-" * 15, *[str(n // 2)] * (n % 2)} if n else set()
        )
        assert row["text"].split("\n") == [
            line for line in make_lines(n) if line not in removed
        ]


def test_handles_no_duplicates_and_empty_input(spark):
    docs = documents(spark, [(1, "a single line of some length"), (2, None)])
    assert {row["text"] for row in records(drop_repeated_lines(docs))} == {
        "a single line of some length",
        None,
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark, corpus_dir):
    expected = reference_line_dedup(read_stored_texts(corpus_dir), 16)
    result = records(queries.line_deduplication(spark, corpus_dir))
    assert {row["doc_id"]: row["text"] for row in result} == {
        key[0]: text for key, (_, text) in expected.items()
    }
