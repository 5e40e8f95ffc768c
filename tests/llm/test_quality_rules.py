import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loanlake.llm import queries
from loanlake.llm.quality_rules import (
    RULES,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    compute_text_stats,
)
from tests.compare import records
from tests.frames import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force(spark, any_ansi_mode):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " \n", "é|\t"], k=rng.randint(0, 90)))
        for _ in range(80)
    ]
    texts += [
        generate_text(rng, 40_000) + " one two three four five" * 2,
        "a " * 5,
        "a " * 6,
    ]
    texts += ["a b c d e " * 2 + generate_text(rng, 40)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), "n_words", "base_failed"
    )
    result = records(compute_text_stats(docs))
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result:
        expected = reference_counts(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 0), (0, 300), (3, 300), (40, 40), (1950, 100_000)]
)
def test_binomial_cdf_is_exact(spark, successes, trials):
    expected = sum(
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(0.02)
            + (trials - k) * math.log(0.98)
        )
        for k in range(successes + 1)
    )
    cdf = binomial_cdf(lit(successes).cast("long"), lit(trials).cast("long"), 0.02)
    assert spark.range(1).select(cdf).first()[0] == pytest.approx(expected)


def test_cutoff_applies_only_to_strata_with_sufficient_label_evidence(spark):
    rng, rows, labels = random.Random(5), [], []
    # Counts per stratum: good texts without symbols, good texts with symbols, and bad texts (all with symbols).
    for lang, counts in {
        "en": (600, 1, 60),
        None: (600, 0, 60),
        "few": (50, 0, 20),
        "code": (550, 50, 200),
    }.items():
        for count, suffix, quality in zip(counts, ("", "##", "##"), (1, 1, 0)):
            for _ in range(count):
                labels.append((len(rows), quality))
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            word + suffix for word in generate_text(rng, 20).split()
                        ),
                        lang,
                    )
                )
    labels += [(0, 0), (1, None), (None, 1), (10**6, 0)]
    stats = compute_text_stats(
        with_conflicting_columns(
            documents(spark, rows + EDGE_CASE_ROWS), "kept", "failed_rules"
        )
    )
    cutoffs = calibrate_cutoffs(stats, frame(spark, LABELS_SCHEMA, labels))
    assert {
        lang
        for lang, rule in collect_sorted_rows(cutoffs.select("stratum", "rule"))
        if rule == "symbols"
    } == {"en", None}

    result = records(apply_cutoffs(stats, cutoffs))
    assert len(result) == len(rows) + len(EDGE_CASE_ROWS)
    for row in result:
        fails_symbol_rule = row["lang"] in ("en", None) and "##" in (row["text"] or "")
        assert ("symbols" in row["failed_rules"]) == fails_symbol_rule
        if fails_symbol_rule or row["base_failed"]:
            assert not row["kept"]
    assert all(row["kept"] for row in result if row["lang"] == "few")
    assert sum(row["kept"] for row in result if row["lang"] == "en") >= 595
    assert_columns_preserved(result)


def test_applies_only_base_rules_without_labels(spark):
    stats = compute_text_stats(
        documents(spark, [(1, generate_text(random.Random(1), 30)), (2, None)])
    )
    cutoffs = calibrate_cutoffs(stats, frame(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        apply_cutoffs(stats, cutoffs).select("doc_id", "kept")
    ) == [(1, True), (2, False)]
    assert apply_cutoffs(stats.limit(0), cutoffs).count() == 0


def test_calibration_matches_reference_and_keeps_documents_at_cutoff(spark):
    rng = random.Random(6)
    rules = {name: RULES[name] for name in ("symbols", "capitals")}
    strata = (
        [("en", 1, 8)] * 400
        + [("en", 0, 40)] * 90
        + [("de", 1, 2)] * 150
        + [("few", 1, 2)] * 20
    )
    rows = [
        (n, lang, quality, rng.randint(0, max_count), rng.randint(0, max_count))
        for n, (lang, quality, max_count) in enumerate(strata)
    ]
    # In these two strata, every cutoff from 2% to 50% rejects only these rows.
    rows += [(1000 + n, lang, 0, 60, 0) for n, lang in enumerate(["de", "few"] * 9)]
    expected = []
    for lang, (column_index, rule) in [
        (lang, rule)
        for lang in ("de", "en", "few")
        for rule in enumerate(rules, start=3)
    ]:
        good_values, bad_values = (
            [row[column_index] / 100 for row in rows if row[1:3] == (lang, quality)]
            for quality in (1, 0)
        )
        candidates, n = [], len(good_values)
        for cutoff in rules[rule].cutoffs:
            good_rejected, bad_rejected = (
                sum(value > cutoff for value in values)
                for values in (good_values, bad_values)
            )
            if (
                sum(
                    math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                    for k in range(good_rejected + 1)
                )
                > 0.05 / 6
            ):
                break
            candidates += [(bad_rejected - good_rejected, cutoff)] * (
                bad_rejected > good_rejected
            )
        expected += [(lang, rule, max(candidates)[1])] if candidates else []

    stats = frame(
        spark,
        "doc_id long, lang string, quality int, n_symbols long, n_capitals long",
        rows,
    )
    stats = stats.withColumns({"word_chars": lit(100), "base_failed": lit(False)})
    cutoffs = calibrate_cutoffs(stats, stats.select("doc_id", "quality"), rules=rules)
    assert collect_sorted_rows(cutoffs.select("stratum", "rule", "cutoff")) == sorted(
        expected
    )
    assert ("de", "symbols", 0.5) in expected and len(expected) == 3
    boundary_docs = stats.filter("doc_id IN (1000, 1002)").withColumn(
        "n_symbols", col("doc_id") - 950
    )
    assert collect_sorted_rows(
        apply_cutoffs(boundary_docs, cutoffs, rules=rules).select("n_symbols", "kept")
    ) == [(50, True), (52, False)]


def test_query_matches_reference_counts(spark, corpus_dir):
    result = {
        row["doc_id"]: row
        for row in records(queries.quality_verdicts(spark, corpus_dir))
    }
    for doc_id, text in read_stored_texts(corpus_dir):
        row = result.pop(doc_id)
        assert list(row.items())[1:7] == list(reference_counts(text or "").items())
        assert not (row["kept"] and row["base_failed"])
    assert not result
