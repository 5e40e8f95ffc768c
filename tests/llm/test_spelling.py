import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import spelling
from loanlake.llm.acceptor import Acceptor, find_one_edit_pairs
from loanlake.llm.spelling import (
    group_variants,
    normalize_spelling,
    extract_word_occurrences,
)
from loanlake.workspace import scratch_tables
from tests.compare import records
from tests.frames import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def reference_variants(
    words, min_length=7, candidate_pairs=lambda counts: combinations(counts, 2)
):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbors = defaultdict(set)
    for a, b in candidate_pairs(counts):
        if is_one_edit_apart(a, b):
            neighbors[a].add(b)
            neighbors[b].add(a)
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    rows = (
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )
    return sorted(rows, key=repr)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.text("abÿ", max_size=4), min_size=1), min_size=1, max_size=3)
)
def test_acceptor_is_minimal_and_composition_yields_each_one_edit_pair_once(word_sets):
    members = [
        (set_id, string)
        for set_id, strings in enumerate(word_sets)
        for string in sorted(strings)
    ]
    acceptor = Acceptor(
        [s for _, s in members],
        np.diff([set_id for set_id, _ in members], prepend=-1) > 0,
    )
    prefixes = {
        (set_id, string[:end])
        for set_id, string in members
        for end in range(len(string) + 1)
    }
    languages = {
        frozenset(s[len(prefix) :] for s in word_sets[n] if s.startswith(prefix))
        for n, prefix in prefixes
    }
    assert len(acceptor.accepted) == len(languages) + 1

    actual_pairs = [
        sorted(pair)
        for pairs in find_one_edit_pairs(acceptor, np.ones(len(members), bool))
        for pair in zip(*pairs)
    ]
    all_pairs = combinations(enumerate(members), 2)
    assert sorted(actual_pairs) == [
        [i, j]
        for (i, (set_a, a)), (j, (set_b, b)) in all_pairs
        if set_a == set_b and is_one_edit_apart(a, b)
    ]


def test_variants_match_brute_force_with_chains_ties_and_edge_cases(spark):
    rng = random.Random(13)
    # Synthetic misspellings: a four-word chain, a tie between two forms, and a pair just below the frequency ratio.
    word_counts = {
        "Necessary": 2000,
        "necesary": 200,
        "neccesary": 20,
        "neccesery": 2,
        "seperate": 3,
        "separate": 29,
    }
    word_counts |= {
        "grayness": 20,
        "greyness": 20,
        "gryness": 2,
        "Élégance": 2,
        "élégance": 2,
        "onlyonce": 1,
    }
    word_counts |= {
        "x" * 3000: 20,
        "x" * 3001: 2,
        "x" * 1000 + "y" + "x" * 1999: 2,
        "aaaaaaa": 2,
        "aaaaaaaa": 2,
    }
    rows = [
        (n, f"{word}, " * count) for n, (word, count) in enumerate(word_counts.items())
    ]
    rows += [(100, generate_text(rng, 30_000)), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(documents(spark, rows), "word", "n")
    result = collect_sorted_rows(group_variants(extract_word_occurrences(docs)))
    assert result == reference_variants(
        word for _, text, *_ in rows for word in extract_words(text)
    )
    assert ("neccesery", "neccesary", "necessary", 2, 1, 20) in result
    assert ("gryness", "grayness", "grayness", 2, 2, 20) in result


@pytest.mark.parametrize(
    ("stem", "min_length"), [("{}", 1), ("commonbeginning{}", 7), ("start{}ending", 7)]
)
def test_splitting_oversized_partitions_does_not_drop_or_duplicate_pairs(
    spark, stem, min_length
):
    rng = random.Random(stem)
    words = [
        stem.format("".join(rng.choices("abc", [6, 2, 1], k=rng.randint(1, 6))))
        for _ in range(6000)
    ]
    occurrences_df = frame(
        spark,
        "word string, n string",
        [(word, "mine") for word in [*words, None, None, "", ""]],
    )
    assert collect_sorted_rows(
        group_variants(occurrences_df, min_length, bucket_letters=300)
    ) == reference_variants(words, min_length)


def test_partitions_do_not_exceed_bucket_size(spark):
    words_df = spark.range(3000).selectExpr(
        "'commonbeginning' || translate(id, '0123456789', 'abcdefghij') word", "2 n"
    )
    with scratch_tables(spark, "test") as scratch:
        sizes_df = (
            spelling._assign_partitions(words_df, 7, 4000, scratch)
            .groupBy("digest")
            .count()
        )
        assert sizes_df.selectExpr("max(count)").first()[0] <= 4000 / 16


def test_empty_table(spark):
    assert group_variants(extract_word_occurrences(documents(spark, []))).count() == 0


def respelled(text, roots):
    def replace(match):
        root = roots.get(match[0].encode().lower().decode())
        if root is None:
            return match[0]
        upper_root = root.encode().upper().decode()
        if re.search("[A-Z]", match[0]) and not re.search("[a-z]", match[0]):
            return upper_root
        return upper_root[0] + root[1:] if "A" <= match[0][0] <= "Z" else root

    num_replaced = sum(word in roots for word in extract_words(text))
    return text and re.sub("[A-Za-zÀ-ÿ]+", replace, text), num_replaced


def test_normalize_spelling_replaces_only_variants_and_preserves_case(spark):
    # The misspellings are synthetic.
    roots = {
        "adresses": "addresses",
        "élephant": "éléphant",
        "receeve": "receive",
        "ééééééé": "éééaééé",
    }
    variants_df = frame(
        spark, "word string, root string", [*roots.items(), ("receive", "receive")]
    )
    texts = [
        None,
        "",
        "receeve",
        "Receeve,RECEEVE\n🍳élephant",
        "receive receeves",
        "ééééééé",
    ]
    texts.append(" reCeeve adresses_2 " * 20_000)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "other adresses"),
        (None, "Adresses."),
    ]
    docs = frame(
        spark,
        "doc_id long, text string, edits int, n_respelled int",
        [(*row, 7, 8) for row in rows],
    )
    expected = [
        (doc_id, normalized, 7, num_replaced)
        for doc_id, text in rows
        for normalized, num_replaced in [respelled(text, roots)]
    ]
    assert collect_sorted_rows(normalize_spelling(docs, variants_df)) == sorted(
        expected, key=repr
    )
    assert (3, "Receive,RECEIVE\n🍳éléphant", 7, 3) in expected
    assert normalize_spelling(docs.limit(0), variants_df).count() == 0
    assert collect_sorted_rows(
        normalize_spelling(docs, variants_df.limit(0)).select("doc_id", "text")
    ) == sorted(rows, key=repr)


def test_normalize_spelling_resolves_variant_chain_to_root(spark):
    rows = [
        (n, word)
        for n, word in enumerate(
            ["reporting"] * 200 + ["reportng"] * 20 + ["reprtng"] * 2
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = normalize_spelling(docs, group_variants(extract_word_occurrences(docs)))
    assert collect_sorted_rows(result.groupBy("text", "n_respelled").count()) == [
        ("reporting", 0, 200),
        ("reporting", 1, 22),
    ]
    assert_columns_preserved(records(result))
