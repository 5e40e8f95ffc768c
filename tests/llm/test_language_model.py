import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loanlake.llm import language_model, queries, seating
from loanlake.llm.language_model import score_documents
from tests.compare import assert_tables_equal, records
from tests.frames import column
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)

FAST_SAMPLER_OPTIONS = {"burn_in": 1, "samples": 2}


def tokens(text):
    return [*content(text).lower().split(), None]


def generate_markov_text(rng, length):
    """Generate text in which each word has only three possible successors, which a unigram model cannot capture."""
    word, words = rng.randrange(60), []
    for _ in range(length):
        word = (7 * word + rng.choice((1, 2, 3))) % 60
        words.append(f"W{word}")
    return " ".join(words)


def test_counts_match_brute_force_and_held_out_texts_beat_baseline(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    rng = random.Random(3)
    rows = (
        [(n, generate_markov_text(rng, 200)) for n in range(100)]
        + [(101, generate_markov_text(rng, 60_000))]
        + EDGE_CASE_ROWS
    )
    rows.append((110, " ".join(rng.sample(rows[0][1].split(), 200))))
    docs = with_conflicting_columns(documents(spark, rows), "score", "n_tokens")
    result = records(
        score_documents(docs, col("doc_id") % 10 != 0, **FAST_SAMPLER_OPTIONS)
    )

    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if doc_id and doc_id % 10
        for token in tokens(text)
    )
    total = counts.total()
    assert len(result) == len(rows)
    for row in result:
        doc_tokens = tokens(row["text"])
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(base_score),
        )
        assert (
            row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(doc_tokens)))
            and row["score"] < 0
        )
    perplexity = {row["doc_id"]: row["perplexity"] for row in result}
    assert max(perplexity[n] for n in range(0, 100, 10)) < 3.5
    assert perplexity[110] > 60
    assert_columns_preserved(result)


def test_probabilities_sum_to_one_regardless_of_partitioning(spark, monkeypatch):
    """A one-word text w has probability P(w | end) P(end | w), and "w v" has P(w | end) P(v | w) P(end | v)."""
    rng = random.Random(4)
    vocabulary = ["a", "b", "c", "d"]
    rows = [
        (n, " ".join(rng.choices(vocabulary, [8, 4, 2, 1], k=rng.randint(0, 9))))
        for n in range(300)
    ]
    eval_words = [*vocabulary, "unknown"]
    texts = [
        "",
        *eval_words,
        *(f"{first} {second}" for first in eval_words for second in eval_words),
    ]
    docs = documents(spark, rows + list(enumerate(texts, start=1000)))
    scored = score_documents(docs, col("doc_id") < 1000, **FAST_SAMPLER_OPTIONS)
    probs = {
        row["text"]: 10 ** row["score"]
        for row in records(scored.filter("doc_id >= 1000"))
    }

    # With s_w = P(w | end), P(. | w) sums to one if s_w = probs[w] + sum of probs[w v] s_v / probs[v].
    coefficients = np.array(
        [
            [probs[f"{first} {second}"] / probs[second] for second in eval_words]
            for first in eval_words
        ]
    )
    start_probs = np.linalg.solve(
        np.eye(len(eval_words)) - coefficients, [probs[word] for word in eval_words]
    )
    assert start_probs.sum() + probs[""] == pytest.approx(1.0)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)
    assert_tables_equal(
        score_documents(
            docs.repartition(5), col("doc_id") < 1000, **FAST_SAMPLER_OPTIONS
        ),
        scored,
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs = documents(spark, [(1, generate_text(random.Random(1), 5)), (2, None)])
    assert [
        row["score"]
        for row in records(score_documents(docs, lit(None), burn_in=0, samples=1))
    ] == [0.0, 0.0]
    assert score_documents(docs.limit(0), burn_in=0, samples=1).count() == 0


def reference_gibbs_scores(train_texts, eval_texts, discount, strength, sweeps, rng):
    """Score `eval_texts` with the standard Gibbs sampler, which removes and reseats one customer at a time."""
    bigrams = [
        bigram for text in train_texts for bigram in pairwise([None, *tokens(text)])
    ]
    base_prob = 1 / (len({word for _, word in bigrams}) + 1)
    table_sizes = defaultdict(lambda: defaultdict(list))

    def new_table_weight(context, word):
        n_tables = sum(map(len, table_sizes[context].values()))
        return (
            (1 + discount * n_tables) * base_prob
            if context == ()
            else (strength + discount * n_tables) * predictive_prob((), word)
        )

    def predictive_prob(context, word):
        normalizer = sum(map(sum, table_sizes[context].values())) + (
            1 if context == () else strength
        )
        return (
            sum(table_sizes[context][word])
            - discount * len(table_sizes[context][word])
            + new_table_weight(context, word)
        ) / normalizer

    def update_seating(context, word, delta):
        sizes = table_sizes[context][word]
        weights = (
            [*(size - discount for size in sizes), new_table_weight(context, word)]
            if delta > 0
            else sizes
        )
        (table,) = rng.choices(range(len(weights)), weights)
        new_sizes = list(
            filter(
                None,
                (size + delta * (i == table) for i, size in enumerate([*sizes, 0])),
            )
        )
        table_sizes[context][word] = new_sizes
        if len(new_sizes) != len(sizes) and context != ():
            update_seating((), word, delta)

    for bigram in bigrams:
        update_seating(*bigram, 1)
    prob_sums = dict.fromkeys(
        (bigram for text in eval_texts for bigram in pairwise([None, *tokens(text)])),
        0.0,
    )
    for sweep in range(-20, sweeps):
        for bigram in bigrams:
            update_seating(*bigram, -1)
            update_seating(*bigram, 1)
        prob_sums = {
            bigram: total + predictive_prob(*bigram) * (sweep >= 0)
            for bigram, total in prob_sums.items()
        }
    return [
        sum(
            math.log10(prob_sums[bigram] / sweeps)
            for bigram in pairwise([None, *tokens(text)])
        )
        for text in eval_texts
    ]


def test_scores_match_reference_gibbs_sampler(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrst"
    train_texts = [
        " ".join(rng.choices(letters, [1 / n for n in range(1, 21)], k=30))
        for _ in range(30)
    ]
    eval_texts = [" ".join(rng.choices(letters, k=60)) for _ in range(5)]
    expected = reference_gibbs_scores(train_texts, eval_texts, 0.5, 4.0, 100, rng)
    docs = documents(spark, enumerate(train_texts + eval_texts))
    scored = score_documents(
        docs, col("doc_id") < len(train_texts), 0.5, burn_in=4, samples=6, strength=4.0
    )
    assert column(scored.orderBy("doc_id"), "score")[
        len(train_texts) :
    ] == pytest.approx(expected, rel=0.005)


def test_query_holds_out_ten_percent_by_doc_id_checksum(spark, corpus_dir):
    rows = [
        (doc_id, crc32(str(doc_id).encode()) % 10 == 0, tokens(text))
        for doc_id, text in read_stored_texts(corpus_dir)
    ]
    counts = Counter(
        token
        for _, held_out, doc_tokens in rows
        if not held_out
        for token in doc_tokens
    )
    result = {
        row["doc_id"]: row
        for row in records(queries.language_model_scores(spark, corpus_dir))
    }
    total = counts.total()
    assert len(result) == len(rows)
    for doc_id, held_out, doc_tokens in rows:
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected = (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(base_score),
        )
        assert tuple(result[doc_id].values())[:6] == expected


def assert_matches_distribution(samples, log_weights):
    """Assert that the samples pass a Kolmogorov-Smirnov test at the 0.001 significance level."""
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    empirical_cdf = np.bincount(
        samples - 1, minlength=len(cumulative_weights)
    ).cumsum() / len(samples)
    assert abs(
        empirical_cdf - cumulative_weights / cumulative_weights[-1]
    ).max() < 1.95 / math.sqrt(len(samples))


@pytest.mark.parametrize("discount", [0.1, 0.6, 0.85])
def test_table_counts_follow_exact_conditional(discount):
    sampler = seating.SeatingSampler(discount)
    log_stirling = seating.stirling_table(1500, discount)
    rng = np.random.default_rng(0)
    cases = [
        (2, 0.3),
        (3, 1e-9),
        (6, 2.0),
        (200, 15.0),
        (600, 0.5),
        (600, 120.0),
        (1025, 300.0),
        (1500, 1e6),
    ]
    for customers, weight in cases:
        samples = sampler.draw_tables(
            np.full(5000, customers), np.full(5000, weight), rng
        )
        assert_matches_distribution(
            samples,
            log_stirling[customers, 1 : customers + 1]
            + np.arange(customers) * math.log(weight),
        )


@pytest.mark.parametrize("customers", [256, 257, 600])
def test_sweeps_converge_to_exact_distribution_when_weight_grows_with_table_count(
    customers,
):
    """Use a single context with strength 1 and a single word whose parent probability is 0.5."""
    sampler = seating.SeatingSampler(0.85)
    rng = np.random.default_rng(customers)
    tables = np.full(5000, customers)
    for _ in range(40):
        tables = sampler.draw_tables(
            np.full(5000, customers), sampler.draw_appetites(1.0, tables, rng) / 2, rng
        )
    log_weights = np.log((1 + 0.85 * np.arange(customers)) / 2).cumsum()
    assert_matches_distribution(
        tables, seating.stirling_table(customers, 0.85)[customers, 1:] + log_weights
    )


@pytest.mark.parametrize("discount", [0.1, 0.5, 0.85, 0.95])
def test_cache_does_not_change_stirling_numbers_or_samples(discount):
    rng = np.random.default_rng(1)
    customers = np.append(rng.integers(1, 1025, 3000), np.arange(1, 200))
    for tables in (
        rng.integers(1, customers + 1),
        rng.integers(1, np.minimum(customers, 3) + 1),
        customers,
    ):
        exact = seating.stirling_table(1024, discount)[customers, tables]
        assert seating.stirling_integral(customers, tables, discount) == pytest.approx(
            exact, rel=0, abs=1e-7
        )
    new_table_weights = np.exp(rng.uniform(-10, 12, len(customers)))
    samplers = seating.SeatingSampler(discount, cached=0), seating.SeatingSampler(
        discount
    )
    uncached, cached = (
        sampler.draw_tables(customers, new_table_weights, np.random.default_rng(2))
        for sampler in samplers
    )
    assert (uncached == cached).all()


def test_sampler_handles_one_billion_customers():
    """With a discount of 0.5, S(n, t + 1) / S(n, t) = 4 (n - t) / (t (2 n - t - 1))."""
    n = 10**9
    t = np.array([1, 5, 30_000, 10**6, 10**8, 9 * 10**8, 10**9 - 3])
    sampler = seating.SeatingSampler(0.5)
    customers = np.full(len(t), n)
    ratio = 4 * (n - t) / (t * (2.0 * n - t - 1))
    log_ratio = sampler.log_stirling(customers, t + 1) - sampler.log_stirling(
        customers, t
    )
    assert log_ratio == pytest.approx(np.log(ratio), abs=1e-4)
    assert (
        abs(sampler.draw_tables(customers, 1 / ratio, np.random.default_rng(3)) - t)
        < 5 * np.sqrt(t)
    ).all()


def test_mean_normalized_masses_match_predictive_probabilities():
    sampler, rng, (customers, tables) = (
        seating.SeatingSampler(0.6),
        np.random.default_rng(4),
        np.array([[9, 2, 0], [3, 1, 0]]),
    )
    new_table_weights = sampler.draw_appetites(1.0, np.full(4000, tables.sum()), rng)
    samples = [
        sampler.draw_masses(customers, tables, weight / 3, rng)
        for weight in new_table_weights
    ]
    predictive_probs = (customers - 0.6 * tables + (1 + 0.6 * 4) / 3) / (1 + 11)
    assert np.mean(
        [masses / masses.sum() for masses in samples], axis=0
    ) == pytest.approx(predictive_probs, abs=0.006)


def test_stirling_numbers_match_hand_computed_values():
    """Three customers have one seating at one table, of weight (1 - d)(2 - d), and three at two, each of weight 1 - d."""
    assert np.exp(seating.stirling_table(3, 0.5)[3]) == pytest.approx([0, 0.75, 1.5, 1])


def test_likelihood_favours_high_strength_only_for_high_table_counts():
    customers = np.full(500, 40)
    best_strengths = [
        seating.STRENGTH_GRID[
            np.argmax(seating.strength_log_likelihoods(customers, np.full(500, n), 0.5))
        ]
        for n in (5, 39)
    ]
    assert best_strengths[0] < 1 and best_strengths[1] > 100
