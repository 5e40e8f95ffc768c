import random

import numpy as np
import pytest

from loanlake.llm import queries
from loanlake.llm.quality_classifier import (
    SHARPNESS,
    _apply_tf_idf,
    count_terms,
    score,
    train,
)
from loanlake.sources.catalog import read_table
from tests.compare import records
from tests.frames import column, frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).filter("held_out")
    result = records(scored.join(read_table(spark, sample_dir, "labels"), "doc_id"))
    for quality, min_recall in ((1, 0.97), (0, 0.7)):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in result
                    if row["quality"] == quality
                ]
            )
            >= min_recall
        )


def test_scores_match_exact_knn_weighted_vote(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, 40).replace(" ", " | " if n % 4 == 0 else " "))
        for n in range(300)
    ]
    rows += [(300, generate_text(rng, 100_000)), *EDGE_CASE_ROWS]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 0),
        (200, None),
        (None, 1),
        (9001, 0),
        (10**6, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "predicted")
    model = train(docs, frame(spark, LABELS_SCHEMA, labels))
    assert model.labels.tolist() == [n % 4 > 0 for n in range(120)]
    assert (
        len(train(docs, frame(spark, LABELS_SCHEMA, labels), max_examples=30).labels)
        <= 30
    )

    result = records(score(docs, model, neighbours=5))
    assert len(result) == len(rows)
    for row in result:
        tf_idf = _apply_tf_idf(count_terms(content(row["text"]))[None], model.idf)[0]
        latent = (tf_idf - model.centre) @ model.axes
        similarities = model.examples @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-similarities)[:5]
        expected_score = (
            np.average(
                model.labels[nearest], weights=similarities[nearest] ** SHARPNESS
            )
            if tf_idf.any()
            else 0.75
        )
        assert (row["score"], row["predicted"]) == (
            pytest.approx(expected_score, abs=1e-4),
            int(expected_score >= 0.5),
        )
    assert all(
        row["predicted"] == (row["doc_id"] % 4 > 0)
        for row in result
        if row["doc_id"] in range(300)
    )
    assert_columns_preserved(result)


def test_handles_no_labels_and_empty_input(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert column(
        score(docs, train(docs, frame(spark, LABELS_SCHEMA, []))), "score"
    ) == [0.5, 0.5]
    assert (
        score(
            docs.limit(0), train(docs.limit(0), frame(spark, LABELS_SCHEMA, [(1, 1)]))
        ).count()
        == 0
    )


def test_latent_space_matches_reference_svd(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 30).replace(" ", rng.choice([" ", ", ", " 7 "]))
        for _ in range(90)
    ] + [None]
    model = train(
        documents(spark, enumerate(texts)),
        frame(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)]),
        99,
        6,
    )
    counts = np.stack([count_terms(content(text)) for text in texts]).astype(float)
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
    feature_groups = np.split(np.sqrt(counts[:40]) * idf, [512, 1020], axis=1)
    vectors = np.hstack(
        [
            group / np.linalg.norm(group, axis=1, keepdims=True)
            for group in feature_groups
        ]
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    latent = (left_vectors * singular_values)[:, :6]
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    assert model.idf == pytest.approx(idf)
    assert model.examples @ model.examples.T == pytest.approx(
        latent @ latent.T, abs=1e-3
    )


def test_vote_includes_all_tied_nearest_neighbours(spark):
    docs = documents(
        spark,
        [(n, "the same few words" if n < 5 else f"{n} | {n} | {n}") for n in range(8)],
    )
    model = train(
        docs,
        frame(
            spark,
            LABELS_SCHEMA,
            [(0, 1), (1, 0), (2, 0), (3, 0), (5, 1), (6, 1), (7, 1)],
        ),
    )
    assert column(score(docs.filter("doc_id = 4"), model, neighbours=1), "score") == [
        pytest.approx(0.25)
    ]
