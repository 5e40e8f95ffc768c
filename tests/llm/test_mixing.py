import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from loanlake.llm import queries
from loanlake.llm.mixing import (
    LANDING_SIZE,
    assign_cyclic_weights,
    run_ordered_cube_sampling,
    run_flight_phase,
    mix,
    plan_mix,
)
from tests.compare import assert_tables_equal, records
from tests.frames import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    content,
    documents,
    with_conflicting_columns,
)


def reference_capped_allocation(sizes, weights):
    """Allocate by weight, capping sources at three epochs and redistributing the excess until none exceeds the cap."""
    targets, remaining = {}, sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in pending_sources)
        capped_sources = [
            source
            for source in pending_sources
            if scale * weights[source] > 3 * sizes[source]
        ]
        targets |= {
            source: min(scale * weights[source], 3 * sizes[source])
            for source in capped_sources or pending_sources
        }
        remaining -= sum(targets[source] for source in capped_sources)
    return targets


def test_each_source_meets_target_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "Z", "é", None], [20, 6, 3, 1, 4], k=900)
    rows = [
        (n, "w " * rng.randint(0, 80), "en", source) for n, source in enumerate(sources)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "size", "target")
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    weights_by_source = dict(collect_sorted_rows(weights))
    assert weights_by_source == {
        "": 1,
        "Z": 2,
        "a": 3,
        "b": 1,
        "hot": 2,
        "é": 3,
        None: 1,
    }

    plan = plan_mix(docs, weights, block_size=16)
    result = records(plan)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in result:
        assert row["size"] == len(content(row["text"]).split())
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    targets = reference_capped_allocation(sizes, weights_by_source)
    assert len(result) == len(rows)
    for row in result:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_sizes[source] - targets[source]) <= 40
        assert abs(row["copies"] - targets[source] / max(sizes[source], 1)) < 1
    for source in ("hot", "b"):
        copies = [row["copies"] for row in result if row["source"] == source]
        assert abs(sum(copies) - len(copies) * targets[source] / sizes[source]) < 2
    assert_columns_preserved(result)
    assert_tables_equal(plan_mix(docs.repartition(5), weights, block_size=16), plan)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.random(12)
    word_counts = np.array([900.0, 50, 50, 50, 50, 7, 5, 3, 2, 1, 0, 0])
    row_counts = np.ones(12)
    samples = np.array(
        [run_flight_phase(probs, word_counts, row_counts, rng) for _ in range(4000)]
    )
    assert samples @ word_counts == pytest.approx(
        probs @ word_counts
    ) and samples @ row_counts == pytest.approx(probs @ row_counts)
    assert (np.abs(samples - samples.round()) > 1e-9).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.03)


def test_mix_upsamples_rows_and_drops_sources_without_weight(spark):
    rows = [
        (1, "a b", "en", "small"),
        (2, "c " * 100_000, "en", "unlisted"),
        (3, "d", "en", "off"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copies")
    weights = frame(
        spark,
        "source string, weight double",
        [("small", 1.0), ("off", None), ("absent", 5.0)],
    )
    assert (
        collect_sorted_rows(mix(docs, weights))
        == collect_sorted_rows(docs.filter("doc_id = 1")) * 3
    )
    assert mix(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).count() == 0


def test_ordered_cube_sampling_preserves_inclusion_probabilities_and_is_near_optimal():
    rng = np.random.default_rng(0)
    word_counts, row_counts, subset_sums = (
        np.arange(40.0, 0, -1) ** 2,
        np.ones(40),
        {0.0},
    )
    for size in word_counts:
        subset_sums |= {total + size for total in subset_sums}
    samples = np.array(
        [
            run_ordered_cube_sampling(row_counts / 2, word_counts, row_counts, 10, rng)
            for _ in range(800)
        ]
    )
    min_error = min(abs(total - word_counts.sum() / 2) for total in subset_sums)
    assert (
        abs(samples @ word_counts - word_counts.sum() / 2).max()
        <= min_error + 0.001 * word_counts.sum()
    )
    assert abs(samples.sum(axis=1) - 20).max() <= 2
    # Only documents in the landing phase may deviate from their inclusion probabilities.
    assert samples.mean(axis=0)[:-LANDING_SIZE] == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize("seed", [0, 1])
def test_meets_target_when_one_document_is_a_fifth_of_its_source(spark, seed):
    rng = random.Random(seed)
    sizes = {
        name: [int(rng.lognormvariate(4, 1)) for _ in range(count)]
        for name, count in (("a", 50), ("b", 2500))
    }
    rows = [
        (size, name)
        for name, doc_sizes in sizes.items()
        for size in (*doc_sizes, sum(doc_sizes) // 4)
    ]
    docs = documents(
        spark, [(n, "w " * size, "en", name) for n, (size, name) in enumerate(rows)]
    )
    weights = frame(
        spark,
        "source string, weight double",
        [(name, sum(doc_sizes)) for name, doc_sizes in sizes.items()],
    )
    plan = plan_mix(docs, weights, share=0.55, seed=seed).selectExpr(
        "source", "size * copies / target AS part"
    )
    assert [
        total for _, total in collect_sorted_rows(plan.groupBy("source").sum("part"))
    ] == pytest.approx([1, 1], abs=0.01)


def test_query_samples_each_source_within_one_percent_of_target(spark, sample_dir):
    result = records(queries.source_mix(spark, sample_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    for row in result:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_capped_allocation(
        sizes, dict(zip(sorted(sizes), cycle([1, 2, 3])))
    )
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert all(row["taken"] <= 3 * row["size"] for row in result)
