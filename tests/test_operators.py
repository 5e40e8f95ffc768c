"""Test the generic operators against brute-force results on random data with nulls, ties and one hot key."""

import random
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanlake.operators import components, skew
from loanlake.operators.asof import History, asof_join
from loanlake.operators.correlation import pairwise_correlations
from loanlake.operators.dedup import keep_first_by, keep_latest, keep_smallest
from loanlake.operators.ranking import compute_auc_ks, with_running_totals
from loanlake.operators.skew import SALT_COLUMN, HotKeys, salted_join
from loanlake.workspace import scratch_tables
from tests.compare import assert_tables_equal, records
from tests.frames import frame, collect_sorted_rows
from tests.odd_rows import INF, NAN, month


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would leave one partition and the cross-partition merge logic untested."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot", "hot", None, f"k{rng.randrange(30)}", f"k{rng.randrange(30)}"]
    )


def test_deduplication_keeps_one_full_row_per_key(spark):
    rows = [("a", 2.0, "x"), ("a", None, "z"), (None, NAN, "a"), (None, INF, "b")]
    rows += [("b", 1.0, "🍳"), ("b", 1.0, "\uffff")]
    df = frame(
        spark, "id string, amount double, `odd.name` string", rows * 2
    ).repartition(5)
    smallest = collect_sorted_rows(keep_smallest(df, ["id"], count_as="n"))
    assert smallest == [
        ("a", None, "z", 4),
        ("b", 1.0, "\uffff", 4),
        (None, INF, "b", 4),
    ]
    assert [
        row[2] for row in collect_sorted_rows(keep_latest(df, ["id"], ["odd.name"]))
    ] == ["z", "🍳", "b"]
    assert [
        row[2]
        for row in collect_sorted_rows(keep_first_by(df, ["id"], ["amount IS NULL"]))
    ] == ["x", "\uffff", "b"]
    assert collect_sorted_rows(keep_smallest(df.select("id"), ["id"])) == [
        ("a",),
        ("b",),
        (None,),
    ]


def test_hot_keys_are_salted_evenly_and_other_keys_are_unsalted(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'dealer' WHEN 1 THEN string(id) END AS key"
    )
    bucket_sizes = Counter(
        (row["key"], row[SALT_COLUMN])
        for row in records(HotKeys(df, ["key"], ["id"], 100).spread(df))
    )
    assert max(bucket_sizes.values()) < 150
    assert {key for key, salt in bucket_sizes if salt} == {"dealer", None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    rng = random.Random(1)
    df = frame(
        spark, "key string, id int", [(random_skewed_key(rng), n) for n in range(500)]
    )
    lookup_df = frame(
        spark, "value int, key string", enumerate(["hot", "hot", None, "k1", "k2", "x"])
    )
    salted_df = salted_join(
        df, lookup_df, ["key"], how, spread_by=["id"], rows_per_slot=4
    )
    assert_tables_equal(salted_df, df.join(lookup_df, "key", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize("rows_per_slot", [None, 10])
def test_asof_join_returns_latest_version_including_null_values(spark, rows_per_slot):
    rng = random.Random(2)
    days = [None, *map(month, range(12))]
    left_rows = [(n, random_skewed_key(rng), rng.choice(days)) for n in range(600)]
    versions = [
        {
            (random_skewed_key(rng), rng.choice(days)): rng.choice([None, n])
            for n in range(80)
        }
        for _ in range(3)
    ]
    max_ages = [None, 0, 3]

    def lookup_asof(key, day, history, max_age):
        eligible_dates = [
            d for k, d in history if key and day and d and k == key and d <= day
        ]
        if not eligible_dates or (
            max_age is not None
            and days.index(day) - days.index(max(eligible_dates)) > max_age
        ):
            return None, None
        return max(eligible_dates), history[key, max(eligible_dates)]

    left_df = frame(spark, "id int, customer_id string, snapshot_date date", left_rows)
    histories = []
    for n, (history, max_age) in enumerate(zip(versions, max_ages)):
        history_rows = [(*key, value) for key, value in history.items()]
        history_df = frame(
            spark,
            f"customer_id string, snapshot_date date, value_{n} int",
            history_rows,
        )
        histories.append(History(history_df, f"date_{n}", max_age))
    hot_keys = (
        HotKeys(left_df, ["customer_id"], ["id"], rows_per_slot)
        if rows_per_slot
        else None
    )
    expected = [
        (
            *row,
            *(
                v
                for pair in zip(versions, max_ages)
                for v in lookup_asof(*row[1:], *pair)
            ),
        )
        for row in left_rows
    ]
    assert collect_sorted_rows(asof_join(left_df, histories, hot=hot_keys)) == sorted(
        expected, key=repr
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_span_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (group, value, rng.randrange(5))
        for group, size in (("big", 400), ("small", 3))
        for value in range(size)
    ]
    weights = {
        name: [weight for group, _, weight in rows if group == name]
        for name in ("big", "small")
    }
    expected = [
        (*row, sum(weights[row[0]][: row[1]]), sum(weights[row[0]])) for row in rows
    ]
    totals_df = with_running_totals(
        frame(spark, "name string, value int, n long", rows), ["name"], "value", ["n"]
    )
    assert collect_sorted_rows(totals_df) == sorted(expected, key=repr)


@pytest.mark.usefixtures("many_partitions")
def test_auc_and_ks_match_brute_force(spark):
    rng = random.Random(4)
    edge_values = [None, -INF, -0.0, 0.0]
    mixed = [
        ("mixed", label, rng.choice([*edge_values, rng.randrange(40) + 9.0 * label]))
        for label in [0, 0, 1] * 150
    ]
    rows = [*mixed, ("constant", 0, 1.0), ("constant", 1, 1.0), ("one label", 1, 1.0)]
    metrics_df = compute_auc_ks(
        frame(spark, "name string, label int, x double", rows), ["name"], "x"
    )
    actual = {row["name"]: row for row in records(metrics_df)}

    goods, bads = (
        np.array(
            [x for _, label, x in mixed if label == target_label and x is not None]
        )
        for target_label in (0, 1)
    )
    assert actual["mixed"]["auc"] == pytest.approx(
        (bads[:, None] > goods).mean() + (bads[:, None] == goods).mean() / 2
    )
    cdf_diffs = [abs((goods <= x).mean() - (bads <= x).mean()) for x in [*goods, *bads]]
    assert actual["mixed"]["ks"] == pytest.approx(max(cdf_diffs))
    assert (actual["constant"]["auc"], actual["constant"]["ks"]) == (0.5, 0)
    assert (actual["one label"]["auc"], actual["one label"]["ks"]) == (None, None)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=300)
    partly_missing = np.where(
        rng.random(300) < 0.3, rng.choice([NAN, INF], 300), base + rng.normal(size=300)
    )
    constant_on_overlap = np.where(np.isfinite(partly_missing), 0.1, base)
    columns = np.column_stack(
        [base, 1e9 - base, partly_missing, constant_on_overlap, np.full(300, NAN)]
    )
    names = list("vwxyz")
    df = frame(
        spark,
        ", ".join(f"{name} double" for name in names),
        map(tuple, columns.tolist()),
    ).repartition(7)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(pairwise_correlations(df, names))
    }

    assert len(actual) == 15
    for a, b in combinations_with_replacement(range(5), 2):
        x, y = columns[np.isfinite(columns[:, [a, b]]).all(axis=1)][:, [a, b]].T
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        assert actual[a, b] == (
            len(x),
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6) if has_variance else None,
        )


def test_correlations_are_null_for_empty_input(spark):
    assert collect_sorted_rows(
        pairwise_correlations(frame(spark, "x double", []), ["x"])
    ) == [(0, 0, 0, None)]


@pytest.mark.parametrize("hot_degree", [10_000, 20], ids=["plain", "salted"])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, monkeypatch, hot_degree
):
    monkeypatch.setattr(components, "ROWS_PER_SLOT", hot_degree)
    shuffled = random.Random(6).sample(range(1_000, 1_040), 40)
    groups = [
        list(range(100)),
        shuffled,
        [2_100, *range(2_000, 2_100)],
        [3_000, 3_001, 3_002],
    ]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *zip(shuffled, shuffled[1:]),
        *((2_100, node) for node in groups[2]),
    ]
    edges += [
        (3_000, 3_001),
        (3_001, 3_002),
        (3_002, 3_000),
        (3_001, 3_000),
        (4_000, 4_000),
        (None, 5),
    ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_sorted_rows(
        components.connected_components(frame(spark, "a int, b int", edges))
    ) == sorted(expected, key=repr)


def test_connected_components_ignores_self_loops(spark):
    assert components.connected_components(
        spark.range(3).select("id", col("id").alias("same"))
    ).isEmpty()


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with scratch_tables(spark, "test") as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(spark.range(4))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        scratch.release(first_df)
        assert [path.exists() for path in files] == [
            False,
            True,
        ] and second_df.count() == 4
    assert not files[1].exists()
