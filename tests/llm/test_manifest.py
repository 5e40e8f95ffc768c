import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import col, expr

from loanlake.llm import manifest
from loanlake.llm.manifest import build_manifest, verify_proofs, verify_copies
from tests.compare import records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

FIELDS = ("doc_id", "text", "lang", "source")


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )


def reference_merkle_tree(nodes):
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            tuple(nodes[start : start + 16]) for start in range(0, len(nodes), 16)
        ]
        for proof, position in zip(proofs, positions):
            proof.append(
                (
                    groups[position // 16][: position % 16],
                    groups[position // 16][position % 16 + 1 :],
                )
            )
        nodes, positions = [digest(group) for group in groups], [
            position // 16 for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fields):
    """Return (doc_id, source, position, leaf, subroot, root, proof) for each row dict."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(
            (
                row["doc_id"] is None,
                row["doc_id"],
                compute_leaf_hash(row[name] for name in fields),
            )
        )
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for *_, leaf in sorted(by_source[source])])
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in trees])
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            (*proofs[position], *subroot_proof),
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(sorted(by_source[source]))
    ]


def assert_matches_reference_manifest(docs, passthrough_columns=()):
    result = records(build_manifest(docs, FIELDS, passthrough_columns))
    actual = [
        (
            *list(row.values())[:6],
            tuple(
                (tuple(step["before"]), tuple(step["after"])) for step in row["proof"]
            ),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(reference_manifest(records(docs), FIELDS))
    return result


def test_matches_reference_at_sibling_group_and_block_boundaries(spark):
    rng = random.Random(11)
    sizes = (1, 2, 15, 16, 17, 255, 256, 257, 273, 4097)
    ids = iter(rng.sample(range(10_000, 90_000), sum(sizes)))
    rows = [
        (next(ids), generate_text(rng, 3), "en", f"of {size}")
        for size in sizes
        for _ in range(size)
    ]
    # The last two sources would sort in the opposite order in UTF-16.
    rows += [
        (n, generate_text(rng, 50_000 if n else 0), None, name)
        for n, name in enumerate(["Z", "～", "\U0001f600"])
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "leaf", "tree", "item"
    ).repartition(5)
    assert_columns_preserved(
        assert_matches_reference_manifest(docs, [*CONFLICTING_COLUMNS, "leaf"])
    )


def test_handles_multiple_tiers_and_source_count_above_block_size(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_DIGITS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = [(n, "text", "en", str(n)) for n in range(40)] + [
        (7, "one row many times", "en", "hot")
    ] * 300
    assert_matches_reference_manifest(documents(spark, rows))


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [(1, None)])
    (row,) = records(verify_proofs(build_manifest(docs, FIELDS), col("leaf")))
    assert (
        row["root"]
        == row["subroot"]
        == row["leaf"]
        == digest(["1:1", "-", "2:en", "1:a"])
    )
    assert (row["proof"], row["verified"]) == ([], True)
    assert build_manifest(docs.limit(0), FIELDS).count() == 0


def test_verification_fails_only_for_modified_copies_and_uses_no_join(spark):
    docs = documents(
        spark,
        [(n, None if n == 3 else f"text {n}", "en", str(n % 3)) for n in range(60)],
    )
    # Deliberately corrupt the copy: append a space to one text and replace a null with an empty string.
    corrupted_text = expr(
        "CASE doc_id WHEN 3 THEN '' WHEN 41 THEN text || ' ' ELSE text END"
    )
    result = verify_copies(
        docs.withColumn("copy_leaf", corrupted_text), {"text": "copy_leaf"}, FIELDS
    )
    assert {row["doc_id"] for row in records(result) if not row["verified"]} == {3, 41}
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
