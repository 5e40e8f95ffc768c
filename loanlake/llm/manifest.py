"""Build a Merkle manifest of a corpus: one root digest over all rows, and an inclusion proof for each row.

Each source has its own Merkle tree, and a top-level tree combines their roots (*subroots*). The base-16 digits of a
leaf's rank encode its path, so aggregating over one digit at a time, least significant first, builds the tree bottom-up
as nested structs. Exploding the structs top-down then collects each leaf's siblings, so proofs need no joins.

Nesting is limited to blocks of 256 nodes, whose digests become the leaves of the next tier of blocks. Each block's
proof from that tier is unioned in as one extra row of the block. This bounds group size regardless of source size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from loanlake.functions.quoting import quote_identifier
from loanlake.llm.documents import unique_column_name
from loanlake.operators.columns import union_all
from loanlake.operators.ranking import with_running_totals
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16
BLOCK_DIGITS = 2
BLOCK = ARITY**BLOCK_DIGITS

_OUTPUT_COLUMNS = ("doc_id", "source", "position", "leaf", "subroot", "root", "proof")
_EMPTY_PROOF_SQL = (
    "CAST(array() AS ARRAY<STRUCT<before: ARRAY<STRING>, after: ARRAY<STRING>>>)"
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<UTF-8 length>:<value>``, or ``-`` if null."""
    values = (col(quote_identifier(name)).cast("string") for name in fields)
    encoded = (
        coalesce(concat(octet_length(v).cast("string"), lit(":"), v), lit("-"))
        for v in values
    )
    return sha2(concat(*encoded), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``position`` in the source, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

    Each source's leaves are sorted by id. Every group of 16 nodes, and any shorter final group, is replaced by the
    SHA-256 of its hex digests until one node remains. The subroots, sorted bytewise by source with nulls first, are
    combined into the root the same way. A proof lists the siblings ``before`` and ``after`` the node at each level,
    from leaf to root.

    Null ids sort last, and ties on id are broken by leaf digest. Duplicate rows each get a leaf. Null and empty fields
    hash differently. Empty input produces no rows and no root. Other columns are kept only if they are listed in
    ``carry`` and do not collide with an output column.
    """
    carry = [name for name in carry if name.lower() not in _OUTPUT_COLUMNS]
    source = col("source").cast("string")
    doc_id = col("doc_id")
    leaves = docs.select(
        struct(
            source.isNotNull().alias("named"), coalesce(source, lit("")).alias("name")
        ).alias("tree"),
        leaf_digest(fields).alias("digest"),
        struct(doc_id, "source", *map(quote_identifier, carry)).alias("item"),
        monotonically_increasing_id().alias("copy"),
    )
    with scratch_tables(docs.sparkSession, "manifest") as scratch:
        order = struct(col("item.doc_id").isNull(), "item.doc_id", "digest", "copy")
        leaves = materialize(
            _rank_nodes(scratch.store(leaves), order, scratch), "manifest-leaves"
        )
        block_proofs = _build_block_proofs(
            leaves,
            _max_tree_width(leaves),
            partial(_build_subroot_proofs, scratch=scratch),
            scratch,
        )
        block_proofs = materialize(block_proofs, "manifest-blocks")
    passthrough_columns = (col("item").getField(name).alias(name) for name in carry)
    leaf_columns = (
        "item.doc_id",
        "item.source",
        col("rank").alias("position"),
        col("digest").alias("leaf"),
    )
    return _build_node_proofs(leaves, block_proofs).select(
        *leaf_columns,
        "above.subroot",
        "above.root",
        "above.proof",
        *passthrough_columns,
    )


def verify_proofs(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and the row's proof, and ``verified`` if it equals ``root``."""
    computed_root = aggregate(
        "proof", leaf, lambda acc, step: _digest(step["before"], acc, step["after"])
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", col("folded_root") == col("root")
    )


def verify_copies(
    docs: DataFrame, copies: Mapping[str, str], fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Build the manifest of ``docs`` and check a second copy of each row, such as a mirror, with ``verify_proofs``.

    ``copies`` maps a subset of ``fields`` to the columns that hold the copy's values.
    """
    copy_leaf_column = unique_column_name("copy_leaf", docs)
    docs = docs.withColumn(
        copy_leaf_column, leaf_digest([copies.get(field, field) for field in fields])
    )
    return verify_proofs(
        build_manifest(docs, fields, [copy_leaf_column]), col(copy_leaf_column)
    ).drop(copy_leaf_column)


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)


def _rank_nodes(nodes: DataFrame, order: Column, scratch: ScratchSpace) -> DataFrame:
    """Add each node's ``rank`` within its tree and the tree's ``width`` at that level."""
    ranked = nodes.withColumns({"order": order, "nodes": lit(1)})
    ranked = with_running_totals(ranked, ["tree"], "order", ["nodes"], scratch)
    return ranked.selectExpr(
        "tree", "nodes_total AS width", "nodes_before AS rank", "digest", "item"
    )


def _max_tree_width(nodes: DataFrame) -> int:
    return nodes.agg(F.max("width")).first()[0] or 0


def _build_block_proofs(
    nodes: DataFrame,
    max_width: int,
    build_root_proofs: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each block's proof in ``above``, keyed by block ``rank``. ``build_root_proofs`` handles the tree roots."""
    tops = _build_block_subtrees(
        nodes.withColumns({"item": lit(0), "above": lit(None)})
    )
    tops = tops.selectExpr(
        "tree",
        f"ceil(width / {BLOCK}) AS width",
        "block AS rank",
        "node.digest",
        "0 AS item",
    )
    tops = scratch.store(tops)
    return (
        build_root_proofs(tops)
        if max_width <= BLOCK
        else _build_node_proofs(
            tops,
            _build_block_proofs(
                tops, -(-max_width // BLOCK), build_root_proofs, scratch
            ),
        )
    )


def _build_subroot_proofs(tops: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the inclusion proof of each source's subroot in the top-level tree."""

    def add_empty_proof(root: DataFrame) -> DataFrame:
        return root.withColumn(
            "above", expr(f"struct(digest AS root, {_EMPTY_PROOF_SQL} AS proof)")
        )

    subroots = scratch.store(
        _rank_nodes(
            tops.selectExpr("0 AS tree", "digest", "tree AS item"), col("item"), scratch
        )
    )
    proofs = _build_node_proofs(
        subroots,
        _build_block_proofs(
            subroots, _max_tree_width(subroots), add_empty_proof, scratch
        ),
    )
    subroot_proof = col("above").withField("subroot", col("digest"))
    return proofs.select(
        col("item").alias("tree"),
        lit(0).cast("long").alias("rank"),
        subroot_proof.alias("above"),
    )


def _build_block_subtrees(nodes: DataFrame) -> DataFrame:
    """Return one row per block, with its subtree nested in ``node``. All levels share a single shuffle."""
    digits = {
        f"digit_{level}": expr(f"rank div {ARITY**level} % {ARITY}")
        for level in range(BLOCK_DIGITS)
    }
    node = when(col("digest").isNotNull(), struct("digest", "rank", "item"))
    subtrees = nodes.withColumns(
        {**digits, "block": expr(f"rank div {BLOCK}"), "node": node}
    )
    subtrees = subtrees.select(
        "tree", "width", "block", *digits, "node", "above"
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        child = when(
            col("node").isNotNull(),
            struct(col(digit).cast("int").alias("digit"), "node"),
        )
        parents = subtrees.groupBy("tree", "block", *list(digits)[level + 1 :]).agg(
            array_sort(collect_list(child), lambda a, b: a["digit"] - b["digit"])[
                "node"
            ].alias("children"),
            F.max("width").alias("width"),
            first("above", ignorenulls=True).alias("above"),
        )
        digests = col("children.digest")
        digest = when(_has_level(level), _digest(digests)).otherwise(digests[0])
        subtrees = parents.withColumn(
            "node", struct(digest.alias("digest"), "children")
        )
    return subtrees


def _has_level(level: int) -> Column:
    """Check whether the tree has multiple nodes at this level of a block. A single node is promoted unhashed."""
    return col("width") > ARITY**level


def _build_node_proofs(nodes: DataFrame, block_proofs: DataFrame) -> DataFrame:
    """Add each node's proof in ``above``: its siblings within the block, followed by the block's own proof."""
    proof_rows = block_proofs.selectExpr("tree", f"rank * {BLOCK} AS rank", "above")
    subtrees = _build_block_subtrees(union_all([nodes, proof_rows]))
    for level in reversed(range(BLOCK_DIGITS)):
        subtrees = subtrees.select(
            "tree", "width", inline(_children_with_proofs(level))
        )
    return subtrees.select("tree", "node.*", "above")


def _children_with_proofs(level: int) -> Column:
    digests = col("node.children.digest")
    proof = col("above.proof")

    def attach_proof(child: Column, index: Column) -> Column:
        step = struct(
            F.slice(digests, 1, index).alias("before"),
            F.slice(digests, index + 2, ARITY).alias("after"),
        )
        child_proof = when(_has_level(level), concat(array(step), proof)).otherwise(
            proof
        )
        return struct(
            child.alias("node"),
            col("above").withField("proof", child_proof).alias("above"),
        )

    return transform("node.children", attach_proof)
