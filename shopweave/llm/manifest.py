"""Build and verify a Merkle manifest: one root per dataset and an inclusion proof per document.

Each source's documents, ordered by id, are the leaves of a tree whose root is the source's
*subroot*. The subroots, ordered by source, are the leaves of a second tree that yields the dataset
*root*. A parent is the SHA-256 of a group of consecutive nodes, concatenated as hex strings. The
last group in a level may be smaller than the fanout.

Nodes are partitioned into fixed-size *tiles*, so a large source can be spread over any number of
tasks. Within a tile, each node is stored in the row of its first leaf. Its siblings are then at
fixed offsets that ``lag`` and ``lead`` can read, so several levels share one shuffle and one sort.
The tile roots form a much smaller table that is processed recursively, and its proofs are joined
back to the tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators.frames import join_summary
from shopweave.operators.ordering import number_rows
from shopweave.sources.scratch import release, stage

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A tile spans as many tree levels as fit within this row limit.
TILE_ROWS = 1000

_PROOF_TYPE = "array<struct<before string, after string>>"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, each encoded as ``<size in bytes>:<value>``, or as ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        size = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(
    docs: DataFrame, fanout: int = 3, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``leaf``, ``proof``, ``subroot`` and ``root`` for each row.

    A proof has one step per level from leaf to root. Each step holds the concatenated sibling
    digests ``before`` and ``after`` the node. A source with one leaf uses it as the subroot, and a
    dataset with one subroot uses it as the root.

    Texts are hashed in full on the map side, so digests are shuffled instead of texts. Null sources
    and ids sort first, and sources are compared bytewise. Rows with the same id are ordered by leaf
    digest, and duplicate rows each get a leaf. Other columns are ignored, and empty input produces
    an empty manifest.
    """
    if fanout < 2:
        raise ValueError("A parent needs room for two children")
    leaves = stage(docs.select("doc_id", "source", leaf_digest(fields).alias("leaf")))
    numbered = number_rows(leaves, ["source", "doc_id", "leaf"], "number")
    release(leaves)

    # Wrap the source in an array to make the join key null-safe.
    keyed = numbered.withColumn("key", F.array("source"))
    tree_id = F.min("number").alias("tree")
    tree_size = F.count("*").alias("size")
    trees = stage(keyed.groupBy("key").agg(tree_id, tree_size))
    num_sources, max_tree_size = (
        trees.agg(F.count("*"), F.max("size")).fillna(0).first()
    )
    nodes = join_summary(keyed, trees, ["key"]).selectExpr(
        "doc_id",
        "source",
        "leaf",
        "tree",
        "number - tree AS place",
        "size",
        "leaf AS node",
    )

    def init_root_proof(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"proof": F.array().cast(_PROOF_TYPE), "tops": F.array("node")}
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        ranked = number_rows(subroots, ["tree"], "number").selectExpr(
            "struct(*) AS row",
            "0L AS tree",
            "number - 1 AS place",
            f"{num_sources}L AS size",
            "node",
        )
        return _build_proofs(ranked, num_sources, fanout, init_root_proof).selectExpr(
            "row.*", "proof", "array_prepend(tops, row.node) AS tops"
        )

    return _build_proofs(nodes, max_tree_size, fanout, build_subroot_proofs).selectExpr(
        "doc_id", "source", "leaf", "proof", "tops[0] AS subroot", "tops[1] AS root"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof."""
    return F.aggregate(proof, leaf, _parent_digest)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify a copy of the dataset against each entry of its manifest.

    Adds ``folded_root``, the root recomputed from the entry's proof and the document with the same
    id, and ``verified``, whether it equals the manifest root. If several documents share the id, an
    unmodified one is preferred, then the one with the smallest leaf digest. If the document is
    missing, ``folded_root`` is null. Use :func:`find_unlisted_documents` to find documents that are
    not in the manifest.
    """
    actual_leaves = stage(
        docs.select(F.array("doc_id").alias("key"), leaf_digest(fields).alias("leaf"))
    )
    expected_leaves = manifest.select(F.array("doc_id").alias("key"), "leaf").distinct()
    fallback_leaves = actual_leaves.groupBy("key").agg(F.min("leaf").alias("stand_in"))
    # These tables all grow with the dataset, so use sort-merge joins and never broadcast them.
    unmatched = expected_leaves.join(
        actual_leaves.select("leaf").distinct().hint("merge"), "leaf", "left_anti"
    )
    changed = join_summary(unmatched, fallback_leaves.hint("merge"), ["key"], "left")

    resolved_leaf = F.when(F.isnull("key"), F.col("leaf")).otherwise(F.col("stand_in"))
    # A shuffle hash join built on the narrow side streams the proofs without sorting them.
    return (
        join_summary(manifest, changed.hint("shuffle_hash"), ["leaf"], "left")
        .select(
            *manifest.columns,
            compute_root_from_proof(resolved_leaf, F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
    )


def find_unlisted_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for rows added or modified since the manifest was built."""
    actual_leaves = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    expected_leaves = manifest.select("leaf").distinct()
    return join_summary(actual_leaves, expected_leaves, ["leaf"], "left_anti").select(
        "doc_id", "leaf"
    )


def _build_proofs(
    nodes: DataFrame,
    max_tree_size: int,
    fanout: int,
    build_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recursively add each node's ``proof`` and ``tops``, the tree roots along its proof path.

    Each ``node`` has a zero-based ``place`` in a ``tree`` whose ``size`` is at most
    ``max_tree_size``. ``build_root_proofs`` is the base case, adding both columns to the tree roots.
    """
    if max_tree_size <= 1:
        return build_root_proofs(nodes)
    levels = 1
    while fanout**levels < max_tree_size and fanout ** (levels + 1) <= TILE_ROWS:
        levels += 1
    tile_size = fanout**levels

    hashed_tiles = _hash_subtrees(
        nodes.withColumn("tile", F.expr(f"place DIV {tile_size}")), levels, fanout
    )
    tile_roots = hashed_tiles.where(f"place % {tile_size} = 0").selectExpr(
        "tree", "tile AS place", f"(size - 1) DIV {tile_size} + 1 AS size", "node"
    )
    upper_proofs = _build_proofs(
        stage(tile_roots),
        (max_tree_size - 1) // tile_size + 1,
        fanout,
        build_root_proofs,
    )
    upper_proofs = stage(
        upper_proofs.selectExpr("tree", "place AS tile", "proof AS rest", "tops")
    )
    joined = hashed_tiles.join(upper_proofs.hint("merge"), ["tree", "tile"])
    return joined.withColumn("proof", F.concat("proof", "rest"))


def _hash_subtrees(nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """Store each tile's root in the ``node`` of its first row, and add per-row in-tile proofs."""
    tile_window = Window.partitionBy("tree", "tile").orderBy("place")
    step_columns = [f"step_{level}" for level in range(levels)]
    for level, step_column in enumerate(step_columns):
        stride = fanout**level
        node_index = F.expr(f"place DIV {stride}")
        node_count = F.expr(f"(size - 1) DIV {stride} + 1")
        child_index = node_index % fanout
        group_size = F.least(node_count - (node_index - child_index), F.lit(fanout))
        offsets = range(1, fanout)
        before = [
            F.when(
                offset <= child_index, F.lag("node", offset * stride).over(tile_window)
            )
            for offset in offsets
        ]
        after = [
            F.when(
                child_index + offset < group_size,
                F.lead("node", offset * stride).over(tile_window),
            )
            for offset in offsets
        ]
        siblings = F.struct(
            F.concat_ws("", *reversed(before)).alias("before"),
            F.concat_ws("", *after).alias("after"),
        )
        # A tree already reduced to a single node needs no further proof steps.
        nodes = nodes.withColumn(
            step_column, F.when(F.isnotnull("node") & (node_count > 1), siblings)
        )
        node = F.col("node")
        parent = _parent_digest(F.col("node"), F.col(step_column))
        nodes = nodes.withColumn(
            "node", F.when(node_count == 1, node).when(child_index == 0, parent)
        )

    running_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = (
        F.last(step_column, ignorenulls=True).over(running_window)
        for step_column in step_columns
    )
    return nodes.withColumn("proof", F.array_compact(F.array(*forward_filled))).drop(
        *step_columns
    )


def _parent_digest(node: Column, step: Column) -> Column:
    return F.sha2(F.concat(step["before"], node, step["after"]), 256)
