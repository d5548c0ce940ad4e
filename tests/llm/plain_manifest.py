"""Pure-Python reference implementation of the Merkle manifest."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

from shopweave.llm.manifest import LEAF_FIELDS


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    values = [None if doc[name] is None else str(doc[name]) for name in LEAF_FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(value.encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and the inclusion proof for each input node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree(
        [digest(*siblings) for siblings in groups], fanout
    )
    return root, [
        [("".join(siblings[:index]), "".join(siblings[index + 1 :])), *parent_proof]
        for siblings, parent_proof in zip(groups, parent_proofs)
        for index in range(len(siblings))
    ]


def compute_root_from_proof(node_hash: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def reference_manifest(docs: list[dict], fanout: int = 3) -> list[tuple]:
    """Return a ``(document, leaf hash, proof, subroot, root)`` tuple for each document."""

    def source_key(doc):
        return doc["source"] is not None, (doc["source"] or "").encode()

    def sort_key(doc):
        return (
            source_key(doc),
            doc["doc_id"] is not None,
            doc["doc_id"] or 0,
            leaf_of(doc),
        )

    groups = [
        list(group) for _, group in groupby(sorted(docs, key=sort_key), source_key)
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc, leaf_of(doc), proof + subroot_proof, subroot, root)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]
