"""Group similar token sets, prune candidates by overlap bounds and match members across groups."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa

# Maximum members and tokens per group. Further similar sets overflow into the next group.
GROUP_MEMBERS = 256
GROUP_TOKENS = 1 << 17

_LONG_LIST_TYPE = pa.list_(pa.int64())
_COLUMN_BATCH_SIZE = 8192

# A group's token union, its bit-packed member-by-token matrix, and per-member metadata.
GROUP_CONTENT_FIELDS = {
    "tokens": _LONG_LIST_TYPE,
    "holds": pa.binary(),
    "doc_id": _LONG_LIST_TYPE,
    "size": _LONG_LIST_TYPE,
    "copies": _LONG_LIST_TYPE,
    "leader": _LONG_LIST_TYPE,
}
GROUP_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "probes": _LONG_LIST_TYPE,
        "n_links": _LONG_LIST_TYPE,
        **GROUP_CONTENT_FIELDS,
    }
)
LINK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "leader", "link", "n_links"], pa.int64())
)


def build_groups(
    batches: Iterator[pa.RecordBatch], least: Fraction
) -> Iterator[list[dict]]:
    """Split token sets, sorted by anchor, into groups and link similar members within each."""
    members, n_tokens = [], 0
    for batch in batches:
        groups = []
        for member, shared_tokens in zip(
            batch.drop_columns("shared").to_pylist(), batch["shared"]
        ):
            is_full = (
                len(members) == GROUP_MEMBERS
                or n_tokens + len(shared_tokens) > GROUP_TOKENS
            )
            if members and (is_full or member["anchor"] != members[0]["anchor"]):
                groups.append(_group(members, least))
                members, n_tokens = [], 0
            members.append(member | {"shared": shared_tokens.values.to_numpy()})
            n_tokens += len(shared_tokens)
        yield groups
    if members:
        yield [_group(members, least)]


def open_groups(batches: Iterator[pa.RecordBatch], least: Fraction) -> Iterator[dict]:
    """Compare each pair of groups and yield one row per member with a match in the other group.

    Each row holds the member's link count. Members of the same connected component share a
    ``link`` value, so the output is linear in the size of the groups.
    """
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = map(_unpack_group, pair)
            matches = _match_members(left, right, least)
            if not matches.any():
                continue
            doc_ids, leaders = (
                np.append(left[name], right[name]) for name in ("doc_id", "leader")
            )
            adjacency = leaders[:, None] == leaders
            adjacency[: len(matches), len(matches) :] = matches
            columns = {
                "doc_id": doc_ids,
                "leader": leaders,
                "link": _propagate_min_labels(adjacency | adjacency.T, leaders),
                "n_links": np.append(
                    matches @ right["copies"], left["copies"] @ matches
                ),
            }
            yield {
                name: values[columns["n_links"] > 0] for name, values in columns.items()
            }


def _group(members: list[dict], least: Fraction) -> dict:
    group = {
        name: np.array([member[name] for member in members], np.int64)
        for name in ("doc_id", "size", "copies")
    }
    token_sets = [member["shared"] for member in members]
    group["tokens"], token_indices = np.unique(
        np.concatenate(token_sets), return_inverse=True
    )
    membership = np.zeros((len(token_sets), len(group["tokens"])), bool)
    membership[
        np.repeat(np.arange(len(token_sets)), list(map(len, token_sets))), token_indices
    ] = True
    group["holds"] = np.packbits(membership, axis=1).tobytes()

    # Prefix filtering: two matching sets must share a token in their rarest-first prefixes.
    prefixes = [
        tokens[: len(tokens) - ceil(least * member["size"]) + 1]
        for tokens, member in zip(token_sets, members)
    ]
    matches = _match_members(group, group, least)
    np.fill_diagonal(matches, False)
    return group | {
        "group": members[0]["doc_id"],
        "probes": np.unique(np.concatenate(prefixes)),
        "leader": _propagate_min_labels(matches, group["doc_id"]),
        "n_links": matches @ group["copies"],
    }


def _unpack_group(group: pa.StructScalar) -> dict:
    return {
        name: value.as_py() if name == "holds" else value.values.to_numpy()
        for name, value in group.items()
    }


def _match_members(left: dict, right: dict, least: Fraction) -> np.ndarray:
    """Return a boolean matrix of the member pairs with Jaccard similarity of at least ``least``."""
    _, left_indices, right_indices = np.intersect1d(
        left["tokens"], right["tokens"], assume_unique=True, return_indices=True
    )
    left_candidates, left_membership = _filter_candidates(left, left_indices, least)
    right_candidates, right_membership = _filter_candidates(right, right_indices, least)
    overlap = np.zeros((len(left_candidates), len(right_candidates)), np.int64)
    for start in range(0, len(left_indices) if overlap.size else 0, _COLUMN_BATCH_SIZE):
        token_slice = slice(start, start + _COLUMN_BATCH_SIZE)
        product = np.matmul(
            left_membership[:, token_slice],
            right_membership[:, token_slice].T,
            dtype=np.float32,
        )
        overlap += product.astype(np.int64)
    union = (
        left["size"][left_candidates, None] + right["size"][right_candidates] - overlap
    )
    matches = np.zeros((len(left["size"]), len(right["size"])), bool)
    matches[np.ix_(left_candidates, right_candidates)] = (
        overlap * least.denominator >= union * least.numerator
    )
    return matches


def _filter_candidates(
    group: dict, common_indices: np.ndarray, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members that could match the other group, and which common tokens each contains.

    A set's overlap with a group's token union is an upper bound on its overlap with any member.
    """
    packed = np.frombuffer(group["holds"], np.uint8).reshape(len(group["size"]), -1)
    membership = np.unpackbits(packed, axis=1)[:, common_indices]
    max_overlap = np.count_nonzero(membership, axis=1)
    candidates = np.flatnonzero(
        max_overlap * least.denominator >= group["size"] * least.numerator
    )
    return candidates, membership[candidates]


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
