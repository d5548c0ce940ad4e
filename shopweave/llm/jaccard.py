"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Tokens unique to one document cannot match and are excluded from the matrix, as are documents
   with too many of them to reach the threshold. Identical sets are deduplicated, and so are
   *equivalent sets*: same-size sets that differ only in unique tokens, such as templated documents.
2. Sets with the same *anchor*, the smallest hash among their median-frequency tokens, are likely
   to be similar. They are split into groups of bounded size, each storing the union of its tokens.
3. The matrix is stored as an inverted index. Probing it with each group's rarest tokens finds
   every group that could contain a match.
4. A set's overlap with a group's union is an upper bound on its overlap with each member. Exact
   overlaps are computed only when that bound reaches the threshold.

Counting links requires comparing every pair of groups in a cluster of near duplicates. When only
components are needed, each group is first compared with at most one other group. Pairs of groups
within a *family*, a large component found by that pass, are then skipped, since a link between
them cannot change the components.

Poor grouping affects run time but never recall. The tables joined to the texts or tokens grow with
the corpus, so those joins always use sort-merge and never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm import token_groups
from shopweave.llm.frames import select_id_and_text, map_batches, deduplicate_by_id
from shopweave.llm.shingles import (
    SHINGLE_BITS,
    count_unique_shingles,
    build_shingle_sets,
)
from shopweave.llm.token_groups import (
    GROUP_CONTENT_FIELDS,
    GROUP_SCHEMA,
    LINK_SCHEMA,
    build_groups,
    open_groups,
)
from shopweave.llm.words import counts_to_offsets, iter_chunks, to_list_array
from shopweave.operators.components import connected_components
from shopweave.operators.frames import join_summary
from shopweave.sources.scratch import stage, workspace

_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
    }
)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    its connected component) and ``n_links`` (the number of other documents it is linked to).
    If ``count_links`` is false, ``n_links`` is omitted and large clusters are much cheaper.

    A-Z are lowercased, and shingles are compared by 57-bit hashes. A text shorter than one shingle
    yields a single shingle; a null or blank text has no shingles or links. Texts are not truncated.
    Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows with a null ID are dropped,
    other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(select_id_and_text(docs).dropna(subset="doc_id"))
    with workspace(docs.sparkSession) as keep_result:
        unique_counts = stage(count_unique_shingles(texts, shingle_words))
        texts_with_counts = texts.join(unique_counts.hint("merge"), "doc_id", "left")
        sets = stage(
            map_batches(
                texts_with_counts, _sets, _SHINGLE_SETS_SCHEMA, shingle_words, least
            )
        )
        distinct_sets = (
            sets.dropna(subset="digest")
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("tokens").alias("tokens"),
            )
        )
        profiles = stage(_build_set_profiles(distinct_sets, least))
        representatives = profiles.groupBy("profile", "size").agg(
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("copies"),
            F.first("shared").alias("shared"),
        )
        groups = stage(
            map_batches(
                _partition_by_anchor(representatives), build_groups, GROUP_SCHEMA, least
            )
        )
        if count_links:
            links = _opened(
                _candidate_group_pairs(_matrix(groups), least), groups, least
            )
        else:
            groups, links = _find_connecting_links(representatives, groups, least)

        set_components = _propagate_to_equivalent_sets(
            profiles, representatives.join(_assign_components(groups, links), "doc_id")
        )
        digest_components = distinct_sets.join(set_components, "doc_id", "left").select(
            "digest",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        pruned_docs = sets.where(F.isnull("digest"))
        candidate_docs = join_summary(
            sets.dropna(subset="digest"), digest_components, ["digest"]
        )
        components = candidate_docs.unionByName(
            pruned_docs, allowMissingColumns=True
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return keep_result(components if count_links else components.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest ID in each component found by ``jaccard_join``.

    All columns are preserved. Rows are deduplicated by ``doc_id``; rows with a null ID are kept.
    """
    docs = deduplicate_by_id(docs)
    components = jaccard_join(docs, threshold, shingle_words, count_links=False)
    duplicates = components.where("doc_id != component_id")
    return docs.join(
        duplicates.hint("merge"), docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _sets(
    batches: Iterator[pa.RecordBatch], width: int, least: Fraction
) -> Iterator[dict]:
    """Yield each set's size, plus its digest and tokens if it shares enough tokens to match."""
    for chunk in iter_chunks(batches):
        tokens, sizes = build_shingle_sets(chunk["text"], width)
        shared_counts = sizes - chunk["private"].fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & _meets_threshold(shared_counts, sizes, least)
        yield {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "digest": [
                (
                    blake2b(tokens[start : start + size], digest_size=16).digest()
                    if is_candidate
                    else None
                )
                for start, size, is_candidate in zip(
                    counts_to_offsets(sizes), sizes, candidate_mask
                )
            ],
            "tokens": to_list_array(
                tokens[np.repeat(candidate_mask, sizes)], sizes * candidate_mask
            ),
        }


def _build_set_profiles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute each set's ``shared`` tokens, rarest first, and its 128-bit ``profile`` hash.

    Equivalent sets have the same profile and overlap in exactly their shared tokens.
    ``twins_link`` indicates whether that overlap meets the threshold.
    """
    postings = sets.select(
        "doc_id", "size", "copies", F.explode("tokens").alias("token")
    )
    frequency_buckets = (
        postings.groupBy("token")
        .count()
        .where("count > 1")
        .select("token", F.floor(F.log2("count")).alias("frequency"))
    )
    ranked_token = F.shiftleft("frequency", SHINGLE_BITS) + F.col("token")
    overlap = F.size("shared").cast("bigint")
    profile_hashes = (F.xxhash64(F.lit(salt), "size", "shared") for salt in range(2))
    return (
        join_summary(postings, frequency_buckets.hint("merge"), ["token"])
        .groupBy("doc_id", "size", "copies")
        .agg(F.sort_array(F.collect_list(ranked_token)).alias("shared"))
        .where(_meets_threshold(overlap, F.col("size"), least))
        .withColumn("profile", F.array(*profile_hashes))
        .withColumn(
            "twins_link", _meets_threshold(overlap, 2 * F.col("size") - overlap, least)
        )
    )


def _partition_by_anchor(sets: DataFrame) -> DataFrame:
    """Range-partition by anchor to co-locate similar sets, keeping each known ``family`` separate."""
    median_frequency = F.shiftright(
        F.expr("shared[int(size(shared) / 2)]"), SHINGLE_BITS
    )
    anchor_token = F.filter(
        "shared", lambda token: F.shiftright(token, SHINGLE_BITS) == median_frequency
    )[0]
    anchor = (
        F.array("family", anchor_token) if "family" in sets.columns else anchor_token
    )
    return (
        sets.drop("profile")
        .withColumn("anchor", anchor)
        .orderBy("anchor", "size", "doc_id")
    )


def _matrix(groups: DataFrame) -> DataFrame:
    """Build the token-group matrix, with one row per group and probe ``token``."""
    return groups.select(
        "group",
        F.size("size").alias("members"),
        F.array_min("size").alias("smallest"),
        F.array_max("size").alias("largest"),
        F.explode("probes").alias("token"),
    )


def _candidate_group_pairs(matrix: DataFrame, least: Fraction) -> DataFrame:
    """Return the pairs of groups that share a probe token and have compatible set sizes."""
    candidates = (
        matrix.alias("a").join(matrix.alias("b"), "token").where("a.group < b.group")
    )
    return _filter_compatible_sizes(candidates, least)


def _cross_family_pairs(
    matrix: DataFrame, families: DataFrame, least: Fraction
) -> DataFrame:
    """Return the candidate group pairs, excluding pairs within the same family.

    Tokens are first joined once per family, not per group, so same-family pairs are never built.
    """
    matrix = matrix.join(families, "group", "left")
    unassigned = matrix.where("family IS NULL")
    assigned = matrix.where("family IS NOT NULL")
    unassigned_pairs = unassigned.alias("a").join(matrix.alias("b"), "token")
    unassigned_pairs = unassigned_pairs.where(
        "b.family IS NOT NULL OR a.group < b.group"
    )

    token_families = assigned.selectExpr("token", "family AS other").distinct()
    left = join_summary(assigned, token_families.hint("merge"), ["token"]).where(
        "family < other"
    )
    right = assigned.withColumnRenamed("family", "other").hint("merge")
    assigned_pairs = left.alias("a").join(right.alias("b"), ["token", "other"])
    return _filter_compatible_sizes(unassigned_pairs, least).union(
        _filter_compatible_sizes(assigned_pairs, least)
    )


def _filter_compatible_sizes(candidates: DataFrame, least: Fraction) -> DataFrame:
    return (
        candidates.where(
            _meets_threshold(F.col("a.largest"), F.col("b.smallest"), least)
        )
        .where(_meets_threshold(F.col("b.largest"), F.col("a.smallest"), least))
        .selectExpr("a.group AS left_group", "b.group AS right_group")
        .distinct()
    )


def _star_pairs(matrix: DataFrame) -> DataFrame:
    """Pair each group with at most one hub: the largest group with its most common probe token."""
    hub = F.max(F.struct("members", "group"))["group"].alias("hub")
    hubs = (
        matrix.groupBy("token")
        .agg(F.count("*").alias("spread"), hub)
        .where("spread > 1")
    )
    return (
        join_summary(matrix, hubs.hint("merge"), ["token"])
        .groupBy(F.col("group").alias("left_group"))
        .agg(F.max(F.struct("spread", "hub"))["hub"].alias("right_group"))
        .where("left_group != right_group")
    )


def _opened(pairs: DataFrame, groups: DataFrame, least: Fraction) -> DataFrame:
    """Verify the candidate group pairs and return the links between their members."""
    for side in ("left", "right"):
        join_key = f"{side}_group"
        contents = groups.select(
            F.col("group").alias(join_key), F.struct(*GROUP_CONTENT_FIELDS).alias(side)
        )
        pairs = pairs.join(contents, join_key)
    return stage(
        map_batches(pairs.select("left", "right"), open_groups, LINK_SCHEMA, least)
    )


def _find_connecting_links(
    sets: DataFrame, groups: DataFrame, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return updated groups and enough links between them to compute the exact components.

    Groups containing family members are rebuilt by family. Otherwise, one unrelated set in each
    group would force all of those groups to be compared pairwise.
    """
    initial_components = stage(
        _assign_components(groups, _opened(_star_pairs(_matrix(groups)), groups, least))
    )
    large_components = (
        initial_components.groupBy("component_id")
        .count()
        .where(f"count > {token_groups.GROUP_MEMBERS}")
    )
    family_members = join_summary(
        initial_components, large_components, ["component_id"]
    )
    family_members = stage(
        family_members.selectExpr("doc_id", "component_id AS family")
    )

    group_members = groups.select("group", F.explode("doc_id").alias("doc_id"))
    affected_groups = stage(
        group_members.join(family_members, "doc_id").select("group").distinct()
    )
    affected_members = (
        group_members.join(affected_groups, "group")
        .join(family_members, "doc_id", "left")
        .drop("group")
    )
    rebuilt_groups = _partition_by_anchor(sets.join(affected_members, "doc_id"))
    rebuilt_groups = stage(
        map_batches(rebuilt_groups, build_groups, GROUP_SCHEMA, least)
    )
    groups = groups.join(affected_groups, "group", "left_anti").unionByName(
        rebuilt_groups
    )

    # A group's ID is the doc_id of one of its members; a family's ID is its smallest doc_id.
    families = family_members.withColumnRenamed("doc_id", "group")
    intra_family_links = rebuilt_groups.join(families, "group").selectExpr(
        "inline(arrays_zip(doc_id, leader))", "family AS link", "1L AS n_links"
    )
    cross_family_links = _opened(
        _cross_family_pairs(_matrix(groups), families, least), groups, least
    )
    return groups, cross_family_links.unionByName(intra_family_links)


def _assign_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_links, component_id)`` for every group member.

    Members connected within a group are already collapsed into a single node, their ``leader``.
    """
    intra_group_counts = groups.select(
        F.inline(F.arrays_zip("doc_id", "leader", "n_links"))
    )
    members = (
        intra_group_counts.unionByName(links.drop("link"))
        .groupBy("doc_id", F.col("leader").alias("node"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    nodes = stage(connected_components(links.selectExpr("leader AS node", "link")))
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = join_summary(nodes, component_ids, ["component"])
    return join_summary(members, labels, ["node"], "left").select(
        "doc_id", "n_links", F.coalesce("component_id", "node").alias("component_id")
    )


def _propagate_to_equivalent_sets(
    profiles: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``(doc_id, n_links, component_id)`` for every set linked to another set.

    Equivalent sets have the same matches as their representative. If they have no matches and do
    not link to each other, each remains a singleton.
    """
    profile_components = representatives.selectExpr(
        "profile", "component_id", "n_links", "copies AS all_copies"
    )
    n_links = F.expr("n_links + if(twins_link, all_copies - copies, 0)").alias(
        "n_links"
    )
    sets = join_summary(profiles, profile_components, ["profile"]).select(
        "doc_id", n_links, "component_id"
    )
    return sets.where("n_links > 0")


def _meets_threshold(
    part: Column | np.ndarray, total: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    return part * least.denominator >= total * least.numerator
