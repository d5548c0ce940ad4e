from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shopweave.llm import manifest
from shopweave.llm.jobs import dataset_manifest, verify_dataset
from shopweave.llm.manifest import (
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from shopweave.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.plain_manifest import (
    compute_root_from_proof,
    leaf_of,
    reference_manifest,
)
from tests.support.compare import get_final_plan


def documents_with_length(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))


def assert_matches_reference(docs, fanout=3):
    expected = [
        (doc["doc_id"], doc["source"], *merkle_fields)
        for doc, *merkle_fields in reference_manifest(
            [row.asDict() for row in docs.collect()], fanout
        )
    ]
    actual = [
        (*row[:3], list(map(tuple, row.proof)), *row[4:])
        for row in build_manifest(docs, fanout).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("fanout, tile_rows", [(3, 9), (2, 16), (4, 1000)])
def test_manifest_matches_reference_across_tree_shapes(
    spark, monkeypatch, fanout, tile_rows
):
    monkeypatch.setattr(manifest, "TILE_ROWS", tile_rows)
    sources = [None, "", "-", "Z", "a", "é", "～", "🌿", "b", "c", "d", "hot"]
    sizes = [2, 1, 3, 4, 8, 9, 10, 27, 28, 1, 82, 250]
    rows = [
        (index * 7 - 20, f"text {index}", [None, "en"][index % 2], source)
        for source, size in zip(sources, sizes)
        for index in range(size)
    ]
    rows += [
        (doc_id, text, "", "hot") for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS
    ]
    docs = with_conflicting_columns(
        documents_with_length(spark, rows), "leaf", "node", "tree", "place", "proof"
    )
    assert_matches_reference(docs, fanout)


@pytest.mark.parametrize("sources", ["a", "aaaa", "abcd"])
def test_single_node_is_its_own_root(spark, sources):
    assert_matches_reference(
        documents_with_length(
            spark, [(doc_id, "x", None, s) for doc_id, s in enumerate(sources)]
        )
    )


def test_empty_input_returns_empty_manifest(spark):
    docs = documents_with_length(spark, [])
    assert verify_documents(docs, build_manifest(docs)).collect() == []


def test_verification_flags_only_changed_missing_and_added_rows(spark):
    rows = [(doc_id, f"text {doc_id}", "en", "ab"[doc_id % 2]) for doc_id in range(12)]
    duplicate_id_rows = [(20, "one"), (20, "other"), (None, None), (None, None)]
    manifest_df = stage(
        build_manifest(documents_with_length(spark, rows + duplicate_id_rows))
    )
    # Simulate corruption: a changed text, a changed source, a missing row and an added row.
    corrupted_rows = [
        (0, "text 0!", "en", "a"),
        (1, "text 1", "en", "a"),
        *rows[3:],
        (30, "new"),
        *duplicate_id_rows,
    ]
    corrupted_docs = with_conflicting_columns(
        documents_with_length(spark, corrupted_rows)
    )

    actual = verify_documents(corrupted_docs, manifest_df).collect()
    failed = {row.doc_id: row for row in actual if not row.verified}
    assert (
        len(actual) == 16 and set(failed) == {0, 1, 2} and failed[2].folded_root is None
    )
    changed_leaf = leaf_of(corrupted_docs.where("doc_id = 0").first().asDict())
    assert failed[0].folded_root == compute_root_from_proof(
        changed_leaf, failed[0].proof
    )
    assert {
        row.doc_id
        for row in find_unlisted_documents(corrupted_docs, manifest_df).collect()
    } == {0, 1, 30}


def test_saved_manifest_verifies_corpus_and_windows_are_partitioned_by_tile(
    spark, sample, tmp_path
):
    manifest_df = dataset_manifest(spark, sample)
    plan = get_final_plan(manifest_df)
    window_keys = re.findall(r"windowspecdefinition\((\w+)#\w+, (\w+)#", plan)
    assert set(window_keys) == {("tree", "tile")} and "lag(" in plan and "lead(" in plan
    assert "text" not in plan and "Python" not in plan

    manifest_df.write.parquet(str(tmp_path / "manifest"))
    result = verify_dataset(spark, sample, str(tmp_path / "manifest"))
    assert result.groupBy("verified").count().collect() == [(True, 1000)]
