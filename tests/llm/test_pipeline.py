from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from shopweave.llm import jobs
from shopweave.sources.scratch import stage
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard import compare_all_pairs


@pytest.fixture(scope="module")
def results(spark, sample):
    """Return the sample documents followed by the output of each pipeline stage, in order."""
    dfs = [jobs.read_table(spark, sample, "documents")]
    for _, apply in corpus_pipeline.STAGES:
        dfs.append(stage(apply(spark, dfs[-1], sample)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def test_classifier_drops_only_low_quality_documents(spark, sample, results):
    kept_ids = {row.doc_id for row in results[1]}
    labels = jobs.read_table(spark, sample, "labels").collect()
    assert sum((row.doc_id in kept_ids) == row.quality for row in labels) > 0.98 * len(
        labels
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    clusters = compare_all_pairs([row[:2] for row in results[1]], 75, 5)
    assert sorted(row.doc_id for row in results[2]) == sorted(
        {row[2] for row in clusters}
    )


def test_redacts_secrets_and_leaves_other_text_unchanged(results):
    expected = {
        row.doc_id: re.sub("[0-9a-f]{40}", "[REDACTED]", row.text) for row in results[2]
    }
    assert {row.doc_id: row.text for row in results[3]} == expected
    assert any("[REDACTED]" in row.text for row in results[3])
    assert all(row.n_chars == len(row.text) for row in results[3])


def test_packing_includes_every_document_in_source_mix(results):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in results[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    start_counts = Counter(
        piece.doc_id for row in results[5] for piece in row.pieces if not piece.start
    )
    assert start_counts == Counter(row.doc_id for row in results[4])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a b"), (2, "a b"), (None, "c", "x", "y")]]
)
def test_pipeline_handles_empty_and_edge_case_corpora(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for row in packed for piece in row.pieces} == {
        row[0] for row in rows
    }


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, apply):
    text, long_text = (
        generate_prose(random.Random(num_words), num_words)
        for num_words in (80, 30_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, text),
        (None, text),
        (5, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.selectExpr("doc_id", "int(NULL) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = apply(spark, docs, str(tmp_path)).collect()

    if name == "packing":
        start_counts = Counter(
            piece.doc_id for row in result for piece in row.pieces if not piece.start
        )
        assert start_counts == Counter(doc_id for doc_id, _ in rows)
        return
    assert_conflicting_columns_preserved(result)
    input_counts = Counter(rows)
    output_counts = Counter((row.doc_id, row.text) for row in result)
    if name == "source_mix":
        assert {output_counts[row] / count for row, count in input_counts.items()} <= {
            1,
            2,
        }
    elif name == "near_duplicates":
        assert output_counts == input_counts - Counter([(3, text), (4, text)])
    else:
        assert output_counts == input_counts


def test_models_are_accurate_on_held_out_documents(spark, sample):
    def accuracy(predictions, table, is_correct_sql):
        joined_df = predictions.where("held_out").join(
            jobs.read_table(spark, sample, table), "doc_id"
        )
        return joined_df.selectExpr(f"avg(int({is_correct_sql}))").first()[0]

    assert (
        accuracy(
            jobs.document_languages(spark, sample), "documents", "lang = lang_pred"
        )
        > 0.98
    )
    assert (
        accuracy(jobs.quality_scores(spark, sample), "labels", "quality = predicted")
        > 0.95
    )


def test_stage_releases_freed_driver_memory_before_running(spark, monkeypatch):
    jvm, block_size = spark.sparkContext._jvm, 100_000
    status_path = Path(f"/proc/{jvm.java.lang.ProcessHandle.current().pid()}/status")

    def get_resident_bytes(*_):
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    # Keep some blocks allocated so the allocator cannot return the freed ones to the OS on its own.
    platform = jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    blocks = [allocate(block_size) for _ in range(2001)]
    for block in blocks:
        fill(block, 1, block_size)
    for block in set(blocks) - set(blocks[::20]):
        free(block)

    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", get_resident_bytes)
    released_bytes = get_resident_bytes() - corpus_pipeline.deduplicate(spark, None, "")
    for block in blocks[::20]:
        free(block)
    assert released_bytes > block_size * len(blocks) / 2
