"""Test that most rows with no matching join key are filtered out before the shuffle."""

from __future__ import annotations

from shopweave.operators import frames
from shopweave.operators.documents import select_documents
from tests.scale.plans import get_physical_plan
from tests.support.compare import assert_same_rows


def test_undersized_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 16)
    filtered_df = frames.possibly_among(spark.range(10_000), spark.range(100), ["id"])
    assert filtered_df.where("id < 100").count() == 100 and filtered_df.count() < 500


def test_documents_are_filtered_before_join(spark, no_broadcasts):
    documents = spark.range(999).selectExpr(
        "'a' collection", "bigint(NULL) origin", "id doc_no"
    )
    selected_df = select_documents(documents, documents.where("doc_no < 2"))
    assert "LeftSemi" in get_physical_plan(selected_df)
    assert_same_rows(selected_df, [("a", None, 0), ("a", None, 1)])
