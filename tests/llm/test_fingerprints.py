from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopweave.llm.fingerprints import (
    combine_fingerprints,
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    likeness,
    to_hex,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def count_paragraphs(text):
    return Counter(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\n\n a\n",
        "a\nb\nb",
        "a b",
        "A\nb",
        "a\n" * 65_536,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        lines(range(20_000)),
        lines(reversed(range(20_000))),
        lines(range(19_999)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a")]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    actual = (
        fingerprint_documents(docs)
        .withColumn("hex", to_hex(F.col("fingerprint")))
        .collect()
    )
    assert len(actual) == len(rows) and {len(row.hex) for row in actual} == {1024}
    hex_and_counts = [(row.hex, count_paragraphs(row.text)) for row in actual]
    for (hex_a, counts_a), (hex_b, counts_b) in combinations(hex_and_counts, 2):
        assert (hex_a == hex_b) == (counts_a == counts_b)
    assert {row.hex for row in actual if not count_paragraphs(row.text)} == {"0" * 1024}
    assert_conflicting_columns_preserved(actual)
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_incremental_update_matches_full_recomputation(spark):
    original = fingerprint(F.lit(lines(range(50))))
    after_delete = delete_paragraphs(original, F.lit(lines(range(10))))
    updated = insert_paragraphs(after_delete, F.lit(lines([77])))
    expected = fingerprint(F.lit(lines([77, *range(10, 50)])))
    assert spark.range(1).select(updated == expected, original == expected).first() == (
        True,
        False,
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    rows = [(shift, lines(range(shift, shift + 100))) for shift in (0, 10, 50, 100)] + [
        (200, "")
    ]
    similarity = likeness(F.col("fingerprint"), fingerprint(F.lit(lines(range(100)))))
    actual = dict(
        fingerprint_documents(documents(spark, rows))
        .select("doc_id", similarity)
        .collect()
    )
    assert (actual[0], actual[200]) == (1, 0)
    assert [actual[10], actual[50], actual[100]] == pytest.approx(
        [0.9, 0.5, 0], abs=0.25
    )


def test_combined_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [(1, lines(range(40)), None, "whole"), (2, lines(range(39)), None, "short")]
    rows += [(3, lines([number]), None, "split") for number in range(40)]
    docs = fingerprint_documents(documents(spark, rows))
    actual = dict(combine_fingerprints(docs, ["source"]).collect())
    assert actual["whole"] == actual["split"] != actual["short"]
