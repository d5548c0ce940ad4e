from __future__ import annotations

import random
import re
import struct
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopweave.llm.infilling import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    WORD_PATTERN,
    fill_in_middle,
    restore_text,
)
from shopweave.llm.jobs import infilling_checksums
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, get_final_plan

ADDED_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def reference_infilling(doc_id, text, unit=WORD_PATTERN, seed=1):
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode())
    units = re.findall(unit, text)
    split_hash_a, split_hash_b, sample_hash, form_hash = struct.unpack(
        ">4I", digest.digest()[:16]
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        value % (len(units) + 1) for value in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if form_hash % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize(
    "unit, seed", [(WORD_PATTERN, 1), (CHARACTER_PATTERN, 2), (LINE_PATTERN, 3)]
)
def test_edge_case_texts_match_reference_and_round_trip(spark, unit, seed):
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b",
        "<P",
        "S><",
        "<<>>",
        "ÿ\\0\\1",
        generate_prose(rng, 40, "east"),
    ] * 8
    texts += [
        "".join(rng.choices("<>PSM \né", k=rng.randrange(12))) for _ in range(300)
    ]
    rows = [
        *enumerate(texts, -5),
        (7, generate_prose(rng, 300_000)),
        (None, "no id"),
        *[(9, "a b c")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "output", "n")
    result = fill_in_middle(docs, seed=seed, unit=unit)
    actual = result.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    ).collect()

    assert len(actual) == len(rows) and {row.form for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    for row in actual:
        expected = reference_infilling(row.doc_id, row.text, unit, seed)
        assert tuple(row[name] for name in ADDED_COLUMNS) == expected
        assert row.restored == (row.text or "")
    assert_conflicting_columns_preserved(actual)


def test_preserves_text_not_matched_by_unit_pattern(spark):
    docs = documents(spark, [(doc_id, "  one, two; three. ") for doc_id in range(30)])
    result = fill_in_middle(docs, percent=100, unit="[a-z]+")
    restored = restore_text(F.col("output"), F.col("form"))
    assert result.select("n", restored == F.col("text")).distinct().collect() == [
        (3, True)
    ]


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_job_checksums_every_document_in_single_pass(spark, sample):
    def build_expected_row(doc):
        *split_metadata, output = reference_infilling(doc["doc_id"], doc["text"])
        digests = (
            sha256(text.encode()).hexdigest() for text in (output, doc["text"] or "")
        )
        return doc["doc_id"], *split_metadata, *digests

    result = infilling_checksums(spark, sample)
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert_same_rows(result, map(build_expected_row, docs))
    plan = get_final_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
