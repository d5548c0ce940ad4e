"""Tests for embedding child rows and lookup snapshots in parent rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopweave.operators.embedding import (
    collect_pages,
    embed_lookup,
    embed_many,
    embed_one,
)
from tests.support.compare import collect_rows


@pytest.fixture
def parents(spark):
    rows = [("1", "10"), ("1", "10"), ("2", "gone"), (None, None)]
    return spark.createDataFrame(rows, "id string, favourite string")


@pytest.fixture
def children(spark):
    rows = [
        (3, "1", "1"),
        (1, "10", "1"),
        (2, "2", "1"),
        (4, "10", "orphan"),
        (5, "3", None),
    ]
    return spark.createDataFrame(rows, "_pos int, id string, parent_id string")


def test_embed_many_preserves_input_order_and_drops_foreign_key(parents, children):
    nested_df = embed_many(parents, children, "id", "parent_id", "all", ["_pos"])
    expected = [("10",), ("2",), ("1",)]
    assert [row[-1] for row in collect_rows(nested_df.orderBy("id"))] == [
        [],
        expected,
        expected,
        [],
    ]


def test_embed_one_embeds_full_last_child_or_null(parents, children):
    nested_df = embed_one(parents, children, "id", "parent_id", "last", ["_pos"])
    assert [row[-1] for row in collect_rows(nested_df.orderBy("id"))] == [
        None,
        ("1", "1"),
        ("1", "1"),
        None,
    ]


def test_embed_lookup_replaces_foreign_key_with_last_matching_row(parents, children):
    nested_df = embed_lookup(parents, children, "id", "favourite", "snapshot", ["_pos"])
    matched_row = ("1", ("10", "orphan"))
    assert collect_rows(nested_df.orderBy("id")) == [
        (None, None),
        matched_row,
        matched_row,
        ("2", None),
    ]


def test_collect_pages_paginates_all_children_in_order(children):
    pages_df = collect_pages(children, "parent_id", ["_pos"], "page", page_size=2)
    assert sorted(collect_rows(pages_df)) == [
        ("1", 1, [("10",), ("2",)]),
        ("1", 2, [("1",)]),
        ("orphan", 1, [("10",)]),
    ]


def test_embed_many_does_not_aggregate_orphans_with_many_dangling_keys(spark):
    lines_df = spark.range(1100).selectExpr("id", "id % 110 AS fk")
    value = F.expr("if(fk < 10, id, raise_error('an orphan was gathered'))")
    nested_df = embed_many(
        spark.range(10), lines_df, "id", "fk", "lines", ["id"], value
    )
    assert [len(lines) for _, lines in collect_rows(nested_df)] == [10] * 10
