"""Tests that window results are the same whether or not skewed groups are split."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopweave.cli import get_all_jobs
from shopweave.operators import ordering
from tests.support.compare import (
    assert_matches_expected,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture
def split_any_hot_group(monkeypatch):
    monkeypatch.setattr(ordering, "SMALLEST_HOT_GROUP", 0)


@pytest.fixture
def split_every_group(split_any_hot_group, monkeypatch):
    monkeypatch.setattr(ordering, "HOT_SHARES", 0)


def test_splits_skewed_group_and_computes_exact_window_values(
    spark, split_any_hot_group
):
    choice = random.Random(0).choice
    rows = [
        (
            choice([None, None, "hot", "hot", choice("abc")]),
            position,
            choice([None, -3, position]),
        )
        for position in range(400)
    ]
    groups = ordering.build_ordered_groups(
        spark.createDataFrame(rows, "key string, at int, v int"), ["key"], ["at"]
    )
    assert groups.split
    assert groups.frame.groupBy("_piece").count().agg(F.max("count")).first()[0] < 60

    def compute_expected_row(key, position, value):
        non_null = [
            (pos, v) for row_key, pos, v in rows if row_key == key and v is not None
        ]
        running_values = [v for pos, v in non_null if pos <= position]
        preceding = [None] + [v for pos, v in non_null if pos < position]
        following = [v for pos, v in non_null if pos > position] + [None]
        total = sum(running_values) if running_values else None
        return (
            key,
            position,
            value,
            total,
            max(running_values, default=None),
            preceding[-1],
            following[0],
        )

    value_col = F.col("v")
    windowed = (
        groups.running_sum("sum", value_col)
        .running_max("max", value_col)
        .previous("before", value_col)
        .following("after", value_col)
    )
    assert_same_rows(windowed.rows, [compute_expected_row(*row) for row in rows])


def test_does_not_split_balanced_groups(spark, split_any_hot_group):
    df = spark.range(1_000).withColumn("key", F.col("id") % 100)
    assert not ordering.build_ordered_groups(df, ["key"], ["id"]).split


def test_numbers_duplicates_per_key_including_null_keys(spark, split_any_hot_group):
    rows = [(key, position) for key in (None, "hot") for position in range(1, 41)] + [
        ("a", 1),
        ("b", 1),
    ]
    df = spark.createDataFrame(rows[::-1], "key string, at int")
    numbered_df = ordering.number_duplicates(df, ["key"], ["at"], "copy")
    assert_same_rows(numbered_df, [(key, position, position) for key, position in rows])


def test_assigned_ids_start_after_max_existing_id(spark):
    df = spark.range(500).selectExpr("-id AS place").repartition(7)
    numbered_df = ordering.assign_ids(df, ["place"], existing=spark.range(41))
    assert collect_rows(numbered_df.orderBy("place").select("id")) == [
        (key,) for key in range(41, 541)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "apply_update_statements",
        "carrier_delivery_times",
        "double_charges",
        "product_price_history",
    ],
)
def test_jobs_match_expected_output_with_split_groups(
    spark, awkward, split_every_group, job
):
    assert_matches_expected(get_all_jobs()[job](spark, awkward), awkward, job)


def test_assigns_consecutive_ids_across_many_range_partitions(spark, awkward, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    job = "assign_consecutive_ids"
    assert_matches_expected(get_all_jobs()[job](spark, awkward), awkward, job)
