"""Test that PageRank iterations neither broadcast the scores nor reshuffle the basket members."""

from __future__ import annotations

from shopweave.operators import cooccurrence
from tests.support import plain_graphs
from tests.support.compare import assert_same_rows, get_final_plan
from tests.test_graphs import NUM_PRODUCTS, make_shop_with_baskets


def test_scores_are_exact_across_multiple_lanes_and_never_broadcast(spark, monkeypatch):
    shop = make_shop_with_baskets([[0, 1, 2], [0, 2], [0, 3], [0, 1], [0, 4, 5], [6]])
    order_items = [
        (item["order_id"], item["product_id"]) for item in shop["order_item"]
    ]
    baskets = cooccurrence.Baskets.of(
        spark.createDataFrame(order_items, "a bigint, b bigint"), "a", "b"
    )
    plans, original_stage = [], cooccurrence.stage

    def recording_stage(df):
        plans.append(get_final_plan(df))
        return original_stage(df)

    monkeypatch.setattr(cooccurrence, "BASKETS_PER_LANE", 2)
    monkeypatch.setattr(cooccurrence, "stage", recording_stage)
    scores = cooccurrence.page_rank(
        baskets, spark.range(NUM_PRODUCTS).toDF("item"), 2, 0.85
    )
    expected = plain_graphs.product_copurchase_rank(shop, passes=2)
    assert_same_rows(scores, [(item, score) for item, _, score in expected])
    plan_above_cache = plans[-1].partition("InMemoryRelation")[0]
    assert (
        "ShuffledHashJoin" in plan_above_cache and "Broadcast" not in plan_above_cache
    )
