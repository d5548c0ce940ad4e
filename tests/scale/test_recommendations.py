"""Test that recommendation candidates stay distributed and are never broadcast."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shopweave.plans import learning
from tests.scale.plans import get_physical_plan
from tests.support.shops import row, write_shop


def test_candidates_are_not_broadcast_even_with_few_users(spark, tmp_path, monkeypatch):
    def assign_single_cluster(purchases, _):
        users = purchases.groupBy("user_id").agg(F.count("*").alias("products"))
        return users.withColumns({"taste": F.lit(1), "peers": F.lit(1)})

    monkeypatch.setattr(learning, "_with_taste", assign_single_cluster)
    order_items = [row("order_item", key, product_id=key) for key in range(500)]
    source = write_shop(
        tmp_path, {"orders": [row("orders", 1)], "order_item": order_items}
    )
    plan = get_physical_plan(learning.recommend_products(spark, source))
    assert re.findall(r"(\w+Join) \[taste#", plan) == ["ShuffledHashJoin"]
