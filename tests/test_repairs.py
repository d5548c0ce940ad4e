"""Tests for merging duplicate rows."""

from __future__ import annotations

import json
from datetime import datetime

from shopweave.plans.integrity import check_unique_keys
from shopweave.plans.repairs import merge_duplicate_rows
from shopweave.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shops import START_TIME, row, write_shop


def test_category_merge_cascades_to_subcategories_and_is_idempotent(spark, tmp_path):
    shop = {
        "category": [row("category", 1, name="Té"), row("category", 2, name="TE ")],
        "subcategory": [
            row("subcategory", 5, category_id=2, name="Verde"),
            row("subcategory", 6, category_id=1, name="verde"),
            row("subcategory", 7, category_id=2, name="VERDE"),
        ],
        "product": [row("product", key, subcategory_id=key) for key in (5, 6, 99)],
    }
    source = write_shop(tmp_path / "shop", shop)
    target = str(tmp_path / "target")
    now = datetime(2026, 5, 1)
    merge_duplicate_rows(spark, source, target, now)
    rerun_df = merge_duplicate_rows(spark, source, target)
    assert collect_rows(rerun_df.groupBy("action").count()) == [("kept", 5)]

    store = Store(spark, target)
    products_df = store["product"].select("id", "subcategory_id", "updated_at")
    assert_same_rows(
        products_df, [(5, 5, START_TIME), (6, 5, now), (99, 99, START_TIME)]
    )
    merged_rows = {
        row[:3]: json.loads(row[3]) for row in collect_rows(store["merged_rows"])
    }
    assert sorted(merged_rows) == [
        ("category", 2, 1),
        ("subcategory", 6, 5),
        ("subcategory", 7, 5),
    ]
    assert merged_rows["subcategory", 7, 5]["category_id"] == "2"
    assert check_unique_keys(spark, target).isEmpty()
