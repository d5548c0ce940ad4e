"""Test that the sales rollup counts orders without holding per-order state in memory."""

from __future__ import annotations

import re

from shopweave.plans.sales import category_sales_rollup
from tests.scale.plans import get_physical_plan
from tests.support.compare import assert_matches_expected


def test_no_aggregate_groups_by_order_id(spark, awkward, no_broadcasts):
    result = category_sales_rollup(spark, awkward)
    assert not re.search(
        r"Aggregate\(keys?=\[[^\]]*order_id", get_physical_plan(result)
    )
    assert_matches_expected(result, awkward, "category_sales_rollup")
