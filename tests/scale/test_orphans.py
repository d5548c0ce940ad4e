"""Test that orphan rows are found without sorting the parent or child table."""

from __future__ import annotations

from shopweave.operators.integrity import find_orphans
from shopweave.schema import TABLES
from tests.scale.plans import get_physical_plan
from tests.support.compare import collect_rows


def test_large_child_table_is_joined_only_to_missing_ids(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    bills = spark.range(20_001).selectExpr("id", "id AS order_id")
    tables = {"orders": spark.range(20_000), "bill": bills}
    orphans_df = find_orphans(tables, "bill", TABLES["bill"].field("order_id"))
    assert "Sort" not in get_physical_plan(orphans_df)
    assert collect_rows(orphans_df) == [("bill", 20_000, "order_id", 20_000)]
