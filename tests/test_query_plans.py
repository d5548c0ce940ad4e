"""Tests for physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopweave.operators import crud
from shopweave.operators.frames import join_summary
from shopweave.operators.nesting import nest_tables
from shopweave.plans import customers, export_audit, reports, sales
from shopweave.schema import ORDERS
from shopweave.sources.tables import open_tables
from tests.support.compare import get_final_plan


@pytest.fixture
def large_tables(settings):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, large_tables):
    plan = get_final_plan(reports.low_stock(spark, sample))
    assert (
        "LessThan(stock,25)" in plan
        and "struct<name:string,stock:int,brand:string>" in plan
    )
    plan = get_final_plan(reports.order_detail(spark, sample))
    assert "EqualTo(order_id,1)" in plan and "EqualTo(id,1)" in plan
    plan = get_final_plan(
        crud.find(open_tables(spark, sample)["product"], {"brand": "x"})
    )
    assert "EqualNullSafe(brand,x)" in plan


def test_order_documents_shuffle_each_child_table_once(
    spark, sample, large_tables, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = get_final_plan(nest_tables(ORDERS, open_tables(spark, sample)))
    shuffle_keys = Counter(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    # In addition to the four child tables, the order IDs alone are shuffled to detect orphan rows.
    assert shuffle_keys == {"address_id": 2, "id": 2, "order_id": 4 + 1}
    assert re.search(r"partial_collect_list.*\n(.*Project.*\n)?.*LeftSemi", plan)


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark, large_tables):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_summary(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert "skew=true" in get_final_plan(
        joined_df.agg(F.sum(F.col("id") - F.col("first")))
    )


@pytest.mark.parametrize(
    "job", [sales.top_products_per_subcategory, customers.customer_purchase_history]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, large_tables, job):
    assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(job(spark, sample)))


@pytest.mark.parametrize(
    "job",
    [
        export_audit.check_cell_types,
        export_audit.check_primary_keys,
        export_audit.export_schema_drift,
    ],
)
def test_export_audits_parse_json_once_without_python_udfs_or_cross_joins(
    spark, sample, job
):
    plan = get_final_plan(job(spark, sample))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
