"""Approximate sales metrics computed with mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.clock import truncate_to_month
from shopweave.functions.text import loose_key
from shopweave.operators.sales import select_with_join_key, get_sold_orders, sold_lines
from shopweave.schema import MONEY_TYPE
from shopweave.sources.tables import Source, open_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# With this many counters, the count error is less than 0.03% of all order lines.
_MAX_TRACKED_ITEMS = 10_000


def approx_buyers_per_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each brand's distinct buyers per month, plus an all-time row with a null month."""
    tables = open_tables(spark, source)
    monthly_sketches = (
        sold_lines(tables)
        .join(
            select_with_join_key(tables["product"], "product_id", "brand"), "product_id"
        )
        .groupBy("brand", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("key", loose_key("brand"))
        .groupingSets([["key", "order_month"], ["key"]], "key", "order_month")
        .agg(
            F.min("brand").alias("brand"),
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .withColumn("brand", F.min("brand").over(Window.partitionBy("key")))
        .select("brand", "order_month", "line_count", "buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of sale totals per destination city."""
    tables = open_tables(spark, source)
    cities = select_with_join_key(tables["address"], "address_id", "city").withColumn(
        "key", loose_key("city")
    )
    # The sketch stores doubles, so convert to integer cents to keep amounts exact.
    cents = (F.col("total") * 100).cast("bigint")
    city_stats = (
        get_sold_orders(tables)
        .join(cities, "address_id")
        .groupBy("key")
        .agg(
            F.min("city").alias("city"),
            F.count("*").alias("sale_count"),
            F.percentile_approx(cents, list(QUANTILES.values()), _RANK_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_exprs = [
        f"cast(cents[{i}] * 0.01 AS {MONEY_TYPE}) AS {name}"
        for i, name in enumerate(QUANTILES)
    ]
    return city_stats.selectExpr("city", "sale_count", *quantile_exprs)


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least ``min_share`` of order lines, in one pass without a wide shuffle.

    The threshold is 10% below ``min_share``, so sketch error cannot exclude a qualifying product.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / threshold)
    sketch = F.expr(
        f"approx_top_k(product_id, {top_k}, {max(_MAX_TRACKED_ITEMS, 20 * top_k)})"
    )
    return (
        open_tables(spark, source)["order_item"]
        .agg(sketch.alias("leaders"), F.count("*").alias("total_lines"))
        .selectExpr("inline(leaders) AS (product_id, estimated_lines)", "total_lines")
        .where(F.col("estimated_lines") >= threshold * F.col("total_lines"))
    )
