"""Market basket analysis. A basket is the set of products on a sale's order lines."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.cooccurrence import (
    Baskets,
    find_frequent_itemsets,
    page_rank,
    count_partners,
    find_top_partners,
)
from shopweave.operators.frames import join_summary
from shopweave.operators.sales import select_with_join_key, sold_lines
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Source, open_tables


def bought_together(
    spark: SparkSession, source: Source, partners: int = 5, min_baskets: int = 2
) -> DataFrame:
    """List the products most often co-purchased with each product, with each pair's lift."""
    baskets = Baskets.of(
        sold_lines(open_tables(spark, source)), "order_id", "product_id"
    )
    support = baskets.members.groupBy("item").agg(F.count("*").alias("own"))
    total_baskets = baskets.members.select(
        F.countDistinct("basket").cast("double")
    ).scalar()
    return (
        find_top_partners(baskets, partners, min_baskets)
        .join(support, "item")
        .transform(
            join_summary,
            support.selectExpr("item AS other", "own AS others"),
            ["other"],
        )
        .withColumn(
            "lift", F.col("together") * total_baskets / F.expr("double(own) * others")
        )
        .selectExpr(
            "item AS product_id",
            "rank AS pair_rank",
            "other AS other_id",
            "together",
            "lift",
        )
    )


def frequent_baskets(
    spark: SparkSession, source: Source, min_baskets: int = 5, min_share: float = 0.0005
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_share``."""
    lines = stage(
        sold_lines(open_tables(spark, source)).select("order_id", "product_id")
    )
    total_baskets = lines.select("order_id").distinct().count()
    min_support = max(min_baskets, math.ceil(Fraction(str(min_share)) * total_baskets))
    frequent_products = (
        lines.groupBy("product_id").count().where(F.col("count") >= min_support)
    )
    baskets = Baskets.of(
        join_summary(lines, frequent_products, ["product_id"]), "order_id", "product_id"
    )
    return find_frequent_itemsets(baskets, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
    )


def product_copurchase_rank(
    spark: SparkSession, source: Source, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each product's centrality in the co-purchase graph using weighted PageRank."""
    tables = open_tables(spark, source)
    lines = sold_lines(tables).join(
        select_with_join_key(tables["product"], "product_id"), "product_id", "left_semi"
    )
    baskets = Baskets.of(lines, "order_id", "product_id")
    return (
        page_rank(
            baskets, select_with_join_key(tables["product"], "item"), passes, damping
        )
        .join(count_partners(baskets), "item", "left")
        .selectExpr(
            "item AS product_id", "coalesce(partners, 0) AS neighbours", "score"
        )
    )
