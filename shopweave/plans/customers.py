"""Customer analytics: purchase history, cohorts and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.clock import truncate_to_month
from shopweave.functions.money import money_or_zero, sum_money
from shopweave.functions.text import loose_key
from shopweave.operators.components import connected_components
from shopweave.operators.frames import join_summary, top_per_key
from shopweave.operators.sales import select_with_join_key, get_sold_orders
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Source, open_tables


def customer_purchase_history(
    spark: SparkSession, source: Source, recent: int = 5
) -> DataFrame:
    """Summarize each user's sales and list the latest ones, newest first."""
    tables = open_tables(spark, source)
    summary = (
        get_sold_orders(tables)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("total").alias("spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    newest_first = [F.desc("order_date"), F.desc("order_id")]
    sorted_order_ids = F.sort_array(F.collect_list(F.struct("place", "order_id")))[
        "order_id"
    ]
    recent_orders = (
        top_per_key(get_sold_orders(tables), ["user_id"], newest_first, recent, "place")
        .groupBy("user_id")
        .agg(
            F.array_join(sorted_order_ids.cast("array<string>"), ",").alias(
                "recent_order_ids"
            )
        )
    )
    return (
        select_with_join_key(tables["users"], "user_id")
        .join(summary, "user_id", "left")
        .join(recent_orders, "user_id", "left")
        .fillna({"sale_count": 0, "recent_order_ids": ""})
        .withColumn("spent", money_or_zero("spent"))
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyers and revenue per cohort, defined by the month of a buyer's first sale.

    Sales are pre-aggregated by buyer and month, so each window partition has at most one row per
    month.
    """
    sales_by_user_month = get_sold_orders(open_tables(spark, source)).groupBy(
        "user_id", truncate_to_month("order_date").alias("month")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        sales_by_user_month.agg(F.sum("total").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("buyers"), sum_money("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .select("cohort_month", "months_since", "cohort_size", "buyers", "revenue")
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email or address."""
    tables = open_tables(spark, source)
    users = select_with_join_key(tables["users"], "node", "email")
    addresses = (
        tables["address"]
        .withColumnRenamed("user_id", "node")
        .join(users, "node", "left_semi")
    )
    links = users.select("node", F.array(loose_key("email")).alias("link")).union(
        addresses.select("node", F.array(*map(loose_key, ("street", "number", "city"))))
    )
    components = stage(connected_components(stage(links)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return users.join(
        join_summary(components, groups, ["component"]), "node", "left"
    ).selectExpr(
        "node AS user_id",
        "coalesce(first, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
