"""Running totals, partitioned by year. Each micro-batch rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import to_day, truncate_to_month
from shopweave.functions.money import line_amount, sum_money
from shopweave.functions.text import loose_key
from shopweave.operators.sales import select_with_join_key, get_sold_orders
from shopweave.sources.scratch import stage
from shopweave.sources.store import Store, Upsert
from shopweave.sources.tables import open_tables, stream_table
from shopweave.streaming.runner import run_available_now


def stream_payment_methods(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate completed payments by day and payment method."""
    pay_date = F.coalesce(to_day("paid_at"), to_day("created_at"))
    totals = (
        stream_table(spark, source, "payment", files_per_batch)
        .where("status = 'COMPLETED'")
        .groupBy(pay_date.alias("pay_date"), loose_key("method").alias("key"))
        .agg(
            F.min("method").alias("method"),
            F.count("*").alias("payments"),
            sum_money("amount").alias("amount"),
        )
    )
    store = Store(spark, target)
    keys = ["pay_date", "key"]
    run_available_now(
        totals,
        store,
        lambda batch_df: {
            "takings": Upsert(batch_df, keys, _year_partition("pay_date"))
        },
    )
    return store["takings"].drop("key")


def stream_brand_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly revenue per brand as order items arrive for known orders and products.

    Spark does not split skewed join keys in a stateful query, so the stream stays stateless and
    each batch's sums are added to the stored totals.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    group_cols = ["order_month", "key"]

    def update_revenue(order_items: DataFrame) -> dict[str, Upsert]:
        sales = (
            order_items.join(get_sold_orders(tables), "order_id")
            .join(
                select_with_join_key(tables["product"], "product_id", "brand"),
                "product_id",
            )
            .groupBy(truncate_to_month("order_date").alias("order_month"), "brand")
            .agg(
                F.sum("quantity").alias("units"),
                sum_money(line_amount()).alias("revenue"),
            )
            # Wrap the brand in an array to make the join key null-safe.
            .withColumn("key", F.array(loose_key("brand")))
        )
        if "revenue" in store:
            sales = stage(sales)
            sales = sales.unionByName(
                store["revenue"].join(sales, group_cols, "left_semi")
            )
        totals = sales.groupBy(*group_cols).agg(
            F.min("brand").alias("brand"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        return {"revenue": Upsert(totals, group_cols, _year_partition("order_month"))}

    run_available_now(
        stream_table(spark, source, "order_item", files_per_batch),
        store,
        update_revenue,
    )
    return store["revenue"].drop("key")


def _year_partition(date_col: str) -> Column:
    return F.coalesce(F.year(date_col), F.lit(0))
