"""Sales, stock and delivery analyses. A sale is an order that is neither a cart nor cancelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.clock import to_day, truncate_to_month, seconds_between
from shopweave.functions.money import (
    MONEY_SUM_TYPE,
    line_amount,
    money_or_zero,
    sum_money,
)
from shopweave.functions.text import loose_key
from shopweave.operators.frames import (
    repartition_by_row_count,
    join_summary,
    top_per_key,
    skew_safe_semi_join,
)
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.sales import (
    catalog,
    select_with_join_key,
    get_order_status_flags,
    aggregate_product_sales,
    get_sold_orders,
    sold_lines,
)
from shopweave.schema import LOW_STOCK_THRESHOLD
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Source, open_tables


def largest_sale_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line items of the sale with the highest total, ignoring sales without lines."""
    tables = open_tables(spark, source)
    sales_with_lines = skew_safe_semi_join(
        get_sold_orders(tables), tables["order_item"], ["order_id"]
    )
    largest_sale = sales_with_lines.orderBy(F.desc("total"), "order_id").limit(1)
    return (
        tables["order_item"]
        .join(F.broadcast(largest_sale), "order_id")
        .join(
            select_with_join_key(tables["product"], "product_id", "name"),
            "product_id",
            "left",
        )
        .withColumn("subtotal", line_amount().cast(MONEY_SUM_TYPE))
        .selectExpr(
            "id AS line_id",
            "order_id",
            "user_id",
            "total AS order_total",
            "name AS product_name",
            "quantity",
            "unit_price",
            "subtotal",
        )
    )


def price_paid_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the prices paid for each product with its current price.

    ``repricing_gap`` is the change in revenue if past lines were charged at the current price.
    """
    tables = open_tables(spark, source)
    per_price = sold_lines(tables).groupBy("product_id", "unit_price")
    per_price = per_price.agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    return (
        per_price.join(
            select_with_join_key(tables["product"], "product_id", "price"), "product_id"
        )
        .groupBy("product_id", "price")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(unit_price = price, 0, lines))").alias("differing_lines"),
            F.min("unit_price").alias("min_paid"),
            F.max("unit_price").alias("max_paid"),
            sum_money(F.expr("units * (price - unit_price)")).alias("repricing_gap"),
        )
    )


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly sales by subcategory, with category, month and grand totals.

    Each order is counted on its first line in a group, which avoids a distinct count of order ids.
    """
    tables = open_tables(spark, source)
    group_cols = ["order_month", "category_id", "subcategory_id"]
    levels = ["subcategory", "category", "month", "all"]
    lines = tables["order_item"].join(catalog(tables), "product_id")
    lines = repartition_by_row_count(lines, ["order_id"], tables["order_item"].count())

    order_window = Window.partitionBy("order_id").orderBy(*group_cols)
    first_line_flags = {}
    for num_rolled_up, name in enumerate(levels):
        key = F.struct("order_id", *group_cols[: len(group_cols) - num_rolled_up])
        first_line_flags[name] = ~key.eqNullSafe(F.lag(key).over(order_window))
    subcategory_totals = (
        sold_lines({"orders": tables["orders"], "order_item": lines})
        .withColumn("order_month", truncate_to_month("order_date"))
        .withColumns(first_line_flags)
        .groupBy(*group_cols)
        .agg(
            *(F.count_if(name).alias(name) for name in levels),
            F.sum("quantity").alias("units"),
            sum_money(line_amount()).alias("revenue"),
        )
    )
    level_index = F.bit_count(F.grouping_id())
    return (
        subcategory_totals.rollup(*group_cols)
        .agg(
            F.lit(levels)[level_index].alias("level"),
            F.array(*map(F.sum, levels))[level_index].alias("order_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        .select("level", *group_cols, "order_count", "units", "revenue")
    )


def top_products_per_subcategory(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the top products by revenue in each subcategory, breaking ties by lowest id."""
    tables = open_tables(spark, source)
    products = select_with_join_key(
        tables["product"], "product_id", "subcategory_id", "name"
    )
    product_sales = aggregate_product_sales(sold_lines(tables)).join(
        products, "product_id"
    )
    order_by = [F.desc("revenue"), "product_id"]
    ranked = top_per_key(
        product_sales, ["subcategory_id"], order_by, count, "sales_rank"
    )
    return ranked.select(
        "subcategory_id", "sales_rank", "product_id", "name", "units", "revenue"
    )


def stock_cover(
    spark: SparkSession,
    source: Source,
    threshold: int = LOW_STOCK_THRESHOLD,
    days: int = 90,
) -> DataFrame:
    """Estimate days of cover for low-stock products from the ``days`` ending at the latest sale."""
    tables = open_tables(spark, source)
    start_date = (
        get_sold_orders(tables)
        .select(F.date_sub(F.max(to_day("order_date")), days - 1))
        .scalar()
    )
    recent_orders = get_sold_orders(tables).where(to_day("order_date") >= start_date)
    recent_sales = aggregate_product_sales(
        tables["order_item"].join(recent_orders, "order_id", "left_semi")
    )
    low_stock = select_with_join_key(
        tables["product"].where(F.col("stock") < threshold), "product_id", "stock"
    )
    units = F.coalesce("units", F.lit(0))
    on_hand = F.greatest("stock", F.lit(0)).cast("double")
    return low_stock.join(recent_sales, "product_id", "left").select(
        "product_id",
        "stock",
        units.alias("units_sold"),
        F.when(units > 0, on_hand * days / units).alias("cover_days"),
    )


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count each month's orders at each funnel stage: cart, checkout, payment and delivery."""
    tables = open_tables(spark, source)
    is_cart = F.col("status") == "CART"
    is_paid = ~is_cart & F.col("is_paid")
    return (
        tables["orders"]
        .join(
            get_order_status_flags(tables["payment"], is_paid=["COMPLETED"]),
            "id",
            "left",
        )
        .join(
            get_order_status_flags(tables["shipment"], has_arrived=["DELIVERED"]),
            "id",
            "left",
        )
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("started"),
            F.count_if(~is_cart).alias("checked_out"),
            F.count_if(is_paid).alias("paid"),
            F.count_if(is_paid & F.col("has_arrived")).alias("delivered"),
            money_or_zero(F.sum(F.when(is_cart, F.col("total")))).alias("cart_value"),
        )
    )


def carrier_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compare carriers by returns and by their exact median and 90th-percentile delivery time.

    Percentiles are computed from a cumulative count over distinct durations, so a carrier's
    shipments are never collected into a single task.
    """
    seconds = seconds_between("shipped_at", "delivered_at")
    duration = F.when((F.col("status") == "DELIVERED") & (seconds >= 0), seconds)
    histogram = stage(
        open_tables(spark, source)["shipment"]
        .groupBy("shipping_method", duration.alias("seconds"))
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(F.col("status") == "RETURNED").alias("returned"),
        )
        .withColumn("key", loose_key("shipping_method"))
    )
    carriers = histogram.groupBy("key").agg(
        F.min("shipping_method").alias("carrier"),
        F.sum("parcels").alias("shipments"),
        F.sum("returned").alias("returned"),
        F.expr("sum(if(seconds IS NULL, 0, parcels))").alias("timed"),
    )
    with_duration = histogram.dropna(subset="seconds")
    ordered = build_ordered_groups(
        with_duration, ["key"], ["seconds", "shipping_method"]
    )
    cumulative_counts = ordered.running_sum("reached", F.col("parcels")).rows

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("timed") * percent, F.col("seconds"))
        )

    percentiles = (
        join_summary(cumulative_counts, carriers.select("key", "timed"), ["key"])
        .groupBy("key")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )
    return carriers.join(percentiles, "key", "left").drop("key")
