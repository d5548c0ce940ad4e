"""Sold orders, order lines and sales aggregations shared by most reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.money import line_amount, sum_money
from shopweave.operators.frames import aggregate_by_normalized_text
from shopweave.schema import UNSOLD_STATUSES
from shopweave.sources.tables import Tables


def select_with_join_key(df: DataFrame, join_key: str, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``id``, aliased to the foreign key name ``join_key``."""
    return df.selectExpr(f"id AS {join_key}", *columns)


def get_sold_orders(
    tables: Tables, excluded_statuses: Sequence[str] = UNSOLD_STATUSES
) -> DataFrame:
    """Return the orders whose status counts as sold, keyed by ``order_id``."""
    sold_orders = tables["orders"].where(~F.col("status").isin(*excluded_statuses))
    return select_with_join_key(
        sold_orders, "order_id", "user_id", "address_id", "order_date", "total"
    )


def sold_lines(
    tables: Tables, excluded_statuses: Sequence[str] = UNSOLD_STATUSES
) -> DataFrame:
    """Return the lines of all sold orders, joined with their order's columns."""
    return tables["order_item"].join(
        get_sold_orders(tables, excluded_statuses), "order_id"
    )


def catalog(tables: Tables) -> DataFrame:
    """Map each ``product_id`` to its ``subcategory_id`` and ``category_id``, where both exist."""
    subcategories = select_with_join_key(
        tables["subcategory"], "subcategory_id", "category_id"
    )
    subcategories = subcategories.join(
        select_with_join_key(tables["category"], "category_id"), "category_id"
    )
    return select_with_join_key(tables["product"], "product_id", "subcategory_id").join(
        subcategories, "subcategory_id"
    )


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into ``units`` and ``revenue`` per ``product_id``."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), sum_money(line_amount()).alias("revenue")
    )


def rank_brands(lines: DataFrame, brands: DataFrame) -> DataFrame:
    """Return units and revenue per brand, sorted by revenue descending.

    ``brands`` maps each ``product_id`` to its ``brand``. Lines are pre-aggregated per product so
    that best sellers do not skew the join.
    """
    aggs = {"unidades_vendidas": F.sum("units"), "total_ventas_cop": F.sum("revenue")}
    per_brand = aggregate_by_normalized_text(
        aggregate_product_sales(lines).join(brands, "product_id"), "brand", aggs
    )
    return per_brand.withColumnRenamed("brand", "marca").orderBy(
        F.desc("total_ventas_cop")
    )


def get_order_status_flags(
    child_df: DataFrame, **statuses_by_flag: Sequence[str]
) -> DataFrame:
    """Flag, per order ``id``, whether any payment or shipment has one of each flag's statuses."""
    flags = [
        F.bool_or(F.col("status").isin(*statuses)).alias(name)
        for name, statuses in statuses_by_flag.items()
    ]
    return child_df.groupBy(F.col("order_id").alias("id")).agg(*flags)
