"""The ten business reports. Output columns keep the Spanish names that their consumers expect.

Names, cities, brands and payment methods compare ignoring case, accents and trailing spaces, while
roles and statuses compare exactly. No report filters on the ``active`` flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.money import subtotal, sum_money
from shopweave.functions.text import (
    LOOSE_COLLATION,
    label_rank,
    equals_ignore_case_and_accents,
)
from shopweave.operators.frames import aggregate_by_normalized_text, union_all
from shopweave.operators.integrity import with_generated_columns
from shopweave.operators.sales import select_with_join_key, rank_brands, sold_lines
from shopweave.schema import LOW_STOCK_THRESHOLD, ROLES, TABLES, UNSOLD_STATUSES
from shopweave.sources.store import Store
from shopweave.sources.tables import Source, open_tables

DEFAULT_CATEGORY = "Electronica"


def category_inventory(
    spark: SparkSession, source: Source, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """List a category's products with brand, price and stock, sorted by stock descending."""
    tables = open_tables(spark, source)
    categories = select_with_join_key(
        tables["category"].where(equals_ignore_case_and_accents("name", category)),
        "category_id",
    )
    subcategories = select_with_join_key(
        tables["subcategory"], "subcategory_id", "category_id", "name AS subcategoria"
    )
    return (
        tables["product"]
        .join(subcategories.join(categories, "category_id"), "subcategory_id")
        .selectExpr(
            "name AS producto",
            "brand AS marca",
            "price AS precio",
            "stock AS disponibilidad",
            "subcategoria",
        )
        .orderBy(F.desc("disponibilidad"))
    )


def low_stock(
    spark: SparkSession, source: Source, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """List the products with stock below the threshold, sorted by stock ascending."""
    products = open_tables(spark, source)["product"]
    low_stock_products = products.where(F.col("stock") < threshold)
    return low_stock_products.select("name", "brand", "stock").orderBy("stock")


def customers_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count default addresses per city; a user with two default addresses is counted twice."""
    default_addresses = open_tables(spark, source)["address"].where("is_default")
    return aggregate_by_normalized_text(
        default_addresses, "city", {"total_clientes": F.count("*")}
    )


def undelivered_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """List undelivered shipments, including returned ones, with their customer and carrier."""
    tables = open_tables(spark, source)
    return (
        tables["shipment"]
        .where(F.col("status") != "DELIVERED")
        .join(select_with_join_key(tables["orders"], "order_id", "user_id"), "order_id")
        .join(select_with_join_key(tables["users"], "user_id", "name"), "user_id")
        .selectExpr(
            "order_id AS orden_id",
            "name AS cliente",
            "shipping_method AS transportadora",
            "status AS estado_envio",
            "tracking_number AS guia",
        )
    )


def order_detail(spark: SparkSession, source: Source, order_id: int = 1) -> DataFrame:
    """List one order's lines with the prices paid."""
    tables = open_tables(spark, source)
    return (
        tables["order_item"]
        .where(F.col("order_id") == order_id)
        .join(select_with_join_key(tables["orders"], "order_id"), "order_id")
        .join(
            select_with_join_key(tables["product"], "product_id", "name"), "product_id"
        )
        .withColumn("total_item", subtotal(F.col("quantity"), F.col("unit_price")))
        .selectExpr(
            "order_id AS factura_nro",
            "name AS articulo",
            "quantity AS cant",
            "unit_price AS precio_unit",
            "total_item",
        )
    )


def brand_revenue(
    spark: SparkSession, source: Source, exclude: Sequence[str] = UNSOLD_STATUSES
) -> DataFrame:
    """Rank brands by revenue, with units sold, ignoring orders whose status is in ``exclude``."""
    tables = open_tables(spark, source)
    brands = select_with_join_key(tables["product"], "product_id", "brand")
    return rank_brands(sold_lines(tables, exclude), brands)


def payment_methods(
    spark: SparkSession, source: Source, status: str = "COMPLETED"
) -> DataFrame:
    """Count and sum the payments with the given status per payment method."""
    payments = open_tables(spark, source)["payment"].where(F.col("status") == status)
    aggregations = {"uso": F.count("*"), "total_recaudado": sum_money("amount")}
    return aggregate_by_normalized_text(
        payments, "method", aggregations
    ).withColumnRenamed("method", "metodo_pago")


def open_carts(spark: SparkSession, source: Source) -> DataFrame:
    """List all open carts, regardless of age, with their owners."""
    tables = open_tables(spark, source)
    return (
        tables["orders"]
        .where(F.col("status") == "CART")
        .join(
            select_with_join_key(tables["users"], "user_id", "name", "email"), "user_id"
        )
        .selectExpr(
            "name", "email", "total AS valor_carrito", "order_date AS desde_cuando"
        )
    )


def invoice_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each invoice with its customer and its order's destination city."""
    tables = open_tables(spark, source)
    return (
        tables["bill"]
        .join(
            select_with_join_key(tables["orders"], "order_id", "user_id", "address_id"),
            "order_id",
        )
        .join(select_with_join_key(tables["users"], "user_id", "name"), "user_id")
        .join(
            select_with_join_key(tables["address"], "address_id", "city"), "address_id"
        )
        .selectExpr(
            "reference AS nro_factura",
            "name AS cliente",
            "city AS ciudad_destino",
            "total AS valor_total",
        )
    )


def staff_directory(
    spark: SparkSession, source: Source, roles: Sequence[str] = ("ADMIN", "MANAGER")
) -> DataFrame:
    """List the users with the given roles, sorted by the role order in ``ROLES``."""
    staff = open_tables(spark, source)["users"].where(F.col("role").isin(*roles))
    return staff.select("name", "last_name", "email", "role").orderBy(
        label_rank("role", ROLES)
    )


def build_reports(
    spark: SparkSession,
    tables: Source,
    category: str = DEFAULT_CATEGORY,
    threshold: int = LOW_STOCK_THRESHOLD,
    order_id: int = 1,
) -> dict[str, DataFrame]:
    """Return the ten business reports, keyed by name."""
    return {
        "category_inventory": category_inventory(spark, tables, category),
        "low_stock": low_stock(spark, tables, threshold),
        "customers_by_city": customers_by_city(spark, tables),
        "undelivered_shipments": undelivered_shipments(spark, tables),
        "order_detail": order_detail(spark, tables, order_id),
        "brand_revenue": brand_revenue(spark, tables),
        "payment_methods": payment_methods(spark, tables),
        "open_carts": open_carts(spark, tables),
        "invoice_audit": invoice_audit(spark, tables),
        "staff_directory": staff_directory(spark, tables),
    }


def run_all_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    category: str = DEFAULT_CATEGORY,
    threshold: int = LOW_STOCK_THRESHOLD,
    order_id: int = 1,
) -> DataFrame:
    """Publish the ten reports as tables and return their row counts.

    The commit is atomic: if any report fails, the run fails and the previous reports are kept.
    """
    reports = build_reports(
        spark, open_tables(spark, source), category, threshold, order_id
    )
    store = Store(spark, target)
    store.commit(reports)
    return union_all(
        store[name].selectExpr(f"'{name}' AS report", "count(*) AS row_count")
        for name in reports
    )


def query_tables(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Register the ten tables as temporary views and run a Spark SQL query against them.

    As in the database, text columns use ``LOOSE_COLLATION`` and order lines include ``subtotal``.
    """
    tables = open_tables(spark, source)
    for name, table in TABLES.items():
        collated_cols = {
            f.name: F.collate(f.name, LOOSE_COLLATION) for f in table.fields if f.length
        }
        with_generated_columns(tables[name], table).withColumns(
            collated_cols
        ).createOrReplaceTempView(name)
    return spark.sql(sql)
