"""Flatten order documents with varying schemas into typed order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.json_text import string_fields
from shopweave.functions.text_form import from_text
from shopweave.operators.frames import evaluate_once
from shopweave.schema import MONEY_TYPE, PRICE_TYPE, TIMESTAMP_TYPE

# Fields that are only valid as JSON strings are read as variants, which preserve the JSON type.
ORDER_DOCUMENT_SCHEMA = """
    id variant, user_id variant, order_date variant, total variant,
    shipping_address struct<city string>,
    payment struct<method string>,
    items array<string>
"""


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode a ``document`` column matching ORDER_DOCUMENT_SCHEMA into one typed row per item.

    No document is dropped: one without items gets ``item_no`` 0, and invalid values become null.
    """
    items = orders.select(
        "*", F.posexplode_outer("document.items").alias("pos", "item")
    )
    cells = F.col("cells")
    return evaluate_once(items, cells=string_fields(F.col("item"))).select(
        *orders.drop("document").columns,
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("item_no"),
        _typed(F.col("document.id"), "bigint").alias("order_id"),
        _typed(F.col("document.user_id"), "bigint").alias("user_id"),
        _typed(F.col("document.order_date"), TIMESTAMP_TYPE).alias("order_date"),
        _typed(F.col("document.total"), MONEY_TYPE).alias("total"),
        F.col("document.shipping_address.city").alias("city"),
        F.col("document.payment.method").alias("payment_method"),
        from_text(cells["product_id"], "bigint").alias("product_id"),
        from_text(cells["quantity"], "int").alias("quantity"),
        from_text(cells["unit_price"], PRICE_TYPE).alias("unit_price"),
    )


def _typed(variant: Column, data_type: str) -> Column:
    is_string = F.schema_of_variant(variant) == "STRING"
    return from_text(F.when(is_string, variant.cast("string")), data_type)
