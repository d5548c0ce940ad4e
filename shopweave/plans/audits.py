"""Audits of amount and status consistency across the order-related tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import seconds_between
from shopweave.functions.money import line_amount, money_or_zero
from shopweave.functions.text import ascii_upper, loose_key
from shopweave.operators.frames import join_summary
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.sales import select_with_join_key, get_order_status_flags
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Source, open_tables

# Matches "<series>-<number>", splitting on the last hyphen.
_INVOICE_NUMBER_PATTERN = r"(?s)\A(.+)-([0-9]{1,18}) *\z"
_BLOCK_BITS = 12


def order_money_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order's total with the sums of its lines, payments, refunds and bills."""
    tables = open_tables(spark, source)

    def sum_by_order(table_name: str, **amounts: Column) -> DataFrame:
        sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        return tables[table_name].groupBy("order_id").agg(*sums)

    def amount_if_status(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("amount"))

    payments = sum_by_order(
        "payment",
        paid=amount_if_status("COMPLETED"),
        refunded=amount_if_status("REFUNDED"),
    )
    return (
        select_with_join_key(tables["orders"], "order_id", "status", "total")
        .join(sum_by_order("order_item", lines_total=line_amount()), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(sum_by_order("bill", billed=F.col("total")), "order_id", "left")
        .withColumns(
            {
                name: money_or_zero(name)
                for name in ("lines_total", "paid", "refunded", "billed")
            }
        )
        .withColumn(
            "balanced",
            F.expr("lines_total = total AND paid = total AND billed = total"),
        )
    )


def order_status_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the orders whose status contradicts their payments, shipments or bills."""
    tables = open_tables(spark, source)
    payments = get_order_status_flags(tables["payment"], paid=["COMPLETED"])
    shipments = get_order_status_flags(
        tables["shipment"],
        arrived=["DELIVERED"],
        sent=["SHIPPED", "IN_TRANSIT", "DELIVERED"],
    )
    bills = (
        tables["bill"]
        .selectExpr("order_id AS id")
        .distinct()
        .withColumn("billed", F.lit(True))
    )
    conflict_rules = {
        "delivered_without_delivery": "status = 'DELIVERED' AND NOT arrived",
        "delivered_unpaid": "status = 'DELIVERED' AND NOT paid",
        "unbilled": "status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED') AND NOT billed",
        "cancelled_but_paid": "status = 'CANCELLED' AND paid",
        "cancelled_but_shipped": "status = 'CANCELLED' AND sent",
    }
    conflicts = F.array(
        *(F.when(F.expr(rule), name) for name, rule in conflict_rules.items())
    )
    return (
        tables["orders"]
        .join(payments, "id", "left")
        .join(shipments, "id", "left")
        .join(bills, "id", "left")
        .fillna(False)
        .select(
            F.col("id").alias("order_id"),
            F.explode(conflicts).alias("conflict"),
            "status",
            "total",
        )
        .dropna(subset="conflict")
    )


def double_charges(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find completed payments that repeat an order, amount and method within ``within_seconds``."""
    payments = open_tables(spark, source)["payment"].where("status = 'COMPLETED'")
    # Few payments share an order and amount, so filter to those before sorting.
    charge_key = ["order_id", "amount"]
    duplicates = join_summary(
        payments, payments.groupBy(*charge_key).count().where("count > 1"), charge_key
    )
    candidates = stage(
        duplicates.select(
            "id", *charge_key, "created_at", loose_key("method").alias("key")
        )
    )
    return (
        build_ordered_groups(candidates, [*charge_key, "key"], ["created_at", "id"])
        .previous("previous", F.struct("id", "created_at"))
        .rows.withColumn(
            "gap_seconds", seconds_between("previous.created_at", "created_at")
        )
        .where(F.col("gap_seconds") <= within_seconds)
        .selectExpr(
            "id AS payment_id", "previous.id AS previous_id", *charge_key, "gap_seconds"
        )
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the ranges of numbers missing from each invoice series.

    Numbers are bucketed into fixed-width blocks, so only the blocks need ordering across a series.
    """
    bills = open_tables(spark, source)["bill"]
    series, digits = (
        F.regexp_extract("reference", _INVOICE_NUMBER_PATTERN, group)
        for group in (1, 2)
    )
    blocks = stage(
        bills.select(
            ascii_upper(series).alias("series"),
            digits.try_cast("bigint").alias("number"),
        )
        .groupBy("series", F.shiftright("number", _BLOCK_BITS).alias("block"))
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )
    adjacent_pairs = F.arrays_zip(
        F.array_prepend("numbers", F.col("before")), "numbers"
    )
    return (
        build_ordered_groups(blocks.dropna(subset="block"), ["series"], ["block"])
        .previous("before", F.array_max("numbers"))
        .rows.select("series", F.inline(adjacent_pairs).alias("previous", "number"))
        .where("number - previous > 1")
        .selectExpr(
            "series",
            "previous + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous - 1 AS missing_count",
        )
    )
