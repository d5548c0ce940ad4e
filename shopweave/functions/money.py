"""Exact decimal arithmetic on prices and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.schema import MONEY_TYPE

MONEY_SUM_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return an order line's quantity times unit price, in a type wide enough not to overflow."""
    return F.col("quantity") * F.col("unit_price")


def subtotal(quantity: Column, unit_price: Column) -> Column:
    """Return the line amount as stored in the line table, or null if it overflows the type."""
    return (quantity * unit_price).try_cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact decimal sum of an amount column."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Return a monetary total, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM_TYPE)
