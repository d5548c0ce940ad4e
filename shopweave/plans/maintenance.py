"""Table maintenance jobs, each equivalent to a single INSERT, UPDATE or DELETE.

Each job reads the target's version of a table if it exists, otherwise the source's.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import to_day
from shopweave.operators import crud
from shopweave.operators.deletes import delete_rows
from shopweave.operators.frames import (
    create_constant_df,
    repartition_by_row_count,
    union_all,
    skew_safe_anti_join,
)
from shopweave.operators.inserts import insert_rows
from shopweave.operators.integrity import get_row_ids
from shopweave.operators.sales import select_with_join_key
from shopweave.operators.updates import touch_updated_at
from shopweave.sources.store import PART, PARTITIONS, Store
from shopweave.sources.tables import Source, open_for_update


def bill_unbilled_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    series: str = "LATE",
    now: datetime | None = None,
) -> DataFrame:
    """Insert and return a bill for each confirmed, shipped or delivered order that has none."""
    store, tables = open_for_update(spark, source, target)
    billable = tables["orders"].where("status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED')")
    unbilled = skew_safe_anti_join(
        select_with_join_key(billable, "order_id", "total"),
        tables["bill"],
        ["order_id"],
    )
    bills = unbilled.withColumn(
        "reference", F.concat_ws("-", F.lit(series), "order_id")
    )
    store.commit({"bill": insert_rows(tables, "bill", bills, ["order_id"], now)})
    inserted = store["bill"].join(unbilled, "order_id", "left_semi")
    return inserted.select("id", "order_id", "reference", "total")


def deactivate_sold_out_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Deactivate products with zero stock; ``touched`` flags the rows that changed."""
    store, tables = open_for_update(spark, source, target)
    before = tables["product"]
    after = crud.update_many(before, {"stock": 0}, {"active": False})
    store.commit({"product": touch_updated_at(before, after, now)})
    return (
        store["product"]
        .join(before.selectExpr("id", "updated_at AS earlier"), "id")
        .selectExpr("id", "stock", "active", "updated_at <> earlier AS touched")
    )


def purge_abandoned_carts(
    spark: SparkSession, source: Source, target: str | None = None, days: int = 90
) -> DataFrame:
    """Delete carts dated over ``days`` days before the latest order and return the deleted ids.

    The delete cascades to their order lines. Carts with a payment, shipment or bill are kept.
    """
    store, tables = open_for_update(spark, source, target)
    cutoff = (
        tables["orders"].select(F.date_sub(F.max(to_day("order_date")), days)).scalar()
    )
    referenced_ids = union_all(
        tables[name].selectExpr("order_id AS id")
        for name in ("payment", "shipment", "bill")
    )
    stale_carts = tables["orders"].where(
        (F.col("status") == "CART") & (to_day("order_date") < cutoff)
    )
    remaining = delete_rows(
        tables, "orders", skew_safe_anti_join(stale_carts, referenced_ids, ["id"])
    )

    changed_tables = ["orders", "order_item"]
    ids_before = get_row_ids(tables, changed_tables)
    join_keys = ["id", "table_name"]
    row_count = ids_before.count()
    store.commit({name: remaining[name] for name in changed_tables})
    old_ids, new_ids = (
        repartition_by_row_count(ids, join_keys, row_count)
        for ids in (ids_before, get_row_ids(store, changed_tables))
    )
    # Use a left join because the optimizer would push an anti join below the repartition.
    joined = old_ids.join(
        new_ids.withColumn("stays", F.lit(True)).hint("merge"), join_keys, "left"
    )
    return joined.where(F.isnull("stays")).select(*ids_before.columns)


def compact_store(spark: SparkSession, source: str) -> DataFrame:
    """Compact each table that appends have split across several folders into a single folder."""
    store = Store(spark, source)
    folders = {name: store.folders(name) for name in store}
    fragmented = [
        name
        for name, paths in folders.items()
        if paths[1:] and f"/{PART}=" not in paths[0]
    ]

    def rebalance(df: DataFrame) -> DataFrame:
        return df.hint(
            "rebalance", *(name for name in PARTITIONS if name in df.columns)
        )

    store.commit({name: rebalance(store.scan(name)) for name in fragmented})
    report = [
        {"table_name": name, "folders_before": len(folders[name])}
        for name in fragmented
    ]
    return create_constant_df(spark, report, "table_name string, folders_before int")
