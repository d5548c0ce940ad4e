"""Streaming jobs for orders whose related records arrive separately and out of order.

Input rows are persisted in history tables rather than in join state, which would need a watermark
and drop late rows. Each micro-batch recomputes only the orders that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import seconds_between
from shopweave.operators.frames import (
    spread,
    union_all,
    skew_safe_semi_join,
    skew_safe_anti_join,
)
from shopweave.operators.nesting import nest_latest
from shopweave.operators.sales import select_with_join_key
from shopweave.schema import ORDERS, EmbedMode
from shopweave.sources.export import load_export, split_tables
from shopweave.sources.layout import key_range
from shopweave.sources.scratch import stage
from shopweave.sources.store import Append, Change, Store, Upsert
from shopweave.sources.tables import stream_table
from shopweave.streaming.runner import (
    HistoryTable,
    run_available_now,
    build_partition_filter,
)

_ORDER_CHILD_TABLES = [
    embedding.table
    for embedding in ORDERS.embeddings
    if embedding.how is not EmbedMode.SNAPSHOT
]


def stream_migrate_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the nested orders collection as export files arrive, and return a summary."""
    store = Store(spark, target)
    table, cells = F.col("table_name"), F.col("cells")
    key = F.when(table.isin(_ORDER_CHILD_TABLES), cells["order_id"]).otherwise(
        cells["id"]
    )
    history = HistoryTable(store, "export_rows", _part(table, key))
    # Orders of any age can reference an address, so index them by address to avoid a full scan.
    address_index = HistoryTable(
        store, "orders_by_address", key_range(F.col("address_id"))
    )

    def migrate_batch(files: DataFrame) -> dict[str, Change]:
        export = load_export(spread(files), ORDERS.tables)
        tables = split_tables(export.rows, ORDERS.tables)
        new_index_rows = select_with_join_key(
            tables["orders"], "order_id", "address_id"
        ).dropna()
        if "export_rows" in store:
            addresses = select_with_join_key(tables["address"], "address_id")
            candidate_orders = address_index.where(
                build_partition_filter(addresses, address_index.part), new_index_rows
            )
            address_changed_orders = skew_safe_semi_join(
                candidate_orders, addresses, ["address_id"]
            )
            tables = _get_affected_order_rows(
                history, export.rows, address_changed_orders
            )
        return {
            **history.extended(export.rows),
            **address_index.extended(new_index_rows),
            "unreadable_files": Append(export.unreadable_files),
            "orders": Upsert(
                nest_latest(ORDERS, tables), ["id"], key_range(F.col("id"))
            ),
        }

    run_available_now(
        stream_table(spark, source, "export_files", files_per_batch),
        store,
        migrate_batch,
    )
    return store["orders"].selectExpr(
        "id",
        "file_id",
        "cells['status'] AS status",
        "cells['total'] AS total",
        "array_size(items) AS item_count",
        "shipping_address['city'] AS city",
        "payment['id'] AS payment_id",
        "bill['id'] AS bill_id",
        "shipment['id'] AS shipment_id",
    )


def stream_order_payment_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    within_hours: int = 24,
) -> DataFrame:
    """Match orders to completed payments made within ``within_hours`` after the order.

    An unmatched order has one row with a null payment, until a late-arriving payment replaces it.
    """
    store = Store(spark, target)
    orders = stream_table(spark, source, "orders", files_per_batch).where(
        "status <> 'CART'"
    )
    payments = stream_table(spark, source, "payment", files_per_batch)
    payments = payments.where("status = 'COMPLETED' AND paid_at IS NOT NULL")
    events = union_all(
        [
            orders.selectExpr("id AS order_id", "order_date"),
            payments.selectExpr("order_id", "id AS payment_id", "amount", "paid_at"),
        ]
    )
    history = HistoryTable(store, "arrivals", key_range(F.col("order_id")))

    def match_payments(batch_df: DataFrame) -> dict[str, Change]:
        new_events = stage(batch_df)
        event_history = history.including(new_events, "order_id")
        placed_orders = event_history.where(F.isnull("payment_id")).select(
            "order_id", "order_date"
        )
        paid_orders = (
            placed_orders.join(
                event_history.dropna(subset="payment_id").drop("order_date"), "order_id"
            )
            .withColumn("delay_seconds", seconds_between("order_date", "paid_at"))
            .where(F.col("delay_seconds").between(0, within_hours * 3_600))
        )
        matches = union_all(
            [paid_orders, skew_safe_anti_join(placed_orders, paid_orders, ["order_id"])]
        )
        matches = matches.select("order_id", "payment_id", "amount", "delay_seconds")
        return {
            **history.extended(new_events),
            "matches": Upsert(
                matches, ["order_id", "payment_id"], history.part, removed=event_history
            ),
        }

    run_available_now(events, store, match_payments)
    return store["matches"]


def _part(table: Column, key: Column) -> Column:
    return F.concat_ws("-", table, key_range(key))


def _get_affected_order_rows(
    history: HistoryTable, new_rows: DataFrame, address_changed_orders: DataFrame
) -> dict[str, DataFrame]:
    """Return stored and new rows, by table, for orders with new rows or a changed address."""

    def read_with_history(table: str, partition_filter: Column) -> DataFrame:
        return split_tables(
            new_rows.unionByName(history.where(partition_filter, new_rows)), [table]
        )[table]

    def lookup_rows(table: str, keys_df: DataFrame) -> DataFrame:
        [join_key] = keys_df.columns
        partition_filter = build_partition_filter(
            keys_df, _part(F.lit(table), F.col(join_key))
        )
        return skew_safe_semi_join(
            read_with_history(table, partition_filter), keys_df, [join_key]
        )

    batch_tables = split_tables(new_rows, ORDERS.tables)
    affected_ids = [
        select_with_join_key(batch_tables["orders"], "order_id"),
        address_changed_orders.select("order_id"),
    ]
    affected_ids += [
        batch_tables[child].select("order_id") for child in _ORDER_CHILD_TABLES
    ]
    affected_ids = stage(union_all(affected_ids).distinct())
    orders = stage(lookup_rows("orders", affected_ids.toDF("id")))
    return {
        "orders": orders,
        "address": lookup_rows("address", orders.selectExpr("address_id AS id")),
        **{child: lookup_rows(child, affected_ids) for child in _ORDER_CHILD_TABLES},
    }
