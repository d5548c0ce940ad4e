"""Streaming jobs over the command log, which may contain late and duplicate commands.

A late command can change the effect of subsequent ones, so each job stores the event history it
needs and recomputes only the keys affected by each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import truncate_to_hour
from shopweave.operators.documents import (
    as_documents,
    aggregate_assignments,
    apply_document_changes,
    parse_document_writes,
    get_inserted_documents,
    merge_assignments,
    project_fields,
    filter_writes_by_id,
)
from shopweave.operators.frames import join_summary, last_per_key, union_all
from shopweave.operators.nesting import nest_tables
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.sales import select_with_join_key
from shopweave.operators.updates import get_valid_assignments
from shopweave.schema import LOW_STOCK_THRESHOLD, PRODUCTS
from shopweave.sources.commands import (
    read_pending_commands,
    read_commands,
    build_ack_changes,
    filter_valid_commands,
)
from shopweave.sources.layout import key_range
from shopweave.sources.scratch import stage
from shopweave.sources.store import Append, Change, Store, Upsert
from shopweave.sources.tables import open_tables, stream_table
from shopweave.streaming.runner import HistoryTable, run_available_now


def stream_command_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate commands into ``commands`` or ``unusable_commands`` and return hourly counts."""
    store = Store(spark, target)
    group_cols = ["hour_start", "target", "action"]
    count_aggs = [
        F.sum(name).alias(name) for name in ("deliveries", "commands", "unusable")
    ]

    def ingest_commands(batch_df: DataFrame) -> dict[str, Change]:
        new_commands = read_pending_commands(batch_df, store)
        counts = union_all(
            [
                batch_df.selectExpr(
                    "*", "1 AS deliveries", "0 AS commands", "0 AS unusable"
                ),
                new_commands.selectExpr(
                    "*", "1 AS commands", "int(problem IS NOT NULL) AS unusable"
                ),
            ]
        )
        hourly = counts.withColumn("hour_start", truncate_to_hour("issued_at"))
        traffic = hourly.groupBy(*group_cols).agg(*count_aggs)
        return {
            "commands": Append(filter_valid_commands(new_commands)),
            "traffic": Append(traffic),
            **build_ack_changes(new_commands),
        }

    run_available_now(
        stream_table(spark, source, "command_log", files_per_batch),
        store,
        ingest_commands,
    )
    return store["traffic"].groupBy(*group_cols).agg(*count_aggs)


def stream_low_stock_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Emit an alert whenever an update drops a product's stock below the threshold.

    A late command may add, move or retract an earlier alert.
    """
    store = Store(spark, target)
    opening_stock = select_with_join_key(
        open_tables(spark, source)["product"], "product_id", "stock AS opening_stock"
    )
    history = HistoryTable(store, "stock_counts", key_range(F.col("product_id")))

    def update_alerts(batch_df: DataFrame) -> dict[str, Change]:
        commands = read_commands(batch_df, ["UPDATE"], ["product"])
        stock_updates = get_valid_assignments(commands, "product", "stock")
        stock_updates = stage(stock_updates.withColumnRenamed("id", "product_id"))
        stock_updates = stock_updates.join(
            history.near(stock_updates), "command_id", "left_anti"
        )
        stock_history = stage(history.including(stock_updates, "product_id"))
        alerts = (
            build_ordered_groups(stock_history, ["product_id"], ["command_id"])
            .previous("previous_stock", F.col("stock"))
            .rows.join(opening_stock, "product_id")
            .withColumn("previous_stock", F.coalesce("previous_stock", "opening_stock"))
            .where(
                (F.col("previous_stock") >= threshold) & (F.col("stock") < threshold)
            )
            .select("command_id", "product_id", "issued_at", "previous_stock", "stock")
        )
        stale_candidates = stock_history.where(F.col("stock") < threshold)
        alerts_upsert = Upsert(
            alerts, ["command_id"], key_range(F.col("command_id")), stale_candidates
        )
        return {**history.extended(stock_updates), "alerts": alerts_upsert}

    run_available_now(
        stream_table(spark, source, "command_log", files_per_batch),
        store,
        update_alerts,
    )
    return store["alerts"]


def stream_product_commands(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replicate the products collection, one document per id, from inserts and writes by id.

    An insert replaces any document with the same id. The replica is initialized from the source's
    product table.
    """
    store = Store(spark, target)
    initial_documents = as_documents(
        "products", nest_tables(PRODUCTS, open_tables(spark, source))
    )
    history = HistoryTable(store, "events", key_range(F.col("id")))

    def apply_commands(batch_df: DataFrame) -> dict[str, Change]:
        commands = read_pending_commands(batch_df, store, targets=["products"])
        documents = get_inserted_documents(commands)
        if "events" not in store:
            documents = documents.unionByName(initial_documents)
        inserts = documents.selectExpr(
            "strings['id'] AS id", "born AS command_id", "doc_no", "document"
        )
        writes = filter_writes_by_id(parse_document_writes(commands)).drop("collection")
        events = stage(union_all([inserts, writes])).dropna(subset="id")
        event_history = history.including(events, "id")
        return {
            **history.extended(events),
            "products": Upsert(
                _resolve_latest_documents(event_history),
                ["id"],
                history.part,
                removed=events,
            ),
            **build_ack_changes(commands),
        }

    run_available_now(
        stream_table(spark, source, "command_log", files_per_batch),
        store,
        apply_commands,
    )
    output_fields = ["name", "price", "stock", "brand"]
    return project_fields(store["products"], output_fields).select(
        "id", *output_fields, "last_command_id"
    )


def _resolve_latest_documents(events: DataFrame) -> DataFrame:
    """Return each id's latest insert with subsequent updates applied, excluding deleted ids."""
    inserts_and_deletes = events.where(F.isnull("changes")).selectExpr(
        "id", "command_id AS since", "doc_no", "document"
    )
    active_documents = last_per_key(
        inserts_and_deletes, ["id"], ["since", "doc_no"]
    ).dropna(subset="document")
    updates = join_summary(
        events.dropna(subset="changes"), active_documents.select("id", "since"), ["id"]
    )
    updates = updates.where("since IS NULL OR command_id > since")
    latest_updates = updates.groupBy("id").agg(F.max("command_id").alias("updated_by"))
    return (
        active_documents.join(
            merge_assignments(aggregate_assignments(updates, ["id"]), ["id"]),
            "id",
            "left",
        )
        .join(latest_updates, "id", "left")
        .select(
            "id",
            apply_document_changes().alias("document"),
            F.coalesce("updated_by", "since").alias("last_command_id"),
        )
    )
