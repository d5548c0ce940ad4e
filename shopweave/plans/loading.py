"""Jobs that move rows between exports and typed tables and compute derived columns and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.cells import (
    CHECK,
    MALFORMED,
    MISSING,
    first_column_with,
    inspect_cells,
    normal_cells,
    typed_columns,
)
from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.json_text import to_compact_json
from shopweave.functions.text import digest
from shopweave.operators.frames import evaluate_once, join_summary, last_per_key
from shopweave.operators.integrity import with_generated_columns
from shopweave.operators.ordering import assign_ids
from shopweave.schema import TABLES
from shopweave.sources.export import (
    EXPORT_ORDER,
    read_export,
    read_export_rows,
    render_export,
)
from shopweave.sources.scratch import stage
from shopweave.sources.store import Store
from shopweave.sources.tables import Source, open_for_update, open_tables

_REJECTED_ROW_COLUMNS = ["table_name", *EXPORT_ORDER, "verdict", "bad_column"]


def load_export_typed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load an export into the ten typed tables and return each row's load status (``verdict``).

    A row is rejected as ``missing``, ``malformed`` or ``check``, or as ``superseded`` by a later
    valid row with the same id. Rejected rows are written unchanged to ``quarantine``, and bad
    files to ``unreadable_files``. The target can then be used as the source of any report.
    """
    export = read_export(spark, source)
    validated = stage(_validate_rows(export.rows))
    position = F.struct(*EXPORT_ORDER)
    duplicate_keys = (
        validated.where(F.isnull("verdict"))
        .groupBy("table_name", "id")
        .agg(F.max(position).alias("last"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    dedup_status = F.when(position < F.col("last"), "superseded").otherwise("loaded")
    classified = join_summary(validated, duplicate_keys, ["table_name", "id"], "left")
    classified = classified.withColumn("verdict", F.coalesce("verdict", dedup_status))
    classified = stage(classified.sortWithinPartitions("table_name"))

    is_loaded = F.col("verdict") == "loaded"
    typed_tables = {
        name: classified.where(is_loaded & (F.col("table_name") == name))
        .select(*typed_columns(table, "normal"))
        .transform(with_generated_columns, table)
        for name, table in TABLES.items()
    }
    quarantine = classified.where(~is_loaded).select(*_REJECTED_ROW_COLUMNS, "cells")
    Store(spark, target).commit(
        {
            **typed_tables,
            "quarantine": quarantine,
            "unreadable_files": export.unreadable_files,
        }
    )
    return classified.select(
        *_REJECTED_ROW_COLUMNS,
        F.when(is_loaded, to_compact_json("normal")).alias("stored"),
    )


def upsert_products_from_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Upsert an export's valid products into the product table, keeping the latest ``updated_at``.

    Uses the target's table if it exists, otherwise the source's. No rows are deleted, and invalid
    export rows are written to ``quarantine``.
    """
    product = TABLES["product"]
    store, tables = open_for_update(spark, source, target)
    rows = read_export_rows(spark, export or source).where("table_name = 'product'")
    validated = stage(_validate_rows(rows))
    valid_rows = validated.where(F.isnull("verdict")).select(
        *typed_columns(product, "normal"), *EXPORT_ORDER
    )
    latest_rows = last_per_key(valid_rows, ["id"], ["updated_at", *EXPORT_ORDER])

    row_struct = F.struct(*product.columns)
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("new.updated_at") > F.col("old.updated_at"), "updated")
        .otherwise("kept")
    )
    merged = stage(
        tables["product"]
        .select("id", row_struct.alias("old"))
        .join(latest_rows.select("id", row_struct.alias("new")), "id", "full")
        .withColumn("action", action)
        .withColumn("row", F.expr("if(action = 'kept', old, new)"))
        .select("row.*", "action")
    )
    quarantine = validated.where(F.isnotnull("verdict")).select(
        *_REJECTED_ROW_COLUMNS, "cells"
    )
    store.commit({"product": merged.drop("action"), "quarantine": quarantine})
    return merged


def export_tables(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rows_per_file: int = 5_000,
) -> DataFrame:
    """Write the typed tables as a sharded JSON export and return its files with their sizes.

    The target can then be used as the source of any job that reads an export.
    """
    files = render_export(open_tables(spark, source), rows_per_file).select(
        "file_id",
        F.format_string("export-%012d.json", "file_id").alias("file_name"),
        timestamp_or_now().alias("received_at"),
        "body",
    )
    store = Store(spark, target)
    store.commit({"export_files": files})
    return store["export_files"].selectExpr(
        "file_id", "file_name", "octet_length(body) AS size_bytes"
    )


def line_subtotals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the order lines with their subtotal, which is null on overflow."""
    lines = with_generated_columns(
        open_tables(spark, source)["order_item"], TABLES["order_item"]
    )
    store = Store(spark, target)
    store.commit({"order_item": lines})
    return store["order_item"].drop("product_id")


def assign_consecutive_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Map order line ids to consecutive ids from 1 for a reload, sorted by order id and old id."""
    lines = open_tables(spark, source)["order_item"].selectExpr(
        "id AS old_id", "order_id"
    )
    return assign_ids(lines, ["order_id", "old_id"]).withColumnRenamed("id", "new_id")


def digest_user_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Hash each email exactly as stored, for matching against hashed lists."""
    return open_tables(spark, source)["users"].select(
        "id", digest("email").alias("email_digest")
    )


def _validate_rows(rows: DataFrame) -> DataFrame:
    """Add normalized cells (``normal``), ``id`` and, for invalid export rows, a ``verdict``."""
    rows = evaluate_once(
        rows, inspected=inspect_cells(F.col("table_name"), F.col("cells"))
    )
    inspected = F.col("inspected")
    bad_columns = {
        "missing": first_column_with(inspected, MISSING),
        "malformed": first_column_with(inspected, *MALFORMED),
        "check": first_column_with(inspected, CHECK),
    }
    reject_reasons = [F.when(F.isnotnull(reason), reason) for reason in bad_columns]
    return rows.withColumns({**bad_columns, "normal": normal_cells(inspected)}).select(
        "table_name",
        *EXPORT_ORDER,
        "cells",
        "normal",
        F.col("normal")["id"].try_cast("bigint").alias("id"),
        F.coalesce(*reject_reasons).alias("verdict"),
        F.coalesce(*bad_columns).alias("bad_column"),
    )
