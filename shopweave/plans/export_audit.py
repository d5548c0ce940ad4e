"""Profiling and data quality checks for an export before it is migrated or loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.cells import MALFORMED, declarations, inspect_cells, row_cells
from shopweave.functions.expressions import nested_literal
from shopweave.functions.json_text import JSON_OBJECT_TYPE
from shopweave.functions.text_form import from_text
from shopweave.operators.frames import create_constant_df, last_per_key, union_all
from shopweave.schema import COLLECTIONS, TABLES, EmbedMode
from shopweave.sources.export import EXPORT_ORDER, read_entry_sizes, read_export_rows
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Source, open_tables

_LOCATION_COLUMNS = ["table_name", *EXPORT_ORDER]
_ROW_KEY = ["table_name", "id"]


def export_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per file and table, the rows kept and those replaced by a later entry for that table.

    Every file appears; one that is unreadable or has no tables gets a row with a null table name.
    """
    entries = read_entry_sizes(spark, source)
    row_count = F.coalesce(F.max_by("size", "pos"), F.lit(0))
    return entries.groupBy(
        "file_id", F.col("name").alias("table_name"), "readable"
    ).agg(
        F.count("pos").cast("int").alias("entries"),
        row_count.alias("row_count"),
        (F.sum("size") - row_count).alias("replaced_rows"),
    )


def export_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare an export's columns with the schema, counting non-null, null and absent cells."""
    column_key = ["table_name", "column_name"]
    cells = read_export_rows(spark, source).select(
        "table_name",
        "file_id",
        F.posexplode_outer("cells").alias("pos", "column_name", "cell"),
    )
    # Count each row at its first cell to get table row counts in the same pass.
    column_stats = cells.groupBy(*column_key).agg(
        F.count("cell").alias("filled_rows"),
        F.count_if(F.isnull("cell")).alias("null_rows"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("opened_rows"),
        F.min("file_id").alias("first_file_id"),
    )
    declared_columns = create_constant_df(
        spark,
        [
            {"table_name": table.name, "column_name": name, "declared": True}
            for table in TABLES.values()
            for name in table.columns
        ],
        "table_name string, column_name string, declared boolean",
    )
    table_row_count = F.sum("opened_rows").over(Window.partitionBy("table_name"))
    return (
        column_stats.join(declared_columns, column_key, "full")
        .fillna({"declared": False, "filled_rows": 0, "null_rows": 0, "opened_rows": 0})
        .withColumn(
            "absent_rows", table_row_count - F.col("filled_rows") - F.col("null_rows")
        )
        .dropna(subset="column_name")
        .select(
            *column_key,
            "declared",
            "filled_rows",
            "null_rows",
            "absent_rows",
            "first_file_id",
        )
    )


def export_table_diff(
    spark: SparkSession, source: Source, export: str | None = None
) -> DataFrame:
    """Classify each exported row as new, changed or unchanged relative to the stored tables.

    An export may be partial, so stored rows missing from it are not treated as deletions.
    """
    tables = open_tables(spark, source)
    valid_id_rows = _filter_valid_id_rows(read_export_rows(spark, export or source))
    latest_rows = stage(last_per_key(valid_id_rows, _ROW_KEY, EXPORT_ORDER))
    stored_rows = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"), "id", row_cells(table).alias("stored")
        )
        for name, table in TABLES.items()
    ).join(latest_rows, _ROW_KEY, "left_semi")
    changed_columns = F.filter(
        _value_columns(),
        lambda name: ~F.col("cells")[name].eqNullSafe(F.col("stored")[name]),
    )
    diff = latest_rows.join(stored_rows, _ROW_KEY, "left").withColumn(
        "differing", F.when(F.isnotnull("stored"), F.array_join(changed_columns, ","))
    )
    return diff.selectExpr(
        *_ROW_KEY,
        "CASE WHEN differing IS NULL THEN 'new' WHEN differing = '' THEN 'same' "
        "ELSE 'changed' END AS change",
        "nullif(differing, '') AS changed_columns",
    )


def migration_row_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each table's exported rows as kept, orphaned or superseded by the migration."""
    children = [
        (collection.root, embedding)
        for collection in COLLECTIONS.values()
        for embedding in collection.embeddings
        if embedding.how is not EmbedMode.SNAPSHOT
    ]
    table = F.col("table_name")
    parent = nested_literal(
        {child.table: root for root, child in children}, JSON_OBJECT_TYPE
    )[table]
    foreign_key = nested_literal(
        {child.table: child.key for _, child in children}, JSON_OBJECT_TYPE
    )[table]
    keeps_last_only = table.isin(
        [child.table for _, child in children if child.how is EmbedMode.LAST]
    )

    # Count root rows by id and child rows by the foreign key to their parent.
    join_key = F.col("cells")[F.coalesce(foreign_key, F.lit("id"))].alias("key")
    rows = read_export_rows(spark, source).where(table.isin(*TABLES))
    counts = stage(
        rows.groupBy("table_name", join_key).count().withColumn("parent", parent)
    )
    root_keys = counts.where(F.isnull("parent")).selectExpr(
        "table_name AS parent", "key", "true AS found"
    )

    count = F.col("count")
    totals = (
        counts.join(root_keys, ["parent", "key"], "left")
        .groupBy("table_name")
        .agg(
            F.sum(count).alias("rows_read"),
            F.sum(F.when(F.isnotnull("parent") & F.isnull("found"), count)).alias(
                "orphaned"
            ),
            F.sum(F.when(F.col("found") & keeps_last_only, count - 1)).alias(
                "superseded"
            ),
        )
    )
    all_tables = create_constant_df(
        spark, [{"table_name": name} for name in TABLES], "table_name string"
    )
    return (
        all_tables.join(totals, "table_name", "left")
        .fillna(0)
        .withColumn("kept", F.expr("rows_read - orphaned - superseded"))
        .select("table_name", "rows_read", "kept", "orphaned", "superseded")
    )


def check_required_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Find exported rows with null or absent required cells, even if the column has a default."""
    cells = F.col("cells")
    missing_fields = F.filter(
        declarations()[F.col("table_name")],
        lambda field: ~field["nullable"] & cells[field["name"]].isNull(),
    )
    return (
        read_export_rows(spark, source)
        .withColumn("column_name", F.explode(missing_fields["name"]))
        .selectExpr(
            *_LOCATION_COLUMNS,
            "column_name",
            "cells['id'] AS id",
            "NOT map_contains_key(cells, column_name) AS absent",
        )
    )


def check_cell_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find the exported cells that are too long, out of range or not of their column's type."""
    inspected_cells = inspect_cells(F.col("table_name"), F.col("cells"))
    return (
        read_export_rows(spark, source)
        .select(*_LOCATION_COLUMNS, F.inline(inspected_cells))
        .where(F.col("problem").isin(*MALFORMED))
        .selectExpr(*_LOCATION_COLUMNS, "name AS column_name", "problem", "cell")
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids in an export, distinguishing exact copies from conflicting versions."""
    content = F.transform(_value_columns(), lambda name: F.col("cells")[name])
    versions = (
        _filter_valid_id_rows(read_export_rows(spark, source))
        .groupBy(*_ROW_KEY, content.alias("content"))
        .agg(F.count("*").alias("copies"), F.max(F.struct(*EXPORT_ORDER)).alias("last"))
    )
    return (
        versions.groupBy(*_ROW_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.max("last")["file_id"].alias("last_file_id"),
            F.max("last")["row_no"].alias("last_row_no"),
        )
        .where("copies > 1")
    )


def _filter_valid_id_rows(df: DataFrame) -> DataFrame:
    """Keep export rows of declared tables that have a valid id, adding it as a bigint column."""
    df = df.where(F.col("table_name").isin(*TABLES))
    return df.withColumn("id", from_text(F.col("cells")["id"], "bigint")).dropna(
        subset="id"
    )


def _value_columns() -> Column:
    """Return the declared column names of the current row's table, excluding ``id``."""
    return F.array_remove(declarations()[F.col("table_name")]["name"], "id")
