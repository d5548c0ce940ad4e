"""Deduplicate rows by unique key and repoint their children's foreign keys to the surviving row."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import join_summary
from shopweave.operators.integrity import unique_key
from shopweave.schema import TABLES, Table
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Tables


def merge_duplicates(
    tables: Tables, table_names: Collection[str], now: Column
) -> dict[str, DataFrame]:
    """Merge duplicates in the given tables, returning all rows of those tables and their children.

    Each row has its final columns, its ``original`` columns as a struct, a ``survivor_id`` and an
    ``action``: merged, repointed or kept. Parents are processed first, so children are compared on their
    updated keys. Only the id mappings of merged rows are materialized and joined to the children.
    """
    id_mappings: dict[str, DataFrame] = {}
    results = {}
    for name, table in TABLES.items():
        affected_fks = [fk for fk in table.foreign_keys if fk.parent in id_mappings]
        if not affected_fks and name not in table_names:
            continue
        df = tables[name].select(
            *table.columns, F.struct(*table.columns).alias("original")
        )
        for fk in affected_fks:
            df = df.join(
                id_mappings[fk.parent].toDF(fk.name, "moved_to"), fk.name, "left"
            )
            df = df.withColumn(fk.name, F.coalesce("moved_to", fk.name)).drop(
                "moved_to"
            )
        is_repointed = ~F.struct(*table.columns).eqNullSafe(F.col("original"))
        df = df.withColumn(
            "action", F.when(is_repointed, "repointed").otherwise("kept")
        )
        if "updated_at" in table.columns:
            df = df.withColumn(
                "updated_at", F.when(is_repointed, now).otherwise(F.col("updated_at"))
            )

        if name in table_names:
            id_mappings[name] = stage(_find_duplicates(df, table))
            df = df.join(id_mappings[name], "id", "left").withColumns(
                {
                    "action": F.expr("if(survivor_id IS NULL, action, 'merged')"),
                    "survivor_id": F.coalesce("survivor_id", "id"),
                }
            )
        results[name] = (
            df if name in table_names else df.withColumn("survivor_id", F.col("id"))
        )
    return results


def _find_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Map each duplicate row's ``id`` to ``survivor_id``, the lowest id with the same unique key."""
    keyed_df = df.select("id", *unique_key(table))
    groups_df = keyed_df.groupBy(*table.unique).agg(
        F.min("id").alias("survivor_id"), F.max("id").alias("last_id")
    )
    duplicates_df = join_summary(
        keyed_df, groups_df.where("survivor_id < last_id"), table.unique
    )
    return duplicates_df.where("id > survivor_id").select("id", "survivor_id")
