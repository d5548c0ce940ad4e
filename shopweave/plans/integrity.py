"""Validate the typed tables against their constraints and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.frames import union_all
from shopweave.operators.integrity import (
    find_check_violations,
    find_missing_values,
    find_orphans,
    find_length_violations,
    get_quarantine_reasons,
    find_duplicate_ids,
    find_duplicate_keys,
    find_enum_violations,
)
from shopweave.schema import FOREIGN_KEYS, TABLES
from shopweave.sources.scratch import run_concurrently
from shopweave.sources.store import Store
from shopweave.sources.tables import Source, open_tables


def check_enum_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Find the roles and statuses that do not exactly match a declared enum label."""
    return find_enum_violations(open_tables(spark, source)).withColumnRenamed(
        "value", "label"
    )


def check_value_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find negative prices and stock, and non-positive quantities and amounts."""
    return find_check_violations(open_tables(spark, source)).withColumnRenamed(
        "value", "bad_value"
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find all rows that share a unique key, ignoring case, accents and trailing spaces."""
    tables = open_tables(spark, source)
    unique_key_tables = [table for table in TABLES.values() if table.unique]
    return union_all(
        find_duplicate_keys(tables[table.name], table) for table in unique_key_tables
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the rows whose foreign key has no match in the parent table."""
    tables = open_tables(spark, source)
    return union_all(
        run_concurrently(
            spark, lambda key: find_orphans(tables, *key), FOREIGN_KEYS
        ).values()
    )


def check_all_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List all constraint violations. An empty result means the database is consistent."""
    tables = open_tables(spark, source)
    violations_by_rule = {
        "not_null": find_missing_values(tables),
        "length": find_length_violations(tables),
        "check": find_check_violations(tables),
        "label": find_enum_violations(tables),
        "primary_key": find_duplicate_ids(tables),
        "unique_key": check_unique_keys(spark, tables),
        "foreign_key": check_foreign_keys(spark, tables),
    }
    violations = union_all(
        df.withColumn("rule", F.lit(rule)) for rule, df in violations_by_rule.items()
    )
    return violations.select("table_name", "rule", "id", "column_name")


def quarantine_invalid_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split the database into clean and quarantine tables, and list the quarantined rows.

    Each row gets the first applicable reason: check, label, duplicate, orphan or parent (a parent
    row is quarantined). Each clean table, its ``<name>_quarantine`` table and ``quarantine_counts``
    are written to ``target``.
    """
    tables = open_tables(spark, source)
    invalid_rows = get_quarantine_reasons(tables)
    quarantined = union_all(
        invalid_rows[name].selectExpr(f"'{name}' AS table_name", "*") for name in TABLES
    )
    Store(spark, target).commit(
        {
            **{
                name: tables[name].join(invalid_rows[name], "id", "left_anti")
                for name in TABLES
            },
            **{
                f"{name}_quarantine": tables[name].join(invalid_rows[name], "id")
                for name in TABLES
            },
            "quarantine_counts": quarantined.groupBy("table_name", "reason").count(),
        }
    )
    return quarantined
