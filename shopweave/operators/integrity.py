"""Schema constraint checks over entire typed tables.

Every check returns one row per violation, with ``table_name`` and ``id`` as its first columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.money import subtotal
from shopweave.functions.text import loose_key
from shopweave.operators.frames import repartition_by_row_count, join_summary, union_all
from shopweave.schema import (
    MONEY_TYPE,
    TABLES,
    Field,
    Table,
    group_tables_by_dependency_level,
)
from shopweave.sources.scratch import run_concurrently, stage
from shopweave.sources.tables import Tables

# Returns a SQL predicate matching a field's invalid values, or None if the rule does not apply.
Rule = Callable[[Field], str | None]


def get_row_ids(tables: Tables, table_names: Iterable[str] = TABLES) -> DataFrame:
    """Return the ``(table_name, id)`` of every row in the given tables."""
    return union_all(
        tables[name].selectExpr(f"'{name}' AS table_name", "id") for name in table_names
    )


def with_generated_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Add a table's generated columns. The only one is ``order_item.subtotal``."""
    if table.name != "order_item":
        return rows
    return rows.withColumn("subtotal", subtotal(F.col("quantity"), F.col("unit_price")))


def find_missing_values(tables: Tables) -> DataFrame:
    """Find nulls in non-nullable columns, reporting ``column_name``."""
    return _find_violations(tables, _null_violation_sql, "string").drop("value")


def find_length_violations(tables: Tables) -> DataFrame:
    """Find strings over their maximum length, reporting ``column_name`` and ``value``."""
    return _find_violations(tables, _length_violation_sql, "string")


def find_check_violations(tables: Tables) -> DataFrame:
    """Find numbers below their declared minimum, reporting ``column_name`` and ``value``."""
    return _find_violations(tables, _minimum_violation_sql, MONEY_TYPE)


def find_enum_violations(tables: Tables) -> DataFrame:
    """Find roles and statuses with no exact enum match, reporting ``column_name`` and ``value``."""
    return _find_violations(tables, _enum_violation_sql, "string")


def find_duplicate_ids(tables: Tables) -> DataFrame:
    """Find primary keys that occur more than once, reporting their ``count``."""
    return get_row_ids(tables).groupBy("table_name", "id").count().where("count > 1")


def unique_key(
    table: Table, get_column: Callable[[str], Column] = F.col
) -> list[Column]:
    """Return a table's unique key columns, normalized to match the database's collation."""
    return [
        (
            loose_key(get_column(name))
            if table.field(name).type == "string"
            else get_column(name)
        ).alias(name)
        for name in table.unique
    ]


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Find all rows that share a unique key, reporting their group's ``first_id`` and ``copies``."""
    keyed_df = rows.select("id", *unique_key(table))
    groups_df = keyed_df.groupBy(*table.unique).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates_df = join_summary(keyed_df, groups_df.where("copies > 1"), table.unique)
    return duplicates_df.select(
        F.lit(table.name).alias("table_name"), "id", "first_id", "copies"
    )


def find_orphans(tables: Tables, child_table: str, fk: Field) -> DataFrame:
    """Find rows whose foreign key has no parent row, reporting ``column_name`` and ``missing_id``.

    Missing ids are computed from the distinct keys first, which avoids sorting the rows. Each task
    holds one entry per key, regardless of how many rows reference it.
    """
    references_df = (
        tables[child_table]
        .selectExpr("id", f"{fk.name} AS missing_id")
        .dropna(subset="missing_id")
    )
    parent_ids_df = tables[fk.parent].selectExpr("id AS missing_id", "true AS found")
    keys_df = parent_ids_df.union(references_df.selectExpr("missing_id", "false"))
    keys_df = repartition_by_row_count(keys_df, ["missing_id"], keys_df.count())
    missing_df = (
        keys_df.groupBy("missing_id")
        .agg(F.bool_or("found").alias("found"))
        .where("NOT found")
    )
    return references_df.join(
        stage(missing_df.drop("found")), "missing_id", "left_semi"
    ).select(
        F.lit(child_table).alias("table_name"),
        "id",
        F.lit(fk.name).alias("column_name"),
        "missing_id",
    )


def get_quarantine_reasons(tables: Tables) -> dict[str, DataFrame]:
    """Return, per table, the ``(id, reason)`` of the rows to quarantine so that all constraints hold.

    Parent tables are validated first, so quarantining a row cascades to all its descendants. Only the
    ids of invalid rows are kept between steps.
    """
    spark = tables["users"].sparkSession
    quarantined: dict[str, DataFrame] = {}
    for level in group_tables_by_dependency_level():
        results = run_concurrently(
            spark,
            lambda table: stage(_validate_table(tables, table, quarantined)),
            level,
        )
        quarantined |= {table.name: reasons_df for table, reasons_df in results.items()}
    return quarantined


def _validate_table(
    tables: Tables, table: Table, quarantined_parents: Mapping[str, DataFrame]
) -> DataFrame:
    df = tables[table.name]
    violations_by_reason = {
        "check": [df.where(_any_violation_sql(table, _minimum_violation_sql))],
        "label": [df.where(_any_violation_sql(table, _enum_violation_sql))],
        "duplicate": (
            [find_duplicate_keys(df, table).where("id > first_id")]
            if table.unique
            else []
        ),
        "orphan": [find_orphans(tables, table.name, fk) for fk in table.foreign_keys],
        "parent": [
            df.join(
                quarantined_parents[fk.parent].selectExpr(f"id AS {fk.name}"),
                fk.name,
                "left_semi",
            )
            for fk in table.foreign_keys
        ],
    }
    violations_df = union_all(
        invalid_df.selectExpr("id", f"{precedence} AS precedence")
        for precedence, invalid_dfs in enumerate(violations_by_reason.values())
        for invalid_df in invalid_dfs
    )
    return violations_df.groupBy("id").agg(
        F.lit(list(violations_by_reason))[F.min("precedence")].alias("reason")
    )


def _null_violation_sql(field: Field) -> str | None:
    return None if field.nullable else f"{field.name} IS NULL"


def _length_violation_sql(field: Field) -> str | None:
    return f"length({field.name}) > {field.length}" if field.length else None


def _minimum_violation_sql(field: Field) -> str | None:
    return f"{field.name} < {field.minimum}" if field.minimum else None


def _enum_violation_sql(field: Field) -> str | None:
    return (
        f"{field.name} NOT IN ({', '.join(map(repr, field.labels))})"
        if field.labels
        else None
    )


def _any_violation_sql(table: Table, rule: Rule) -> str:
    return " OR ".join(filter(None, map(rule, table.fields))) or "false"


def _find_violations(tables: Tables, rule: Rule, value_type: str) -> DataFrame:
    """Check a rule on every column it applies to, using one filtered scan per table."""

    def scan_table(table: Table) -> DataFrame:
        violation_exprs = [
            f"if({predicate}, struct('{field.name}' AS column_name, "
            f"cast({field.name} AS {value_type}) AS value), NULL)"
            for field in table.fields
            if (predicate := rule(field))
        ]
        invalid_df = tables[table.name].where(_any_violation_sql(table, rule))
        inline_sql = f"inline(array_compact(array({', '.join(violation_exprs)})))"
        return invalid_df.selectExpr(f"'{table.name}' AS table_name", "id", inline_sql)

    return union_all(
        scan_table(table) for table in TABLES.values() if any(map(rule, table.fields))
    )
