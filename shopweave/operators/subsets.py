"""Extract a referentially consistent subset of the database by following foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopweave.operators.frames import union_all, skew_safe_semi_join
from shopweave.schema import FOREIGN_KEYS, Table, group_tables_by_dependency_level
from shopweave.sources.scratch import run_concurrently, stage
from shopweave.sources.tables import Tables


def subset_by_users(tables: Tables, users: DataFrame) -> dict[str, DataFrame]:
    """Return the given users, their addresses and orders, and all child rows of those orders."""
    subset = {"users": users}
    for child, fk in FOREIGN_KEYS:
        if fk.parent in ("users", "orders"):
            parent_ids = subset[fk.parent].selectExpr(f"id AS {fk.name}")
            child_df = tables[child]
            subset[child] = child_df.join(parent_ids, fk.name, "left_semi").select(
                *child_df.columns
            )
    return subset


def include_parent_rows(tables: Tables, subset: Tables) -> dict[str, DataFrame]:
    """Extend a subset with all parent rows that it references, directly or transitively."""
    closure: dict[str, DataFrame] = {}

    def add_referenced_rows(table: Table) -> DataFrame:
        selected = subset.get(table.name, tables[table.name].limit(0))
        referenced_ids = [
            closure[child].selectExpr(f"{fk.name} AS id")
            for child, fk in FOREIGN_KEYS
            if fk.parent == table.name
        ]
        if not referenced_ids:
            return stage(selected)
        return stage(
            skew_safe_semi_join(
                tables[table.name],
                union_all([selected.select("id"), *referenced_ids]),
                ["id"],
            )
        )

    for level in reversed(group_tables_by_dependency_level()):
        extended = run_concurrently(
            tables["users"].sparkSession, add_referenced_rows, level
        )
        closure |= {table.name: df for table, df in extended.items()}
    return closure
