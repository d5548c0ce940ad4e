"""Row deletion that enforces foreign key ON DELETE CASCADE and RESTRICT rules.

A *request* is a ``(target, target_id, command_id)`` row identifying the table, the row to delete
and the issuing command. Each request is evaluated independently against the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import union_all
from shopweave.operators.integrity import get_row_ids
from shopweave.schema import FOREIGN_KEYS, TABLES, ConstraintViolation, Field
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Tables

DELETE_REQUEST_COLUMNS = ["target", "target_id", "command_id"]


def expand_delete_cascade(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the ``(table_name, id)`` rows that each request would delete, including cascades."""
    targets = requests.selectExpr(
        *DELETE_REQUEST_COLUMNS, "target AS table_name", "target_id AS id"
    )
    levels = [stage(get_row_ids(tables).join(targets, ["table_name", "id"]))]
    cascade_keys = [(child, key) for child, key in FOREIGN_KEYS if key.cascade]
    while cascade_keys:
        children = _join_referencing_rows(tables, cascade_keys, levels[-1])
        levels.append(
            children.selectExpr(
                *DELETE_REQUEST_COLUMNS, "child_table AS table_name", "child_id AS id"
            )
        )
        child_tables = {child for child, _ in cascade_keys}
        cascade_keys = [
            (child, key) for child, key in cascade_keys if key.parent in child_tables
        ]
    return union_all(levels)


def blockers(tables: Tables, affected_rows: DataFrame) -> DataFrame:
    """Return, per request, rows that reference an affected row through a RESTRICT foreign key."""
    restrict_keys = [(child, key) for child, key in FOREIGN_KEYS if not key.cascade]
    return _join_referencing_rows(tables, restrict_keys, affected_rows).selectExpr(
        *DELETE_REQUEST_COLUMNS,
        "child_table AS blocker_table",
        "child_id AS blocker_id",
        "child_column AS blocker_column",
    )


def exclude_deleted_rows(
    tables: Tables, table_name: str, deleted_rows: DataFrame
) -> DataFrame:
    """Anti-join a table against its entries in the ``(table_name, id)`` deleted rows."""
    deleted_ids = deleted_rows.where(F.col("table_name") == table_name).select("id")
    return tables[table_name].join(deleted_ids, "id", "left_anti")


def delete_rows(
    tables: Tables, table_name: str, rows_to_delete: DataFrame
) -> dict[str, DataFrame]:
    """Return all tables after a cascading DELETE. Any RESTRICT violation rejects it entirely."""
    requests = rows_to_delete.selectExpr(
        f"'{table_name}' AS target", "id AS target_id", "0L AS command_id"
    )
    affected_rows = stage(expand_delete_cascade(tables, requests))
    if blocker := blockers(tables, affected_rows).first():
        raise ConstraintViolation(
            f"{table_name} {blocker.target_id} cannot be deleted: "
            f"{blocker.blocker_table} {blocker.blocker_id} depends on it"
        )
    return {name: exclude_deleted_rows(tables, name, affected_rows) for name in TABLES}


def _join_referencing_rows(
    tables: Tables, keys: list[tuple[str, Field]], parents: DataFrame
) -> DataFrame:
    """Join ``(table_name, id)`` parent rows to their child rows on the given foreign keys."""
    references = union_all(
        tables[child].selectExpr(
            f"'{key.parent}' AS table_name",
            f"{key.name} AS id",
            f"'{child}' AS child_table",
            "id AS child_id",
            f"'{key.name}' AS child_column",
        )
        for child, key in keys
    )
    return references.join(parents, ["table_name", "id"])
