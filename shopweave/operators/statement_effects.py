"""Apply the steps accepted by ``validate_statements`` in bulk, without sequential replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.cells import row_cells, typed_columns
from shopweave.operators.deletes import exclude_deleted_rows
from shopweave.operators.frames import (
    join_summary,
    last_per_key,
    union_all,
    skew_safe_semi_join,
)
from shopweave.operators.integrity import with_generated_columns
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.updates import ROW_KEY, compute_net_changes, apply_net_changes
from shopweave.schema import TABLES
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Tables


def compute_final_tables(
    tables: Tables, accepted_steps: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the final tables and the ``(table_name, id, command_id)`` of the rows' last changes.

    A row's final state is determined by its last insert or delete, plus any subsequent updates.
    """
    inserts_and_deletes = accepted_steps.where("action != 'UPDATE'").select(
        *ROW_KEY, "command_id", "cells"
    )
    inserts_and_deletes = stage(
        last_per_key(inserts_and_deletes, ROW_KEY, ["command_id"])
    )
    inserts = inserts_and_deletes.dropna(subset="cells")
    base_tables = {
        name: exclude_deleted_rows(tables, name, inserts_and_deletes)
        .select(*table.columns)
        .union(
            inserts.where(F.col("table_name") == name).select(
                *typed_columns(table, "cells")
            )
        )
        for name, table in TABLES.items()
    }
    cutoffs = inserts_and_deletes.selectExpr(*ROW_KEY, "command_id AS since")
    updates = join_summary(
        accepted_steps.where("action = 'UPDATE'"), cutoffs, ROW_KEY, "left"
    )
    updates = stage(updates.where("since IS NULL OR command_id > since"))
    net_changes = stage(compute_net_changes(base_tables, list(TABLES), updates))
    final_tables = {
        name: with_generated_columns(
            apply_net_changes(base_tables[name], table, net_changes), table
        )
        for name, table in TABLES.items()
    }
    return final_tables, union_all(
        df.select(*ROW_KEY, "command_id") for df in (inserts_and_deletes, net_changes)
    )


def get_parent_snapshots(
    tables: Tables, accepted_steps: DataFrame, table_name: str, foreign_key: str
) -> DataFrame:
    """Return a point-in-time parent ``snapshot`` for each row whose foreign key was set or changed.

    The snapshot is as of ``command_id``, the last statement to insert the row or change the key.
    """
    parent = TABLES[TABLES[table_name].field(foreign_key).parent]
    fk_writes = (
        accepted_steps.where(F.col("table_name") == table_name)
        .selectExpr(
            "id", "command_id", "action", f"bigint(cells['{foreign_key}']) AS parent_id"
        )
        .dropna()
    )
    stored_fks = skew_safe_semi_join(
        tables[table_name].selectExpr("id", f"{foreign_key} AS parent_id"),
        fk_writes,
        ["id"],
    )
    fk_changes = (
        build_ordered_groups(union_all([stored_fks, fk_writes]), ["id"], ["command_id"])
        .previous("former_id", F.col("parent_id"))
        .rows.where("action = 'INSERT' OR parent_id != former_id")
    )
    latest_fks = stage(
        last_per_key(fk_changes.drop("action", "former_id"), ["id"], ["command_id"])
    )

    stored_parents = tables[parent.name].select("id", row_cells(parent).alias("cells"))
    parent_steps = accepted_steps.where(F.col("table_name") == parent.name).select(
        "id", "command_id", "cells"
    )
    parent_writes = union_all([stored_parents, parent_steps]).withColumnRenamed(
        "id", "parent_id"
    )
    events = stage(
        union_all(
            [skew_safe_semi_join(parent_writes, latest_fks, ["parent_id"]), latest_fks]
        )
    )
    history = build_ordered_groups(events, ["parent_id"], ["command_id"])
    for name in parent.columns:
        written_value = F.when(
            F.map_contains_key("cells", name), F.array(F.col("cells")[name])
        )
        history = history.previous(f"then_{name}", written_value)
    snapshot = F.struct(
        *(F.col(f"then_{name}")[0].alias(name) for name in parent.columns)
    )
    return history.rows.dropna(subset="id").select(
        F.lit(table_name).alias("table_name"),
        "id",
        "command_id",
        snapshot.alias("snapshot"),
    )
