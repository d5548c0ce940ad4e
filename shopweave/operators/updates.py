"""Apply updates to typed rows, setting ``updated_at`` only when a value actually changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.cells import (
    first_problem,
    inspect_cells,
    normal_cells,
    row_cells,
)
from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.json_text import JSON_OBJECT_TYPE, deduplicate_keys
from shopweave.functions.text import digest
from shopweave.operators.frames import evaluate_once, union_all, skew_safe_semi_join
from shopweave.operators.ordering import build_ordered_groups
from shopweave.schema import TABLES, Table
from shopweave.sources.commands import target_row_id, filter_valid_commands
from shopweave.sources.scratch import stage
from shopweave.sources.tables import Tables

ROW_KEY = ["table_name", "id"]

_HASHED_COLUMNS = [
    field.name for table in TABLES.values() for field in table.fields if field.hashed
]


def touch_updated_at(
    before: DataFrame, after: DataFrame, now: datetime | None = None, key: str = "id"
) -> DataFrame:
    """Return ``after`` with ``updated_at`` set to now on rows that differ from ``before``."""
    values = F.struct(*(name for name in after.columns if name != "updated_at"))
    joined = after.join(before.select(key, values.alias("_before")), key, "left")
    is_changed = F.isnotnull("_before") & ~values.eqNullSafe(F.col("_before"))
    updated_at = F.when(is_changed, timestamp_or_now(now)).otherwise(
        F.col("updated_at")
    )
    return joined.withColumn("updated_at", updated_at).select(*after.columns)


def parse_update_statements(
    commands: DataFrame, clear_passwords: bool = False
) -> DataFrame:
    """Parse valid UPDATE commands into their target row and column assignments.

    ``sets`` holds the inspected cells of assigned columns that exist in the schema, and ``names``
    lists every column in the payload. Set ``clear_passwords`` if the commands contain plaintext
    passwords, so that they are hashed.
    """
    cells = deduplicate_keys(F.from_json("payload", JSON_OBJECT_TYPE))
    if clear_passwords:
        cells = F.transform_values(
            cells,
            lambda name, cell: F.when(
                name.isin(_HASHED_COLUMNS), digest(cell)
            ).otherwise(cell),
        )
    updates = filter_valid_commands(commands.where("action = 'UPDATE'"))
    statements = evaluate_once(updates, id=target_row_id(), cells=cells)
    inspected_cells = inspect_cells(F.col("target"), F.col("cells"))
    assigned_cells = F.filter(
        inspected_cells, lambda cell: F.map_contains_key("cells", cell["name"])
    )
    return evaluate_once(statements, sets=assigned_cells).selectExpr(
        "target AS table_name",
        "id",
        "command_id",
        "issued_at",
        "sets",
        "map_keys(cells) AS names",
    )


def get_valid_assignments(commands: DataFrame, table: str, column: str) -> DataFrame:
    """Return the valid values that UPDATE commands assign to one column, ignoring other columns."""
    cells = parse_update_statements(commands.where(F.col("target") == table)).select(
        "id", "command_id", "issued_at", F.inline("sets")
    )
    value = F.col("text").try_cast(TABLES[table].field(column).type).alias(column)
    valid_cells = cells.where((F.col("name") == column) & F.isnull("problem"))
    return valid_cells.select("id", "command_id", "issued_at", value)


def validate_updates(statements: DataFrame) -> DataFrame:
    """Return each statement's normalized ``cells`` and rejection ``reason`` (null if valid).

    One invalid assignment rejects the whole statement.
    """
    updatable_columns = F.array_except("sets.name", F.lit(["id", "updated_at"]))
    column_error = F.concat(
        F.get(F.array_except("names", updatable_columns), 0), F.lit(": cannot be set")
    )
    return statements.select(
        *ROW_KEY,
        "command_id",
        "issued_at",
        normal_cells(F.col("sets")).alias("cells"),
        F.coalesce(column_error, first_problem(F.col("sets"))).alias("reason"),
    )


def compute_net_changes(
    tables: Tables, table_names: list[str], valid_updates: DataFrame
) -> DataFrame:
    """Compute the net effect of the updates on each changed row.

    ``changes`` counts the statements that changed the row, ``command_id`` is the last of them, and
    ``final`` holds the resulting cells. Each assigned value is compared with the previous value of
    the same column, so statements need not be replayed sequentially and those on a hot key are
    spread over many tasks.
    """
    statement_columns = [*ROW_KEY, "command_id", "issued_at"]
    cell_key = [*ROW_KEY, "name"]
    exploded_cells = F.explode("cells").alias("name", "text")
    assignments = valid_updates.select(*statement_columns, exploded_cells)
    stored_cells = union_all(
        skew_safe_semi_join(
            tables[name].withColumn("table_name", F.lit(name)), valid_updates, ROW_KEY
        )
        .withColumn("cells", row_cells(TABLES[name]))
        .select(*ROW_KEY, exploded_cells)
        for name in table_names
    )
    # Stored values have a null command_id, so they sort before all assignments.
    values = union_all(
        [stage(skew_safe_semi_join(stored_cells, assignments, cell_key)), assignments]
    )
    history = build_ordered_groups(values, cell_key, ["command_id"]).previous(
        "earlier", F.struct("text")
    )
    changed_cells = history.rows.where(
        "earlier IS NOT NULL AND NOT text <=> earlier.text"
    )

    # Each statement that changes a row sets ``updated_at`` once, so that column's count is the
    # row's change count.
    last_command_id = F.max("command_id").alias("command_id")
    column_changes = (
        changed_cells.selectExpr(
            *statement_columns,
            "stack(2, name, text, 'updated_at', string(issued_at)) AS (name, text)",
        )
        .distinct()
        .groupBy(*ROW_KEY, "name")
        .agg(
            F.max_by("text", "command_id").alias("text"),
            F.count("*").alias("changes"),
            last_command_id,
        )
    )
    return column_changes.groupBy(*ROW_KEY).agg(
        F.max("changes").alias("changes"),
        last_command_id,
        F.map_from_entries(F.collect_list(F.struct("name", "text"))).alias("final"),
    )


def apply_net_changes(df: DataFrame, table: Table, net_changes: DataFrame) -> DataFrame:
    """Apply the changes for ``table`` from :func:`compute_net_changes` to its typed rows."""
    table_changes = net_changes.where(F.col("table_name") == table.name).select(
        "id", "final"
    )
    select_exprs = [
        f"if(map_contains_key(final, '{field.name}'), "
        f"cast(final['{field.name}'] AS {field.type}), {field.name}) AS {field.name}"
        for field in table.fields
    ]
    return df.join(table_changes, "id", "left").selectExpr(*select_exprs)
