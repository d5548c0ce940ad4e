"""Apply the command log's INSERT, UPDATE and DELETE statements to the relational tables.

Each job reads a table from the target if it exists there, and otherwise from the source.
Processed commands are recorded in the same commit as their effects, so rerunning a job after an
interruption or with a longer log never applies a statement twice.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.json_text import to_compact_json
from shopweave.functions.text_form import columns_as_strings
from shopweave.operators.deletes import (
    DELETE_REQUEST_COLUMNS,
    blockers,
    expand_delete_cascade,
    exclude_deleted_rows,
)
from shopweave.operators.frames import union_all
from shopweave.operators.inserts import (
    append_accepted_rows,
    validate_inserts,
    submitted_rows,
)
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.updates import (
    validate_updates,
    compute_net_changes,
    parse_update_statements,
    apply_net_changes,
    get_valid_assignments,
)
from shopweave.schema import TABLES
from shopweave.sources.commands import (
    target_row_id,
    read_pending_commands,
    read_commands,
    build_ack_changes,
    filter_valid_commands,
)
from shopweave.sources.runs import next_run
from shopweave.sources.scratch import stage
from shopweave.sources.store import Append, Store
from shopweave.sources.tables import Source, open_for_update, open_tables

UPDATABLE_TABLES = [
    name for name, table in TABLES.items() if "updated_at" in table.columns
]


def load_insert_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load INSERT statements with defaults, hashed passwords and consecutive ids.

    A statement with any invalid row is written to ``rejected_statements`` with the reason.
    Returns every submitted row, with its id and stored values if it was accepted.
    """
    store, tables = open_for_update(spark, source, target)
    commands = read_pending_commands(tables["command_log"], store, ["INSERT"])
    validated = stage(validate_inserts(tables, submitted_rows(commands)))
    rejected = validated.select("command_id", "target", "reason").dropna().distinct()
    row_json = to_compact_json("cells").alias("stored")
    store.commit(
        {
            **{name: append_accepted_rows(tables, name, validated) for name in TABLES},
            "submitted_rows": Append(
                validated.select("command_id", "row_no", "target", "id", row_json)
            ),
            "rejected_statements": Append(rejected),
            **build_ack_changes(commands),
        }
    )
    return store["submitted_rows"]


def apply_update_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply UPDATE statements to users, products and orders, and return all resulting rows.

    ``changes`` counts the statements that changed the row; only those set ``updated_at``.
    A statement that sets an invalid value or a disallowed column goes to ``rejected_statements``.
    """
    store, latest_tables = open_for_update(spark, source, target)
    run = next_run(latest_tables["command_log"], store, ["UPDATE"], UPDATABLE_TABLES)
    tables = ChainMap(run.stored, open_tables(spark, source))
    statements = stage(validate_updates(parse_update_statements(run.commands)))
    net_changes = stage(
        compute_net_changes(
            tables, UPDATABLE_TABLES, statements.where(F.isnull("reason"))
        )
    )
    updated = {
        name: apply_net_changes(tables[name], TABLES[name], net_changes)
        for name in UPDATABLE_TABLES
    }
    rejected = statements.selectExpr(
        "command_id", "table_name AS target", "reason"
    ).dropna()
    change_counts = Append(net_changes.drop("final", "command_id"))
    run.commit(
        {
            **updated,
            "rejected_statements": Append(rejected),
            "row_changes": change_counts,
        }
    )
    total_changes = (
        store["row_changes"]
        .groupBy("table_name", "id")
        .agg(F.expr("sum(changes) changes"))
    )

    def serialize_table(name: str) -> DataFrame:
        row_json = to_compact_json(F.struct(*columns_as_strings(TABLES[name]))).alias(
            "stored"
        )
        return store[name].select(
            F.lit(name).alias("table_name"), "id", "updated_at", row_json
        )

    rows = union_all(map(serialize_table, UPDATABLE_TABLES)).join(
        total_changes, ["table_name", "id"], "left"
    )
    return rows.select("table_name", "id", "changes", "updated_at", "stored").fillna(
        {"changes": 0}
    )


def product_price_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 price history, with a numbered validity period per product price."""
    tables = open_tables(spark, source)
    products = tables["product"].selectExpr("id", "price", "updated_at AS issued_at")
    commands = read_commands(tables["command_log"], ["UPDATE"], ["product"])
    price_updates = get_valid_assignments(commands, "product", "price").join(
        products, "id", "left_semi"
    )
    # The initial price has a null command_id, so it sorts first.
    versions = (
        build_ordered_groups(
            union_all([products, stage(price_updates)]), ["id"], ["command_id"]
        )
        .previous("old_price", F.col("price"))
        .where(~F.col("price").eqNullSafe(F.col("old_price")))
        .numbered("version")
        .following("valid_to", F.col("issued_at"))
    )
    history = versions.rows.selectExpr(
        "id AS product_id",
        "int(version) AS version",
        "price",
        "issued_at AS valid_from",
        "valid_to",
    )
    store = Store(spark, target)
    store.commit({"price_history": history})
    return store["price_history"]


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that block each requested delete, directly or through its cascade."""
    tables = open_tables(spark, source)
    requests = _get_delete_requests(read_commands(tables["command_log"], ["DELETE"]))
    return blockers(tables, stage(expand_delete_cascade(tables, requests))).drop(
        "command_id"
    )


def delete_cascade(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply DELETE statements with their cascades and return the deleted rows.

    A request blocked by any row is rejected in full and written to ``refused_deletes``. All tables
    are updated in one commit, so readers never see a partial cascade.
    """
    store, tables = open_for_update(spark, source, target)
    commands = read_pending_commands(tables["command_log"], store, ["DELETE"])
    cascade_rows = stage(expand_delete_cascade(tables, _get_delete_requests(commands)))
    rejected = stage(
        blockers(tables, cascade_rows)
        .groupBy(*DELETE_REQUEST_COLUMNS)
        .agg(F.count("*").alias("blockers"))
    )
    deleted = stage(
        cascade_rows.join(rejected, "command_id", "left_anti")
        .groupBy("table_name", "id")
        .agg(
            F.min("command_id").alias("command_id"),
            F.min_by(F.col("table_name") != F.col("target"), "command_id").alias(
                "cascaded"
            ),
        )
    )
    affected_tables = [
        row.table_name for row in deleted.select("table_name").distinct().collect()
    ]
    store.commit(
        {
            **{
                name: exclude_deleted_rows(tables, name, deleted)
                for name in affected_tables
            },
            "removed_rows": Append(deleted),
            "refused_deletes": Append(rejected),
            **build_ack_changes(commands),
        }
    )
    return store["removed_rows"]


def _get_delete_requests(commands: DataFrame) -> DataFrame:
    """Deduplicate DELETE statements by target row, keeping the earliest ``command_id``."""
    by_target = filter_valid_commands(commands).groupBy(
        "target", target_row_id().alias("target_id")
    )
    return stage(by_target.agg(F.min("command_id").alias("command_id")))
