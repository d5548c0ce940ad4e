"""Replay the database's log of order-dependent INSERT, UPDATE and DELETE statements.

In ``statement_log``, inserted rows have explicit ids and passwords are in plaintext.
"""

from __future__ import annotations

import logging
from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.json_text import to_compact_json
from shopweave.functions.text_form import columns_as_strings
from shopweave.operators.documents import is_schemaless
from shopweave.operators.frames import last_per_key, union_all, skew_safe_semi_join
from shopweave.operators.nesting import nest_tables
from shopweave.operators.statement_effects import (
    compute_final_tables,
    get_parent_snapshots,
)
from shopweave.operators.statement_verdicts import validate_statements
from shopweave.operators.updates import ROW_KEY
from shopweave.schema import COLLECTIONS, ORDERS, TABLES, Collection, EmbedMode
from shopweave.sources.commands import STATEMENT_ACTIONS
from shopweave.sources.layout import key_range
from shopweave.sources.runs import next_run
from shopweave.sources.scratch import run_concurrently, scratch_scope, stage, together
from shopweave.sources.store import Append, Store, Upsert
from shopweave.sources.tables import Source, Tables, open_for_update, open_tables

log = logging.getLogger(__name__)


def replay_statement_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all logged statements with sequential semantics and return the final rows.

    A statement that violates a schema constraint is rejected in full and written to
    ``rejected_statements`` with the reason. Only the keys it adds or changes are validated. All ten
    tables are updated in one commit, and a late-arriving statement is applied at its log position.
    """
    store = _replay_statements(spark, source, target)

    def serialize_table(name: str) -> DataFrame:
        row_json = to_compact_json(F.struct(*columns_as_strings(TABLES[name]))).alias(
            "stored"
        )
        return store[name].select(F.lit(name).alias("table_name"), "id", row_json)

    last_commands = (
        store["changed_rows"]
        .groupBy(*ROW_KEY)
        .agg(F.max("command_id").alias("last_command_id"))
    )
    rows = union_all(map(serialize_table, TABLES)).join(last_commands, ROW_KEY, "left")
    return rows.select(*ROW_KEY, "last_command_id", "stored")


def sync_collections_from_statements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply the logged statements to the nested collections and return each document's change type.

    An order keeps a snapshot of its address from when the address was assigned. ``change`` is
    relative to the document built from the source tables. Only affected documents are rebuilt and
    upserted. The replayed tables are stored in the target's ``tables`` subfolder.
    """
    start = open_tables(spark, source)
    store = Store(spark, target)
    if any(is_schemaless(store[name]) for name in COLLECTIONS if name in store):
        raise ValueError(
            f"The collections in {store.root} were not nested from the tables"
        )
    missing = [
        collection for name, collection in COLLECTIONS.items() if name not in store
    ]
    replayed, _ = together(
        spark,
        lambda: _replay_statements(
            spark, source, f"{store.root}/tables", keep_addresses=True
        ),
        lambda: store.commit({c.name: nest_tables(c, start) for c in missing}),
    )
    _merge_documents(store, start, replayed)

    changes = store["document_changes"]
    for name, change, count in sorted(
        changes.groupBy("collection", "change").count().collect()
    ):
        log.info("%s: %d documents %s", name, count, change)
    documents = union_all(
        _key_by_id(store[name], "row").select(
            F.lit(name).alias("collection"),
            "id",
            to_compact_json("row").alias("document"),
        )
        for name in COLLECTIONS
    )
    current = documents.join(changes, ["collection", "id"], "left").fillna(
        {"change": "kept"}
    )
    with_deleted = union_all([current, changes.where("change = 'deleted'")])
    return with_deleted.select("collection", "id", "change", "document")


@scratch_scope()
def _replay_statements(
    spark: SparkSession,
    source: Source,
    target: str | None,
    keep_addresses: bool = False,
) -> Store:
    """Apply and commit the pending statements, optionally with snapshots of order addresses."""
    store, latest_tables = open_for_update(spark, source, target)
    run = next_run(latest_tables["statement_log"], store, STATEMENT_ACTIONS, None)
    base_tables = ChainMap(run.stored, open_tables(spark, source))
    tables = {name: base_tables[name] for name in TABLES}
    validated = validate_statements(tables, run.commands)
    accepted = validated.where(F.isnull("reason"))
    rejected = (
        validated.selectExpr("command_id", "table_name AS target", "reason")
        .dropna()
        .distinct()
    )
    final_tables, changed_rows = compute_final_tables(tables, accepted)
    audit_tables = {"changed_rows": changed_rows, "rejected_statements": rejected}
    if keep_addresses:
        audit_tables["snapshots"] = get_parent_snapshots(
            tables, accepted, "orders", "address_id"
        )
    run.commit(final_tables | {name: Append(df) for name, df in audit_tables.items()})
    return store


@scratch_scope()
def _merge_documents(store: Store, start: Tables, replayed: Store) -> None:
    """Rebuild and upsert the documents affected by changed rows or changed by an earlier run."""

    def diff_collection(name: str) -> DataFrame:
        collection = COLLECTIONS[name]
        id_dfs = [
            _find_affected_document_ids(collection, tables, replayed["changed_rows"])
            for tables in (start, replayed)
        ]
        if "document_changes" in store:
            id_dfs.append(
                store["document_changes"]
                .where(F.col("collection") == name)
                .select("id")
            )
        affected_ids = stage(union_all(id_dfs).distinct())
        old = _key_by_id(_nest_by_ids(collection, start, affected_ids), "old")
        joined = old.join(
            _key_by_id(_nest_by_ids(collection, replayed, affected_ids), "new"),
            "id",
            "full",
        )
        if collection is ORDERS:
            latest_snapshots = last_per_key(
                replayed["snapshots"], ["id"], ["command_id"]
            )
            address = F.coalesce("snapshot", "old.shipping_address")
            with_snapshot = F.col("new").withField("shipping_address", address)
            joined = joined.join(latest_snapshots, "id", "left").withColumn(
                "new", with_snapshot
            )
        change_expr = """CASE
            WHEN old <=> new THEN NULL
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'deleted'
            ELSE 'replaced'
        END AS change"""
        diff = affected_ids.join(joined, "id", "left")
        return stage(
            diff.selectExpr(f"'{name}' AS collection", "id", change_expr, "new")
        )

    def build_upsert(diff: DataFrame) -> Upsert:
        deleted_ids = diff.where(F.isnull("new")).selectExpr("string(id) AS id")
        current = diff.dropna(subset="new").select("new.*")
        return Upsert(current, ["id"], key_range(F.col("id")), deleted_ids)

    diffs = run_concurrently(store.spark, diff_collection, COLLECTIONS)
    changes = {
        "document_changes": union_all(
            diff.drop("new") for diff in diffs.values()
        ).dropna()
    }
    store.commit(changes | {name: build_upsert(diff) for name, diff in diffs.items()})


def _get_document_key_columns(collection: Collection) -> dict[str, str]:
    """Map the root table and each child table to the column that holds the document id."""
    children = [
        embedding
        for embedding in collection.embeddings
        if embedding.how is not EmbedMode.SNAPSHOT
    ]
    return {collection.root: "id"} | {
        embedding.table: embedding.key for embedding in children
    }


def _find_affected_document_ids(
    collection: Collection, tables: Tables, changed_rows: DataFrame
) -> DataFrame:
    """Return the ids of the documents that contain the changed rows, according to ``tables``."""
    rows = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", "id", f"{key} AS document_id"
        )
        for name, key in _get_document_key_columns(collection).items()
    )
    return rows.join(changed_rows, ROW_KEY, "left_semi").selectExpr("document_id AS id")


def _nest_by_ids(collection: Collection, tables: Tables, ids: DataFrame) -> DataFrame:
    filtered_tables = {
        name: skew_safe_semi_join(tables[name], ids.toDF(key), [key])
        for name, key in _get_document_key_columns(collection).items()
    }
    return nest_tables(collection, ChainMap(filtered_tables, tables))


def _key_by_id(documents: DataFrame, output_col: str) -> DataFrame:
    return documents.select(F.col("id").cast("bigint"), F.struct("*").alias(output_col))
