"""Run a single ad hoc document command against a whole collection."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators import crud
from shopweave.operators.batch_writes import delete_together, update_together
from shopweave.operators.documents import (
    DOCUMENT_KEY,
    apply_outcome,
    as_documents,
    parse_criteria_terms,
    parse_document_writes,
    get_inserted_documents,
    is_schemaless,
    match_documents,
)
from shopweave.operators.frames import create_constant_df, union_all
from shopweave.operators.nesting import nest_tables
from shopweave.schema import COLLECTIONS
from shopweave.sources.commands import DOCUMENT_INSERTS, DOCUMENT_UPDATES, read_commands
from shopweave.sources.layout import candidates, partition_for_lookups
from shopweave.sources.scratch import stage
from shopweave.sources.store import Store
from shopweave.sources.tables import SCHEMAS, Source, open_tables


def run_document_command(
    spark: SparkSession,
    source: Source,
    collection: str,
    action: str = "find",
    criteria: dict[str, Any] | None = None,
    payload: dict[str, Any] | list[dict[str, Any]] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Run one command in command log format on the target's collection, or else the source's.

    A find returns the matching documents. A write commits and returns a new collection version.
    """
    if criteria is None and action not in DOCUMENT_INSERTS:
        raise ValueError(f"{action} needs criteria; {{}} matches every document")
    log_entry = {
        "command_id": 0,
        "target": collection,
        "action": action,
        "criteria": json.dumps(criteria),
        "payload": json.dumps(payload),
    }
    command = stage(
        read_commands(create_constant_df(spark, [log_entry], SCHEMAS["command_log"]))
    )
    if error := command.first().problem:
        raise ValueError(f"Cannot run {action} on {collection}: {error}")

    store = Store(spark, target)
    if collection in store:
        df = (
            candidates(store, collection, criteria)
            if action == "find"
            else store[collection]
        )
    else:
        df = nest_tables(COLLECTIONS[collection], open_tables(spark, source))
    if action == "find" and not is_schemaless(df):
        # Filter the nested rows first so the criteria are pushed down to the scan.
        df = crud.find(df, criteria)
    documents = _apply_document_command(as_documents(collection, df), action, command)
    result = documents.select(*DOCUMENT_KEY, "document")
    if action == "find":
        return result
    store.commit({collection: partition_for_lookups(collection, result)})
    return store[collection]


def _apply_document_command(
    documents: DataFrame, action: str, command: DataFrame
) -> DataFrame:
    if action == "find":
        query = command.select(F.col("target"), parse_criteria_terms(F.col("criteria")))
        return match_documents(documents, query.toDF("collection", "terms"))
    if action in DOCUMENT_INSERTS:
        # The command has no log position, so number its documents after the last existing one.
        max_key = documents.agg(F.max(F.struct("origin", "doc_no"))).first()[0]
        origin, doc_no = max_key or (None, 0)
        key_cols = {
            "origin": F.lit(origin).cast("bigint"),
            "doc_no": F.col("doc_no") + doc_no,
        }
        return union_all(
            [documents, get_inserted_documents(command).withColumns(key_cols)]
        )
    resolve_writes = update_together if action in DOCUMENT_UPDATES else delete_together
    return apply_outcome(
        documents, stage(resolve_writes(documents, parse_document_writes(command)))
    )
