"""Batch document writes that need no sequential replay. Each returns an outcome DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.json_text import JSON_OBJECT_TYPE
from shopweave.operators.documents import (
    CRITERIA_KEY,
    DOCUMENT_KEY,
    aggregate_assignments,
    match_documents,
    merge_assignments,
    filter_writes_by_id,
)
from shopweave.operators.frames import join_summary, union_all, skew_safe_semi_join
from shopweave.operators.ordering import build_ordered_groups
from shopweave.sources.scratch import stage

_SEARCH_KEY = [*CRITERIA_KEY, "single"]


def update_together(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a batch of updates, matching all of them against the initial snapshot.

    If several commands set the same field of a document, the last write wins. Commands with equal
    criteria are merged into one search, and changes are computed once per combination of searches,
    so the cost does not scale with commands times matches. The outcome also includes ``hits``, the
    number of commands that matched each document.
    """
    updates = stage(updates)
    searches = _group_by_criteria(updates)
    matched = stage(
        _find_matching_keys(documents, searches)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list("search")).alias("searches"),
            F.sum("hits").alias("hits"),
        )
    )
    assignments = aggregate_assignments(updates, _SEARCH_KEY).join(
        searches, _SEARCH_KEY
    )
    combinations = (
        matched.select("searches")
        .distinct()
        .withColumn("search", F.explode("searches"))
    )
    changes = merge_assignments(combinations.join(assignments, "search"), ["searches"])
    return join_summary(matched, changes, ["searches"], "left").selectExpr(
        "key.*", "bigint(NULL) AS deleted_by", "changes", "hits"
    )


def delete_together(documents: DataFrame, deletes: DataFrame) -> DataFrame:
    """Apply a batch of deletes, matching all of them against the initial snapshot."""
    return (
        _find_matching_keys(documents, _group_by_criteria(deletes))
        .groupBy("key")
        .agg(F.min("search").alias("deleted_by"))
        .select(
            "key.*", "deleted_by", F.lit(None).cast(JSON_OBJECT_TYPE).alias("changes")
        )
    )


def apply_writes_by_id(documents: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply single-document updates and deletes by id in command order, ignoring other writes.

    Documents that share an id form a FIFO queue: an insert appends to it, and a delete or update
    targets its head. The head at any point is derived from running counts, so even the commands
    for a single hot key are distributed across many tasks.
    """
    queue_key = ["collection", "id"]
    id_writes = filter_writes_by_id(writes)
    inserts = documents.selectExpr(
        *DOCUMENT_KEY, "born AS command_id", "strings['id'] AS id"
    )
    events = stage(
        union_all([skew_safe_semi_join(inserts, id_writes, queue_key), id_writes])
    )

    is_insert = F.isnotnull("doc_no")
    is_delete = ~is_insert & F.isnull("changes")
    num_stored = F.col("stored")
    num_deletes = F.col("deletes")
    running_counts = (
        build_ordered_groups(events, queue_key, ["command_id", "origin", "doc_no"])
        .running_sum("stored", is_insert.cast("int"))
        .running_sum("deletes", is_delete.cast("int"))
        .running_max("missed", F.greatest(num_deletes - num_stored, F.lit(0)))
    )
    num_removed = num_deletes - F.col("missed")
    # A delete on an empty queue resolves to an already deleted document, so it is a no-op.
    position = (
        F.when(is_insert, num_stored)
        .when(is_delete, num_removed)
        .when(num_removed < num_stored, num_removed + 1)
    )
    resolved_events = running_counts.rows.withColumn("copy", position).where("copy > 0")

    position_key = [*queue_key, "copy"]
    outcomes = resolved_events.groupBy(*position_key).agg(
        F.max("origin").alias("origin"),
        F.max("doc_no").alias("doc_no"),
        F.min(F.when(is_delete, F.col("command_id"))).alias("deleted_by"),
    )
    changes = merge_assignments(
        aggregate_assignments(resolved_events, position_key), position_key
    )
    return outcomes.join(changes, position_key, "left").select(
        *DOCUMENT_KEY, "deleted_by", "changes"
    )


def _group_by_criteria(writes: DataFrame) -> DataFrame:
    """Group writes with equal criteria into a ``search``, identified by its lowest command id."""
    search_id = F.min("command_id").alias("search")
    command_count = F.count("*").alias("hits")
    return stage(writes.groupBy(*_SEARCH_KEY).agg(search_id, command_count))


def _find_matching_keys(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ``key`` of each document that a search matches."""
    key = F.struct(*DOCUMENT_KEY)
    # A bulk write keeps every match in its own group; a single write keeps only the lowest key.
    return (
        match_documents(documents.select(*DOCUMENT_KEY, "strings"), searches)
        .groupBy("search", "hits", F.when(~F.col("single"), key))
        .agg(F.min(key).alias("key"))
    )
