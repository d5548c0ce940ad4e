"""Schemaless documents and the building blocks for applying commands to them.

A documents DataFrame has these columns:

- ``collection``, ``origin`` and ``doc_no`` identify a document and define its storage order.
  ``origin`` is the inserting command and ``doc_no`` the position in its payload; a document built
  from the tables has a null origin and uses its numeric id.
- ``born`` is the id of the command that inserts it, or null if it is already stored.
- ``document`` is its compact JSON. Only documents that a command modifies are parsed again.
- ``strings`` maps its top-level fields to their string values. Criteria match only against these.

An *outcome* DataFrame describes the effect of a batch of commands. For each affected document, it
holds the deleting command (``deleted_by``) or the ``changes``, an ordered map from field to JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopweave.functions.expressions import nested_literal, let
from shopweave.functions.json_text import (
    split_json_array,
    drop_fields,
    extract_exact_field,
    parse_object_fields,
    read_fields,
    serialize_object,
    upsert_fields,
    string_fields,
    to_compact_json,
)
from shopweave.operators.frames import evaluate_once, possibly_among
from shopweave.operators.nesting import render_cells
from shopweave.operators.ordering import number_rows
from shopweave.schema import COLLECTIONS
from shopweave.sources.commands import (
    DOCUMENT_DELETES,
    DOCUMENT_INSERTS,
    DOCUMENT_UPDATES,
    filter_valid_commands,
)
from shopweave.sources.export import EXPORT_ORDER
from shopweave.sources.scratch import stage

DOCUMENT_KEY = ["collection", "origin", "doc_no"]
CRITERIA_KEY = ["collection", "terms"]

# Maps each summary column to the DDL schema of its nested field and the expression that derives it.
_SUMMARY_FIELDS = {
    "subcategory_count": (
        "subcategories array<string>",
        "array_size(_fields.subcategories)",
    ),
    "address_count": ("addresses array<string>", "array_size(_fields.addresses)"),
    "item_count": ("items array<string>", "array_size(_fields.items)"),
    "payment_status": ("payment struct<status string>", "_fields.payment.status"),
}


def is_schemaless(df: DataFrame) -> bool:
    """Return whether a collection is stored as JSON text or cell maps instead of nested structs."""
    return not {"document", "cells"}.isdisjoint(df.columns)


def as_documents(collection: str, df: DataFrame) -> DataFrame:
    """Convert a collection of JSON text, cell maps or nested structs to a documents DataFrame."""
    null_command_id = F.lit(None).cast("bigint")
    if "document" in df.columns:
        return df.withColumns(
            {"born": null_command_id, "strings": string_fields(F.col("document"))}
        )
    if "cells" in df.columns:
        sort_cols = EXPORT_ORDER if "file_id" in df.columns else ["number", "id"]
        df = df.withColumn("number", F.col("id").try_cast("bigint"))
        df = number_rows(df, sort_cols, "place")
        doc_no = F.col("place")
        json_text = render_cells(COLLECTIONS[collection])
        strings = F.col("cells")
    else:
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        strings = F.map_from_arrays(
            nested_literal(string_cols, "array<string>"), F.array(*string_cols)
        )
        doc_no = F.col("id").cast("bigint")
        json_text = to_compact_json(F.struct("*"))
    return df.select(
        F.lit(collection).alias("collection"),
        null_command_id.alias("origin"),
        doc_no.alias("doc_no"),
        null_command_id.alias("born"),
        json_text.alias("document"),
        strings.alias("strings"),
    )


def get_inserted_documents(commands: DataFrame) -> DataFrame:
    """Extract the documents, unmodified, from the payloads of valid insert commands."""
    wrapped_payload = F.concat(F.lit("["), "payload", F.lit("]"))
    payload = F.when(F.col("action") == "insertOne", wrapped_payload).otherwise(
        F.col("payload")
    )
    return (
        filter_valid_commands(commands.where(F.col("action").isin(*DOCUMENT_INSERTS)))
        .select("target", "command_id", F.posexplode(split_json_array(payload)))
        .selectExpr(
            "target AS collection",
            "command_id AS origin",
            "pos + 1L AS doc_no",
            "command_id AS born",
            "col AS document",
        )
        .withColumn("strings", string_fields(F.col("document")))
    )


def parse_criteria_terms(criteria: Column) -> Column:
    """Parse criteria into a sorted array of ``(key, value)``.

    Returns null if any value is not a string, since such criteria can never match.
    """
    return let(
        string_fields(criteria),
        lambda fields: F.when(
            F.forall(F.map_values(fields), F.isnotnull),
            F.sort_array(F.map_entries(fields)),
        ),
    )


def parse_document_writes(commands: DataFrame) -> DataFrame:
    """Parse valid update and delete commands, dropping those whose criteria can never match.

    ``terms`` holds the criteria, and ``single`` is true if only the first match is affected. An
    update has ``changes`` (JSON values) and ``strings`` (the values used for matching); both are
    null for a delete. Updates cannot change ``id``.
    """
    action = F.col("action")
    assignments = F.col("assigned")
    writes = evaluate_once(
        filter_valid_commands(
            commands.where(action.isin(*DOCUMENT_UPDATES, *DOCUMENT_DELETES))
        ),
        terms=parse_criteria_terms(F.col("criteria")),
        assigned=F.when(
            action.isin(*DOCUMENT_UPDATES),
            parse_object_fields(F.col("payload"))["$set"],
        ),
    )
    return writes.dropna(subset="terms").select(
        F.col("target").alias("collection"),
        "command_id",
        action.endswith("One").alias("single"),
        "terms",
        drop_fields(parse_object_fields(assignments), "id").alias("changes"),
        drop_fields(string_fields(assignments), "id").alias("strings"),
    )


def filter_writes_by_id(writes: DataFrame) -> DataFrame:
    """Return the single-document writes that filter only on ``id``, with that id as a column."""
    id_writes = writes.where("single AND terms.key = array('id')")
    return id_writes.selectExpr(
        "collection", "get(terms, 0).value AS id", "command_id", "changes"
    )


def match_documents(documents: DataFrame, criteria: DataFrame) -> DataFrame:
    """Join documents to the criteria rows they satisfy, keyed by collection and ``terms``.

    Even a large set of criteria uses only a few distinct field combinations. Each document emits a
    join key for every combination whose leading field it has, which turns the search into an
    equi-join. Empty criteria use the empty string as their leading field, which all documents emit.
    """
    combinations = (
        criteria.selectExpr("collection", "terms.key AS fields").dropna().distinct()
    )
    combinations = stage(
        combinations.withColumn("leading", F.expr("coalesce(get(fields, 0), '')"))
    )
    field_names = F.array_union(F.map_keys("strings"), F.array(F.lit("")))
    terms = F.expr("transform(fields, key -> struct(key, strings[key] AS value))")
    return (
        documents.withColumn("leading", F.explode(field_names))
        .join(combinations, ["collection", "leading"])
        .transform(evaluate_once, terms=terms)
        .drop("leading", "fields", "strings")
        .transform(possibly_among, criteria, CRITERIA_KEY)
        .join(criteria, CRITERIA_KEY)
    )


def aggregate_assignments(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate updates per key and ``field``, keeping the ``first`` and ``last`` assignment."""
    return (
        updates.select(
            *keys, "command_id", F.posexplode("changes").alias("pos", "field", "value")
        )
        .groupBy(*keys, "field")
        .agg(
            F.min(F.struct("command_id", "pos")).alias("first"),
            F.max(F.struct("command_id", "value")).alias("last"),
        )
    )


def merge_assignments(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each key's ``changes`` map: the latest value per field, in first-assignment order."""
    per_field = assignments.groupBy(*keys, "field").agg(
        F.min("first").alias("first"), F.max("last")["value"].alias("value")
    )
    entries = F.collect_list(
        F.struct("first", F.struct("field", "value").alias("entry"))
    )
    changes = F.map_from_entries(F.sort_array(entries)["entry"])
    return per_field.groupBy(*keys).agg(changes.alias("changes"))


def apply_document_changes() -> Column:
    """Return the ``document`` column with any ``changes`` applied."""
    document = F.col("document")
    changes = F.col("changes")
    updated = serialize_object(upsert_fields(parse_object_fields(document), changes))
    return F.when(changes.isNull(), document).otherwise(updated)


def join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on the document key. The join is null-safe, as ``origin`` may be null."""
    key = F.struct(*DOCUMENT_KEY)
    right = right.withColumn("_document", key).drop(*DOCUMENT_KEY)
    return left.join(right, key == F.col("_document"), how).drop("_document")


def select_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Run an inner :func:`join_documents`, pruning most unselected documents before the shuffle."""
    return join_documents(
        possibly_among(documents, selection, DOCUMENT_KEY), selection, "inner"
    )


def apply_outcome(documents: DataFrame, outcome: DataFrame) -> DataFrame:
    """Apply an outcome's deletes and updates, returning the documents in their storage schema."""
    mutations = outcome.select(*DOCUMENT_KEY, "deleted_by", "changes")
    remaining = join_documents(documents, mutations, "left").where(
        F.isnull("deleted_by")
    )
    return remaining.select(*DOCUMENT_KEY, apply_document_changes().alias("document"))


def project_fields(documents: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Replace the ``document`` column with the requested fields and nested-field summaries.

    Strings are unchanged, null or missing fields become null, and other values become compact JSON.
    """
    field_specs = [
        _SUMMARY_FIELDS.get(name, (f"{name} string", f"_fields.{name}"))
        for name in field_names
    ]
    document = F.col("document")
    fields = read_fields(document, ", ".join(ddl for ddl, _ in field_specs))
    projections = {
        name: (
            extract_exact_field(F.expr(expr), document, expr.split(".")[1:])
            if expr.startswith("_fields")
            else F.expr(expr)
        )
        for name, (_, expr) in zip(field_names, field_specs)
    }
    return (
        evaluate_once(documents, _fields=fields)
        .withColumns(projections)
        .drop("document", "_fields")
    )
