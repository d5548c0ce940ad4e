"""Jobs that register collections as catalog tables so they can be queried with plain SQL."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.operators.frames import create_constant_df, union_all
from shopweave.operators.nested_form import to_declared_documents
from shopweave.operators.nesting import nest_export, nest_tables
from shopweave.schema import COLLECTIONS
from shopweave.sources.collections import replace_collections
from shopweave.sources.export import read_export, split_tables
from shopweave.sources.scratch import workspace
from shopweave.sources.store import Store
from shopweave.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

_LISTING_SCHEMA = (
    "load_no int, collection string, id string, document string, extra_cells bigint"
)


def serve_collections(
    spark: SparkSession, source: Source, database: str, target: str | None = None
) -> DataFrame:
    """Register collections as nested tables, e.g. ``<database>.orders``, and return their counts.

    If a target is given or the source is a mapping of DataFrames, each non-empty collection first
    overwrites the stored one. A store with no target is registered in place. Any later job that
    modifies these collections also refreshes their catalog entries. Undeclared fields are exposed
    in the ``extra`` maps, and a filter on ``id`` prunes the scan to one bucket.
    """
    inputs = source if isinstance(source, Mapping) else Store(spark, source)
    collections = {name: inputs[name] for name in COLLECTIONS if name in inputs}
    if isinstance(inputs, Store) and not target:
        inputs.serve(database)
        counts = inputs.counts(collections)
    else:
        counts = _load(Store(spark, target), database, collections)
    rows = [{"collection": name, "documents": count} for name, count in counts.items()]
    return create_constant_df(spark, rows, "collection string, documents bigint")


def serve_collections_by_name(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Register collections from the tables, reload them from the export and return both snapshots.

    Each snapshot is read back using SQL only. ``document`` holds the declared fields, and
    ``extra_cells`` counts the undeclared values. A new database is created if none is given.
    """
    store = Store(spark, target)
    database = database or f"shop_{uuid.uuid4().hex[:12]}"
    snapshots = []
    with workspace(spark):
        export_tables = split_tables(read_export(spark, source).rows)
        loads = [
            (nest_tables, open_tables(spark, source)),
            (nest_export, export_tables),
        ]
        for load_no, (nest_fn, tables) in enumerate(loads, 1):
            nested = {
                name: nest_fn(collection, tables)
                for name, collection in COLLECTIONS.items()
            }
            roots = {
                name: tables[collection.root]
                for name, collection in COLLECTIONS.items()
            }
            _load(store, database, nested, roots)
            # A query is pinned to the version it was planned on, whose files remain after a reload.
            snapshots.append(_list_served_documents(spark, database, load_no))
    return union_all(snapshots)


def _load(
    store: Store, database: str, collections: Tables, roots: Tables | None = None
) -> dict[str, int]:
    counts = replace_collections(store, collections, roots=roots)
    store.serve(database)
    log.info("Documents inserted into %s per collection: %s", database, counts)
    return counts


def _list_served_documents(
    spark: SparkSession, database: str, load_no: int
) -> DataFrame:
    document_dfs = [
        to_declared_documents(
            collection, spark.sql(f"SELECT * FROM `{database}`.{name}")
        ).withColumns({"load_no": F.lit(load_no), "collection": F.lit(name)})
        for name, collection in COLLECTIONS.items()
        if spark.catalog.tableExists(f"`{database}`.{name}")
    ]
    return union_all([create_constant_df(spark, [], _LISTING_SCHEMA), *document_dfs])
