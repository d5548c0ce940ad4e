"""Partition and sort stored tables to enable partition pruning and Parquet predicate pushdown."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import evaluate_once
from shopweave.sources.store import PART, PARTITIONS, Append, Change, Store

# Fields used to look up documents. Each adds one level of hash partitioning.
LOOKUP_FIELDS = {"orders": ("user_id", "id"), "users": ("id",)}

DOCUMENTS_PER_FILE = 250_000
_MIN_PARTITIONS = 8
_BASE_RANGE_WIDTH = 4096
_RANGES_PER_DOUBLING = 4


def partitioned(rows: DataFrame, part: Column, *order_by: str) -> DataFrame:
    """Prepare rows for storage in one directory per ``part``. AQE splits oversized partitions."""
    return (
        rows.withColumn(PART, part)
        .hint("rebalance", PART)
        .sortWithinPartitions(PART, *order_by)
    )


def key_range(key: Column) -> Column:
    """Return an id's range bucket. Ranges grow exponentially, so 205 cover all 64-bit ids."""
    scaled = F.greatest(key.try_cast("bigint"), F.lit(0)) / _BASE_RANGE_WIDTH
    return F.floor(F.log2(scaled + 1) * _RANGES_PER_DOUBLING)


def build_append_change(
    store: Store,
    table_name: str,
    rows: DataFrame,
    apply_layout: Callable[[DataFrame], DataFrame],
) -> Change:
    """Build a change that appends rows, or rewrites the table if its stored layout differs."""
    new_rows = apply_layout(rows)
    if table_name in store and set(store.scan(table_name).columns) != set(
        new_rows.columns
    ):
        return apply_layout(store[table_name].unionByName(rows))
    return Append(new_rows)


def partition_for_lookups(
    collection: str, documents: DataFrame, size_proxy: DataFrame | None = None
) -> DataFrame:
    """Extract lookup key columns from JSON documents, then hash-partition and sort by them.

    The number of partitions per level grows with the document count. ``size_proxy`` is an optional
    DataFrame with roughly the same number of rows that is cheaper to count.
    """
    if not (fields := LOOKUP_FIELDS.get(collection)):
        return documents
    num_files = (
        documents if size_proxy is None else size_proxy
    ).count() / DOCUMENTS_PER_FILE
    num_partitions = F.lit(
        max(_MIN_PARTITIONS, math.ceil(num_files ** (1 / len(fields))))
    )
    parsed = F.from_json("document", ", ".join(f"{field} string" for field in fields))
    key_cols = {f"_by_{field}": F.col("_fields")[field] for field in fields}
    partition_cols = {
        name: _hash_partition(F.col(key), num_partitions)
        for name, key in zip(PARTITIONS, key_cols)
    }
    keyed = (
        evaluate_once(documents, _fields=parsed).withColumns(key_cols).drop("_fields")
    )
    return (
        keyed.withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols, *key_cols)
    )


def candidates(store: Store, collection: str, criteria: Mapping[str, Any]) -> DataFrame:
    """Prune stored documents by their lookup fields, returning a superset of the matches."""
    rows = store.scan(collection)
    for partition_col, field in zip(PARTITIONS, LOOKUP_FIELDS.get(collection, ())):
        if (
            isinstance(value := criteria.get(field), str)
            and f"_by_{field}" in rows.columns
        ):
            target_partition = _hash_partition(
                F.lit(value), F.substring_index(partition_col, "of", -1).cast("int")
            )
            rows = rows.where(
                (F.col(partition_col) == target_partition)
                & (F.col(f"_by_{field}") == value)
            )
    return rows.select(*store[collection].columns)


def _hash_partition(value: Column, num_partitions: Column) -> Column:
    """Return a label like ``3of8``, so data with different partition counts can be queried together."""
    return F.concat_ws("of", F.pmod(F.xxhash64(value), num_partitions), num_partitions)
