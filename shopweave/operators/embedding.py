"""Generic operators for embedding related rows in a parent DataFrame.

Children are aggregated to one row per parent before the join, so multiple embeddings never cause
fan-out, and all embeddings on the same key share a single shuffle of the parent. Children always use
a sort-merge join and are never broadcast, because their size grows with the parent table.

Throughout this module, ``key`` is the referenced column, ``fk`` is the foreign key column, and
``value`` is the expression to embed for each row, by default a struct of its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import join_summary
from shopweave.operators.ordering import build_ordered_groups


def collect_ordered(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    into: str,
    value: Column | None = None,
) -> DataFrame:
    """Collect each key's rows, without the key column, into a sorted array. Null keys are dropped.

    The array is a single value in a single document, so it must fit in one task. Use
    :func:`compute_document_sizes` to find oversized parents and :func:`collect_pages` to handle them.
    """
    value = _row_struct(rows.drop(key)) if value is None else value
    element = F.struct(_place(order_by).alias("place"), value.alias("value"))
    elements_df = rows.where(F.isnotnull(key)).select(key, element.alias("member"))
    collected = F.collect_list("member")
    if "map<" in elements_df.schema["member"].dataType.simpleString():
        # Maps are not orderable, so fall back to a slower sort that compares only the sort keys.
        sorted_array = F.array_sort(collected, _compare_sort_keys)
    else:
        sorted_array = F.sort_array(collected)
    return elements_df.groupBy(key).agg(sorted_array["value"].alias(into))


def collect_pages(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    into: str,
    page_size: int,
    value: Column | None = None,
) -> DataFrame:
    """Like :func:`collect_ordered`, but paginated into bounded arrays with a 1-based ``page_no``."""
    value = _row_struct(rows.drop(key)) if value is None else value
    numbered_df = (
        build_ordered_groups(rows.dropna(subset=key), [key], order_by)
        .numbered("_place")
        .rows
    )
    page_key = F.expr(f"struct({key}, (_place - 1) DIV {page_size:d} + 1 AS page_no)")
    pages_df = collect_ordered(
        numbered_df.withColumn("_page", page_key), "_page", ["_place"], into, value
    )
    return pages_df.select("_page.*", into)


def embed_many(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    fk: str,
    into: str,
    order_by: Sequence[str],
    value: Column | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Embed each parent's children as an array, which is empty if it has none.

    Orphans are dropped first by a semi join, whose shuffle the aggregation reuses.
    ``keys`` optionally supplies the parent keys from a DataFrame that is cheaper to compute.
    """
    parent_keys_df = (parent if keys is None else keys).select(F.col(key).alias(fk))
    child = child.join(parent_keys_df.hint("merge"), fk, "left_semi")
    children_df = collect_ordered(child, fk, order_by, into, value).withColumnRenamed(
        fk, key
    )
    joined_df = parent.join(children_df.hint("merge"), key, "left")
    return joined_df.select(*parent.columns, F.coalesce(into, F.array()).alias(into))


def embed_one(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    fk: str,
    into: str,
    order_by: Sequence[str],
    value: Column | None = None,
) -> DataFrame:
    """Embed each parent's last child row in full, or null if it has no children."""
    latest_df = _last_value_per_key(child, fk, order_by, into, value).withColumnRenamed(
        fk, key
    )
    return parent.join(latest_df.hint("merge"), key, "left").select(
        *parent.columns, into
    )


def embed_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    fk: str,
    into: str,
    order_by: Sequence[str],
    value: Column | None = None,
) -> DataFrame:
    """Replace a foreign key with a snapshot of the last matching dimension row, or null if none."""
    latest_df = _last_value_per_key(
        dimension, key, order_by, into, value
    ).withColumnRenamed(key, fk)
    return join_summary(rows, latest_df, [fk], "left").drop(fk)


def _row_struct(rows: DataFrame) -> Column:
    """Build a struct of all columns except ``_``-prefixed helper columns such as ``_pos``."""
    return F.struct(*(name for name in rows.columns if not name.startswith("_")))


def _place(order_by: Sequence[str]) -> Column:
    return F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])


def _compare_sort_keys(left: Column, right: Column) -> Column:
    left_key = left["place"]
    right_key = right["place"]
    return F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)


def _last_value_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], into: str, value: Column | None
) -> DataFrame:
    value = _row_struct(rows) if value is None else value
    values_df = rows.select(key, _place(order_by).alias("_place"), value.alias(into))
    return (
        values_df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.max_by(into, "_place").alias(into))
    )
