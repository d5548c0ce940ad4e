"""Small DataFrame utilities that tolerate data skew, where one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.expressions import nested_literal
from shopweave.functions.text import loose_key

ROWS_PER_TASK = 500_000

# Bloom filter size in 64-bit words. This caps the broadcast size regardless of the number of keys.
FILTER_WORDS = 1 << 19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_constant_df(
    spark: SparkSession, rows: list[dict], columns: str
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as the table names a report must always list."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{columns}>>"))
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that downstream filters do not recompute them."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def spread(rows: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition rows across all cores if their source ``scan_df`` has fewer partitions than cores.

    Spark sizes tasks by compressed bytes, which leaves cores idle when rows are expensive to process.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan_df is None else scan_df).rdd.getNumPartitions()
    return rows.repartition(num_cores) if num_partitions < num_cores else rows


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Spark sizes tasks by compressed bytes, but narrow rows need many times that much space in a sort.
    """
    if size <= ROWS_PER_TASK:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, size // ROWS_PER_TASK + 1), *keys)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row for each key, using partial aggregation before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*rows.columns)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Keep the first ``count`` rows for each key, numbered from 1 in the column ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= count)


def aggregate_by_normalized_text(
    rows: DataFrame, text: str, totals: dict[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sums and counts by normalized ``text``, labelling each group with its minimum value.

    Rows are pre-aggregated by exact text, so only distinct values are normalized.
    """
    partial_totals_df = rows.groupBy(*keys, text).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return (
        partial_totals_df.groupBy(*keys, loose_key(text).alias("_loose"))
        .agg(F.min(text).alias(text), *(F.sum(name).alias(name) for name in totals))
        .drop("_loose")
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys, while letting Spark split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
    no later step relies on its partitioning. Recomputing the join keys before and after the join hides
    that partitioning from the planner. It costs nothing when the summary is small enough to broadcast.
    """
    recomputed_keys = {key: F.expr(f"element_at(array({key}), 1)") for key in keys}
    return rows.join(summary.withColumns(recomputed_keys), list(keys), how).withColumns(
        recomputed_keys
    )


def skew_safe_semi_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left semi join that tolerates skewed keys on either side."""
    return join_summary(rows, others.select(*keys).distinct(), keys, "left_semi")


def skew_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left anti join that tolerates skewed keys on either side."""
    return join_summary(rows, others.select(*keys).distinct(), keys, "left_anti")


def possibly_among(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows``, without shuffling them, through a Bloom filter of the keys in ``others``.

    Keeps every matching row and a few false positives. Use it to shrink the input to an exact join.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index_sql = f"pmod({hash_sql}, {FILTER_WORDS})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_df = others.groupBy(F.expr(f"{word_index_sql} AS _word")).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    might_contain = F.expr(
        f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0"
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")
