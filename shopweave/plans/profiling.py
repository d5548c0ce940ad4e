"""Data profiling and sampling jobs to run before a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.text import loose_key
from shopweave.operators.frames import (
    create_constant_df,
    join_summary,
    top_per_key,
    union_all,
)
from shopweave.operators.integrity import get_row_ids
from shopweave.operators.nesting import compute_document_sizes
from shopweave.operators.subsets import subset_by_users, include_parent_rows
from shopweave.schema import COLLECTIONS, FOREIGN_KEYS, TABLES
from shopweave.sources.scratch import stage
from shopweave.sources.store import Store
from shopweave.sources.tables import Source, open_tables

FREE_TEXT_COLUMNS = {
    "city": "address",
    "brand": "product",
    "method": "payment",
    "shipping_method": "shipment",
}

_SKETCH_BITS = 14
_SAMPLING_BUCKETS = 1_000_000


def relationship_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each foreign key's fan-out, to decide what to embed as an object or as an array."""
    tables = open_tables(spark, source)
    relation_cols = ["table_name", "column_name"]

    def union_parent_child_keys(child: str, column: str, parent: str) -> DataFrame:
        parents = tables[parent].selectExpr("id", "true AS found", "0 AS children")
        keys = parents.union(tables[child].selectExpr(column, "false", "1"))
        return keys.selectExpr(
            f"'{child}' AS table_name", f"'{column}' AS column_name", "*"
        )

    # Pre-aggregate parents into a histogram of child counts, which leaves few rows per relation.
    fan_outs = (
        union_all(
            union_parent_child_keys(child, key.name, key.parent)
            for child, key in FOREIGN_KEYS
        )
        .groupBy(*relation_cols, "id")
        .agg(F.bool_or("found").alias("found"), F.sum("children").alias("children"))
        .groupBy(*relation_cols, "found", "children")
        .agg(F.count("*").alias("ids"), F.min("id").alias("first_id"))
    )
    stats = fan_outs.groupBy(*relation_cols).agg(
        F.expr("sum(ids) FILTER (WHERE found) AS parents"),
        F.expr("sum(ids) FILTER (WHERE found AND children = 0) AS with_none"),
        F.expr("sum(ids) FILTER (WHERE found AND children = 1) AS with_one"),
        F.expr("sum(ids) FILTER (WHERE found AND children > 1) AS with_many"),
        F.expr("max(children) FILTER (WHERE found) AS max_children"),
        F.expr("max_by(first_id, children) FILTER (WHERE found) AS max_parent_id"),
        F.expr("sum(ids * children) FILTER (WHERE NOT found) AS orphans"),
    )
    relations = [
        {"table_name": child, "column_name": key.name} for child, key in FOREIGN_KEYS
    ]
    relations_df = create_constant_df(
        spark, relations, "table_name string, column_name string"
    )
    fill_cols = [name for name in stats.columns if name != "max_parent_id"]
    return relations_df.join(stats, relation_cols, "left").fillna(0, fill_cols)


def largest_documents(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Find each collection's largest documents by JSON byte size, without materializing them."""
    tables = open_tables(spark, source)
    sizes = stage(
        union_all(
            compute_document_sizes(collection, tables).withColumn(
                "collection", F.lit(name)
            )
            for name, collection in COLLECTIONS.items()
        )
    )
    totals = sizes.groupBy("collection").agg(
        F.sum("size_bytes").alias("collection_bytes")
    )
    return (
        top_per_key(
            sizes, ["collection"], [F.desc("size_bytes"), "id"], count, "size_rank"
        )
        .join(totals, "collection")
        .select("collection", "size_rank", "id", "size_bytes", "collection_bytes")
    )


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Map spellings that compare equal in tables but not in documents to the most frequent one."""
    tables = open_tables(spark, source)
    group_cols = ["column_name", "key"]
    spellings = stage(
        union_all(
            tables[table]
            .selectExpr(f"'{column}' AS column_name", f"{column} AS spelling")
            .dropna()
            for column, table in FREE_TEXT_COLUMNS.items()
        )
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("key", loose_key("spelling"))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    variant_stats = spellings.groupBy(*group_cols).agg(
        most_frequent.alias("preferred"), F.count("*").alias("ways")
    )
    variants = join_summary(spellings, variant_stats.where("ways > 1"), group_cols)
    return variants.select("column_name", "spelling", "row_count", "preferred")


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and nulls and estimate distinct values for every column, in one scan per table."""
    tables = open_tables(spark, source)

    def profile_column(column: str) -> Column:
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return F.expr(f"""struct(
                '{column}' AS column_name,
                count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS})) AS distinct_estimate
            )""")

    return union_all(
        tables[name]
        .agg(F.array(*map(profile_column, table.columns)).alias("profiles"))
        .selectExpr(f"'{name}' AS table_name", "inline(profiles)")
        for name, table in TABLES.items()
    )


def sample_customers_with_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of users with all their rows, as a consistent database for dry runs.

    Sampling hashes the ids, so it is independent of input partitioning. Referenced parent rows
    are included without their other children, so the sample adds no dangling foreign keys.
    """
    tables = open_tables(spark, source)
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_SAMPLING_BUCKETS))
    is_sampled = bucket < share * _SAMPLING_BUCKETS
    sample = include_parent_rows(
        tables, subset_by_users(tables, tables["users"].where(is_sampled))
    )
    Store(spark, target).commit(sample)
    return get_row_ids(sample).withColumn(
        "drawn", (F.col("table_name") == "users") & is_sampled
    )
