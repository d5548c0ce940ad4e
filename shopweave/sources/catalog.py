"""Publish tables to the session catalog so they can be queried with SQL.

Overwriting a table drops it before the new one is written. To avoid that gap, each published name
is a view over a versioned table, ``<name>__<version>``. Repointing the view to a fully written
table is atomic, so readers see either the old rows or the new ones. The tables are bucketed by
``id``, so a document lookup reads only one bucket's files.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopweave.sources.scratch import STORED_COMPRESSION

log = logging.getLogger(__name__)

BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 16


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database at ``folder`` if it does not already exist."""
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            "The name of a database takes only letters, digits and underscores"
        )
    location = re.sub(r"['\\]", r"\\\g<0>", folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def replace_table(
    df: DataFrame,
    database: str,
    name: str,
    folder: str,
    version: uuid.UUID | None = None,
    size_bytes: int = 0,
    file_format: str = "parquet",
) -> int:
    """Publish ``df`` as ``database.name`` and return the number of rows inserted.

    ``size_bytes`` is a size estimate that determines the bucket count. Files are written to a new
    subfolder of ``folder``, unless ``version`` is already in the catalog. Earlier versions are
    dropped from the catalog, but their files are kept for running queries.
    """
    spark = df.sparkSession
    version = version or uuid.uuid4()
    view = f"`{database}`.{name}"
    table = f"{name}__{version.hex}"
    inserted_count = 0
    if not spark.catalog.tableExists(f"`{database}`.{table}"):
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(max(size_bytes // BUCKET_BYTES, MIN_BUCKETS), max_buckets)
        observation = Observation()
        # Each task writes whole buckets, unless a skewed id causes a bucket to be split.
        bucket = F.pmod(F.hash("id"), F.lit(num_buckets))
        rebalanced = (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        writer = rebalanced.observe(observation, F.count(F.lit(1)).alias("rows")).write
        writer = writer.options(**STORED_COMPRESSION.get(file_format, {}))
        writer.bucketBy(num_buckets, "id").sortBy("id").saveAsTable(
            f"`{database}`.{table}",
            file_format,
            path=f"{folder}/{name}-{uuid.uuid4().hex}",
        )
        inserted_count = observation.get["rows"]
        log.info("Inserted %d documents into %s.%s", inserted_count, database, name)

    ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {view} AS SELECT * FROM `{database}`.{table}")
    for _, candidate, _ in spark.sql(
        f"SHOW TABLES IN `{database}` LIKE '{name}__*'"
    ).collect():
        is_old_version = candidate != table and re.fullmatch(
            rf"{name}__[0-9a-f]{{32}}", candidate
        )
        if (
            is_old_version
            and spark.catalog.getTable(f"`{database}`.{candidate}").tableType
            == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE `{database}`.{candidate}")
    return inserted_count
