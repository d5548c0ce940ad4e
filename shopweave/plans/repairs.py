"""Data repair jobs to run on the tables before a migration."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.json_text import to_compact_json
from shopweave.functions.text_form import columns_as_strings
from shopweave.operators.frames import union_all
from shopweave.operators.integrity import with_generated_columns
from shopweave.operators.merging import merge_duplicates
from shopweave.schema import TABLES
from shopweave.sources.store import Append
from shopweave.sources.tables import Source, open_for_update

log = logging.getLogger(__name__)

# Bills are excluded: those that share a reference are distinct invoices and cannot be merged.
_MERGED_TABLES = ("users", "category", "subcategory", "order_item")


def merge_duplicate_rows(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    now: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Deduplicate users, catalog entries and order lines by unique key, preserving all orders.

    The row with the smallest id survives with its own values, and foreign keys to its duplicates
    are remapped to it. Remapped orders and products get ``now`` as their ``updated_at``. All
    tables are updated in one commit, which also archives each merged row in full in
    ``merged_rows``. Returns the action taken for every row.
    """
    store, tables = open_for_update(spark, source, target)
    merge_results = merge_duplicates(tables, _MERGED_TABLES, timestamp_or_now(now))
    is_survivor = F.col("action") != "merged"

    deduplicated, archive_dfs, report_dfs = {}, [], []
    for name, df in merge_results.items():
        table = TABLES[name]
        id_cols = [F.lit(name).alias("table_name"), "id", "survivor_id"]
        row_json = to_compact_json(F.struct(*columns_as_strings(table)))
        deduplicated[name] = with_generated_columns(
            df.where(is_survivor).select(*table.columns), table
        )
        originals = df.where(~is_survivor).select("original.*", "survivor_id")
        archive_dfs.append(originals.select(*id_cols, row_json.alias("stored")))
        report_dfs.append(
            df.select(*id_cols, "action", F.when(is_survivor, row_json).alias("stored"))
        )
    store.commit({**deduplicated, "merged_rows": Append(union_all(archive_dfs))})

    counts = store["merged_rows"].groupBy("table_name").count().collect()
    log.info("Rows merged so far per table: %s", dict(sorted(counts)))
    return union_all(report_dfs)
