"""Batch and streaming readers for the shop's tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from shopweave.schema import TABLES
from shopweave.sources.store import Store

Tables = Mapping[str, DataFrame]
Source = str | Tables

_LOG_SCHEMA = (
    "command_id bigint, issued_at timestamp_ntz, target string, action string, "
    "criteria string, payload string"
)
SCHEMAS = {
    **{name: table.ddl for name, table in TABLES.items()},
    "export_files": "file_id bigint, file_name string, received_at timestamp_ntz, body string",
    "command_log": _LOG_SCHEMA,
    "statement_log": _LOG_SCHEMA,
}


def file_name(table: str) -> str:
    """Return the name of a table's Parquet file or folder within a data folder."""
    return f"shop_{table}.parquet" if table in TABLES else f"{table}.parquet"


class DataFolder(Mapping[str, DataFrame]):
    """A folder of Parquet tables, each read on demand with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{file_name(table)}"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a data folder or another job's store. A mapping of DataFrames is returned unchanged."""
    if isinstance(source, Mapping):
        return source
    store = Store(spark, source)
    if "source" in store.progress:
        return ChainMap(store, open_tables(spark, store.progress["source"]))
    return store or DataFolder(spark, source)


def open_for_update(
    spark: SparkSession, source: Source, target: str | None
) -> tuple[Store, Tables]:
    """Return the target store and its latest tables, using the source's for any that it lacks."""
    store = Store(spark, target, source if isinstance(source, str) else None)
    return store, ChainMap(store, open_tables(spark, source))


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a data folder as a stream that picks up new files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the path match either a folder or a single file.
    return reader.parquet(f"{folder}/{{{file_name(table)}}}")
