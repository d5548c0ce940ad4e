"""Versioned table store with atomic multi-table commits, so failed jobs leave no partial results.

Spark's overwrite mode deletes before it writes and cannot replace a table that the job is reading.
Instead, each write goes to a new folder, ``<root>/<table>/<version>``, and becomes visible when a
small manifest listing the current folders is renamed into ``<root>/_versions``. Nothing is ever
deleted. A table is always just the plain data files in its folders. A store supports one writer at
a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopweave.operators.frames import union_all
from shopweave.operators.nested_form import to_nested_form
from shopweave.schema import COLLECTIONS
from shopweave.sources.catalog import create_database, replace_table
from shopweave.sources.files import resolve_hadoop_path, read_text, write_text
from shopweave.sources.scratch import (
    PARQUET_OPTIONS,
    STORED_COMPRESSION,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    stage,
)

log = logging.getLogger(__name__)

# Internal columns used only for physical layout: partition columns and Bloom filter columns.
PART, SUBPART = PARTITIONS = ("_part", "_subpart")
_BLOOM_FILTER_COLUMNS = ("_by_id", "_by_user_id")
_WRITE_OPTIONS = {
    **PARQUET_OPTIONS,
    **{f"parquet.bloom.filter.enabled#{name}": True for name in _BLOOM_FILTER_COLUMNS},
    "parquet.bloom.filter.adaptive.enabled": True,
    "ignoreNullFields": False,
}

# An upsert rewrites each partition of at least this size in a separate job to avoid shuffling it.
LARGE_PART_BYTES = 1 << 20


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Delete the keys in ``removed``, then insert ``rows``, replacing rows with the same keys.

    The table is partitioned by ``part``, and only partitions with affected keys are rewritten.
    ``part`` must be an integer expression that depends only on the keys, with bounded cardinality.
    """

    rows: DataFrame
    keys: Sequence[str]
    part: Column
    removed: DataFrame | None = None


@dataclass(frozen=True)
class PartitionedOverwrite:
    """Overwrite a table with ``rows``, partitioned by the ``part`` that later upserts will use."""

    rows: DataFrame
    part: Column


Change = DataFrame | Append | Upsert | PartitionedOverwrite
Entry = dict[str, Any]


class Store(Mapping[str, DataFrame]):
    """Mapping from table name to the current version of each table under ``root``.

    A new store can record a ``source`` folder as the fallback for tables it does not contain.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "store")
        self._manifest = self._read_manifest()
        if source and not self.version and source.rstrip("/") != self.root:
            self._manifest["progress"]["source"] = source

    def __getitem__(self, name: str) -> DataFrame:
        return self.scan(name).drop(*PARTITIONS, *_BLOOM_FILTER_COLUMNS)

    def __contains__(self, name: object) -> bool:
        return name in self._manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest["tables"])

    def __len__(self) -> int:
        return len(self._manifest["tables"])

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def progress(self) -> Mapping[str, Any]:
        """Metadata recorded by earlier commits about the input they processed."""
        return self._manifest["progress"]

    def previous(self) -> Store:
        """Return a snapshot of the store before its last commit, for reading only."""
        snapshot = copy(self)
        snapshot._manifest = self._read_manifest(self.version - 1)
        return snapshot

    def folders(self, name: str) -> list[str]:
        """Return the folders that hold a table's current data files."""
        return [
            f"{self.root}/{folder}"
            for folder in self._manifest["tables"][name]["folders"]
        ]

    def commit(
        self,
        changes: Mapping[str, Change],
        file_format: str = "parquet",
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit all changes atomically. A plain DataFrame overwrites its table."""
        if not changes and not progress:
            return
        entries = run_concurrently(
            self.spark,
            lambda name: self._write(name, changes[name], file_format),
            changes,
        )
        self._publish(
            {
                "version": self.version + 1,
                "tables": {**self._manifest["tables"], **entries},
                "progress": {**self.progress, **(progress or {})},
            }
        )
        log.info(
            "Version %d of %s changes %s", self.version, self.root, ", ".join(changes)
        )
        self._refresh_names()

    def serve(self, database: str) -> None:
        """Register the collections as ``<database>.<collection>``, refreshed on every commit."""
        create_database(self.spark, database, f"{self.root}/_named")
        if self.progress.get("database") == database:
            self._refresh_names()
        else:
            self.commit({}, progress={"database": database})

    def counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named table."""
        return run_concurrently(self.spark, lambda name: self[name].count(), names)

    def scan(self, name: str) -> DataFrame:
        """Read a table with its layout columns, for partition pruning and predicate pushdown."""
        return self._load(name, self._manifest["tables"][name]["folders"])

    def _load(self, name: str, folders: Iterable[str]) -> DataFrame:
        entry = self._manifest["tables"][name]
        # This option lets each folder have its own partition directories.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return reader.load(paths, entry["format"], StructType.fromJson(entry["schema"]))

    def _write(self, name: str, change: Change, file_format: str) -> Entry:
        """Write a change to a new folder and return the table's new manifest entry."""
        existing_folders = (
            self._manifest["tables"][name]["folders"] if name in self else []
        )
        if isinstance(change, Upsert):
            return self._upsert(name, change, existing_folders, file_format)
        if isinstance(change, PartitionedOverwrite):
            entry = self._save(
                name, change.rows.withColumn(PART, change.part), file_format
            )
            schema, [folder] = change.rows.schema.jsonValue(), entry["folders"]
            return entry | {"schema": schema, "folders": self._parts(folder)}
        if isinstance(change, Append):
            entry = self._save(name, change.rows, file_format)
            return entry | {"folders": existing_folders + entry["folders"]}
        return self._save(name, change, file_format)

    @scratch_scope()
    def _upsert(
        self, name: str, change: Upsert, existing_folders: list[str], file_format: str
    ) -> Entry:
        rows = stage(change.rows)
        join_key = F.struct(*change.keys)
        unchanged_folders, large_partitions = [], {}
        if existing_folders:
            change_dfs = [rows] if change.removed is None else [rows, change.removed]
            affected_keys = stage(
                union_all(df.select(*change.keys) for df in change_dfs).distinct()
            )
            affected_partitions = {
                f"{PART}={partition}"
                for [partition] in affected_keys.select(change.part)
                .distinct()
                .collect()
            }
            # A folder that is not a single partition may contain any key, so it must be rewritten.
            unchanged_folders = [
                folder
                for folder in existing_folders
                if (basename := folder.rpartition("/")[2]).startswith(PART)
                and basename not in affected_partitions
            ]
            large_partitions = {
                int(basename.removeprefix(f"{PART}=")): folder
                for folder in existing_folders
                if (basename := folder.rpartition("/")[2]) in affected_partitions
                and self._size(folder) >= LARGE_PART_BYTES
            }

        def merge_rows(folders: Iterable[str], partition_filter: Column) -> DataFrame:
            existing_df = self._load(name, folders).select(*rows.columns)
            replaced_keys = affected_keys.where(partition_filter).select(
                join_key.alias("_key")
            )
            unchanged_df = existing_df.join(
                replaced_keys, join_key == F.col("_key"), "left_anti"
            )
            return unchanged_df.unionByName(rows.where(partition_filter))

        def rewrite_partition(partition: int) -> None:
            partition_df = merge_rows(
                [large_partitions[partition]], change.part == partition
            )
            self._save(name, partition_df, file_format, f"{folder}/{PART}={partition}")

        remaining_folders = set(existing_folders) - {
            *unchanged_folders,
            *large_partitions.values(),
        }
        remaining_df = (
            merge_rows(remaining_folders, ~change.part.isin(*large_partitions))
            if existing_folders
            else rows
        )
        partitioned_df = remaining_df.withColumn(PART, change.part).hint(
            "rebalance", PART
        )
        [folder] = self._save(name, partitioned_df, file_format)["folders"]
        run_concurrently(self.spark, rewrite_partition, large_partitions)
        folders = unchanged_folders + self._parts(folder)
        return {
            "format": file_format,
            "schema": remaining_df.schema.jsonValue(),
            "folders": folders,
        }

    def _parts(self, folder: str) -> list[str]:
        file_system, location = resolve_hadoop_path(self.spark, f"{self.root}/{folder}")
        basenames = sorted(
            status.getPath().getName() for status in file_system.listStatus(location)
        )
        return [
            f"{folder}/{basename}"
            for basename in basenames
            if basename.startswith(PART)
        ]

    def _size(self, folder: str) -> int:
        file_system, location = resolve_hadoop_path(self.spark, f"{self.root}/{folder}")
        return file_system.getContentSummary(location).getLength()

    def _save(
        self, name: str, rows: DataFrame, file_format: str, folder: str = ""
    ) -> Entry:
        folder = folder or f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        partition_cols = [column for column in PARTITIONS if column in rows.columns]
        writer = rows.write.options(
            **_WRITE_OPTIONS, **STORED_COMPRESSION.get(file_format, {})
        )
        writer.partitionBy(*partition_cols).save(f"{self.root}/{folder}", file_format)
        if file_format == "text":
            _add_json_extension(self.spark, f"{self.root}/{folder}")
        return {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "folders": [folder],
        }

    def _refresh_names(self) -> None:
        """Sync the catalog with the manifest, including commits whose job failed before syncing."""

        def register_table(name: str) -> None:
            folders = self.folders(name)
            size_bytes = sum(map(self._size, self._manifest["tables"][name]["folders"]))
            version = uuid.uuid5(uuid.NAMESPACE_URL, " ".join(folders))
            rows = to_nested_form(COLLECTIONS[name], self[name])
            replace_table(
                rows, database, name, f"{self.root}/_named", version, size_bytes
            )

        if database := self.progress.get("database"):
            create_database(self.spark, database, f"{self.root}/_named")
            run_concurrently(
                self.spark,
                register_table,
                [name for name in COLLECTIONS if name in self],
            )

    def _read_manifest(self, max_version: int | None = None) -> dict[str, Any]:
        file_system, folder = resolve_hadoop_path(self.spark, f"{self.root}/_versions")
        # Versions are numbered from 1 without gaps, so the latest is at most the number of files.
        file_count = (
            len(file_system.listStatus(folder)) if file_system.exists(folder) else 0
        )
        for version in range(file_count if max_version is None else max_version, 0, -1):
            if text := read_text(self.spark, self._manifest_path(version)):
                return json.loads(text)
        return {"version": 0, "tables": {}, "progress": {}}

    def _publish(self, manifest: dict[str, Any]) -> None:
        try:
            write_text(
                self.spark,
                self._manifest_path(manifest["version"]),
                json.dumps(manifest),
            )
        except OSError as error:
            message = f"Another job wrote to {self.root} first; run this one again"
            raise RuntimeError(message) from error
        self._manifest = manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def _add_json_extension(spark: SparkSession, folder: str) -> None:
    """Rename ``.txt`` part files to ``.json`` so that other tools recognize them as JSON Lines."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/part-*.txt")
    for status in file_system.globStatus(pattern):
        json_path = status.getPath().toString().removesuffix("txt") + "json"
        file_system.rename(status.getPath(), resolve_hadoop_path(spark, json_path)[1])
