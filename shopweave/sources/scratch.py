"""Stage intermediate tables in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopweave.sources.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# Documents are high-cardinality strings, so Parquet should abandon dictionary encoding early.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 128 * 1024}
# Write options for persistent tables, by file format.
STORED_COMPRESSION = {"parquet": {"compression": "zstd"}}

_MAX_CONCURRENT_JOBS = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged_in_scope: ContextVar[list[DataFrame]] = ContextVar("staged_in_scope")
# Per-session stack of config values saved by open workspaces. The last to exit restores the original.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory, configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, where executors are driver threads. It then defaults to a
    directory under ``spark.local.dir``, which Spark cleans up when the application ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/shopweave/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a scratch table, using the session's compression by default.

    Besides truncating lineage, this gives the planner accurate size statistics, so Spark broadcasts
    the table only if it is small, and allows column pruning downstream. The table exists until it
    is released, its ``scratch_scope`` exits, or the application ends.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "scratch")
    rows.write.options(**PARQUET_OPTIONS).parquet(staging_dir, compression=compression)
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(hadoop_path)
    staged = spark.read.schema(rows.schema).parquet(staging_dir)
    _staging_dirs[staged] = staging_dir
    _staged_in_scope.get([]).append(staged)
    return staged


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by ``stage``. Others are ignored."""
    for df in dfs:
        if staging_dir := _staging_dirs.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, staging_dir)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release every table staged inside the ``with`` block on exit.

    Yields a function that stages a result and retains it beyond the block.
    """
    outer_scope = _staged_in_scope.get([])
    inner_scope = []

    def retain(rows: DataFrame) -> DataFrame:
        staged = rows if rows in inner_scope else stage(rows)
        inner_scope.remove(staged)
        outer_scope.append(staged)
        return staged

    token = _staged_in_scope.set(inner_scope)
    try:
        yield retain
    finally:
        _staged_in_scope.reset(token)
        release(*inner_scope)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` in which each action also deletes its shuffle files on completion.

    Operator steps exchange data through staged tables, so shuffle files need not accumulate on disk.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope() as retain:
            yield retain
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action per item concurrently, so small jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run distinct, independent actions concurrently and return their results in order."""
    return list(run_concurrently(spark, lambda action: action(), actions).values())
