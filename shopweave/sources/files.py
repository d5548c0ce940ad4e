"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def rename_path(file_system: Any, src: Any, dst: Any) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    if file_system.exists(dst):
        raise FileExistsError(dst.toString())
    file_system.mkdirs(dst.getParent())
    if not file_system.rename(src, dst):
        raise OSError(f"Could not rename {src.toString()} to {dst.toString()}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename_path(file_system, temp_path, hadoop_path)


def concat_part_files(
    spark: SparkSession,
    parts: Sequence[Any],
    path: str,
    on_copied: Callable[[Any], object] = lambda part: None,
) -> None:
    """Concatenate part files that the caller has just written into one new file, in order.

    HDFS concatenates their blocks without copying. Other file systems allow only one writer per
    file, so multiple parts are streamed through a small buffer, calling ``on_copied`` after each.
    """
    file_system, output_path = resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Bypass the hidden local checksum files, which other tools would not keep up to date.
        file_system = file_system.getRawFileSystem()
    elif len(parts) > 1 and file_system.hasPathCapability(
        output_path, "fs.capability.paths.concat"
    ):
        sibling_paths = [parts[0].suffix(f".{index}") for index in range(1, len(parts))]
        gateway = spark.sparkContext._gateway
        concat_sources = gateway.new_array(
            gateway.jvm.org.apache.hadoop.fs.Path, len(sibling_paths)
        )
        for index, (part, sibling_path) in enumerate(zip(parts[1:], sibling_paths)):
            rename_path(file_system, part, sibling_path)
            concat_sources[index] = sibling_path
        file_system.concat(parts[0], concat_sources)
        parts = parts[:1]

    if len(parts) == 1:
        rename_path(file_system, parts[0], output_path)
        return
    with closing(file_system.create(output_path, False)) as output_stream:
        for part in parts:
            with closing(file_system.open(part)) as input_stream:
                input_stream.transferTo(output_stream)
            on_copied(part)
