"""Read arbitrarily large text files in parallel, as fragments with context from preceding text.

A task sees only its own input split, but parsing a fragment can depend on all the text before it.
That context is expressed as prefix sums. Each task sums its fragments within *tiles* (batches of
bounded size), and only the per-tile totals are accumulated across the file. The text itself is not
shuffled, except for the first and last record of each tile.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopweave.sources.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_PIECES = 16_384
TILE_BYTES = 2 << 20

TILE_KEY = ["file_path", "offset", "tile"]

_TILE_METADATA_SCHEMA = pa.schema(
    {"file_path": pa.string()}
    | dict.fromkeys(["offset", "tile", "place"], pa.int64())
    | {"totals": pa.list_(pa.int64())}
)

# Maps a tile's fragments to a dict of output columns (including ``text``) and the tile's totals.
Kernel = Callable[[pa.RecordBatch], tuple[dict, Sequence[int]]]


def read_fragments(
    spark: SparkSession, paths: str | list[str], separator: str | None = None
) -> DataFrame:
    """Read ``text`` split by separator (default: lines), with sort keys ``offset`` and ``place``."""
    return spark.read.text(paths, lineSep=separator).select(
        F.input_file_name().alias("file_path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )


def map_tiles(pieces: DataFrame, kernel: Kernel, kernel_schema: pa.Schema) -> DataFrame:
    """Apply a kernel to each tile of fragments with consecutive ``place`` values.

    The kernel's output must match ``kernel_schema`` and have no more rows than its input. A
    ``tile`` is identified by its first ``place``, and its last row holds its ``totals``.
    """
    schema = pa.unify_schemas([_TILE_METADATA_SCHEMA, kernel_schema])
    max_rows = TILE_PIECES

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            tile
            for batch in batches
            if len(batch)
            for tile in _split_into_tiles(batch, max_rows)
        ):
            columns, totals = kernel(tile)
            num_rows = len(columns["text"])
            path, offset, tile_id = (
                tile[key][0].as_py() for key in ("file_path", "offset", "place")
            )
            metadata = {
                key: pa.repeat(value, num_rows)
                for key, value in zip(TILE_KEY, (path, offset, tile_id))
            }
            metadata["place"] = tile_id + np.arange(num_rows)
            metadata["totals"] = [None] * (num_rows - 1) + [list(map(int, totals))]
            yield pa.record_batch(metadata | columns, schema=schema)

    return pieces.mapInArrow(apply_kernel, from_arrow_schema(schema))


def sum_over_preceding_tiles(value: Column) -> Column:
    """Sum a value over the preceding tiles of the same file. Expects one row per tile."""
    window = Window.partitionBy("file_path").orderBy("offset", "tile")
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def read_records(
    pieces: DataFrame,
    kernel: Kernel,
    counters: Sequence[str],
    flags: Sequence[str],
    glue: str = "",
) -> DataFrame:
    """Return the ``text`` of each record the kernel emits, reassembling records that span tiles.

    The kernel returns tile-relative ``counters`` and their totals. In the result, the counters are
    file-relative and form the record key. A record's ``flags`` are the logical OR over its parts.
    """
    fields = dict.fromkeys(counters, pa.int64()) | dict.fromkeys(flags, pa.bool_())
    records = map_tiles(pieces, kernel, pa.schema(fields | {"text": pa.string()}))
    text = F.col("text")
    is_boundary = F.expr("place = tile OR totals IS NOT NULL")
    text_cols = {
        "fragment": F.when(is_boundary, text),
        "text": F.when(~is_boundary, text),
    }
    records = stage(records.withColumns(text_cols).drop("place"), "zstd")

    prefix_sums = (
        sum_over_preceding_tiles(F.col("totals")[i]).alias(name)
        for i, name in enumerate(counters)
    )
    tiles = records.where(F.isnotnull("totals")).select(
        *TILE_KEY, F.struct(*prefix_sums).alias("carried")
    )
    keyed_records = records.join(stage(tiles), TILE_KEY, "left").withColumns(
        {name: F.col(name) + F.col("carried")[name] for name in counters}
    )
    reassembled = stage(
        keyed_records.where(F.isnotnull("fragment"))
        .withColumn("text", F.col("fragment"))
        .groupBy("file_path", *counters)
        .agg(
            concat_text_ordered(["offset", "tile"], glue),
            *(F.bool_or(f).alias(f) for f in flags),
        )
    )
    return (
        keyed_records.where(F.isnotnull("text"))
        .select(*reassembled.columns)
        .union(reassembled)
    )


def concat_text_ordered(order_by: Sequence[str], glue: str = "") -> Column:
    """Return an aggregate that concatenates a group's ``text`` values in ``order_by`` order."""
    ordered = F.sort_array(F.collect_list(F.struct(*order_by, "text")))
    return F.array_join(ordered["text"], glue).alias("text")


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's bytes and offsets: the start of each string, then the final end."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes between consecutive offsets."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def _split_into_tiles(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    paths = batch["file_path"]
    row_ids = batch["place"].to_numpy()
    byte_buckets = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // TILE_BYTES
    )
    is_boundary = (
        pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
        | np.diff([batch["offset"].to_numpy(), byte_buckets, row_ids // max_rows]).any(
            axis=0
        )
        | (np.diff(row_ids) != 1)
    )
    split_points = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(split_points))
