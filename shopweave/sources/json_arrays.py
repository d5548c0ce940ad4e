"""Split files that each contain one JSON array of objects into records, regardless of formatting.

The text source splits a file at every opening brace, so the file may be pretty-printed, have one
record per line or be a single line. Cumulative quote counts identify the braces inside strings, and
cumulative bracket counts give the nesting depth of the rest. Each record is then reassembled from
its fragments and parsed with Spark's built-in JSON functions. Nothing larger than one record or
tile (a bounded batch of fragments) is ever held in memory.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.json_text import (
    JSON_OBJECT_TYPE,
    STRING_CONTENT_PATTERN,
    parse_json_strict,
)
from shopweave.operators.frames import evaluate_once, skew_safe_anti_join
from shopweave.sources.pieces import (
    TILE_KEY,
    from_bytes_and_offsets,
    concat_text_ordered,
    map_tiles,
    read_fragments,
    read_records,
    to_bytes_and_offsets,
    sum_over_preceding_tiles,
)
from shopweave.sources.scratch import release, scratch_scope, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_WHITESPACE = " \t\r\n"
# Nesting depth of the row objects in ``[{"field": [{...}]}]``.
_ROW_DEPTH = 3

# Fragments are staged in chunks of about this size until the totals of preceding tiles are known.
_CHUNK_BYTES = 4096
_NESTING_COUNTERS = ("quotes", "from_outside", "from_inside")
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(_NESTING_COUNTERS, pa.int64()) | {"text": pa.string()}
)


def split_at_braces(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Split files into fragments that start with a brace. Each file's first gets a synthetic one."""
    return read_fragments(spark, paths, "{").withColumn(
        "text", F.concat(F.lit("{"), "text")
    )


def parse_array_documents(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents of well-formed arrays and the ``file_path`` of each malformed file.

    ``document`` is the object's raw text and ``doc_no`` is its 1-based position in the file.
    """
    elements = _validate_elements(_split_segments(fragments, deepest=1))
    malformed_files = stage(find_malformed_files(elements))
    valid_elements = skew_safe_anti_join(
        elements.where("element > 1"), malformed_files, ["file_path"]
    )
    return (
        valid_elements.selectExpr(
            "file_path", "element - 1 AS doc_no", "body AS document"
        ),
        malformed_files,
    )


def split_entries_and_rows(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split arrays into their elements (*entries*) and the arbitrarily many rows nested in them.

    Each entry has an ``element`` number and a ``body`` in which every run of consecutive rows is
    replaced by the marker ``{"run": ..., "before": ...}``. Each row has its ``run``, a ``position``
    that continues from the marker's ``before``, and ``cells``, which is null if the row is not a
    JSON object.
    """
    text = F.col("text")
    row_length = (
        F.when(~F.col("is_row"), 0)
        .when(F.col("followed"), F.length(F.rtrim(text, F.lit(_JSON_WHITESPACE))) - 1)
        .otherwise(_object_length(text))
    )
    with scratch_scope() as retain:
        parsed = evaluate_once(
            _split_segments(fragments, _ROW_DEPTH), size=row_length
        ).select(
            *("file_path", "element", "position", "run", "is_row"),
            parse_json_strict(F.left(text, "size"), JSON_OBJECT_TYPE).alias("cells"),
            F.expr("if(is_row AND followed, NULL, substr(text, size + 1)) AS rest"),
        )
        segments = retain(stage(parsed, "zstd"))

    prev_position = F.lag("position").over(
        Window.partitionBy("file_path", "element").orderBy("position")
    )
    marker = F.when(
        F.col("is_row"), F.to_json(F.struct("run", prev_position.alias("before")))
    )
    entries = (
        segments.dropna(subset="rest")
        .withColumn("text", F.concat_ws("", marker, "rest"))
        .groupBy("file_path", "element")
        .agg(concat_text_ordered(["position"]))
    )
    rows = segments.where("is_row").select("file_path", "run", "position", "cells")
    return stage(_validate_elements(entries)), rows


def find_malformed_files(elements: DataFrame) -> DataFrame:
    """Return files that have an invalid element or whose array does not close at the last one."""
    closing_element = F.min(F.when(F.col("closes"), F.col("element")))
    is_well_formed = F.bool_and("sound") & closing_element.eqNullSafe(F.max("element"))
    return (
        elements.groupBy("file_path")
        .agg(is_well_formed.alias("whole"))
        .where("NOT whole")
        .drop("whole")
    )


def find_quote_positions(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the unescaped quotes that delimit JSON strings."""
    backslashes = np.flatnonzero(data[:-1] == ord("\\"))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    )
    is_quote = data == ord('"')
    is_quote[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    return np.flatnonzero(is_quote)


def _split_segments(fragments: DataFrame, deepest: int) -> DataFrame:
    """Split the ``text`` into segments at each opening brace with depth at most ``deepest``.

    ``position`` numbers the segments and ``element`` numbers those of the outer array. ``run``
    counts the preceding segments that are not immediately ``followed`` by a row.
    """
    chunks = stage(map_tiles(fragments, _chunk_kernel, _CHUNK_SCHEMA), "zstd")
    start_depth = sum_over_preceding_tiles(
        F.expr("if(side = 0, totals[1], totals[2])")
    ).alias("height")
    tiles = stage(
        chunks.where(F.isnotnull("totals"))
        .withColumn("side", sum_over_preceding_tiles(F.col("totals")[0]) % 2)
        .select(*TILE_KEY, "side", start_depth)
    )
    chunks_with_state = chunks.join(tiles, TILE_KEY, "left").selectExpr(
        *("file_path", "offset", "place", "text"),
        "(side + quotes) % 2 AS inside",
        # Subtract 1 for the synthetic brace prepended to the first fragment.
        "height + if(side = 0, from_outside, from_inside) - 1 AS depth",
    )
    counters = ["element", "position", "run"]
    flags = ["is_row", "followed"]
    segments = read_records(
        chunks_with_state, partial(_segment_kernel, deepest), counters, flags
    )
    release(chunks, tiles)
    return segments


def _compute_nesting_counters(
    data: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the quote count and the net depth change before each offset.

    The depth change is computed twice: assuming ``data`` starts outside a string, then inside one.
    """
    # Square brackets differ from braces by one bit, so setting it maps them to braces.
    quotes = find_quote_positions(data)
    normalized = data | 0x20
    brackets = np.flatnonzero((normalized == ord("{")) | (normalized == ord("}")))
    steps = np.where(normalized[brackets] == ord("{"), 1, -1)
    parities = np.searchsorted(quotes, brackets) % 2
    bracket_counts = np.searchsorted(brackets, offsets)
    depth_deltas = (
        np.append(0, np.cumsum(steps * (parities == parity)))[bracket_counts]
        for parity in (0, 1)
    )
    return [np.searchsorted(quotes, offsets), *depth_deltas]


def _chunk_kernel(tile: pa.RecordBatch) -> tuple[dict, list[int]]:
    data, offsets = to_bytes_and_offsets(tile["text"])
    chunk_starts = offsets[
        np.searchsorted(offsets, np.arange(0, len(data), _CHUNK_BYTES))
    ]
    offsets = np.unique(np.append(chunk_starts, len(data)))
    counters = _compute_nesting_counters(data, offsets)
    columns = {name: counter[:-1] for name, counter in zip(_NESTING_COUNTERS, counters)}
    return columns | {"text": from_bytes_and_offsets(data, offsets)}, [
        counter[-1] for counter in counters
    ]


def _segment_kernel(deepest: int, tile: pa.RecordBatch) -> tuple[dict, list[int]]:
    (data, _), in_string = to_bytes_and_offsets(tile["text"]), tile["inside"][0].as_py()
    offsets = np.append(np.flatnonzero(data == ord("{")), len(data))
    quote_counts, *depth_deltas = _compute_nesting_counters(data, offsets)
    depth = tile["depth"][0].as_py() + depth_deltas[in_string]
    is_start = (quote_counts % 2 == in_string) & (depth <= deepest)
    is_boundary = is_start | (offsets == 0) | (offsets == len(data))
    texts = from_bytes_and_offsets(data, offsets[is_boundary])
    depth = depth[is_boundary]
    is_start = is_start[is_boundary]

    is_row = is_start & (depth == _ROW_DEPTH)
    has_comma = pc.match_substring_regex(texts, r"\}[\s\v]*,[\s\v]*\z")
    has_next_row = is_row[1:] & has_comma.to_numpy(zero_copy_only=False)
    element = np.cumsum(is_start & (depth <= 1))[:-1]
    position = np.cumsum(is_start)[:-1]
    runs = np.append(0, np.cumsum(is_start[1:] & ~has_next_row))
    counters = {"element": element, "position": position, "run": runs[:-1]}
    columns = counters | {
        "text": texts,
        "is_row": is_row[:-1],
        "followed": has_next_row,
    }
    return columns, [element[-1], position[-1], runs[-1]]


def _validate_elements(segments: DataFrame) -> DataFrame:
    """Validate an array's segments: the opening bracket, then each object and its delimiter."""
    text = F.col("trimmed")
    body = F.col("body")
    is_opening = F.col("element") == 1
    closes_array = text.endswith("]")
    without_delimiter = F.left(text, F.length(text) - 1)
    is_valid = F.when(is_opening, text.rlike(r"\A\{\uFEFF?\s*\[\s*\]?\z")).otherwise(
        (closes_array | text.endswith(","))
        & parse_json_strict(body, "struct<id string>").isNotNull()
    )
    return (
        evaluate_once(segments, trimmed=F.rtrim("text", F.lit(_JSON_WHITESPACE)))
        .withColumn(
            "body",
            F.when(~is_opening, F.rtrim(without_delimiter, F.lit(_JSON_WHITESPACE))),
        )
        .select(
            "file_path",
            "element",
            "body",
            closes_array.alias("closes"),
            is_valid.alias("sound"),
        )
    )


def _object_length(text: Column) -> Column:
    """Return the length of the JSON object at the start of ``text``."""
    token_pattern = rf'\G(?:"{STRING_CONTENT_PATTERN}"|[^"{{}}]++)*+[{{}}]'

    def consume_token(acc: Column, token: Column) -> Column:
        length, depth = acc[0], acc[1]
        next_depth = depth + F.when(token.endswith("{"), 1).otherwise(-1)
        next_acc = F.array(length + F.length(token), next_depth)
        return F.when((length > 0) & (depth == 0), acc).otherwise(next_acc)

    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    return F.aggregate(tokens, F.lit([0, 0]).cast("array<int>"), consume_token)[0]
