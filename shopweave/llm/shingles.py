"""Build shingle sets and count the shingles that are unique to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import map_batches
from shopweave.llm.words import (
    SpanHasher,
    TokenizedTexts,
    counts_to_offsets,
    iter_chunks,
    to_list_array,
    concat_ranges,
    repeats,
    mix_hash,
)

# Shingle hashes leave the top bits of a long free for the frequency class.
SHINGLE_BITS = 57

# Bytes of text per hash bucket, and bytes of text combined map-side before the shuffle.
_BUCKET_BYTES = 16 << 20
_COMBINE_CHUNK_BYTES = 4 << 20

_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "marks": pa.list_(pa.int32()),
        "holders": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
    }
)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the size of each set.

    Only A-Z are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    hashes = SpanHasher(words.hashes()).hashes(
        concat_ranges(words.firsts, counts), np.repeat(widths, counts)
    )
    shingles = (hashes >> (64 - SHINGLE_BITS)).view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.diff(shingles, prepend=-1) != 0
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])


def count_unique_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, private)``: a lower bound on the shingles unique to each document.

    Every shingle is represented by a 32-bit fingerprint within its bucket. Collisions can only
    lower the count. Fingerprints are shuffled as arrays and deduplicated within each chunk, so a
    bucket stays small even when many documents contain the same shingle.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, total_bytes // _BUCKET_BYTES)
    return (
        map_batches(texts, _parcels, _BUCKET_SCHEMA, width, buckets)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_table: _count_unique_in_bucket(bucket_table, buckets),
            "shard bigint, doc_id array<bigint>, private array<int>",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda partial_counts: _sum_counts_by_doc(partial_counts),
            "doc_id bigint, private bigint",
        )
    )


def _parcels(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[dict]:
    for chunk in iter_chunks(batches, _COMBINE_CHUNK_BYTES):
        shingles, sizes = build_shingle_sets(chunk["text"], width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        bucket_ids = (shingles >> 32) % buckets
        fingerprints = shingles.astype(np.int32)
        is_shared, representatives = repeats(shingles)
        yield _group_by_key(
            "bucket",
            bucket_ids[~is_shared],
            marks=fingerprints[~is_shared],
            holders=doc_ids[~is_shared],
        )
        yield _group_by_key(
            "bucket", bucket_ids[representatives], shared=fingerprints[representatives]
        )


def _count_unique_in_bucket(bucket_table: pa.Table, num_shards: int) -> pa.Table:
    fingerprints, doc_ids, shared_fingerprints = (
        _flatten_column(bucket_table, name) for name in ("marks", "holders", "shared")
    )
    is_duplicate, _ = repeats(np.concatenate([fingerprints, shared_fingerprints]))
    distinct_ids, counts = np.unique(
        doc_ids[~is_duplicate[: len(fingerprints)]], return_counts=True
    )
    shard_ids = (mix_hash(distinct_ids.view(np.uint64)) % num_shards).view(np.int64)
    return pa.table(
        _group_by_key(
            "shard", shard_ids, doc_id=distinct_ids, private=counts.astype(np.int32)
        )
    )


def _sum_counts_by_doc(partial_counts: pa.Table) -> pa.Table:
    flattened = pa.table(
        {name: _flatten_column(partial_counts, name) for name in ("doc_id", "private")}
    )
    totals = flattened.group_by("doc_id", use_threads=False).aggregate(
        [("private", "sum")]
    )
    return pa.table({"doc_id": totals["doc_id"], "private": totals["private_sum"]})


def _group_by_key(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> dict:
    """Return one row per key, with each column's values collected into an array."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    distinct_keys, counts = np.unique(keys[order], return_counts=True)
    list_columns = {
        column: to_list_array(values[order], counts)
        for column, values in columns.items()
    }
    return {key_name: distinct_keys, **list_columns}


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
