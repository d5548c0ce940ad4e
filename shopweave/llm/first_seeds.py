"""Link seeds to their first occurrences, at a scale of one seed per word.

One row per seed would be many times larger than the text, so seeds are always shuffled as packed
arrays. Each *chunk* of documents hash-partitions its seeds into *buckets*, and each bucket reports
back which of them have an earlier occurrence. Seeds are deduplicated within a chunk before the
shuffle, so frequent seeds do not cause skew. The local duplicates link to the chunk's first
occurrence, and inherit its link when the results are regrouped by chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import map_batches
from shopweave.llm.words import pack_arrays, mix_hash, unpack_arrays
from shopweave.sources.scratch import release, stage

# Target input bytes per bucket, which bounds the memory usage of a task.
BUCKET_BYTES = 3 << 20
_BUCKETS_PER_TASK = 3

ANCHOR_DTYPE = np.dtype(
    [("start", "<i4"), ("source_doc_id", "<i8"), ("source_start", "<i4")]
)

_SEED_DTYPES = {"doc_id": "<i8", "start": "<i4", "seed": "<i8"}
_LINK_DTYPES = {
    "doc_id": "<i8",
    "start": "<i4",
    "source_doc_id": "<i8",
    "source_start": "<i4",
}
_LINKS_SCHEMA = pa.schema(
    {"chunk": pa.int64()} | dict.fromkeys(_LINK_DTYPES, pa.binary())
)
_BUCKETED_SEEDS_SCHEMA = pa.unify_schemas(
    [_LINKS_SCHEMA, pa.schema({"bucket": pa.int64(), "seed": pa.binary()})]
)
_ANCHORS_SCHEMA = pa.schema({"doc_id": pa.int64(), "anchors": pa.binary()})

SeedGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]


def find_first_anchors(
    docs: DataFrame, seeder: SeedGenerator, input_col: str = "text"
) -> DataFrame:
    """Find each document's seeds that occur earlier in any document, and their first occurrences.

    ``seeder`` reads ``input_col`` and yields arrays of ``doc_id``, ``start`` and ``seed``, in chunks
    of whole documents. ``anchors`` holds packed ``ANCHOR_DTYPE`` records sorted by ``start``.
    """
    buckets = (
        docs.agg(F.sum(F.octet_length(input_col))).first()[0] or 0
    ) // BUCKET_BYTES + 1
    num_partitions = buckets // _BUCKETS_PER_TASK + 1
    partition_id = F.expr(f"int(bucket DIV {_BUCKETS_PER_TASK})")
    bucketed = map_batches(
        docs, _dealt, _BUCKETED_SEEDS_SCHEMA, seeder, buckets
    ).repartitionById(num_partitions, partition_id)
    links = stage(
        map_batches(bucketed.sortWithinPartitions("bucket"), _links, _LINKS_SCHEMA),
        "zstd",
    )
    links_by_chunk = links.repartition(num_partitions, "chunk").sortWithinPartitions(
        "chunk"
    )
    anchors = stage(map_batches(links_by_chunk, _anchors, _ANCHORS_SCHEMA), "zstd")
    release(links)
    return anchors


def _first_occurrence_indices(seeds: dict) -> np.ndarray:
    """Map each seed to the index of its occurrence with the smallest ``(doc_id, start)``."""
    order = np.argsort(seeds["seed"])
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.diff(seeds["seed"][order]) == 0
    is_repeated = equals_previous[1:] | equals_previous[:-1]
    order = order[is_repeated]
    group_starts = np.flatnonzero(~equals_previous[:-1][is_repeated])
    doc_ids = seeds["doc_id"][order]
    counts = np.diff(group_starts, append=len(order))

    # Pack the index into the low 32 bits of the sort key, so the minimum also gives the argmin.
    sort_keys = seeds["start"][order].astype(np.int64) << 32 | order
    sort_keys[
        doc_ids != np.repeat(np.minimum.reduceat(doc_ids, group_starts), counts)
    ] = np.iinfo(np.int64).max
    first_indices = np.arange(len(is_repeated))
    first_indices[order] = np.repeat(
        np.minimum.reduceat(sort_keys, group_starts) & 0xFFFFFFFF, counts
    )
    return first_indices


def _run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key value. The input must be sorted by ``key``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from (
                (keys[start], batch[start:end])
                for start, end in pairwise(_run_boundaries(keys))
            )

    for _, runs in groupby(iter_runs(), itemgetter(0)):
        (group,) = (
            pa.Table.from_batches(map(itemgetter(1), runs))
            .combine_chunks()
            .to_batches()
        )
        yield group


def _pack_links(
    seeds: dict,
    duplicate_indices: np.ndarray,
    first_indices: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Pack links from duplicate seeds to their first occurrences, with ``counts`` links per row."""
    columns = [
        seeds[name][indices]
        for indices in (duplicate_indices, first_indices[duplicate_indices])
        for name in ("doc_id", "start")
    ]
    return {
        name: pack_arrays(values.astype(_LINK_DTYPES[name]), counts)
        for name, values in zip(_LINK_DTYPES, columns)
    }


def _dealt(
    batches: Iterator[pa.RecordBatch], seeder: SeedGenerator, buckets: int
) -> Iterator[dict]:
    """Yield each chunk's distinct seeds by bucket, and its local links in an arbitrary bucket."""
    for seeds in seeder(batches):
        first_indices = _first_occurrence_indices(seeds)
        chunk_id = seeds["doc_id"][:1]
        is_duplicate = first_indices != np.arange(len(first_indices))
        distinct_indices, duplicate_indices = np.flatnonzero(
            ~is_duplicate
        ), np.flatnonzero(is_duplicate)
        if len(duplicate_indices):
            shuffle_keys = {
                "chunk": chunk_id,
                "bucket": mix_hash(chunk_id.view(np.uint64)) % buckets,
            }
            yield shuffle_keys | _pack_links(
                seeds,
                duplicate_indices,
                first_indices,
                np.array([len(duplicate_indices)]),
            )

        bucket_ids = (seeds["seed"][distinct_indices] % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, distinct_indices = bucket_ids[order], distinct_indices[order]
        boundaries = _run_boundaries(bucket_ids)
        shuffle_keys = {
            "chunk": np.repeat(chunk_id, len(boundaries) - 1),
            "bucket": bucket_ids[boundaries[:-1]],
        }
        columns = {
            name: seeds[name][distinct_indices].astype(dtype)
            for name, dtype in _SEED_DTYPES.items()
        }
        yield shuffle_keys | {
            name: pack_arrays(values, np.diff(boundaries))
            for name, values in columns.items()
        }


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each bucket's first-occurrence links by chunk. Chunk-local links pass through."""
    for bucket in _group_sorted_batches(batches, "bucket"):
        local_links = bucket.filter(bucket["seed"].is_null())
        yield {name: local_links[name] for name in _LINKS_SCHEMA.names}

        seed_rows = bucket.filter(bucket["seed"].is_valid())
        seeds = {}
        for name, dtype in _SEED_DTYPES.items():
            seeds[name], counts = unpack_arrays(seed_rows[name], dtype)
        first_indices = _first_occurrence_indices(seeds)
        duplicate_indices = np.flatnonzero(
            first_indices != np.arange(len(first_indices))
        )
        chunk_ids = np.repeat(seed_rows["chunk"].to_numpy(), counts)[duplicate_indices]
        boundaries = _run_boundaries(chunk_ids)
        yield {"chunk": chunk_ids[boundaries[:-1]]} | _pack_links(
            seeds, duplicate_indices, first_indices, np.diff(boundaries)
        )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Group each chunk's links by document. Local duplicates inherit their source's link, if any."""
    for chunk in _group_sorted_batches(batches, "chunk"):
        links = {
            name: unpack_arrays(chunk[name], dtype)[0]
            for name, dtype in _LINK_DTYPES.items()
        }
        doc_ids, doc_indices, counts = np.unique(
            links.pop("doc_id"), return_inverse=True, return_counts=True
        )
        link_keys = doc_indices << 32 | links["start"]
        order = np.argsort(link_keys)
        link_keys, starts, source_ids, source_starts = (
            array[order] for array in (link_keys, *links.values())
        )

        source_indices = np.searchsorted(doc_ids[:-1], source_ids)
        local_indices = np.flatnonzero(doc_ids[source_indices] == source_ids)
        lookup_keys = source_indices[local_indices] << 32 | source_starts[local_indices]
        match_indices = np.searchsorted(link_keys[:-1], lookup_keys)
        is_linked = link_keys[match_indices] == lookup_keys
        for values in source_ids, source_starts:
            values[local_indices[is_linked]] = values[match_indices[is_linked]]
        anchors = np.rec.fromarrays([starts, source_ids, source_starts], ANCHOR_DTYPE)
        yield {"doc_id": doc_ids, "anchors": pack_arrays(anchors, counts)}
