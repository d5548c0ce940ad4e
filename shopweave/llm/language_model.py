"""Score texts with an n-gram language model backed by log-frequency Bloom filters.

Texts are tokenized into words with ASCII letters lowercased, followed by an end token that also
serves as the context of the first word. Every training n-gram is counted, without pruning.

A fixed-size filter is broadcast to the workers. It holds as many complete frequency levels as fit,
starting from the highest, so hot keys are resolved locally. Less frequent n-grams overflow into one
filter per *shard* of the key space, stored in a table that grows with the corpus and is probed
through a shuffle. The shards also store exact unigram counts.

Keys are deduplicated within each *block* of texts and shuffled as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopweave.llm.frames import map_batches, map_groups
from shopweave.llm.log_bloom import (
    NUM_LEVELS,
    build_filter,
    expected_counts,
    probe_levels,
    quantise,
    filter_size_in_words,
)
from shopweave.llm.words import (
    SpanHasher,
    TokenizedTexts,
    counts_to_offsets,
    chunk_slices,
    iter_chunks,
    to_list_array,
    concat_ranges,
)
from shopweave.operators.frames import union_all
from shopweave.sources.scratch import stage, workspace

BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 256 << 10
# Target sizes: training text bytes times n-gram order per shard, and lookup keys per task.
SHARD_BYTES = 32 << 20
KEYS_PER_TASK = 8_000_000

# Run the overflow lookups in this many waves to reduce peak disk usage.
_TASK_WAVES = 2
_SLICE_BYTES = 128 << 10
_END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)

# Arrays are packed as binary. Within a shard, n-grams use 32-bit hashes and tokens 64-bit hashes.
_SHARD_FIELDS = {"shard": pa.int64(), "tokens": pa.binary(), "counts": pa.binary()}
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    _SHARD_FIELDS | {"grams": pa.binary(), "gram_counts": pa.binary()}
)
_MERGED_COUNTS_SCHEMA = pa.schema(
    _SHARD_FIELDS
    | {"grams": pa.binary(), "levels": pa.binary()}
    | {"total": pa.int64(), "vocabulary": pa.int64(), "per_level": pa.list_(pa.int64())}
)
_FREQUENT_KEYS_SCHEMA = pa.schema(
    {"segment": pa.int64(), "keys": pa.binary(), "levels": pa.binary()}
)
_SEGMENTS_SCHEMA = pa.schema({"segment": pa.int64(), "bits": pa.binary()})
_OVERFLOW_SCHEMA = pa.schema(_SHARD_FIELDS | {"bits": pa.binary()})
_BLOCKS_SCHEMA = pa.schema(
    {"rows": pa.binary(), "frequent": pa.binary(), "n_keys": pa.int64()}
)
_ROUTING_FIELDS = {"block": pa.int64(), "shard": pa.int64()}
_LOOKUP_REQUESTS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"asked_tokens": pa.binary(), "asked_grams": pa.binary()}
)
_LOOKUP_RESPONSES_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"counts": pa.binary(), "levels": pa.binary()}
)
_SCORE_FIELDS = {
    **dict.fromkeys(["n_tokens", "n_known", "train_tokens"], pa.int64()),
    **dict.fromkeys(["base_score", "score", "perplexity"], pa.float64()),
}


@dataclass(frozen=True)
class ModelMetadata:
    """Model metadata passed to each task. N-grams at level ``floor`` or above are broadcast."""

    order: int
    shards: int
    floor: int = 1
    train_tokens: int = 0
    vocabulary: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a broadcast filter of ``frequent`` n-grams and an ``overflow`` table."""

    shape: ModelMetadata
    frequent: Broadcast
    overflow: DataFrame


@dataclass(frozen=True)
class Smoothing:
    """Interpolation parameters. A context with count c is weighted ``weight * c / (c + prior)``."""

    weight: float = 0.6
    prior: float = 32.0

    def __post_init__(self):
        if not (0 <= self.weight < 1 and self.prior > 0):
            raise ValueError(
                "The weight must be from 0 to below 1, and the prior above 0"
            )


def train_language_model(
    docs: DataFrame, order: int = 3, broadcast_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model by counting n-grams of up to ``order`` tokens in each row's full ``text``.

    Null text is treated as empty and contributes only its end token. Duplicate rows are each
    counted, and other columns are ignored. Empty input produces an empty model. The broadcast
    filter never exceeds ``broadcast_bytes``, regardless of corpus size.
    """
    if order < 1 or broadcast_bytes < 8:
        raise ValueError(
            "A model needs an order of 1 or more, and at least 8 bytes to broadcast"
        )
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    corpus_bytes = texts.selectExpr(
        "count(*) + coalesce(sum(octet_length(text)), 0)"
    ).first()[0]
    shape = ModelMetadata(order, shards=corpus_bytes * order // SHARD_BYTES + 1)
    num_segments = -(-broadcast_bytes // SEGMENT_BYTES)
    segments = np.zeros((num_segments, broadcast_bytes // num_segments // 8), np.uint64)

    with workspace(spark) as stage_output:
        partial_counts = map_batches(texts, _tally, _PARTIAL_COUNTS_SCHEMA, shape)
        merged_counts = stage(
            map_groups(partial_counts, ["shard"], _add_up, _MERGED_COUNTS_SCHEMA)
        )
        totals = (
            merged_counts.agg(F.sum("total"), F.sum("vocabulary")).fillna(0).first()
        )
        shape = ModelMetadata(
            order,
            shape.shards,
            _min_broadcast_level(segments.size, merged_counts),
            *totals,
        )

        keys = merged_counts.select("shard", "grams", "levels")
        frequent = map_batches(
            keys, _frequent_keys, _FREQUENT_KEYS_SCHEMA, shape.floor, num_segments
        )
        segment_filters = map_groups(
            frequent, ["segment"], _fill_segment, _SEGMENTS_SCHEMA, segments.shape[1]
        )
        for segment, bits in segment_filters.collect():
            segments[segment] = np.frombuffer(bits, np.uint64)
        overflow = stage_output(
            map_batches(merged_counts, _fill_overflow, _OVERFLOW_SCHEMA, shape.floor)
        )
    return LanguageModel(shape, spark.sparkContext.broadcast(segments), overflow)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    columns: Sequence[str] = ("doc_id",),
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score each row's full ``text`` and return the selected ``columns`` followed by:

    - ``n_tokens``, the token count including the end token, and ``n_known``, the number of those
      tokens seen in training;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score``, the log10 probability under exact unigram counts with add-0.5 smoothing;
    - ``score``, the log10 probability under the n-gram model, and its per-token ``perplexity``.

    Null text is treated as empty and contains only the end token. Rows are scored independently and
    need no ids, so duplicates are preserved and identical texts get identical scores. Empty input
    produces empty output. Result columns replace input columns of the same name.
    """
    shape = model.shape
    row = F.struct(*(docs[f"`{name}`"] for name in columns))
    texts = docs.select(row.alias("row"), F.col("text").cast("string"))
    output_schema = pa.schema(
        {"row": to_arrow_type(texts.schema["row"].dataType), **_SCORE_FIELDS}
    )

    with workspace(docs.sparkSession) as stage_output:
        # Materialize the blocks so that a retried task issues exactly the same lookup requests.
        blocks = map_batches(
            texts, _probe_frequent, _BLOCKS_SCHEMA, shape, model.frequent
        )
        blocks = stage(
            blocks.withColumn("block", F.monotonically_increasing_id()), "zstd"
        )
        waves = (
            blocks.where(F.col("block") % _TASK_WAVES == wave)
            for wave in range(_TASK_WAVES)
        )
        combined = union_all(
            [
                blocks,
                *(stage(_probe_overflow(wave_df, model), "zstd") for wave_df in waves),
            ]
        )
        scored = stage_output(
            map_groups(combined, ["block"], _score, output_schema, shape, smoothing)
        )
    passthrough_columns = [
        name for name in columns if name.lower() not in _SCORE_FIELDS
    ]
    return scored.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *_SCORE_FIELDS,
    )


def _min_broadcast_level(size: int, merged_counts: DataFrame) -> int:
    """Return the lowest level such that all n-grams at or above it fit in ``size`` filter words."""
    level_histogram = (
        merged_counts.select(F.posexplode("per_level"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    events = 0
    for level, num_ngrams in sorted(level_histogram, reverse=True):
        events += level * num_ngrams
        if events and filter_size_in_words(events) > size:
            return level + 1
    return 1


def _probe_overflow(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Route each block's unresolved lookups to their shards and return the responses.

    The corpus being scored may be much larger than the model. In that case, shards are replicated
    and requests are salted so that each replica's share fits in one task.
    """
    total_keys = blocks.agg(F.sum("n_keys")).first()[0] or 0
    num_replicas = F.lit(total_keys // (model.shape.shards * KEYS_PER_TASK) + 1).cast(
        "bigint"
    )
    requests = map_batches(blocks, _ask, _LOOKUP_REQUESTS_SCHEMA, model.shape)
    combined = union_all(
        [
            model.overflow.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), num_replicas - 1))
            ),
            requests.withColumn("copy", F.pmod(F.xxhash64("block"), num_replicas)),
        ]
    )
    return map_groups(combined, ["shard", "copy"], _answer, _LOOKUP_RESPONSES_SCHEMA)


class _NGrams:
    """The hashed ``tokens`` and n-gram ``keys`` of a batch of texts, with keys grouped by order.

    ``ends[n - 1]`` holds the index of the last token of each n-gram of order n. A key combines a
    shard id with a 32-bit hash.
    """

    def __init__(self, texts: pa.Array, shape: ModelMetadata):
        # Process small slices so that byte-level operations stay within the CPU cache.
        hashed_chunks = [
            _hash_tokens(texts[chunk]) for chunk in chunk_slices(texts, _SLICE_BYTES)
        ]
        self.tokens, self.lengths = map(np.concatenate, zip(*hashed_chunks))

        hasher = SpanHasher(np.append(_END_TOKEN_HASH, self.tokens))
        max_orders = concat_ranges(2, self.lengths)
        self.ends = [np.flatnonzero(max_orders >= n) for n in range(1, shape.order + 1)]
        hashes = np.concatenate(
            [hasher.hashes(e + 2 - n, n) for n, e in enumerate(self.ends, 1)]
        )
        self.keys = _assign_shards(hashes, shape) << 32 | hashes.astype(np.uint32)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    tokens = np.full(len(words) + len(texts), _END_TOKEN_HASH)
    tokens[np.arange(len(words)) + words.owners] = words.hashes()
    return tokens, words.counts + 1


def _tally(batches: Iterable[pa.RecordBatch], shape: ModelMetadata) -> Iterator[dict]:
    for block in iter_chunks(batches, BLOCK_BYTES):
        ngrams = _NGrams(block["text"], shape)
        tokens, counts = np.unique(ngrams.tokens, return_counts=True)
        keys, key_counts = np.unique(ngrams.keys, return_counts=True)
        shards, tokens_per_shard, keys_per_shard = _route_to_shards(tokens, keys, shape)
        yield {
            "shard": shards,
            "tokens": _pack_binary(tokens, tokens_per_shard),
            "counts": _pack_binary(counts.astype(np.uint32), tokens_per_shard),
            "grams": _pack_binary(keys.astype(np.uint32), keys_per_shard),
            "gram_counts": _pack_binary(key_counts.astype(np.uint32), keys_per_shard),
        }


def _add_up(tallies: pa.Table) -> dict:
    def sum_by_key(
        keys: np.ndarray, counts: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(
            inverse, _unpack_binary(counts, np.uint32)
        ).astype(np.int64)

    tokens, counts = sum_by_key(
        _unpack_binary(tallies["tokens"], np.uint64), tallies["counts"]
    )
    ngrams, ngram_counts = sum_by_key(
        _unpack_binary(tallies["grams"], np.uint32), tallies["gram_counts"]
    )
    levels = quantise(ngram_counts)
    arrays = {"tokens": tokens, "counts": counts, "grams": ngrams, "levels": levels}
    return {
        "shard": tallies["shard"][:1],
        **{name: [values.tobytes()] for name, values in arrays.items()},
        "total": [counts.sum()],
        "vocabulary": [len(tokens)],
        "per_level": [np.bincount(levels, minlength=NUM_LEVELS)],
    }


def _frequent_keys(
    batches: Iterable[pa.RecordBatch], floor: int, rows: int
) -> Iterator[dict]:
    for shard_row in _iter_single_rows(batches):
        keys = _read_shard_keys(shard_row, "grams")
        levels = _unpack_binary(shard_row["levels"], np.uint8)
        keys = keys[levels >= floor]
        levels = levels[levels >= floor]
        sort_indices = np.argsort(keys % rows)
        segments, keys_per_segment = np.unique(keys % rows, return_counts=True)
        yield {
            "segment": segments.view(np.int64),
            "keys": _pack_binary(keys[sort_indices], keys_per_segment),
            "levels": _pack_binary(levels[sort_indices], keys_per_segment),
        }


def _fill_segment(frequent: pa.Table, size: int) -> dict:
    keys = _unpack_binary(frequent["keys"], np.uint64)
    levels = _unpack_binary(frequent["levels"], np.uint8)
    bits = build_filter(keys, levels, size)
    return {"segment": frequent["segment"][:1], "bits": [bits.tobytes()]}


def _fill_overflow(batches: Iterable[pa.RecordBatch], floor: int) -> Iterator[dict]:
    for shard_row in _iter_single_rows(batches):
        keys = _read_shard_keys(shard_row, "grams")
        levels = _unpack_binary(shard_row["levels"], np.uint8)
        keys = keys[levels < floor]
        levels = levels[levels < floor]
        bits = build_filter(keys, levels, filter_size_in_words(int(levels.sum())))
        yield {name: shard_row[name].chunk(0) for name in _SHARD_FIELDS} | {
            "bits": [bits.tobytes()]
        }


def _probe_frequent(
    batches: Iterable[pa.RecordBatch], shape: ModelMetadata, frequent: Broadcast
) -> Iterator[dict]:
    """Yield each block's compressed ``rows`` and the broadcast filter levels of its sorted keys."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in iter_chunks(batches, BLOCK_BYTES):
        keys = _sorted_unique(_NGrams(block["text"], shape).keys)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield {
            "rows": [sink.getvalue().to_pybytes()],
            "frequent": [probe_levels(frequent.value, keys).tobytes()],
            "n_keys": [len(keys)],
        }


def _ask(batches: Iterable[pa.RecordBatch], shape: ModelMetadata) -> Iterator[dict]:
    for block in _iter_single_rows(batches):
        ngrams = _NGrams(_deserialize_block_rows(block)["text"], shape)
        is_unresolved = _unpack_binary(block["frequent"], np.uint8) < shape.floor
        tokens = _sorted_unique(ngrams.tokens)
        keys = _sorted_unique(ngrams.keys)[is_unresolved]
        shards, tokens_per_shard, keys_per_shard = _route_to_shards(tokens, keys, shape)
        yield {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "asked_tokens": _pack_binary(tokens, tokens_per_shard),
            "asked_grams": _pack_binary(keys.astype(np.uint32), keys_per_shard),
        }


def _answer(group: pa.Table) -> dict:
    requests = group.filter(pc.is_valid(group["block"]))
    vocabulary = np.append(_unpack_binary(group["tokens"], np.uint64), np.uint64(0))
    requested_tokens = _unpack_binary(requests["asked_tokens"], np.uint64)
    indices = np.searchsorted(vocabulary[:-1], requested_tokens)
    counts = np.append(_unpack_binary(group["counts"], np.int64), 0)[indices] * (
        vocabulary[indices] == requested_tokens
    )
    # A shard with no training data has no model row, so treat it as an empty filter.
    bits = (
        _unpack_binary(group["bits"], np.uint64)
        if len(group) > len(requests)
        else np.uint64([0])
    )
    levels = probe_levels(bits[None], _read_shard_keys(group, "asked_grams"))
    return {
        **{name: requests[name] for name in _ROUTING_FIELDS},
        "counts": _pack_binary(
            counts, pc.binary_length(requests["asked_tokens"]).to_numpy() // 8
        ),
        "levels": _pack_binary(
            levels, pc.binary_length(requests["asked_grams"]).to_numpy() // 4
        ),
    }


def _score(group: pa.Table, shape: ModelMetadata, smoothing: Smoothing) -> dict:
    # Sorting by shard aligns the responses with the block's sorted tokens and keys.
    group = group.sort_by("shard")
    rows = _deserialize_block_rows(group)
    ngrams = _NGrams(rows["text"], shape)
    levels = _unpack_binary(group["frequent"], np.uint8).copy()
    levels[levels < shape.floor] = _unpack_binary(group["levels"], np.uint8)
    estimated_counts = expected_counts(
        levels[np.unique(ngrams.keys, return_inverse=True)[1]]
    )
    counts = _unpack_binary(group["counts"], np.int64)[
        np.unique(ngrams.tokens, return_inverse=True)[1]
    ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, counts_to_offsets(ngrams.lengths)[:-1])

    score = sum_per_text(
        np.log10(
            _interpolate_probabilities(estimated_counts, ngrams.ends, shape, smoothing)
        )
    )
    return {
        "row": rows["row"],
        "n_tokens": ngrams.lengths,
        "n_known": sum_per_text(np.sign(counts)),
        "train_tokens": np.full(len(rows), shape.train_tokens),
        "base_score": sum_per_text(np.log10(_additive_smoothing(counts, shape))),
        "score": score,
        "perplexity": 10 ** (-score / ngrams.lengths),
    }


def _interpolate_probabilities(
    estimated_counts: np.ndarray,
    ends: list[np.ndarray],
    shape: ModelMetadata,
    smoothing: Smoothing,
) -> np.ndarray:
    """Compute each token's probability from the estimated counts of the n-grams ending at it.

    An n-gram's count is capped at the counts of its prefix and suffix (n-1)-grams, which corrects
    most Bloom filter false positives.
    """
    lower_order_counts, *higher_order_counts = np.split(
        estimated_counts, counts_to_offsets(list(map(len, ends)))[1:-1]
    )
    probability = _additive_smoothing(
        np.minimum(lower_order_counts, shape.train_tokens), shape
    )
    for positions, counts in zip(ends[1:], higher_order_counts):
        # Index -1 wraps around to the final end token, which is the initial context of every text.
        context_counts = lower_order_counts[positions - 1]
        counts = np.minimum(
            counts, np.minimum(context_counts, lower_order_counts[positions])
        )
        scale = smoothing.weight / (context_counts + smoothing.prior)
        probability[positions] = (
            scale * counts + (1 - scale * context_counts) * probability[positions]
        )
        lower_order_counts = np.zeros_like(lower_order_counts)
        lower_order_counts[positions] = counts
    return probability


def _additive_smoothing(counts: np.ndarray, shape: ModelMetadata) -> np.ndarray:
    return (counts + 0.5) / (shape.train_tokens + 0.5 * (shape.vocabulary + 1))


def _assign_shards(hashes: np.ndarray, shape: ModelMetadata) -> np.ndarray:
    """Range-partition hashes into shards, so that sorted hashes are also sorted by shard."""
    return (hashes >> 32) * np.uint64(shape.shards) >> 32


def _route_to_shards(
    tokens: np.ndarray, keys: np.ndarray, shape: ModelMetadata
) -> tuple[np.ndarray, ...]:
    """Return the target shards of sorted tokens and keys, and the number of each per shard."""
    assignments = _assign_shards(tokens, shape), keys >> 32
    shards = np.union1d(*map(_sorted_unique, assignments))
    sizes = (
        np.diff(np.searchsorted(shard_ids, shards, "right"), prepend=0)
        for shard_ids in assignments
    )
    return shards.view(np.int64), *sizes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _read_shard_keys(shard: pa.Table, column: str) -> np.ndarray:
    return np.uint64(shard["shard"][0].as_py() << 32) | _unpack_binary(
        shard[column], np.uint32
    )


def _deserialize_block_rows(block: pa.Table) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        block["rows"].drop_null()[0].as_buffer()
    ).read_next_batch()


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield pa.Table.from_batches([batch.slice(row_index, 1)])


def _pack_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array whose i-th element holds the next ``sizes[i]`` values."""
    offsets = (counts_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_binary(column: pa.ChunkedArray, data_type: type) -> np.ndarray:
    """Concatenate the non-null values of a binary column and decode them as a flat array."""
    byte_strings = column.drop_null().combine_chunks().cast(pa.binary())
    [concatenated] = pc.binary_join(
        to_list_array(byte_strings, [len(byte_strings)]), pa.scalar(b"")
    )
    return np.frombuffer(concatenated.as_py(), data_type)
