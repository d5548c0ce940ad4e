"""Substring deduplication: find exact and near-duplicate passages of earlier documents.

1. **Seed.** Emit all word k-mers of every document. They are short enough that at least one per
   passage survives the edits allowed by ``min_identity``: four words at identity 0.8.
2. **Join.** Join each seed to its first occurrence in the corpus. This yields one *anchor* per
   repeated occurrence, regardless of how many documents share the seed.
3. **Chain.** Chain the collinear anchors between a document and each source, with gap costs.
4. **Align.** Join each chain to the words of its source, align its gaps and extend both ends.

The seeds of a passage may first occur in different documents, none of which contains the whole
passage. So wherever a span has only previously seen seeds and no single source covers it, every
window of the full passage length is joined as well. This guarantees that no exact match is missed.

Edits break those windows, but not *pairs* of seeds within a passage length of each other. A pair
that is not covered by any one source aligned so far, or by detected passages, is joined to its
first occurrence for each *pattern*: the distance and the number of such seeds in between. There
are few patterns, so boilerplate shared by many documents never causes an all-pairs join. The
resulting sources are chained and aligned in the same way as the first ones.

Two shared lines produce as many pairs as the product of their lengths, all pointing to the same
sources. Pairs are therefore packed into *tiles*: the pairs between two blocks of eight first
occurrences form one bitmask, so a single join against a source document covers all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    min_intact_ngrams,
    shared_bigrams_upper_bound,
    count_shared_bigrams,
    extend_matches,
)
from shopweave.llm.first_seeds import ANCHOR_DTYPE, find_first_anchors
from shopweave.llm.frames import (
    add_computed_columns,
    select_id_and_text,
    map_batches,
    deduplicate_by_id,
    unique_column_name,
)
from shopweave.llm.words import (
    SpanHasher,
    TokenizedTexts,
    counts_to_offsets,
    chunk_slices,
    iter_chunks,
    build_range_mask,
    to_list_array,
    pack_arrays,
    concat_ranges,
    mix_hash,
    unpack_arrays,
)
from shopweave.operators.frames import (
    join_summary,
    top_per_key,
    union_all,
    skew_safe_semi_join,
)
from shopweave.sources.scratch import release, scratch_scope, stage, workspace

_INT, _LONG = pa.int32(), pa.int64()
_WORD_DTYPE = np.dtype("<u4")
_WINDOW_DTYPE = np.dtype([("start", "<i4"), ("seed", "<i8")])

# Batch sizes that bound the memory usage of a task.
_CHAINS_PER_BATCH = 5000
_ANCHORS_PER_BATCH = 1 << 13

# The largest joins run in several passes, partitioned by key, to reduce peak disk usage.
_NUM_PASSES = 3
_ANCHORS_PER_ROUND = 16_000_000

# Seeds per tile side, chosen so that a tile's pairs fill a 64-bit mask.
_TILE_SIZE = 8

_ANCHOR_FIELDS = ANCHOR_DTYPE.names
_ANCHORS_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "anchors": pa.list_(pa.struct(zip(_ANCHOR_FIELDS, [_INT, _LONG, _INT]))),
    }
)
_REPEATED_SEEDS_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "start": _INT,
        "seed": _LONG,
        "source_doc_id": _LONG,
        "source_start": _INT,
    }
)
_CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "start": _INT,
        "words": pa.binary(),
        "source_doc_id": _LONG,
        "source_start": _INT,
        "source_end": _INT,
        "matches": pa.list_(pa.list_(_INT)),
    }
)
_CANDIDATES_SCHEMA = _CHAINS_SCHEMA.append(pa.field("windows", pa.binary()))
_SOURCES_SCHEMA = pa.schema({"source_doc_id": _LONG, "source_words": pa.binary()})
_PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "start": _LONG,
        "end": _LONG,
        "source_doc_id": _LONG,
        "source_start": _LONG,
        "source_end": _LONG,
        "identity": pa.float64(),
    }
)
_ALIGNMENTS_SCHEMA = _PASSAGES_SCHEMA.append(pa.field("held", pa.list_(pa.list_(_INT))))
_TILES_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "start": _INT,
        "distance": _INT,
        "tile": _LONG,
        "gaps": _INT,
        "pairs": _LONG,
    }
)
_QUERY_TILES_SCHEMA = pa.unify_schemas(
    [_TILES_SCHEMA, pa.schema({"share": _INT, "seed": _LONG})]
)
_TILE_MATCH_FIELDS = (*_ANCHOR_FIELDS, "distance", "source_distance", "pairs")
_REMOVAL_SCHEMA = pa.schema(
    {"text": pa.string(), "n_words": _LONG, "removed_words": _LONG}
)


@dataclass(frozen=True)
class MatchConfig:
    """Length and identity thresholds for a duplicate passage, and the maximum seed length."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < 2 * self.seed_words - 1 <= self.min_words and 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "A passage must span two seeds, and min_identity lie in (0, 1]"
            )

    @cached_property
    def seed_width(self) -> int:
        """The largest seed width at which every passage shares a seed with its source."""
        return max(filter(self.shared_seeds, range(1, self.seed_words + 1)), default=1)

    @property
    def margin(self) -> int:
        """Words to search beyond a chain. A longer passage always contains a shorter one."""
        return 2 * self.min_words

    @property
    def drift(self) -> float:
        """The maximum shift between two seeds that edits within a ``margin`` can cause."""
        return self.margin * (1 - self.min_identity)

    def shared_seeds(self, width: int) -> int:
        """Return the minimum number of ``width``-word seeds a passage shares with its source."""
        return min_intact_ngrams(width, self.min_words, self.min_identity)


def find_passages(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Find the passages that each document shares with a document of smaller ``doc_id``.

    Returns ``doc_id``, ``start``, ``end``, ``source_doc_id``, ``source_start``, ``source_end`` and
    ``identity``. Positions are zero-based word offsets with exclusive ends. Passages may overlap
    but are never nested. For equal spans, the highest identity wins, then the earliest source.

    Words are compared without normalization. Null, blank and short texts have no passages, and long
    texts are not truncated. Rows are deduplicated by ``doc_id``, keeping the maximum text. Rows
    with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs).dropna())
    with workspace(docs.sparkSession) as persist:
        anchors = find_first_anchors(texts, partial(_generate_seeds, matching=matching))

        # Anchors and pairs are far larger in memory than on disk, so never broadcast them.
        anchored = texts.join(anchors.hint("merge"), "doc_id", "left")
        candidates = stage(map_batches(anchored, _leads, _CANDIDATES_SCHEMA, matching))
        windows = find_first_anchors(
            candidates.select("doc_id", "windows").dropna(), _explode_windows, "windows"
        )
        exact_passages = stage(
            map_batches(windows, _verbatim, _ALIGNMENTS_SCHEMA, matching)
        )
        alignments = _align_candidates(
            texts, candidates.select(*_CHAINS_SCHEMA.names), matching
        ).union(exact_passages)
        release(candidates, windows)

        pair_anchors = _find_pair_anchors(texts, anchors, alignments, matching)
        release(anchors)
        alignments = alignments.union(
            _find_pair_passages(texts, pair_anchors, matching)
        )
        return persist(
            _drop_nested_passages(alignments.where("held IS NULL").drop("held"))
        )


def remove_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages found by ``find_passages`` from ``text``, keeping first occurrences.

    Adds ``n_words`` (before removal), ``removed_words``, ``passages`` (the removed spans and their
    sources) and ``times_copied`` (the number of passages in other documents with this one as source).
    Whitespace after a passage is removed with it. Other texts, including nulls, are unchanged.
    Rows are deduplicated by ``doc_id``, and all rows with a null id pass through with text intact.
    """
    docs = deduplicate_by_id(docs)
    passages = find_passages(docs, matching)
    doc_passages = passages.select(
        "doc_id", F.struct(*_PASSAGES_SCHEMA.names[1:]).alias("passage")
    )
    source_refs = passages.select(F.col("source_doc_id").alias("doc_id"))
    key_col = unique_column_name(docs, "key")
    summary_col = unique_column_name(docs, "found")
    summary = F.struct(
        F.sort_array(F.collect_list("passage")).alias("passages"),
        F.count_if(F.isnull("passage")).alias("times_copied"),
    )
    summaries = (
        doc_passages.unionByName(source_refs, allowMissingColumns=True)
        .groupBy(F.col("doc_id").alias(key_col))
        .agg(summary.alias(summary_col))
    )
    annotated = docs.join(
        summaries, F.col("doc_id") == F.col(key_col), "left"
    ).withColumns(
        {
            "passages": F.coalesce(F.col(summary_col)["passages"], F.array()),
            "times_copied": F.zeroifnull(F.col(summary_col)["times_copied"]),
        }
    )
    return add_computed_columns(
        annotated.drop(key_col, summary_col),
        _remove_passage_spans,
        _REMOVAL_SCHEMA,
        F.col("text"),
        F.col("passages"),
    )


def _align_candidates(
    texts: DataFrame, chains: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Align chains to their sources, returning passages and each chain's matched ranges (``held``)."""
    start = F.col("source_start")
    length = F.col("source_end") - F.col("source_start")
    excerpt = F.substring(
        "source_words", _WORD_DTYPE.itemsize * start + 1, _WORD_DTYPE.itemsize * length
    )
    parts = []
    for pass_texts, pass_chains in zip(
        _split_into_passes(texts, "doc_id"), _split_into_passes(chains, "source_doc_id")
    ):
        joined = pass_chains.join(
            map_batches(pass_texts, _sources, _SOURCES_SCHEMA).hint("merge"),
            "source_doc_id",
        )
        joined = joined.withColumn("source_words", excerpt)
        parts.append(stage(map_batches(joined, _aligned, _ALIGNMENTS_SCHEMA, matching)))
    return union_all(parts)


def _find_pair_passages(
    texts: DataFrame, anchors: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find passages by chaining and aligning the anchors of seed pairs.

    Chance matches per document grow with the corpus size, and each chain stores its own words.
    Documents are therefore processed in rounds to limit the number of chains on disk at once.
    """
    num_anchors = anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
    num_rounds = num_anchors // _ANCHORS_PER_ROUND + 1
    parts = []
    for round_texts, round_anchors in zip(
        *(_split_into_passes(df, "doc_id", num_rounds) for df in (texts, anchors))
    ):
        with scratch_scope() as persist:
            anchored = round_texts.join(round_anchors.hint("merge"), "doc_id")
            chains = stage(
                map_batches(anchored, _pair_leads, _CHAINS_SCHEMA, matching), "zstd"
            )
            parts.append(
                persist(
                    _align_candidates(texts, chains, matching).where("held IS NULL")
                )
            )
    return union_all(parts)


def _split_into_passes(
    df: DataFrame, key: str, num_passes: int = _NUM_PASSES
) -> list[DataFrame]:
    """Hash-partition rows into one DataFrame per pass, keeping equal keys together."""
    bucket = F.pmod(F.xxhash64(key), F.lit(num_passes))
    return [df.where(bucket == pass_id) for pass_id in range(num_passes)]


def _find_pair_anchors(
    texts: DataFrame, anchors: DataFrame, alignments: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Anchor each document's uncovered seed pairs to their first occurrences in earlier texts."""
    passage_span = F.when(F.isnull("held"), F.array("start", "end"))
    coverage = alignments.groupBy("doc_id").agg(
        F.collect_list("held").alias("held"), F.collect_list(passage_span).alias("cut")
    )
    coverage = anchors.join(coverage.hint("merge"), "doc_id")
    query_tiles = stage(
        map_batches(coverage, _open_pairs, _QUERY_TILES_SCHEMA, matching)
    )

    # A seed's first occurrence has no anchor, but must be indexed too.
    repeats = map_batches(anchors, _repeats, _REPEATED_SEEDS_SCHEMA)
    repeats = stage(
        skew_safe_semi_join(repeats, query_tiles.dropna(subset="seed"), ["seed"]).drop(
            "seed"
        )
    )
    first_occurrences = repeats.select(*_ANCHOR_FIELDS[1:]).distinct()
    occurrences = repeats.union(
        first_occurrences.select(*first_occurrences.columns, "*")
    )
    unique_doc_ids = texts.groupBy(F.md5("text")).agg(F.min("doc_id").alias("doc_id"))
    index_docs = stage(
        occurrences.join(unique_doc_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_ANCHOR_FIELDS)).alias("anchors"))
    )

    parts = []
    for pass_id in range(_NUM_PASSES):
        index_tiles = map_batches(
            index_docs, _held_pairs, _TILES_SCHEMA, matching, pass_id
        )
        parts.append(
            stage(
                _join_tiles(
                    query_tiles.where(F.col("share") == pass_id), index_tiles, matching
                )
            )
        )
    tile_matches = (
        union_all(parts)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_TILE_MATCH_FIELDS)).alias("met"))
    )
    pair_anchors = stage(map_batches(tile_matches, _met_anchors, _ANCHORS_SCHEMA))
    release(query_tiles, repeats, index_docs, *parts)
    return pair_anchors


def _join_tiles(
    query_tiles: DataFrame, index_tiles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join query tiles to earlier documents, keeping the ``pairs`` that first occur in each."""
    index_tiles = index_tiles.toDF(
        *_ANCHOR_FIELDS[1:], "source_distance", "tile", "gaps", "held"
    )
    first_occurrences = _first_pair_occurrences(index_tiles, query_tiles).hint("merge")
    return (
        join_summary(query_tiles, first_occurrences, ["tile"])
        .withColumn("pairs", F.expr("pairs & held"))
        .where("pairs != 0 AND source_doc_id < doc_id")
        .where(F.abs(F.col("distance") - F.col("source_distance")) <= matching.drift)
        .select("doc_id", *_TILE_MATCH_FIELDS)
    )


def _first_pair_occurrences(
    index_tiles: DataFrame, query_tiles: DataFrame
) -> DataFrame:
    """Reduce the index tiles to the first occurrence of each queried pair per pattern."""
    pattern_cols = ["tile", "source_distance", "gaps"]
    order_cols = ["source_doc_id", "source_start"]
    query_summary = query_tiles.groupBy("tile").agg(
        F.bit_or("pairs").alias("asked"), F.max("doc_id").alias("latest")
    )
    queried_tiles = (
        join_summary(index_tiles, query_summary.hint("merge"), ["tile"])
        .withColumn("held", F.expr("held & asked"))
        .where("held != 0 AND source_doc_id < latest")
    )
    # A tile has few distinct bitmasks, so deduplicating keeps the window small even for hot keys.
    first_per_mask = top_per_key(
        queried_tiles, [*pattern_cols, "held"], order_cols, 1, "rank"
    )
    preceding = (
        Window.partitionBy(*pattern_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_pairs = F.zeroifnull(F.bit_or("held").over(preceding))
    new_pairs = F.col("held").bitwiseAND(F.bitwise_not(seen_pairs)).alias("held")
    return first_per_mask.select(
        "tile", "source_distance", *order_cols, new_pairs
    ).where("held != 0")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    order_cols = (
        "start",
        F.desc("end"),
        F.desc("identity"),
        "source_doc_id",
        "source_start",
    )
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", F.zeroifnull(F.max("end").over(preceding))
    )
    return with_max_end.where(F.col("end") > F.col("reached")).drop("reached")


def _select_seeds(
    words: TokenizedTexts, hasher: SpanHasher, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed positions and hashes of texts with at least ``min_words`` words.

    In a short tandem repeat, only the first period is kept, as the rest add no position information.
    """
    positions = words.windows(matching.seed_width)
    positions = positions[words.counts[words.owners[positions]] >= matching.min_words]
    hashes = hasher.hashes(positions, matching.seed_width)
    is_seed = np.ones(len(positions), bool)
    for period in range(1, matching.seed_width // 2 + 1):
        has_gap = positions[period:] - positions[:-period] != period
        is_seed[period:] &= has_gap | (hashes[period:] != hashes[:-period])
    return positions[is_seed], hashes[is_seed]


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        positions, hashes = _select_seeds(words, SpanHasher(words.hashes()), matching)
        rows = words.owners[positions]
        yield {
            "doc_id": chunk["doc_id"].to_numpy()[rows],
            "start": positions - words.firsts[rows],
            "seed": hashes.view(np.int64),
        }


def _explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in chunk_slices(batch["windows"]):
            windows, counts = unpack_arrays(batch["windows"][row_slice], _WINDOW_DTYPE)
            doc_ids = np.repeat(batch["doc_id"][row_slice].to_numpy(), counts)
            yield {
                "doc_id": doc_ids,
                "start": windows["start"],
                "seed": windows["seed"],
            }


def _batch_indexes(indexes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indexes[start : start + size] for start in range(0, len(indexes), size))


def _flatten(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten a list array into each element's row index, followed by the given struct fields."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    values = (
        lists.flatten().field(name).to_numpy().astype(np.int64) for name in fields
    )
    return [np.repeat(np.arange(len(lists)), counts), *values]


def _extract_anchors(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return each anchor's row index and fields from a list or packed binary column."""
    if pa.types.is_list(batch["anchors"].type):
        return _flatten(batch["anchors"], *_ANCHOR_FIELDS)
    anchors, counts = unpack_arrays(batch["anchors"], ANCHOR_DTYPE)
    fields = (anchors[name].astype(np.int64) for name in _ANCHOR_FIELDS)
    return [np.repeat(np.arange(len(batch)), counts), *fields]


def _merge_anchors(chunk: pa.RecordBatch, width: int) -> np.ndarray:
    """Merge overlapping or adjacent anchors on the same diagonal, ignoring self-matches.

    The output columns are the chunk row index, source_doc_id, start, source_start and length.
    """
    row, start, source, source_start = _extract_anchors(chunk)
    anchors = np.column_stack([row, source, start, source_start])
    anchors = anchors[anchors[:, 1] != chunk["doc_id"].to_numpy()[anchors[:, 0]]]
    row, source, start, source_start = anchors.T
    anchors = anchors[np.lexsort((start, start - source_start, source, row))]
    row, source, step, source_step = np.diff(anchors, axis=0).T
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = (
        (row != 0) | (source != 0) | (step != source_step) | (step > width)
    )
    first_anchors = anchors[is_boundary[:-1]]
    last_anchors = anchors[is_boundary[1:]]
    return np.column_stack(
        [first_anchors, last_anchors[:, 2] + width - first_anchors[:, 2]]
    )


def _leads(batches: Iterator[pa.RecordBatch], matching: MatchConfig) -> Iterator[dict]:
    """Yield candidate chains, and full-length seeds for windows that no single match covers."""
    width = matching.min_words
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        hashes = words.hashes()
        hasher = SpanHasher(hashes)
        seen_cumsum = counts_to_offsets(_is_seen_kmer(chunk, words, hasher, matching))
        windows = words.windows(width)
        kmers_per_window = width - matching.seed_width + 1
        windows = windows[
            seen_cumsum[windows + kmers_per_window] - seen_cumsum[windows]
            == kmers_per_window
        ]

        matches = _merge_anchors(chunk, matching.seed_width)
        starts = words.firsts[matches[:, 0]] + matches[:, 2]
        ends = starts + matches[:, 4]
        is_covered = build_range_mask(
            starts, np.maximum(starts, ends - width + 1), len(words)
        )
        windows = windows[~is_covered[windows]]
        window_rows = words.owners[windows]
        seeds = hasher.hashes(windows, width).view(np.int64)
        rows, counts = np.unique(window_rows, return_counts=True)
        records = np.rec.fromarrays(
            [windows - words.firsts[window_rows], seeds], _WINDOW_DTYPE
        )
        yield {
            "doc_id": chunk["doc_id"].take(rows),
            "windows": pack_arrays(records, counts),
        }
        yield from _build_chain_rows(
            chunk, words, hashes, matches, matching, seen_cumsum
        )


def _pair_leads(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        matches = _merge_anchors(chunk, matching.seed_width)
        yield from _build_chain_rows(chunk, words, words.hashes(), matches, matching)


def _build_chains(matches: np.ndarray, max_gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches grouped by chain, and the number of matches in each chain."""
    is_boundary = np.ones(len(matches) + 1, bool)
    is_boundary[1:-1] = np.diff(matches[:, :2], axis=0).any(axis=1)
    is_singleton = is_boundary[:-1] & is_boundary[1:]
    chained = []
    sizes = [1] * np.count_nonzero(is_singleton)
    for doc_pair, group in groupby(matches[~is_singleton].tolist(), itemgetter(0, 1)):
        for chain in find_collinear_chains(
            [Match(*match[2:]) for match in group], max_gap
        ):
            chained += [doc_pair + match for match in chain]
            sizes.append(len(chain))
    chained = np.array(chained, np.int64).reshape(-1, matches.shape[1])
    return np.concatenate([matches[is_singleton], chained]), np.array(sizes, np.int64)


def _build_chain_rows(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    matches: np.ndarray,
    matching: MatchConfig,
    seen_cumsum: np.ndarray | None = None,
) -> Iterator[dict]:
    """Yield each chain with its surrounding words and the range to fetch from its source.

    Every seed that a passage shares has been seen before, wherever it first occurs. If the running
    count of seen seeds, ``seen_cumsum``, is given, chains with too few nearby are filtered out.
    """
    matches, sizes = _build_chains(matches, matching.min_words)
    offsets = counts_to_offsets(sizes)
    margin = matching.margin
    hashes = hashes.astype(_WORD_DTYPE)
    heads = matches[offsets[:-1]]
    tails = matches[offsets[1:] - 1]
    starts = np.maximum(heads[:, 2:4] - margin, 0)
    ends = tails[:, 2:4] + tails[:, 4:] + margin
    word_starts = words.firsts[heads[:, 0]] + starts[:, 0]
    word_counts = np.minimum(ends[:, 0], words.counts[heads[:, 0]]) - starts[:, 0]
    chain_ids = np.arange(len(sizes))
    if seen_cumsum is not None:
        min_seeds = matching.shared_seeds(matching.seed_width)
        chain_ids = chain_ids[
            seen_cumsum[word_starts + word_counts] - seen_cumsum[word_starts]
            >= min_seeds
        ]
    for batch_ids in _batch_indexes(chain_ids, _CHAINS_PER_BATCH):
        batch_matches = matches[concat_ranges(offsets[batch_ids], sizes[batch_ids]), 2:]
        batch_matches[:, :2] -= np.repeat(starts[batch_ids], sizes[batch_ids], axis=0)
        batch_matches = to_list_array(
            batch_matches.astype(np.int32).ravel(),
            np.full(len(batch_matches), len(Match._fields)),
        )
        yield {
            "doc_id": chunk["doc_id"].take(heads[batch_ids, 0]),
            "start": starts[batch_ids, 0],
            "words": pack_arrays(
                hashes[concat_ranges(word_starts[batch_ids], word_counts[batch_ids])],
                word_counts[batch_ids],
            ),
            "source_doc_id": heads[batch_ids, 1],
            "source_start": starts[batch_ids, 1],
            "source_end": ends[batch_ids, 1],
            "matches": to_list_array(batch_matches, sizes[batch_ids]),
        }


def _compute_seed_ids(source: np.ndarray, source_start: np.ndarray) -> np.ndarray:
    """Hash the location of each seed's first occurrence, which identifies it as well as its words."""
    return mix_hash(
        mix_hash(source.view(np.uint64)) + source_start.view(np.uint64) + np.uint64(1)
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows, start, *source_fields = _extract_anchors(batch)
        id_columns = {
            "doc_id": batch["doc_id"].take(rows),
            "seed": _compute_seed_ids(*source_fields).view(np.int64),
        }
        yield id_columns | dict(zip(_ANCHOR_FIELDS, [start, *source_fields]))


def _iter_positioned_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of documents with their sorted anchors, as an array with one row per field.

    Each anchor's ``start`` becomes a *position*, with the document's row index in the high 32 bits.
    """
    for batch in batches:
        rows, start, *source_fields = _extract_anchors(batch)
        position = rows << 32 | start
        anchors = np.stack([position, *source_fields])[
            :, np.argsort(position, kind="stable")
        ]
        boundaries = np.unique([0, *rows[::_ANCHORS_PER_BATCH], len(batch)])
        for start_row, end_row in pairwise(boundaries):
            chunk_anchors = anchors[
                :, slice(*np.searchsorted(rows, [start_row, end_row]))
            ]
            chunk_anchors[0] -= start_row << 32
            yield batch[start_row:end_row], chunk_anchors


def _iter_noncollinear_pairs(
    anchors: np.ndarray, left_indexes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair the given anchors with those up to ``max_distance`` words later.

    Pairs are skipped if their first occurrences are also in order and in range in a single source.
    """
    position, source, source_start = anchors
    for indexes in _batch_indexes(left_indexes, _ANCHORS_PER_BATCH):
        counts = (
            np.searchsorted(position, position[indexes] + max_distance, "right")
            - indexes
            - 1
        )
        left = np.repeat(indexes, counts)
        right = concat_ranges(indexes + 1, counts)
        source_distance = source_start[right] - source_start[left]
        is_noncollinear = (
            (source[left] != source[right])
            | (source_distance <= 0)
            | (source_distance > max_distance)
        )
        yield left[is_noncollinear], right[is_noncollinear]


def _compute_tile_side_ids(anchors: np.ndarray) -> np.ndarray:
    """Hash the block of first occurrences that each seed belongs to."""
    return _compute_seed_ids(anchors[1], anchors[2] // _TILE_SIZE)


def _build_tile_rows(
    chunk: pa.RecordBatch, anchors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict:
    """Pack anchor pairs into tiles. ``start`` and ``distance`` refer to bit 0, even if it is unset.

    The seeds along a side are also consecutive in the document, so all pairs in a tile span the
    same number of ``gaps`` (words at which no anchor starts).
    """
    position, source, source_start = anchors
    slots = source_start % _TILE_SIZE
    side_ids = _compute_tile_side_ids(anchors)
    is_side_start = slots == 0
    is_side_start[1:] |= (
        (np.diff(position) != 1) | (np.diff(source) != 0) | (np.diff(source_start) != 1)
    )
    side_indexes = np.cumsum(is_side_start)
    origins = position - slots
    keys = side_indexes[left] << 32 | side_indexes[right]
    _, first_indexes, tile_indexes = np.unique(
        keys, return_index=True, return_inverse=True
    )
    pair_masks = np.zeros(len(first_indexes), np.int64)
    np.bitwise_or.at(
        pair_masks, tile_indexes, 1 << (slots[left] * _TILE_SIZE + slots[right])
    )
    left = left[first_indexes]
    right = right[first_indexes]
    return {
        "doc_id": chunk["doc_id"].take(position[left] >> 32),
        "start": origins[left].astype(np.int32),
        "distance": origins[right] - origins[left],
        "tile": (mix_hash(side_ids[left]) + side_ids[right]).view(np.int64),
        "gaps": position[right] - position[left] - (right - left),
        "pairs": pair_masks,
        "share": side_ids[left] % _NUM_PASSES,
    }


def _met_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each document's distinct anchors from both ends of its matched pairs."""
    for batch in batches:
        row, start, source, source_start, *distances, pair_masks = _flatten(
            batch["met"], *_TILE_MATCH_FIELDS
        )
        bits = np.unpackbits(pair_masks.astype("<i8").view(np.uint8), bitorder="little")
        bits = bits.reshape(-1, _TILE_SIZE, _TILE_SIZE)
        endpoints = []
        for is_matched, (offset, source_offset) in (bits.any(2), (0, 0)), (
            bits.any(1),
            distances,
        ):
            tile_indexes, slots = np.nonzero(is_matched)
            doc_pos = (start + offset)[tile_indexes] + slots
            source_pos = (source_start + source_offset)[tile_indexes] + slots
            endpoints.append(
                np.stack([row[tile_indexes], doc_pos, source[tile_indexes], source_pos])
            )
        anchors = np.hstack(endpoints)
        anchors = anchors[:, np.lexsort(anchors[::-1])]
        row, *fields = anchors[:, np.diff(anchors, prepend=-1).any(axis=0)]
        structs = pa.record_batch(fields, names=_ANCHOR_FIELDS).to_struct_array()
        offsets = counts_to_offsets(np.bincount(row, minlength=len(batch)))
        yield {
            "doc_id": batch["doc_id"],
            "anchors": pa.ListArray.from_arrays(offsets, structs),
        }


def _anchor_ranges_within(
    position: np.ndarray, rows: np.ndarray, spans: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range of the anchors whose seeds lie within each ``[start, end]`` span."""
    start, end = spans.flatten().to_numpy().reshape(-1, 2).T + (rows << 32)
    first_index = np.searchsorted(position, start)
    return first_index, np.maximum(
        first_index, np.searchsorted(position, end - width, "right")
    )


def _build_coverage_index(
    chunk: pa.RecordBatch, position: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index which alignments cover each anchor, as sorted ``anchor << 32 | alignment`` and offsets."""
    (rows,), (alignment_ids,) = _flatten(chunk["held"]), _flatten(
        chunk["held"].flatten()
    )
    start, end = _anchor_ranges_within(
        position, rows[alignment_ids], chunk["held"].flatten().flatten(), width
    )
    coverage = np.sort(
        concat_ranges(start, end - start) << 32 | np.repeat(alignment_ids, end - start)
    )
    return coverage, counts_to_offsets(
        np.bincount(coverage >> 32, minlength=len(position))
    )


def _covered_by_same_alignment(
    coverage: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an alignment. Each anchor must have at least one."""
    is_covered = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    cursor = offsets[left]
    while len(pending):
        lookup_keys = coverage[cursor] + ((right[pending] - left[pending]) << 32)
        is_covered[pending] = (
            coverage[np.searchsorted(coverage[:-1], lookup_keys)] == lookup_keys
        )
        still_pending = ~is_covered[pending] & (cursor + 1 < offsets[left[pending] + 1])
        pending = pending[still_pending]
        cursor = cursor[still_pending] + 1
    return is_covered


def _open_pairs(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict]:
    """Yield tiles and seed ids for pairs not covered by detected passages or a single alignment."""
    max_distance = matching.min_words
    width = matching.seed_width
    for chunk, anchors in _iter_positioned_anchors(batches):
        position = anchors[0]
        coverage, offsets = _build_coverage_index(chunk, position, width)
        passage_ranges = _anchor_ranges_within(
            position, *_flatten(chunk["cut"]), chunk["cut"].flatten(), width
        )
        # A seed that was never aligned has too few neighboring seeds to be part of a passage.
        in_passage = build_range_mask(*passage_ranges, len(position))
        is_aligned = np.diff(offsets) > 0
        unresolved = position[is_aligned & ~in_passage]
        lower_bound = np.searchsorted(unresolved, position - max_distance)
        nearby = np.flatnonzero(
            is_aligned
            & (
                lower_bound
                < np.searchsorted(unresolved, position + max_distance, "right")
            )
        )

        anchors = anchors[:, nearby]
        in_passage = in_passage[nearby]
        is_queried = np.zeros(len(nearby), bool)
        for left, right in _iter_noncollinear_pairs(
            anchors, np.arange(len(nearby)), max_distance
        ):
            is_covered = _covered_by_same_alignment(
                coverage, offsets, nearby[left], nearby[right]
            )
            needs_lookup = ~(is_covered | in_passage[left] & in_passage[right])
            left = left[needs_lookup]
            right = right[needs_lookup]
            is_queried[left] = is_queried[right] = True
            yield _build_tile_rows(chunk, anchors, left, right)
        yield {"seed": _compute_seed_ids(*anchors[1:])[is_queried].view(np.int64)}


def _held_pairs(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig, share: int
) -> Iterator[dict]:
    """Yield the index tiles for pass number ``share``, partitioned by their left side id."""
    for chunk, anchors in _iter_positioned_anchors(batches):
        left_indexes = np.flatnonzero(
            _compute_tile_side_ids(anchors) % _NUM_PASSES == share
        )
        for left, right in _iter_noncollinear_pairs(
            anchors, left_indexes, matching.min_words
        ):
            yield _build_tile_rows(chunk, anchors, left, right)


def _is_seen_kmer(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    hasher: SpanHasher,
    matching: MatchConfig,
) -> np.ndarray:
    """Return a mask of the words that start a k-mer already seen in the corpus."""
    is_seen = np.zeros(len(words), bool)
    is_seen[words.windows(matching.seed_width)] = True
    is_seen[_select_seeds(words, hasher, matching)[0]] = False
    rows, starts, *_ = _extract_anchors(chunk)
    is_seen[words.firsts[rows] + starts] = True
    return is_seen


def _sources(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        packed_hashes = pack_arrays(words.hashes().astype(_WORD_DTYPE), words.counts)
        yield {"source_doc_id": chunk["doc_id"], "source_words": packed_hashes}


def _aligned(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict | list[dict]]:
    """Yield each chain's matched ranges, and the passages of chains with enough shared bigrams."""
    min_bigrams = matching.shared_seeds(2)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["words"])
    ):
        texts = unpack_arrays(chunk["words"], _WORD_DTYPE)
        sources = unpack_arrays(chunk["source_words"], _WORD_DTYPE)
        (chain_ids,), match_values = (
            _flatten(chunk["matches"]),
            chunk["matches"].flatten().flatten(),
        )
        matches = match_values.to_numpy().reshape(-1, len(Match._fields))
        matches = extend_matches(texts, sources, chain_ids, matches, matching.margin)
        sizes = np.bincount(chain_ids, minlength=len(chunk))

        starts = chunk["start"].to_numpy()[chain_ids] + matches[:, 0]
        matched_ranges = np.column_stack([starts, starts + matches[:, 2]]).astype(
            np.int32
        )
        matched_ranges = to_list_array(
            matched_ranges.ravel(), np.full(len(matched_ranges), 2)
        )
        yield {"doc_id": chunk["doc_id"], "held": to_list_array(matched_ranges, sizes)}

        candidate_ids = np.flatnonzero(
            shared_bigrams_upper_bound(texts, sources) >= min_bigrams
        )
        rows = chunk.drop_columns("matches").take(candidate_ids).to_pylist()
        offsets = counts_to_offsets(sizes)
        passages = []
        for chain_id, row in zip(candidate_ids, rows):
            chain = list(
                map(
                    Match._make,
                    matches[offsets[chain_id] : offsets[chain_id + 1]].tolist(),
                )
            )
            passages += _extract_chain_passages(row, chain, matching, min_bigrams)
        yield passages


def _extract_chain_passages(
    row: dict, chain: list[Match], matching: MatchConfig, min_bigrams: int
) -> Iterator[dict]:
    """Align a chain and yield its passages, if its excerpts share at least ``min_bigrams`` bigrams."""
    words, source = (
        np.frombuffer(row[name], _WORD_DTYPE).tolist()
        for name in ("words", "source_words")
    )
    if (
        all(match.length <= min_bigrams for match in chain)
        and count_shared_bigrams(words, source) < min_bigrams
    ):
        return
    thresholds = matching.min_words, matching.min_identity, matching.seed_width
    for first, last, identity in align_chain(words, source, chain, *thresholds):
        yield row | {
            "start": row["start"] + first.start,
            "end": row["start"] + last.end,
            "source_start": row["source_start"] + first.source_start,
            "source_end": row["source_start"] + last.source_end,
            "identity": identity,
        }


def _verbatim(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[dict]:
    for batch in batches:
        row, source, start, source_start, length = _merge_anchors(
            batch, matching.min_words
        ).T
        yield {
            "doc_id": batch["doc_id"].to_numpy()[row],
            "start": start,
            "end": start + length,
            "source_doc_id": source,
            "source_start": source_start,
            "source_end": source_start + length,
            "identity": np.ones(len(row)),
        }


def _remove_passage_spans(texts: pa.Array, passages: pa.ListArray) -> dict:
    words = TokenizedTexts(texts)
    rows, starts, ends = _flatten(passages, "start", "end")
    starts = words.firsts[rows] + starts
    ends = words.firsts[rows] + ends
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    stops = np.minimum(next_word_starts, words.offsets[rows + 1])
    byte_spans = zip(rows.tolist(), words.starts[starts].tolist(), stops.tolist())

    results = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    for row, row_spans in groupby(byte_spans, itemgetter(0)):
        segments, cursor = [], words.offsets[row] + 1
        for _, start, stop in row_spans:
            segments.append(words.data[cursor:start])
            cursor = stop
        results[row] = b"".join(
            [*segments, words.data[cursor : words.offsets[row + 1]]]
        )
    removed_word_rows = words.owners[build_range_mask(starts, ends, len(words))]
    return {
        "text": pa.array(results, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "removed_words": np.bincount(removed_word_rows, minlength=len(texts)),
    }
