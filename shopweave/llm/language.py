"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character 1-, 2- and 3-grams of the lowercased words. Words are
runs of Unicode letters and marks, padded with a space on each side. Frequency ties are broken by
code point. Each text is assigned the language with the smallest out-of-place distance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import add_computed_columns, map_batches
from shopweave.llm.words import iter_chunks, decode_texts, concat_ranges
from shopweave.operators.frames import top_per_key

UNDETERMINED = "und"

# An n-gram is packed into a long as three 21-bit code points, zero-padded for shorter n-grams.
_NGRAM_BIT_SHIFTS = (42, 21, 0)

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

LanguageProfiles = Mapping[str, Sequence[str]]


def learn_profiles(
    docs: DataFrame, size: int = 300, max_languages: int = 1000
) -> LanguageProfiles:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted over all of its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` for more than ``max_languages`` languages, which suggests bad input.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = map_batches(labelled, _count_by_language, _NGRAM_COUNTS_SCHEMA)
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_key(totals, ["lang"], [F.desc("count"), "gram"], size, "rank")
    grams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = ranked.groupBy("lang").agg(grams).orderBy("lang").take(max_languages + 1)
    if len(profiles) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    return {lang: list(map(_decode_ngram, grams)) for lang, grams in profiles}


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, into: str = "score"
) -> DataFrame:
    """Add ``lang_pred`` and a score column named ``into``, based on each row's full ``text``.

    The score is 1 minus the out-of-place distance divided by its maximum possible value. Ties are
    broken by language name. Null texts and texts with no letters get ``und`` with score 0, as do
    all texts when ``profiles`` is empty. Rows are scored independently, so duplicates are
    preserved and empty input returns an empty result.
    """
    names = sorted(profiles)
    size = max(map(len, profiles.values()), default=1)
    entries = [
        (_encode_ngram(gram), language_id, rank)
        for language_id, name in enumerate(names)
        for rank, gram in enumerate(profiles[name])
    ]
    table = np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
    predict = partial(_predict, names, table, size)
    return add_computed_columns(
        docs, predict, _PREDICTIONS_SCHEMA, F.col("text"), score=into
    )


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(character) << shift for character, shift in zip(gram, _NGRAM_BIT_SHIFTS)
    )


def _decode_ngram(gram: int) -> str:
    return "".join(chr(gram >> shift & 0x1FFFFF) for shift in _NGRAM_BIT_SHIFTS).rstrip(
        "\0"
    )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(group, gram, count)`` arrays for texts with letters, sorted by group and gram."""
    padded = [
        f" {text} " if any(map(str.isalpha, text)) else " "
        for text in decode_texts(texts)
    ]
    code_points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), "<u4")

    # Dictionary-encode the few characters that occur so the keys are compact and fast to sort.
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(character.lower()[0] if unicodedata.category(character)[0] in "LM" else " ")
        for character in map(chr, distinct_code_points)
    ]
    alphabet, codes = np.unique([0, *normalized], return_inverse=True)
    base, space_code = len(alphabet), 1
    key_type = np.uint32 if len(texts) * base**3 < 1 << 32 else np.uint64
    lookup = np.zeros(distinct_code_points[-1] + 1, key_type)
    lookup[distinct_code_points] = codes[1:]
    symbols = lookup[code_points]

    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    unigrams = (
        np.repeat(group_ids.astype(key_type), list(map(len, padded))) * base + first
    ) * base**2
    bigrams = unigrams + second * base
    first_in_word = first != space_code
    second_in_word = second != space_code
    keys = np.concatenate(
        [
            unigrams[first_in_word],
            bigrams[first_in_word | second_in_word],
            (bigrams + third)[second_in_word],
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    grams = sum(
        alphabet[keys // base ** (shift // 21) % base] << shift
        for shift in _NGRAM_BIT_SHIFTS
    )
    return (keys // base**3).astype(np.int64), grams, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_chunks(batches):
        languages = chunk["lang"].dictionary_encode()
        language_ids, grams, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy()
        )
        yield {
            "lang": languages.dictionary.take(language_ids),
            "gram": grams,
            "count": counts,
        }


def _predict(names: list[str], table: np.ndarray, size: int, texts: pa.Array) -> dict:
    if not names:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
    distinct_counts = np.bincount(rows, minlength=len(texts))
    ranks = np.empty_like(rows)
    ranks[np.argsort((rows << 32) - counts, kind="stable")] = concat_ranges(
        0, distinct_counts
    )
    rows, grams, ranks = (values[ranks < size] for values in (rows, grams, ranks))

    # An n-gram missing from a profile gets the maximum penalty, ``size``, so only score matches.
    profile_grams, language_ids, profile_ranks = table
    match_starts = np.searchsorted(profile_grams, grams)
    match_counts = np.searchsorted(profile_grams, grams, side="right") - match_starts
    match_indices = concat_ranges(match_starts, match_counts)
    match_scores = size - np.abs(
        np.repeat(ranks, match_counts) - profile_ranks[match_indices]
    )
    flat_indices = (
        np.repeat(rows, match_counts) * len(names) + language_ids[match_indices]
    )
    similarity = np.bincount(
        flat_indices, match_scores, len(texts) * len(names)
    ).reshape(-1, len(names))
    predicted_ids = np.where(distinct_counts > 0, similarity.argmax(axis=1), len(names))
    return {
        "lang_pred": pa.array([*names, UNDETERMINED]).take(predicted_ids),
        "score": similarity.max(axis=1) / (size * np.clip(distinct_counts, 1, size)),
    }
