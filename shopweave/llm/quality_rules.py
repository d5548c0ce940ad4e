"""Text quality rules based on simple counts and on the distance from per-language baselines.

Each text is described by two histograms: its character classes, and its usage of the language's
most common words, with one extra bin for all other words. Each histogram is compared with the
language baseline using the Jensen-Shannon distance, which ranges from 0 to 1.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import add_computed_columns, map_batches
from shopweave.llm.words import TokenizedTexts, iter_chunks, decode_texts
from shopweave.operators.frames import top_per_key
from shopweave.sources.scratch import workspace

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = tuple(
    "space lower upper uncased digit punctuation symbol other".split()
)
_UNICODE_CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
}
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_COUNT_CHUNK_BYTES = 4 << 20

_CLASS_SHARES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "n_words": pa.int64(),
        **dict.fromkeys(CHARACTER_CLASSES, pa.int64()),
    }
)
_WORD_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "word": pa.string(), "count": pa.int64()}
)
_VERDICTS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "nearest_lang": pa.string(),
        "char_distance": pa.float64(),
        "word_distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageBaseline:
    """Relative frequencies of the character classes and the most common words in a language."""

    characters: tuple[float, ...]
    words: Mapping[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must satisfy to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    max_word_distance: float = 0.25


def compute_language_norms(
    docs: DataFrame,
    num_common_words: int = 24,
    min_words: int = 500,
    max_languages: int = 1000,
) -> dict[str, LanguageBaseline]:
    """Compute the baseline character and word distributions for each ``lang``.

    Each character class uses its median per-text frequency, so low-quality texts in the corpus do
    not skew the baseline. Words are lowercased and stripped of surrounding punctuation; frequency
    ties are broken by code point. Languages with fewer than ``min_words`` words get no baseline.
    Rows with a null ``lang`` or text are ignored, and duplicate rows are all counted. More than
    ``max_languages`` languages suggests bad input and raises ``ValueError``.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    char_stats_df = (
        map_batches(labelled_df, _character_shares, _CLASS_SHARES_SCHEMA)
        .groupBy("lang")
        .agg(
            F.array(*map(F.median, CHARACTER_CLASSES)).alias("medians"),
            F.sum("n_words").alias("total"),
        )
        .where(F.col("total") >= min_words)
    )
    partial_counts_df = map_batches(labelled_df, _word_counts, _WORD_COUNTS_SCHEMA)
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    top_words_df = (
        top_per_key(
            word_counts_df,
            ["lang"],
            [F.desc("count"), "word"],
            num_common_words,
            "rank",
        )
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("common"))
    )
    with workspace(docs.sparkSession):
        rows = (
            char_stats_df.join(top_words_df, "lang")
            .orderBy("lang")
            .take(max_languages + 1)
        )
    if len(rows) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    return {
        lang: LanguageBaseline(
            tuple(median / (sum(medians) or 1) for median in medians),
            {word: count / total for word, count in top_words},
        )
        for lang, medians, total, top_words in rows
    }


def apply_quality_rules(
    docs: DataFrame,
    norms: Mapping[str, LanguageBaseline],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each row's full ``text`` and flag whether to keep it.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in a trigram that
    occurs at least twice), ``base_failed`` (too short or too repetitive), ``kept``,
    ``nearest_lang``, and the ``char_distance`` and ``word_distance`` from that language. The
    nearest language has the lowest distance relative to the thresholds, with ties broken by name,
    so a wrong or null ``lang`` never causes a rejection. Thresholds are widened to allow for
    sampling noise, which is larger in short texts.

    Null text is treated as empty: its counts are 0, it fails, and its language and distances are
    null. If ``norms`` is empty, only the base rules apply. Rows are processed independently, so
    duplicates are preserved and empty input produces empty output.
    """
    return add_computed_columns(
        docs,
        partial(_compute_quality_metrics, dict(norms), limits),
        _VERDICTS_SCHEMA,
        F.col("text"),
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of ``counts`` to ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _classify_character(character: str) -> str:
    if character in string.whitespace:
        return "space"
    if character in SYMBOLS:
        return "symbol"
    category = unicodedata.category(character)
    return _UNICODE_CATEGORY_CLASSES.get(category) or _UNICODE_CATEGORY_CLASSES.get(
        category[0], "other"
    )


def _build_histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _character_histograms(texts: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    class_lookup = np.bincount(code_points)
    distinct_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_points] = [
        CHARACTER_CLASSES.index(_classify_character(chr(point)))
        for point in distinct_points
    ]
    rows = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    return _build_histograms(
        rows, class_lookup[code_points], len(texts), len(CHARACTER_CLASSES)
    )


def _build_vocabulary(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized form of each distinct word, and each occurrence's index into them."""
    encoded = words.spellings().dictionary_encode()
    vocabulary = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary.cast(pa.string())), _EDGE_PUNCTUATION
    )
    return vocabulary, encoded.indices.to_numpy()


def _character_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield class frequencies as integer thousandths, so an exact median uses bounded memory."""
    for chunk in iter_chunks(batches):
        counts = _character_histograms(decode_texts(chunk["text"]))
        per_mille = np.rint(1000 * counts.T / np.maximum(counts.sum(axis=1), 1)).astype(
            np.int64
        )
        n_words = TokenizedTexts(chunk["text"]).counts
        columns = dict(
            zip(CHARACTER_CLASSES, per_mille), lang=chunk["lang"], n_words=n_words
        )
        yield {
            name: pa.array(values).filter(n_words > 0)
            for name, values in columns.items()
        }


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], _COUNT_CHUNK_BYTES
            ):
                vocabulary, word_ids = _build_vocabulary(
                    TokenizedTexts(pa.array(decode_texts(chunk["text"]), pa.string()))
                )
                non_empty = pc.not_equal(vocabulary, "")
                words = vocabulary.filter(non_empty)
                counts = pa.array(np.bincount(word_ids)).filter(non_empty)
                yield {
                    "lang": pa.repeat(lang, len(words)),
                    "word": words,
                    "count": counts,
                }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(string.whitespace)]
    return len(lines) - len(set(lines))


def _normalize_distance(
    distance: np.ndarray, threshold: float, counts: np.ndarray
) -> np.ndarray:
    """Divide a distance by its threshold, widened by twice the expected sampling noise."""
    sampling_noise = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(counts.sum(axis=1), 1)
    )
    return distance / np.sqrt(threshold**2 + 2 * sampling_noise)


def _compute_quality_metrics(
    norms: dict[str, LanguageBaseline], limits: QualityThresholds, column: pa.Array
) -> dict:
    texts = decode_texts(column)
    words = TokenizedTexts(pa.array(texts, pa.string()))
    char_histograms = _character_histograms(texts)
    repeated_word_rows = words.owners[words.in_repeated_window(words.hashes(), 3)]
    n_repeat_words = np.bincount(repeated_word_rows, minlength=len(texts))
    is_repetitive = 100 * n_repeat_words > limits.max_repeat_percent * words.counts
    base_failed = (words.counts < limits.min_words) | is_repetitive

    vocabulary, word_ids = _build_vocabulary(words)
    nearest_lang = np.full(len(texts), None)
    best_score, char_distance, word_distance = np.full((3, len(texts)), np.inf)
    for lang, baseline in sorted(norms.items()):
        common_word_indices = pc.index_in(
            vocabulary, pa.array(list(baseline.words), pa.string())
        )
        bins = common_word_indices.fill_null(len(baseline.words)).to_numpy()[word_ids]
        word_histograms = _build_histograms(
            words.owners, bins, len(texts), len(baseline.words) + 1
        )
        expected_freqs = [
            *baseline.words.values(),
            max(0.0, 1 - sum(baseline.words.values())),
        ]
        lang_word_distance = jensen_shannon(word_histograms, np.array(expected_freqs))
        lang_char_distance = jensen_shannon(
            char_histograms, np.array(baseline.characters)
        )
        score = np.maximum(
            _normalize_distance(
                lang_word_distance, limits.max_word_distance, word_histograms
            ),
            _normalize_distance(
                lang_char_distance, limits.max_char_distance, char_histograms
            ),
        )
        is_closer = (score < best_score) & (words.counts > 0)
        nearest_lang[is_closer], best_score[is_closer] = lang, score[is_closer]
        char_distance[is_closer], word_distance[is_closer] = (
            lang_char_distance[is_closer],
            lang_word_distance[is_closer],
        )

    is_unscored = np.isinf(best_score)
    return {
        "n_words": words.counts,
        "word_chars": char_histograms.sum(axis=1)
        - char_histograms[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": char_histograms[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (is_unscored | (best_score <= 1)),
        "nearest_lang": nearest_lang,
        "char_distance": pa.array(char_distance, mask=is_unscored),
        "word_distance": pa.array(word_distance, mask=is_unscored),
    }
