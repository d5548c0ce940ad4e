from __future__ import annotations

import random
import re
import string
from collections import Counter
from math import log, log2

import numpy as np
import pytest

from shopweave.llm.quality_rules import (
    LanguageBaseline,
    apply_quality_rules,
    jensen_shannon,
    compute_language_norms,
)
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    junk,
    generate_prose,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


@pytest.fixture(scope="module")
def verdicts(spark):
    rng = random.Random(8)
    rows = [
        (key, generate_prose(rng, rng.choice([50, 80, 400]), lang), lang, "clean")
        for key in range(40)
        for lang in LANGUAGES
    ]
    rows += [(key, junk(rng, 150), "north", "junk") for key in range(15)]
    keywords = " ".join(
        word for word in generate_prose(rng, 600).split(" ") if len(word) > 4
    )
    rows += [
        (1, keywords, "north", "junk"),
        rows[0],
        (None, generate_prose(rng, 200), None, "clean"),
    ]
    rows += [
        (2, generate_prose(rng, 40_000), "north", "clean"),
        (3, generate_prose(rng, 90), "rare", "clean"),
    ]
    half_repeated = " ".join(f"w{number}" for number in [*range(15), *range(45)])
    edge_cases = [
        half_repeated,
        f"{half_repeated} w0 w1 w2",
        "a\n\na\n \n \na\r\n\xa0\n\xa0",
        "a a a a",
        "<#|>",
    ]
    edge_cases.append(" ".join(generate_words(rng, 49)))
    rows += [(4, text, "north", "odd") for text in EDGE_CASE_TEXTS + edge_cases]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    result = apply_quality_rules(docs, compute_language_norms(docs)).collect()
    assert len(result) == len(rows)
    return result


def test_base_metrics_match_reference_implementation(verdicts):
    for row in verdicts:
        expected = reference_base_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)
        assert (row.nearest_lang is None) == (row.n_words == 0)
    assert_conflicting_columns_preserved(verdicts)


def test_clean_texts_are_kept_regardless_of_language_label(verdicts):
    clean_rows = [row for row in verdicts if row.source == "clean"]
    assert all(row.kept for row in clean_rows)
    for row in clean_rows:
        assert row.nearest_lang == (row.lang if row.lang in LANGUAGES else "north")


def test_distribution_checks_reject_junk_that_passes_base_rules(verdicts):
    outcomes = {(row.base_failed, row.kept) for row in verdicts if row.source == "junk"}
    assert outcomes == {(False, False)}


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    distances = jensen_shannon(np.array([[8, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_only_base_rules_apply_without_language_baselines(spark):
    baselines = compute_language_norms(documents(spark, []))
    docs = documents(spark, [(1, junk(random.Random(1), 200)), (2, "short")])
    result = apply_quality_rules(docs, baselines).select("doc_id", "kept").collect()
    assert dict(result) == {1: True, 2: False}
    assert apply_quality_rules(documents(spark, []), baselines).collect() == []


def test_results_match_reference_and_ties_select_first_language(spark):
    common_words = dict.fromkeys(LANGUAGES["north"][0], 0.05)
    baseline = LanguageBaseline((0.16, 0.8, 0.02, 0, 0, 0.02, 0, 0), common_words)
    char_classes = [r"\s", "[a-z]", "[A-Z]", "漢", r"\d", "[.!]", "#", r"\+"]

    def is_within_distance(counts, expected_freqs, max_distance):
        pairs = [
            (count / sum(counts), freq) for count, freq in zip(counts, expected_freqs)
        ]
        divergence = (
            sum(p * log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
        )
        return divergence <= max_distance**2 + (len(counts) - 1) / (
            4 * log(2) * sum(counts)
        )

    def should_keep(text):
        tokens = [word.lower().strip(string.punctuation) for word in split_words(text)]
        word_counts = [
            *map(tokens.count, common_words),
            sum(word not in common_words for word in tokens),
        ]
        char_counts = [len(re.findall(pattern, text)) for pattern in char_classes]
        return (
            not reference_base_metrics(text)["base_failed"]
            and is_within_distance(word_counts, [*common_words.values(), 0.7], 0.25)
            and is_within_distance(char_counts, baseline.characters, 0.15)
        )

    # Generate synthetic texts with an increasing fraction of corrupted words.
    rng, corruptions = random.Random(15), [
        str.upper,
        "{}##".format,
        "{}漢7+!".format,
        "{}x".format,
    ]
    texts = [
        " ".join(
            corrupt(w) if rng.random() < step / 30 else w
            for w in generate_prose(rng, size).split()
        )
        for corrupt in corruptions
        for step in range(30)
        for size in (40, 60, 400)
    ]
    result_df = apply_quality_rules(
        documents(spark, list(enumerate(texts))), {"b": baseline, "a": baseline}
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == list(map(should_keep, texts))
    assert {row.kept for row in rows if not row.base_failed} == {True, False}
    assert {row.nearest_lang for row in rows} == {"a"}
