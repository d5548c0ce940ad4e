from __future__ import annotations

import random
from collections import Counter

import pytest
import regex

from shopweave.llm.language import identify_languages, learn_profiles
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def profile(texts, size=300):
    counts = Counter()
    for text in texts:
        for word in regex.findall(r"[\p{L}\p{M}]+", text):
            padded = f" {''.join(letter.lower()[0] for letter in word)} "
            counts.update(
                padded[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_nearest_language(text, profiles):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    text_profile, distances = profile([text]), {}
    for lang, ngrams in sorted(profiles.items()):
        ranks = {ngram: rank for rank, ngram in enumerate(ngrams)}
        distances[lang] = sum(
            abs(ranks[ngram] - rank) if ngram in ranks else 300
            for rank, ngram in enumerate(text_profile)
        )
    nearest_lang = min(distances, key=distances.get)
    return nearest_lang, pytest.approx(
        1 - distances[nearest_lang] / (300 * len(text_profile))
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    rows = [
        (doc_id, generate_prose(rng, 80, lang), lang)
        for doc_id in range(15)
        for lang in LANGUAGES
    ]
    return [
        *rows,
        rows[0],
        (90, None, "north"),
        (91, "unlabelled", None),
        (92, "123", "digits"),
    ]


@pytest.fixture(scope="module")
def profiles(spark, training):
    return learn_profiles(with_conflicting_columns(documents(spark, training)))


def test_profiles_aggregate_all_texts_per_language(training, profiles):
    assert profiles == {
        lang: profile(text for _, text, label in training if text and label == lang)
        for lang in LANGUAGES
    }


def test_predicts_nearest_language_for_unseen_texts(spark, profiles):
    rng = random.Random(7)
    rows = [
        (doc_id, generate_prose(rng, 12, lang), lang)
        for doc_id in range(20)
        for lang in LANGUAGES
    ]
    rows.append(
        (
            50,
            f"{generate_prose(rng, 2000, 'north')} {generate_prose(rng, 30_000, 'east')}",
            "east",
        )
    )
    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    rows += [
        rows[0],
        *(
            (None, text, None)
            for text in [*EDGE_CASE_TEXTS, "12 + 3", "\u0301", cjk_text]
        ),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    actual = identify_languages(docs, profiles).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.lang_pred, row.score) == find_nearest_language(row.text, profiles)
        assert row.lang in (None, row.lang_pred)
    assert_conflicting_columns_preserved(actual)


def test_language_is_undetermined_without_training_data(spark, profiles):
    empty_profiles = learn_profiles(documents(spark, []))
    assert identify_languages(documents(spark, [(1, "text")]), empty_profiles).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_rejects_training_data_exceeding_max_languages(spark, training):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(documents(spark, training), max_languages=2)
