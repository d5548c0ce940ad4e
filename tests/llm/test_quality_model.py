from __future__ import annotations

import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopweave.llm import attention, quality_model
from shopweave.llm.language import identify_languages
from shopweave.llm.quality_model import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from shopweave.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    counts = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])
    initial_weights = attention.fit(instances[:0], counts[:0], labels[:0], seed=0)
    weights = {
        name: rng.normal(0, 0.4, layer.shape) for name, layer in initial_weights.items()
    }

    def loss(overrides):
        scores = attention.forward_pass(weights | overrides, instances, counts).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in attention.compute_gradients(
        weights, instances, counts, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-3)


def test_forward_pass_matches_per_bag_reference():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(12, 5))
    counts = np.array([4, 1, 7])
    initial_weights = attention.fit(instances[:0], counts[:0], counts[:0], seed=0)
    weights = {
        name: rng.normal(0, 0.6, layer.shape) for name, layer in initial_weights.items()
    }

    def linear(name, inputs):
        return np.append(inputs, 1) @ weights[name]

    def score_bag(bag):
        embeddings = [np.tanh(linear("encoder", instance)) for instance in bag]
        gated = [
            np.tanh(linear("relevance", h)) / (1 + np.exp(-linear("gate", h)))
            for h in embeddings
        ]
        exp_logits = [np.exp(linear("attention", x)[0]) for x in gated]
        return 1 / (
            1
            + np.exp(
                -linear("output", np.average(embeddings, axis=0, weights=exp_logits))[0]
            )
        )

    expected = list(map(score_bag, np.split(instances, [4, 5])))
    assert attention.forward_pass(weights, instances, counts).scores == pytest.approx(
        expected
    )


def test_passage_features_match_reference_implementation():
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
    ]
    char_classes += ["".join(map(chr, range(128, 256))), *string.punctuation]

    def classify_byte(byte):
        return next(
            (i for i, chars in enumerate(char_classes) if chr(byte) in chars),
            len(char_classes),
        )

    def frequencies(values, bins):
        return [values.count(value) / max(len(values), 1) for value in bins]

    def reference_features(words):
        hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes().tolist()
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_indices = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        num_passages = max(-(-len(words) // 64), 1)
        for passage in range(num_passages):
            indices = [
                i
                for i in range(len(words))
                if i * num_passages // len(words) == passage
            ]
            tokens = [words[i].encode() for i in indices]
            yield [
                *frequencies(
                    [classify_byte(byte) for token in tokens for byte in b" " + token],
                    range(len(char_classes) + 1),
                ),
                *frequencies([min(len(token), 16) for token in tokens], range(1, 17)),
                *frequencies([hashes[i] % 64 for i in indices], range(64)),
                (len(tokens) - len(set(tokens))) / max(len(tokens), 1),
                *frequencies(
                    [i > 0 and words[i] == words[i - 1] for i in indices], [True]
                ),
                *frequencies([i in repeated_indices for i in indices], [True]),
                len(tokens) / 64,
            ]

    rng = random.Random(2)
    vocabulary = ["a", "The", "7%", "é漢", "\x01", "x" * 20, "(so),"]
    texts = [rng.choices(vocabulary, k=size) for size in (0, 1, 64, 65, 200)]
    actual, counts = quality_model.extract_passage_features(
        pa.array(map(" ".join, texts))
    )
    assert counts.tolist() == [1, 1, 1, 2, 4]
    assert np.allclose(
        actual**2,
        [row for words in texts for row in reference_features(words)],
        atol=1e-6,
    )


def generate_text_with_spam(rng, num_passages, spam_index):
    """Generate synthetic text with a spam passage at `spam_index`, or no spam if it is None."""
    passages = [generate_prose(rng, 64) for _ in range(num_passages)]
    if spam_index is not None:
        passages[spam_index] = " ".join(
            f"{word.upper()}!!" for word in passages[spam_index].split()
        )
    return "\n".join(passages)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(9)
    rows = [
        (key, generate_text_with_spam(rng, 6, None if key % 3 else rng.randrange(6)))
        for key in range(150)
    ]
    labels = [(key, int(key % 3 > 0)) for key in range(150)]
    rows += [rows[1], (150, None), (151, "unsure"), (None, "no id")]
    labels += [labels[1], (150, 0), (151, None), (None, 1), (999, 1)]
    return with_conflicting_columns(documents(spark, rows)), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_attention_finds_spam_passage_in_unseen_documents(spark, model):
    rng = random.Random(10)
    spam_indices = {key: key % 8 if key % 2 else None for key in range(60)}
    docs = documents(
        spark,
        [
            (key, generate_text_with_spam(rng, 8, index))
            for key, index in spam_indices.items()
        ],
    )
    for row in score_quality(docs, model).collect():
        assert row.predicted == (spam_indices[row.doc_id] is None)
        assert spam_indices[row.doc_id] in (None, row.top_passage)
    kept_rows = drop_low_quality(with_conflicting_columns(docs), model).collect()
    assert sorted(row.doc_id for row in kept_rows) == list(range(0, 60, 2))
    assert_conflicting_columns_preserved(kept_rows)


def test_every_row_gets_a_score(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text_with_spam(random.Random(1), 500, 499)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    result = score_quality(docs, model).orderBy("doc_id").collect()
    assert len(result) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert (result[0].n_passages, result[0].top_passage) == (500, 499)
    assert result[1].score == pytest.approx(result[2].score)
    assert score_quality(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, monkeypatch
):
    monkeypatch.setattr(
        quality_model, "fit", lambda instances, counts, *_: (instances, counts)
    )
    docs, labels = training
    instances, counts = train_quality_model(
        docs, labels, max_documents=20, max_passages=70
    )
    assert 60 < counts.sum() <= 70
    repartitioned_instances, _ = train_quality_model(
        docs.repartition(5), labels, max_documents=20, max_passages=70
    )
    assert np.array_equal(instances, repartitioned_instances)


def test_model_trained_without_labels_rejects_nothing(spark):
    docs = documents(spark, [(1, "text")])
    untrained_model = train_quality_model(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(docs, untrained_model).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_threshold_is_inclusive_and_ties_select_first_passage(spark, model):
    zero_model = {name: np.zeros_like(layer) for name, layer in model.items()}
    docs = documents(spark, [(1, "word " * 192)])
    scored = score_quality(docs, zero_model, threshold=0.5).first()
    assert (scored.score, scored.predicted, scored.n_passages, scored.top_passage) == (
        0.5,
        1,
        3,
        0,
    )
    assert [
        drop_low_quality(docs, zero_model, threshold).count()
        for threshold in (0.5, 0.51)
    ] == [1, 0]


def test_quality_and_language_scores_can_use_separate_output_columns(spark, model):
    docs = with_conflicting_columns(documents(spark, [(1, "a")]), "score")
    scored = score_quality(docs, model, into="quality")
    row = identify_languages(scored, {"north": ["a"]}, into="likeness").first()
    assert (row.score, row.quality) == (
        "mine",
        score_quality(docs, model).first().score,
    )
    assert row.likeness == identify_languages(docs, {"north": ["a"]}).first().score


def test_training_sample_is_not_collected_to_driver(spark):
    rng = random.Random(9)
    texts = [
        generate_prose(rng, 100 * quality_model.PASSAGE_WORDS, lang)
        for lang in ("north", "south")
    ]
    docs = documents(spark, [(key, texts[key % 2]) for key in range(300)])
    labels = spark.createDataFrame(
        [(key, key % 2) for key in range(300)], LABELS_SCHEMA
    )
    features, counts = quality_model.extract_passage_features(pa.array(texts))
    tracemalloc.start()
    try:
        model = train_quality_model(docs, labels)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150 * features.nbytes / 2
    assert attention.forward_pass(model, features, counts).scores == pytest.approx(
        [0, 1], abs=0.05
    )
