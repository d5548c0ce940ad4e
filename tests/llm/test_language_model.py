from __future__ import annotations

import random
import string
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopweave.llm import language_model, log_bloom
from shopweave.llm.jobs import language_model_scores
from shopweave.llm.language_model import Smoothing, score_texts, train_language_model
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class ReferenceModel:
    """Reference n-gram model that stores exact counts in a dictionary instead of Bloom filters.

    ``None`` is the boundary token at the start and end of each text.
    """

    def __init__(self, texts, order=3):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(ngram for ngrams in self.grams(text) for ngram in ngrams)
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.mass = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def grams(self, text):
        tokens = (
            None,
            *split_words((text or "").translate(ASCII_LOWERCASE_TABLE)),
            None,
        )
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def rounded(self, ngram):
        level = self.counts[ngram].bit_length()
        return level and (2 ** (level - 1) + 2**level - 1) / 2

    def exact_columns(self, text):
        counts = [self.counts[ngrams[0]] for ngrams in self.grams(text)]
        base_score = sum(log10((count + 0.5) / self.mass) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            self.total,
            pytest.approx(base_score, rel=1e-9),
        )

    def score(self, text, smoothing=Smoothing()):
        log_prob = 0
        for unigram, *higher_order_ngrams in self.grams(text):
            prob = (min(self.rounded(unigram), self.total) + 0.5) / self.mass
            for ngram in higher_order_ngrams:
                if context_count := self.rounded(ngram[:-1]):
                    weight = (
                        smoothing.weight
                        * context_count
                        / (context_count + smoothing.prior)
                    )
                    prob = (
                        weight * self.rounded(ngram) / context_count
                        + (1 - weight) * prob
                    )
            log_prob += log10(prob)
        return log_prob


def exact_columns(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**40, size=40_000, dtype=np.uint64)
    counts = rng.zipf(2, 40_000)
    counts[::2] = 0
    levels = log_bloom.quantise(counts)
    assert levels.tolist() == [int(count).bit_length() for count in counts]
    bits = log_bloom.build_filter(
        keys, levels, log_bloom.filter_size_in_words(int(levels.sum()))
    )
    errors = log_bloom.probe_levels(bits[None], keys).astype(int) - levels
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.022
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize(
    "order, broadcast_bytes", [(3, 1 << 23), (3, 400_000), (4, 8), (1, 9_000)]
)
def test_scores_match_reference_for_broadcast_and_sharded_counts(
    spark, monkeypatch, order, broadcast_bytes
):
    # Use small blocks, shards and tasks, and oversize the Bloom filters to avoid false positives.
    for name, value in {
        "BLOCK_BYTES": 5_000,
        "SHARD_BYTES": 30_000,
        "KEYS_PER_TASK": 500,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    monkeypatch.setattr(log_bloom, "BITS_PER_EVENT", 2_000)
    rng = random.Random(order)
    texts = [
        generate_prose(rng, rng.randrange(200), rng.choice(["north", "east"]))
        for _ in range(80)
    ]
    training_texts = [
        *texts[:60],
        *texts[:5],
        *EDGE_CASE_TEXTS,
        "É é E e",
        generate_prose(rng, 3_000),
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "É E", training_texts[-1]]),
        (None, "a"),
        *[(3, "of")] * 2,
    ]

    corpus = documents(spark, list(enumerate(training_texts)))
    model = train_language_model(corpus, order, broadcast_bytes)
    assert model.frequent.value.size <= broadcast_bytes and model.shape.shards > 1
    assert (model.shape.floor == 1) == (broadcast_bytes == 1 << 23)
    docs = with_conflicting_columns(documents(spark, rows), "score", "block")
    actual = score_texts(
        docs, model, ["doc_id", "text", "score", *CONFLICTING_COLUMNS]
    ).collect()

    reference = ReferenceModel(training_texts, order)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert exact_columns(row) == reference.exact_columns(row.text)
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)
    assert_conflicting_columns_preserved(actual)


def test_word_order_affects_perplexity_but_not_base_score(spark):
    rng = random.Random(5)
    sentences = [generate_prose(rng, 9) for _ in range(50)]
    training_rows = [
        (doc_id, " ".join(rng.choices(sentences, k=20))) for doc_id in range(100)
    ]
    words = " ".join(rng.choices(sentences, k=20)).split()
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(sorted(words)))])
    model = train_language_model(documents(spark, training_rows))
    original, reordered = score_texts(docs, model).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert 20 * original.perplexity < reordered.perplexity


def test_handles_empty_training_and_scoring_input(spark):
    empty_docs = documents(spark, [])
    model = train_language_model(empty_docs)
    assert score_texts(empty_docs, model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 0, 1)
    ]


def test_job_approximates_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )

    actual = language_model_scores(spark, sample).collect()
    assert (
        len(actual) == len(docs)
        and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    assert all(
        exact_columns(row) == reference.exact_columns(texts[row.doc_id])
        for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out]
    total_score = sum(row.score for row in held_out_rows)
    assert total_score == pytest.approx(
        sum(reference.score(texts[doc_id]) for doc_id in held_out_ids), rel=0.005
    )
    assert total_score > sum(row.base_score for row in held_out_rows)
