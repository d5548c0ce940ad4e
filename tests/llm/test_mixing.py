from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopweave.llm.jobs import mix_sources
from shopweave.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    mix_documents,
    plan_mix,
    with_repeats,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
    split_words,
)


def allocate_budget(sizes, weights, budget, max_epochs):
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        unit_share = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if unit_share * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: unit_share * weights[source] for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(map(targets.get, capped)),
            uncapped - capped,
        )
    return targets


def test_allocates_word_budget_by_weight_up_to_max_epochs(spark):
    rng = random.Random(4)
    sources = ["Z", "a", "a", "a", "b", "b", "é", "🌿", "ｚ", None]
    rows = [
        (doc_id, "w " * rng.randint(0, 40), None, rng.choice(sources))
        for doc_id in range(600)
    ]
    rows += [
        (1000 + index, text, None, "a") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2000, None, None, "wordless"), (None, "no id", None, "b"), rows[0]]
    docs = documents(spark, rows)
    sizes = compute_document_sizes(docs)
    plan = plan_mix(
        sizes, assign_round_robin_weights(sizes, (5, 2, 1)), [1.5], max_epochs=2
    )
    mixed = mix_documents(
        with_conflicting_columns(docs, "repeats"), plan, 1.5
    ).collect()

    input_counts = Counter()
    sampled_counts = Counter()
    for counter, dataset in ((input_counts, rows), (sampled_counts, mixed)):
        for row in dataset:
            counter[row[3]] += len(split_words(row[1]))
    sorted_sources = [*sorted(filter(None, input_counts)), None]
    targets = allocate_budget(
        input_counts, dict(zip(sorted_sources, (5, 2, 1) * 3)), 1.5, 2
    )
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(targets)
    assert all(
        abs(sampled_counts[source] - target) <= 21 for source, target in targets.items()
    )
    assert max(Counter(row.doc_id for row in mixed if row.doc_id).values()) == 2
    assert_conflicting_columns_preserved(mixed)
    assert {row.repeats for row in mixed} == {"mine"}


def test_sampling_matches_sequential_selection_in_hash_order(spark, tmp_path):
    rng = random.Random(14)
    rows = [
        (doc_id, "w " * rng.randint(0, 30), None, rng.choice("aabcd"))
        for doc_id in range(9_000)
    ]
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    hashes = dict(docs.selectExpr("doc_id", "xxhash64(doc_id, 0L)").collect())
    actual = mix_sources(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows)
    for source in "abcd":
        source_rows = [row for row in actual if row.source == source]
        epochs, remaining = divmod(
            round(source_rows[0].target), source_rows[0].source_size
        )
        for row in sorted(source_rows, key=lambda row: hashes[row.doc_id] % 2**64):
            size = len(split_words(rows[row.doc_id][1]))
            assert row.taken == size * (epochs + (2 * remaining >= size))
            remaining -= size


def test_samples_meet_budgets_exactly_and_are_nested_with_skewed_sources(spark):
    source = F.when(F.col("id") % 10 == 0, "rare").when(
        F.col("id") % 10 == 1, "unwanted"
    )
    sizes = spark.range(100_000).select(
        F.col("id").alias("doc_id"),
        source.otherwise("hot").alias("source"),
        F.lit(1).alias("size"),
    )
    plan = plan_mix(sizes, {"hot": 3, "rare": 1, "absent": 9}, [0.1, 0.3, 5])
    small_sample, large_sample, full_sample = (
        with_repeats(sizes, plan, budget).where("repeats = 1")
        for budget in (0.1, 0.3, 5)
    )
    assert dict(small_sample.groupBy("source").count().collect()) == {
        "hot": 7500,
        "rare": 2500,
    }
    assert dict(large_sample.groupBy("source").count().collect()) == {
        "hot": 22_500,
        "rare": 7500,
    }
    assert full_sample.count() == 90_000
    assert small_sample.join(large_sample, "doc_id", "left_anti").isEmpty()


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    sizes = compute_document_sizes(docs)
    assert (
        mix_documents(
            docs, plan_mix(sizes, assign_round_robin_weights(sizes, [1]))
        ).collect()
        == []
    )
