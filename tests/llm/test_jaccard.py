from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from shopweave.llm import jaccard, token_groups
from shopweave.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def compare_all_pairs(rows, threshold_percent, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components, degrees = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            degrees[id_a] += 1
            degrees[id_b] += 1
            low, high = sorted([components[id_a], components[id_b]])
            if low != high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def generate_edge_case_corpus():
    rng = random.Random(3)
    texts = [generate_words(rng, rng.randint(1, 90)) for _ in range(60)]
    original = generate_words(rng, 80)
    boilerplate = generate_words(rng, 30)
    chain_words = generate_words(rng, 400)
    for _ in range(120):
        variant = list(original)
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(variant))
            variant[index : index + 1] = generate_words(rng, rng.randint(0, 2))
        texts.append(variant)
    texts += [boilerplate + generate_words(rng, rng.randint(0, 14)) for _ in range(60)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 12)]
    # Similarity of exactly 0.75, just below 0.75, and different texts with equal shingle sets.
    boundary_words = [f"w{number}" for number in range(45)]
    texts += [
        boundary_words[:34],
        boundary_words[:44],
        boundary_words[12:],
        ["la"] * 9,
        ["LA"] * 30,
        ["É"],
        ["é"],
    ]
    long_doc = generate_words(rng, 30_000)
    texts = [
        *map(" ".join, [*texts, long_doc, long_doc[2000:]]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-500, 1 << 40, 99_991), len(texts)), texts))


@pytest.mark.parametrize(("percent", "width", "members"), [(75, 5, 256), (50, 2, 7)])
def test_join_matches_brute_force_comparison(
    spark, monkeypatch, percent, width, members
):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", members)
    rows = generate_edge_case_corpus()
    docs = documents(spark, rows)
    expected = compare_all_pairs(rows, percent, width)
    assert (
        sorted(map(tuple, jaccard_join(docs, percent / 100, width).collect()))
        == expected
    )
    components = jaccard_join(docs, percent / 100, width, count_links=False)
    assert sorted(map(tuple, components.collect())) == [row[:3] for row in expected]


def test_large_cluster_expands_few_pairs_and_stays_connected(spark, monkeypatch):
    rng = random.Random(22)
    call_counts = []
    expand_pairs = jaccard._opened
    template = generate_words(rng, 200)
    replacements = generate_words(rng, 2)

    def generate_variant(num_edits):
        positions = rng.sample(range(200), num_edits)
        return [
            rng.choice(replacements) if index in positions else word
            for index, word in enumerate(template)
        ]

    def spy_expand_pairs(pairs, groups, threshold):
        call_counts.append((pairs.count(), groups.count()))
        return expand_pairs(pairs, groups, threshold)

    # The last texts form a chain, each connected to the cluster only through the previous one.
    texts = [generate_variant(2) for _ in range(5_000)] + [
        generate_variant(30) for _ in range(5)
    ]
    chain_words = template + generate_words(rng, 100)
    texts += [chain_words[start : start + 200] for start in range(0, 101, 20)]
    monkeypatch.setattr(jaccard, "_opened", spy_expand_pairs)
    deduplicated = drop_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(5_000, 5_005),
    ]
    pair_counts, group_counts = zip(*call_counts)
    assert min(group_counts) >= 20 and sum(pair_counts) < 5 * min(group_counts)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    text = "a b c d e f g h"
    rows = [
        (7, text),
        (7, text),
        (9, text.upper()),
        (4, "a"),
        (4, "z"),
        (5, "z"),
        (6, "a"),
    ]
    rows += [(1, None), (2, None), (None, text), (None, text)]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        (1, None),
        (2, None),
        (4, "z"),
        (6, "a"),
        (7, text),
        (None, text),
        (None, text),
    ]
    assert sorted((row[:2] for row in deduplicated), key=str) == expected
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), 0)


def test_template_copies_with_unique_suffixes_collapse_to_one_matrix_member(
    spark, monkeypatch
):
    rng = random.Random(21)
    similar, bridged, dissimilar = (" ".join(generate_words(rng, 44)) for _ in range(3))
    suffixed_texts = [
        " ".join(
            [
                template,
                *(
                    f"stamp-{template_id}-{copy_id}-{word_index}"
                    for word_index in range(suffix_length)
                ),
            ]
        )
        for template_id, (template, suffix_length) in enumerate(
            [(similar, 2), (bridged, 10), (dissimilar, 10)]
        )
        for copy_id in range(300)
    ]
    rows = list(enumerate([*suffixed_texts, *suffixed_texts[::100], bridged]))
    group_sizes, build_matrix = [], jaccard._matrix

    def spy_build_matrix(groups):
        group_sizes.extend(
            len(group.doc_id) for group in groups.select("doc_id").collect()
        )
        return build_matrix(groups)

    monkeypatch.setattr(jaccard, "_matrix", spy_build_matrix)
    actual = jaccard_join(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == compare_all_pairs(rows, 75, 5)
    assert len({row.component_id for row in actual}) == 2 + 300
    assert sum(group_sizes) == 4
