"""Tests for connected components and for co-occurrence statistics on wide baskets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shopweave.operators.components import connected_components
from shopweave.operators.cooccurrence import (
    Baskets,
    page_rank,
    count_partners,
    find_top_partners,
)
from shopweave.plans.baskets import frequent_baskets
from tests.support import plain_graphs
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shops import row, write_shop

NUM_PRODUCTS = 45


def make_shop_with_baskets(baskets: list[list[int]]) -> dict:
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    return {
        "product": [row("product", product_id) for product_id in range(NUM_PRODUCTS)],
        "orders": [row("orders", order_id) for order_id in range(len(baskets))],
        "order_item": [
            row("order_item", line_id, order_id=order, product_id=product)
            for line_id, (order, product) in enumerate(lines)
        ],
    }


@pytest.fixture(scope="module")
def mixed() -> dict:
    rng = random.Random(3)
    sizes = [30, 20, 9, 7] + [1, 2, 3, 4] * 8
    return make_shop_with_baskets(
        [rng.sample(range(NUM_PRODUCTS - 3), size) for size in sizes]
    )


@pytest.fixture(scope="module")
def partly_wide(spark, mixed) -> Baskets:
    lines = [(line["order_id"], line["product_id"]) for line in mixed["order_item"]]
    return Baskets.of(
        spark.createDataFrame(lines * 2, "sale bigint, sku bigint"),
        "sale",
        "sku",
        wide=5,
    )


def test_long_chain_and_star_each_form_one_component(spark):
    chain = [(node + step, node) for node in range(100) for step in (0, 1)]
    star = [(node, -1) for node in range(200, 500)]
    members_df = spark.createDataFrame(
        [*chain, *star, (999, -2), (999, -2)], "node bigint, link int"
    )
    components = defaultdict(list)
    for node, component in sorted(collect_rows(connected_components(members_df))):
        components[component].append(node)
    assert list(components.values()) == [list(range(101)), list(range(200, 500))]


@pytest.mark.parametrize("at_least", [1, 3])
def test_top_partners_are_exact_with_wide_baskets(mixed, partly_wide, at_least):
    pair_counts = Counter(
        pair
        for basket in plain_graphs.baskets(mixed)
        for pair in permutations(basket, 2)
    )
    expected, ranks = [], Counter()
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 3 and count >= at_least:
            expected.append((item, partner, count, ranks[item]))
    assert_same_rows(find_top_partners(partly_wide, 3, at_least), expected)


def test_partner_counts_and_page_rank_are_exact_with_wide_baskets(
    spark, mixed, partly_wide
):
    scores_df = page_rank(
        partly_wide, spark.range(NUM_PRODUCTS).toDF("item"), passes=4, damping=0.85
    )
    result_df = scores_df.join(count_partners(partly_wide), "item", "left").fillna(0)
    expected = plain_graphs.product_copurchase_rank(mixed, passes=4)
    assert_same_rows(result_df.select("item", "partners", "score"), expected)


def test_overlapping_wide_baskets_are_counted_exactly_across_blocks(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(600), 300) for _ in range(14)]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    wide_baskets = Baskets.of(
        spark.createDataFrame(lines, "sale bigint, sku bigint"), "sale", "sku", 100
    )
    partners = defaultdict(Counter)
    for basket in baskets:
        for item, partner in permutations(basket, 2):
            partners[item][partner] += 1
    expected_top = [
        (item, *min(counts.items(), key=lambda entry: (-entry[1], entry[0])), 1)
        for item, counts in partners.items()
    ]
    assert_same_rows(find_top_partners(wide_baskets, 1), expected_top)
    assert_same_rows(
        count_partners(wide_baskets),
        [(item, len(counts)) for item, counts in partners.items()],
    )


def test_frequent_itemsets_require_support_of_five_and_include_subsets(spark, tmp_path):
    shop = make_shop_with_baskets(
        [[2, 10, 30, 30]] * 4 + [[5, 6]] * 3 + [list(range(NUM_PRODUCTS))]
    )
    assert_same_rows(
        frequent_baskets(spark, write_shop(tmp_path, shop)),
        [("2,10", 2, 5), ("2,30", 2, 5), ("10,30", 2, 5), ("2,10,30", 3, 5)],
    )
