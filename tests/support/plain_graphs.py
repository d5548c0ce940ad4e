"""Brute-force Python reference implementations of the market basket and account linking jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations

from shopweave.schema import TABLES
from tests.support.plain_values import compact, loose, stringify_row


def get_sales_by_id(shop) -> dict[int, dict]:
    return {
        row["id"]: row
        for row in shop["orders"]
        if row["status"] not in ("CART", "CANCELLED")
    }


def baskets(shop) -> list[set[int]]:
    sales = get_sales_by_id(shop)
    products_by_order = defaultdict(set)
    for item in shop["order_item"]:
        if item["order_id"] in sales:
            products_by_order[item["order_id"]].add(item["product_id"])
    return list(products_by_order.values())


def frequent_baskets(shop):
    all_baskets = baskets(shop)

    def extend_itemset(itemset, supporting_baskets):
        baskets_by_candidate = defaultdict(list)
        for basket in supporting_baskets:
            for product in basket:
                if not itemset or product > itemset[-1]:
                    baskets_by_candidate[product].append(basket)
        for product, matching_baskets in baskets_by_candidate.items():
            if len(matching_baskets) >= 5 and len(matching_baskets) * 2_000 >= len(
                all_baskets
            ):
                if itemset:
                    yield ",".join(map(str, [*itemset, product])), len(
                        itemset
                    ) + 1, len(matching_baskets)
                yield from extend_itemset([*itemset, product], matching_baskets)

    return extend_itemset([], all_baskets)


def product_copurchase_rank(shop, passes=20):
    weights = {row["id"]: Counter() for row in shop["product"]}
    for basket in baskets(shop):
        for product, neighbor in permutations(basket & weights.keys(), 2):
            weights[product][neighbor] += 1
    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(passes):
        dangling_mass = sum(
            scores[product] for product, edges in weights.items() if not edges
        )
        contributions = {product: dangling_mass / len(weights) for product in weights}
        for product, edges in weights.items():
            total_weight = edges.total()
            for neighbor, weight in edges.items():
                contributions[neighbor] += scores[product] * weight / total_weight
        scores = {
            product: 0.15 / len(weights) + 0.85 * contribution
            for product, contribution in contributions.items()
        }
    return [
        (product, len(weights[product]), score) for product, score in scores.items()
    ]


def linked_accounts(shop):
    components = {row["id"]: {row["id"]} for row in shop["users"]}
    links = [(row["id"], loose(row["email"])) for row in shop["users"]] + [
        (
            row["user_id"],
            (loose(row["street"]), loose(row["number"]), loose(row["city"])),
        )
        for row in shop["address"]
        if row["user_id"] in components
    ]
    first_user_by_key = {}
    for user_id, match_key in links:
        merged = (
            components[user_id]
            | components[first_user_by_key.setdefault(match_key, user_id)]
        )
        components.update(dict.fromkeys(merged, merged))
    return [
        (user_id, min(component), len(component))
        for user_id, component in components.items()
    ]


def merge_duplicate_rows(shop):
    canonical_ids = {}
    for name in (
        "users",
        "address",
        "category",
        "subcategory",
        "product",
        "orders",
        "order_item",
    ):
        table, first_id_by_key = TABLES[name], {}
        for original in sorted(shop[name], key=lambda row: row["id"]):
            row = dict(original)
            for foreign_key in table.foreign_keys:
                row[foreign_key.name] = canonical_ids.get(
                    (foreign_key.parent, row[foreign_key.name]), row[foreign_key.name]
                )
            if row != original and "updated_at" in row:
                row["updated_at"] = datetime(2026, 1, 1)
            unique_key = tuple(loose(row[column]) for column in table.unique or ["id"])
            canonical_id = canonical_ids[name, row["id"]] = first_id_by_key.setdefault(
                unique_key, row["id"]
            )
            if canonical_id != row["id"]:
                yield name, row["id"], canonical_id, "merged", None
            else:
                action = "kept" if row == original else "repointed"
                yield name, canonical_id, canonical_id, action, compact(
                    stringify_row(row)
                )
