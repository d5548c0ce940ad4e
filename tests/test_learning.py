"""Tests that evaluate the models on holdout data against simple baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

import numpy as np
import pytest

from shopweave.plans import learning
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.shops import read_shop, row, write_shop

AFTER_CUTOFFS = datetime(2025, 12, 10)


def get_purchases_by_user(data_dir: str, comparison: str) -> dict[int, set[int]]:
    query = "WITH ${sales} SELECT user_id, list(product_id) FROM sold_lines"
    result = run_sql(
        data_dir, f"{query} WHERE order_date {comparison} '2025-10-01' GROUP BY user_id"
    )
    return {user: set(products) for user, products in result.fetchall()}


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    """Return each user's recommendations, asserting they are complete, unpurchased and ranked."""
    purchases = get_purchases_by_user(data_dir, "<")
    recommendations = defaultdict(list)
    catalog = set().union(*purchases.values())
    for user, *entry in sorted(
        collect_rows(learning.recommend_products(spark, data_dir))
    ):
        recommendations[user].append(entry)
    for user, products in purchases.items():
        ranks, suggested, scores = (
            map(list, zip(*recommendations[user]))
            if recommendations[user]
            else ([], [], [])
        )
        assert ranks == list(range(1, min(10, len(catalog) - len(products)) + 1))
        assert len((set(suggested) & catalog) - products) == len(suggested)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    assert recommendations.keys() == purchases.keys()
    return {
        user: [product for _, product, _ in entries]
        for user, entries in recommendations.items()
    }


def test_recommendations_have_comparable_hits_and_more_coverage_than_best_sellers(
    spark, sample
):
    train_purchases = get_purchases_by_user(sample, "<")
    holdout_purchases = get_purchases_by_user(sample, ">=")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: list(
            islice((product for product in best_sellers if product not in products), 10)
        )
        for user, products in train_purchases.items()
    }

    def count_hits(recommendations):
        return sum(
            len(holdout_purchases.get(user, set()) & set(products))
            for user, products in recommendations.items()
        )

    recommendations = get_validated_recommendations(spark, sample)
    assert count_hits(recommendations) >= 0.6 * count_hits(baseline)
    assert len(set().union(*recommendations.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendations_are_complete_on_edge_case_data(spark, awkward):
    assert get_validated_recommendations(spark, awkward)


def test_recommends_all_remaining_products_when_user_bought_most_of_catalog(
    spark, tmp_path
):
    shop = {
        "orders": [row("orders", i, user_id=i) for i in (1, 2)],
        "order_item": [
            row("order_item", i, order_id=1 if i < 12 else 2, product_id=i)
            for i in range(15)
        ],
    }
    recommendations = get_validated_recommendations(spark, write_shop(tmp_path, shop))
    assert recommendations == {1: [12, 13, 14], 2: list(range(10))}


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    result = learning.predict_cancellation(spark, sample).toPandas()
    num_cancelled = result.cancelled.sum()
    u_statistic = (
        result.probability.rank()[result.cancelled].sum()
        - num_cancelled * (num_cancelled + 1) / 2
    )
    assert u_statistic / (num_cancelled * (len(result) - num_cancelled)) >= 0.68
    assert result.probability.mean() == pytest.approx(result.cancelled.mean(), abs=0.05)
    assert result.probability.between(0, 1).all()


def test_cancellation_risk_has_no_label_leakage(spark, awkward, tmp_path):
    shop = read_shop(awkward)
    opposite_status = {"CANCELLED": "DELIVERED", "DELIVERED": "CANCELLED"}
    holdout_orders = [
        order
        for order in shop["orders"]
        if order["order_date"] >= datetime(2025, 10, 1)
    ]
    for order in holdout_orders:
        order["status"] = opposite_status.get(order["status"], order["status"])
    original_rows = collect_rows(learning.predict_cancellation(spark, awkward))
    assert {order_id for order_id, *_ in original_rows} == {
        order["id"] for order in holdout_orders if order["status"] in opposite_status
    }
    flipped_df = learning.predict_cancellation(spark, write_shop(tmp_path, shop))
    assert_same_rows(
        flipped_df,
        [
            (order_id, not cancelled, risk)
            for order_id, cancelled, risk in original_rows
        ],
    )


def test_delivery_estimates_beat_median_baseline(spark, sample):
    result = learning.predict_delivery_hours(spark, sample).toPandas()
    median, holdout_count = run_sql(
        sample,
        """SELECT median(epoch(delivered_at - shipped_at) / 3600) FILTER (
                      status = 'DELIVERED' AND delivered_at > shipped_at
                      AND delivered_at < '2025-10-01'),
                  count(*) FILTER (shipped_at >= '2025-10-01')
           FROM shop_shipment""",
    ).fetchone()
    assert (
        len(result) == holdout_count and result.predicted_hours.between(1e-9, 1e9).all()
    )
    mae = (result.actual_hours - result.predicted_hours).abs().mean()
    assert mae <= 0.75 * (result.actual_hours - median).abs().mean()


def test_forecast_beats_trailing_four_week_mean(spark, large_sample):
    result = learning.forecast_category_demand(spark, large_sample).toPandas()
    totals = run_sql(
        large_sample,
        """WITH ${sales}
           SELECT category_id,
                  sum(quantity) FILTER (order_date < '2025-12-04') / 28 AS mean,
                  sum(quantity) FILTER (order_date >= '2025-12-04') AS later
           FROM sold_lines
           JOIN shop_product AS product ON product.id = product_id
           JOIN shop_subcategory AS shelf ON shelf.id = subcategory_id
           JOIN shop_category AS section ON section.id = category_id
           WHERE order_date >= '2025-11-06' AND order_date < '2026-01-01'
           GROUP BY category_id""",
    ).df()
    baseline = result.category_id.map(totals.set_index("category_id")["mean"]).fillna(0)
    assert (result.groupby("category_id").sale_date.nunique() == 28).all()
    assert (
        result.actual_units.sum() == totals.later.sum()
        and (result.forecast_units >= 0).all()
    )
    total_abs_error = (result.actual_units - result.forecast_units).abs().sum()
    assert total_abs_error <= 0.9 * (result.actual_units - baseline).abs().sum()


def test_segments_have_low_within_cluster_variance(spark, sample):
    result_df = learning.customer_segments(spark, sample)
    expected_rfm = run_sql(
        sample,
        """WITH ${sales}
           SELECT user_id, (SELECT max(order_date)::DATE FROM sales) - max(order_date)::DATE,
                  count(*), sum(total)
           FROM sales GROUP BY user_id""",
    )
    assert_same_rows(result_df.drop("segment"), expected_rfm.fetchall())
    matrix = np.array(collect_rows(result_df), dtype=float)
    features, segments = np.log1p(matrix[:, 1:4].clip(0)), matrix[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.9


def test_subcategory_suggestions_meet_accuracy_threshold(spark, large_sample):
    result = learning.suggest_subcategory(spark, large_sample).toPandas()
    assert result.suggested_id.notna().all()
    assert (result.suggested_id == result.subcategory_id).mean() >= 0.7


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    shop = {
        "orders": [row("orders", 1, status="DELIVERED", order_date=AFTER_CUTOFFS)],
        "shipment": [row("shipment", 1, shipped_at=AFTER_CUTOFFS, delivered_at=None)],
        "product": [row("product", 1, created_at=AFTER_CUTOFFS, brand=None, size=None)],
    }
    data_dir = write_shop(tmp_path, shop)
    assert collect_rows(learning.predict_cancellation(spark, data_dir)) == [
        (1, False, 0.5)
    ]
    assert collect_rows(learning.predict_delivery_hours(spark, data_dir)) == [
        (1, None, 72.0)
    ]
    assert collect_rows(learning.suggest_subcategory(spark, data_dir)) == [(1, 1, None)]
    assert collect_rows(learning.customer_segments(spark, data_dir)) == [
        (1, 0, 1, 1, 0)
    ]
