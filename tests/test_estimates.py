"""Tests that sketches and samples stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from shopweave.plans import estimates, profiling
from shopweave.schema import FOREIGN_KEYS, TABLES
from shopweave.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.shops import read_shop


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_buyers_per_brand(spark, folder):
    exact = run_sql(
        folder,
        """WITH ${sales},
           counted AS (
               SELECT min(brand) OVER (PARTITION BY lower(strip_accents(rtrim(brand)))) AS label,
                      date_trunc('month', order_date)::DATE AS month, user_id
               FROM sold_lines JOIN shop_product AS product ON product.id = product_id)
           SELECT label, month, count(*), count(DISTINCT user_id)
           FROM counted GROUP BY GROUPING SETS ((label, month), (label))""",
    ).fetchall()
    result_df = estimates.approx_buyers_per_brand(spark, folder)
    approx = {row[:3]: row[3] for row in collect_rows(result_df)}
    assert approx.keys() == {row[:3] for row in exact}
    assert all(abs(approx[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact)


def test_order_value_quantiles(spark, folder):
    exact = run_sql(
        folder,
        """WITH ${sales}
           SELECT min(city), list(total ORDER BY total)
           FROM sales JOIN shop_address AS place ON place.id = address_id
           GROUP BY lower(strip_accents(rtrim(city)))""",
    )
    totals = dict(exact.fetchall())
    approx = collect_rows(estimates.approx_order_value_quantiles(spark, folder))
    assert {city: count for city, count, *_ in approx} == {
        city: len(city_totals) for city, city_totals in totals.items()
    }
    for city, count, *values in approx:
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            min_rank = bisect_left(totals[city], value) + 1
            max_rank = bisect_right(totals[city], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_best_sellers(spark, folder):
    exact = dict(
        run_sql(
            folder, "SELECT product_id, count(*) FROM shop_order_item GROUP BY 1"
        ).fetchall()
    )
    line_count = sum(exact.values())
    approx = collect_rows(estimates.approx_best_sellers(spark, folder))
    assert {
        product_id for product_id, count in exact.items() if count >= 0.005 * line_count
    } <= {product_id for product_id, *_ in approx}
    for product_id, estimate, total in approx:
        assert total == line_count and exact[product_id] >= 0.004 * line_count
        assert abs(estimate - exact[product_id]) <= 0.001 * line_count


def test_column_profile(spark, folder):
    shop = read_shop(folder)
    profile = collect_rows(profiling.approx_column_profile(spark, folder))
    assert len(profile) == sum(len(table.fields) for table in TABLES.values())
    for table, column, count, null_count, estimate in profile:
        values = [row[column] for row in shop[table]]
        distinct_count = len(set(values) - {None})
        assert (count, null_count) == (len(values), values.count(None))
        assert abs(estimate - distinct_count) <= max(2, 0.1 * distinct_count)


@pytest.mark.parametrize(("shop_name", "share"), [("sample", 0.1), ("awkward", 0.4)])
def test_sample_contains_rows_of_sampled_users_and_referenced_rows(
    spark, request, tmp_path, shop_name, share
):
    folder = request.getfixturevalue(shop_name)
    shop = read_shop(folder)
    result_df = profiling.sample_customers_with_rows(
        spark, folder, str(tmp_path), share
    )
    sampled_ids = {
        row_id for _, row_id, is_sampled in collect_rows(result_df) if is_sampled
    }
    assert abs(len(sampled_ids) - share * len(shop["users"])) <= 1.5 * math.sqrt(
        len(shop["users"])
    )

    expected_ids = {name: set() for name in TABLES} | {"users": set(sampled_ids)}
    for child, fk in FOREIGN_KEYS:
        if fk.name in ("user_id", "order_id"):
            expected_ids[child] = {
                row["id"]
                for row in shop[child]
                if row[fk.name] in expected_ids[fk.parent]
            }
    for child, fk in FOREIGN_KEYS * len(TABLES):
        expected_ids[fk.parent] |= {
            row[fk.name] for row in shop[child] if row["id"] in expected_ids[child]
        }
    expected_rows = {
        name: [row for row in shop[name] if row["id"] in expected_ids[name]]
        for name in TABLES
    }

    expected_keys = [
        (name, row["id"]) for name, rows in expected_rows.items() for row in rows
    ]
    assert_same_rows(
        result_df,
        [
            (name, row_id, name == "users" and row_id in sampled_ids)
            for name, row_id in expected_keys
        ],
    )
    for name, table in Store(spark, str(tmp_path)).items():
        assert_same_rows(table, [tuple(row.values()) for row in expected_rows[name]])
