"""Tests for report sort order, parameters and publishing."""

from __future__ import annotations

from itertools import groupby

import pytest

from shopweave.plans import reports
from shopweave.sources.store import Store
from tests.support.compare import (
    assert_matches_expected,
    assert_same_rows,
    collect_rows,
)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (reports.category_inventory, "disponibilidad", True),
        (reports.low_stock, "stock", False),
        (reports.brand_revenue, "total_ventas_cop", True),
    ],
)
def test_rankings_are_sorted(spark, sample, report, column, descending):
    values = [row[column] for row in report(spark, sample).collect()]
    assert len(set(values)) > 10 and values == sorted(values, reverse=descending)


def test_staff_directory_is_sorted_by_declared_role_order(spark, sample):
    directory_df = reports.staff_directory(
        spark, sample, roles=["CLIENT", "MANAGER", "ADMIN"]
    )
    role_groups = groupby(row.role for row in directory_df.collect())
    assert [role for role, _ in role_groups] == ["ADMIN", "MANAGER", "CLIENT"]


def test_category_filter_ignores_case_accents_and_trailing_spaces(spark, sample):
    expected = collect_rows(reports.category_inventory(spark, sample, "electronica"))
    assert expected
    assert_same_rows(
        reports.category_inventory(spark, sample, "ELECTRÓNICA  "), expected
    )
    assert reports.category_inventory(spark, sample, " electronica").isEmpty()


def test_low_stock_accepts_dataframes_and_uses_exclusive_threshold(spark):
    products_df = spark.createDataFrame(
        [("a", None, 9), ("b", "x", 10)], "name string, brand string, stock int"
    )
    assert collect_rows(
        reports.low_stock(spark, {"product": products_df}, threshold=10)
    ) == [("a", None, 9)]


def test_rerun_overwrites_all_ten_published_reports(spark, awkward, tmp_path):
    reports.run_all_reports(
        spark, awkward, str(tmp_path), category="none", threshold=0, order_id=2
    )
    summary_df = reports.run_all_reports(spark, awkward, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert len(store) == 10 and dict(collect_rows(summary_df)) == store.counts(store)
    for name, report_df in store.items():
        assert_matches_expected(report_df, awkward, name)


def test_ad_hoc_sql_uses_collation_and_exposes_subtotals(spark, sample):
    def run_query(sql):
        return collect_rows(reports.query_tables(spark, sample, sql))

    assert run_query("SELECT name FROM category WHERE name = 'electronica '") == [
        ("ELECTRÓNICA",)
    ]
    city_counts = run_query(
        "SELECT count(*) FROM address WHERE is_default GROUP BY city"
    )
    assert_same_rows(
        reports.customers_by_city(spark, sample).select("total_clientes"), city_counts
    )
    subtotals = run_query("SELECT subtotal FROM order_item WHERE order_id = 1")
    assert_same_rows(
        reports.order_detail(spark, sample).select("total_item"), subtotals
    )
