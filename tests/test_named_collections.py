"""Tests for registering collections in the Spark catalog."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from shopweave.plans.named_collections import serve_collections
from shopweave.sources.catalog import create_database, replace_table
from shopweave.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shops import row


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_restart_syncs_catalog_after_failed_refresh(
    spark, tmp_path, database, monkeypatch
):
    def make_products(*names: str):
        documents = [(f'{{"name":"{name}"}}',) for name in names]
        return {"products": spark.createDataFrame(documents, "document string")}

    def query_product_names():
        return collect_rows(spark.sql(f"SELECT name FROM {database}.products"))

    serve_collections(spark, make_products("old"), database, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "_refresh_names", lambda _: 1 / 0)
        serve_collections(spark, make_products("new"), database, str(tmp_path))
    assert query_product_names() == [("old",)]
    counts_df = serve_collections(spark, make_products(), database, str(tmp_path))
    assert collect_rows(counts_df) == [("products", 0)] and query_product_names() == [
        ("new",)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_failed_load_leaves_catalog_table_unchanged(
    spark, tmp_path, database, file_format
):
    def load(df) -> int:
        return replace_table(
            df, database, "numbers", str(tmp_path), file_format=file_format
        )

    create_database(spark, database, str(tmp_path))
    assert load(spark.range(3)) == 3
    with pytest.raises(PySparkException, match="disk full"):
        load(spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id"))
    previous_df = spark.table(f"{database}.numbers")
    assert load(previous_df.where("id > 0")) == 2
    assert_same_rows(spark.table(f"{database}.numbers"), [(1,), (2,)])
    assert previous_df.count() == 3
