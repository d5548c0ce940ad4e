"""Tests for constraint enforcement on INSERT, UPDATE and DELETE. All credentials are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopweave.operators.deletes import delete_rows
from shopweave.operators.inserts import insert_rows
from shopweave.operators.updates import touch_updated_at
from shopweave.plans import integrity, statements
from shopweave.schema import TABLES, ConstraintViolation
from shopweave.sources.store import Store
from shopweave.sources.tables import open_for_update, open_tables
from tests.support.compare import assert_matches_expected, collect_rows
from tests.support.shops import START_TIME, make_command, row, write_shop

NOON = datetime(2026, 2, 3, 12)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return one row per table for order 1, an unpaid one-item cart and a null-brand product."""
    shop = {name: [row(name, 1)] for name in TABLES}
    shop["orders"].append(row("orders", 2, status="CART"))
    shop["order_item"].append(row("order_item", 5, order_id=2))
    shop["product"].append(row("product", 2, brand=None))
    return open_tables(spark, write_shop(tmp_path_factory.mktemp("shop"), shop))


def test_rejected_inserts_release_keys_and_children_can_reference_new_parents(
    spark, tmp_path
):
    def make_category_insert(command_id, names):
        return make_command(
            command_id, "category", "INSERT", payload=[{"name": name} for name in names]
        )

    commands = [
        make_command(
            1,
            "product",
            "INSERT",
            payload=[{"subcategory_id": "1", "name": "p", "price": "1"}],
        ),
        make_command(
            2, "subcategory", "INSERT", payload=[{"category_id": "7", "name": "s"}]
        ),
        make_command(
            3, "subcategory", "INSERT", payload=[{"category_id": "6", "name": "s"}]
        ),
        *(
            make_category_insert(command_id, names)
            for command_id, names in enumerate(["ab", "Bc", "cd", "dé", "ef"], 4)
        ),
    ]
    result_df = statements.load_insert_statements(
        spark, write_shop(tmp_path, {"command_log": commands})
    )
    first_ids = collect_rows(
        result_df.where("row_no = 1").orderBy("command_id").select("id")
    )
    assert [key for key, in first_ids] == [1, None, 1, 1, None, 3, None, 5]


def test_load_is_idempotent_and_stores_no_plaintext_passwords(spark, tmp_path):
    user = {
        "email": "ana@shop.example",
        "password": "clear-text",
        "name": "Ana",
        "last_name": "Río",
    }
    commands = [
        make_command(command_id, "users", "INSERT", payload=[user])
        for command_id in (1, 1, 2)
    ]
    commands.append(
        make_command(3, "users", "INSERT", payload='[{"password": "clear-text')
    )
    source = write_shop(tmp_path / "shop", {"command_log": commands})
    target = str(tmp_path / "target")
    for _ in range(2):
        assert_matches_expected(
            statements.load_insert_statements(spark, source, target),
            source,
            "load_insert_statements",
        )
    store = Store(spark, target)
    assert store.counts(["users", "unusable_commands"]) == {
        "users": 1,
        "unusable_commands": 1,
    }
    assert collect_rows(store["rejected_statements"]) == [(2, "users", "duplicate key")]
    assert "clear-text" not in repr([collect_rows(df) for df in store.values()])


def test_insert_rows_fills_ids_defaults_and_subtotals(spark, tables):
    new_items_df = spark.createDataFrame(
        [(2, 2, "3.5"), (1, 2, "2")], "order_id int, product_id int, unit_price string"
    )
    result_df = insert_rows(tables, "order_item", new_items_df, ["order_id"])
    assert collect_rows(result_df.where("id > 5").orderBy("id")) == [
        (6, 1, 2, 1, Decimal("2.00"), Decimal("2.00")),
        (7, 2, 2, 1, Decimal("3.50"), Decimal("3.50")),
    ]


def test_explicit_null_is_not_defaulted_and_fails_entire_insert(spark, tables):
    categories_df = spark.createDataFrame(
        [("a", True), ("b", None)], "name string, active boolean"
    )
    with pytest.raises(ConstraintViolation, match="active: missing"):
        insert_rows(tables, "category", categories_df, ["name"], NOON)


def test_sets_updated_at_only_on_changed_rows(tables):
    before_df = tables["product"]
    updated_df = touch_updated_at(
        before_df, before_df.withColumn("brand", F.lit(None).cast("string")), NOON
    )
    assert collect_rows(updated_df.orderBy("id").select("updated_at")) == [
        (NOON,),
        (START_TIME,),
    ]


def test_deleting_unpaid_cart_cascades_to_order_items(tables):
    remaining = delete_rows(tables, "orders", tables["orders"].where("status = 'CART'"))
    assert collect_rows(remaining["orders"].select("id")) == [(1,)]
    assert collect_rows(remaining["order_item"].select("id")) == [(1,)]


@pytest.mark.parametrize(
    ("table", "blocker"), [("orders", "payment|shipment|bill"), ("category", "product")]
)
def test_restrict_foreign_key_blocks_direct_and_cascading_deletes(
    tables, table, blocker
):
    with pytest.raises(ConstraintViolation, match=blocker):
        delete_rows(tables, table, tables[table])


def test_batch_delete_creates_no_new_orphan_rows(spark, awkward, tmp_path):
    statements.delete_cascade(spark, awkward, str(tmp_path))
    store, updated_tables = open_for_update(spark, awkward, str(tmp_path))
    orphans = [
        set(collect_rows(integrity.check_foreign_keys(spark, source)))
        for source in (awkward, updated_tables)
    ]
    assert orphans[1] <= orphans[0]
    assert min(store.counts(["removed_rows", "refused_deletes"]).values()) > 0
