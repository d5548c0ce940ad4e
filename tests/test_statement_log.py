"""Tests for replaying dependent statements within and across runs. All passwords are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

from shopweave.plans.reports import brand_revenue
from shopweave.plans.statement_log import (
    replay_statement_log,
    sync_collections_from_statements,
)
from shopweave.schema import TABLES
from shopweave.sources.store import Store
from tests.support.compare import (
    assert_matches_expected,
    assert_same_rows,
    collect_rows,
)
from tests.support.shops import make_command, append_table_file, row, write_shop

ONE_ROW_PER_TABLE = {name: [row(name, 1)] for name in TABLES}


def user(user_id: int, email: str) -> dict:
    return {
        "id": str(user_id),
        "email": email,
        "password": "made-up",
        "name": "n",
        "last_name": "l",
    }


def test_key_constraints_are_checked_against_state_after_earlier_statements(
    spark, tmp_path
):
    restrict_reason = "restricted by a foreign key"
    statements = [
        ("users", "INSERT", None, [user(2, "ÉMAIL 1 ")], "duplicate key"),
        ("address", "UPDATE", {"id": "1"}, {"user_id": "2"}, "dangling foreign key"),
        (
            "users",
            "UPDATE",
            {"id": "1"},
            {"email": "other", "password": "made-up"},
            None,
        ),
        ("users", "INSERT", None, [user(2, "email 1")], None),
        ("address", "UPDATE", {"id": "1"}, {"user_id": "02"}, None),
        ("users", "DELETE", {"id": "2"}, None, restrict_reason),
        ("users", "INSERT", None, [user(3, "a"), user(3, "b")], "duplicate id"),
        ("order_item", "UPDATE", {"id": "1"}, {"quantity": "2000000000"}, None),
        (
            "order_item",
            "UPDATE",
            {"id": "1"},
            {"unit_price": "5"},
            "subtotal: out_of_range",
        ),
        ("users", "DELETE", {"id": "9"}, None, None),
        ("wishlist", "DELETE", {"id": "1"}, None, None),
    ]
    shop = ONE_ROW_PER_TABLE | {
        "address": [row("address", 1), row("address", 2, user_id=9)],
        "statement_log": [
            make_command(i, *statement[:4]) for i, statement in enumerate(statements)
        ],
    }
    source = write_shop(tmp_path / "shop", shop)
    target = str(tmp_path / "target")
    assert_matches_expected(
        replay_statement_log(spark, source, target), source, "replay_statement_log"
    )

    store = Store(spark, target)
    expected_rejections = [
        (i, statement[4]) for i, statement in enumerate(statements) if statement[4]
    ]
    assert_same_rows(
        store["rejected_statements"].select("command_id", "reason"), expected_rejections
    )
    assert store.counts(["address", "unusable_commands"]) == {
        "address": 2,
        "unusable_commands": 1,
    }
    assert store["order_item"].first().subtotal == Decimal(2_000_000_000)
    assert brand_revenue(spark, target).first()[1] == 2_000_000_000


def test_late_statements_retract_documents_and_affect_only_later_snapshots(
    spark, tmp_path
):
    def make_order_payload(order_id: int, address_id: int) -> list[dict]:
        return [{"id": str(order_id), "user_id": "1", "address_id": str(address_id)}]

    on_time_commands = [
        make_command(
            3, "orders", "INSERT", payload=make_order_payload(2, address_id=1)
        ),
        make_command(
            4, "orders", "INSERT", payload=make_order_payload(3, address_id=2)
        ),
        make_command(5, "address", "UPDATE", {"id": "1"}, {"city": "afterwards"}),
        make_command(6, "orders", "UPDATE", {"id": "1"}, {"address_id": "1"}),
    ]
    late_commands = [
        make_command(1, "address", "UPDATE", {"id": "1"}, {"city": "in time"}),
        make_command(2, "address", "DELETE", {"id": "2"}),
    ]
    shop = {
        "address": [row("address", 1), row("address", 2)],
        "statement_log": on_time_commands,
    }
    source = write_shop(tmp_path / "shop", ONE_ROW_PER_TABLE | shop)
    target = str(tmp_path / "target")
    sync_collections_from_statements(spark, source, target)
    append_table_file(source, "statement_log", late_commands + on_time_commands[:1])

    result_df = sync_collections_from_statements(spark, source, target)
    assert_matches_expected(result_df, source, "sync_collections_from_statements")
    orders = collect_rows(
        result_df.where("collection = 'orders'").select("id", "document")
    )
    cities = {
        order_id: json.loads(document)["shipping_address"]["city"]
        for order_id, document in orders
    }
    assert cities == {1: "city 1", 2: "in time"}
