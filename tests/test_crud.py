"""Tests for individual find, insert, update and delete operations on nested rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from shopweave.operators import crud
from shopweave.plans.single_command import run_document_command
from shopweave.schema import ConstraintViolation
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def people(spark):
    rows = [("10", "Peña"), ("2", "Peña"), ("2", "Peña"), ("3", "pena"), ("4", None)]
    return spark.createDataFrame(rows, "id string, name string")


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(
        [("1", [("7",)], "2025-01-01 00:00:00")],
        "id string, items array<struct<product_id string>>, updated_at string",
    )


@pytest.mark.parametrize(
    ("criteria", "ids"),
    [
        ({"name": "pena"}, ["3"]),
        ({"name": "Peña", "id": "2"}, ["2", "2"]),
        ({"id": 3}, []),
        ({"name": None}, []),
        ({"Name": "pena"}, []),
        ({}, ["10", "2", "2", "3", "4"]),
    ],
)
def test_find_is_exact_and_type_strict(people, criteria, ids):
    assert [row_id for row_id, _ in collect_rows(crud.find(people, criteria))] == ids


def test_update_one_updates_single_row_with_smallest_numeric_id(people):
    assert_same_rows(
        crud.update_one(people, {"name": "Peña"}, {"name": "Roca", "seen": True}),
        [
            ("10", "Peña", None),
            ("2", "Roca", "1"),
            ("2", "Peña", None),
            ("3", "pena", None),
            ("4", None, None),
        ],
    )


def test_update_many_evaluates_criteria_before_assigning(people):
    updated_df = crud.update_many(people, {"name": "Peña"}, {"name": None, "id": "0"})
    assert collect_rows(updated_df) == [("0", None)] * 3 + [("3", "pena"), ("4", None)]


def test_deletes_preserve_other_duplicates_and_rows_with_nulls(people):
    unmatched_rows = [("3", "pena"), ("4", None)]
    assert_same_rows(
        crud.delete_one(people, {"name": "Peña"}),
        [("10", "Peña"), ("2", "Peña"), *unmatched_rows],
    )
    assert_same_rows(crud.delete_one(people, {"name": "nobody"}), collect_rows(people))
    assert collect_rows(crud.delete_many(people, {"name": "Peña"})) == unmatched_rows
    assert crud.delete_many(people, {}).isEmpty()


def test_writes_evolve_schema_at_any_depth(orders):
    document = {
        "id": "2",
        "items": [{"note": "gift"}],
        "updated_at": [],
        "payment": {"method": "cash"},
    }
    assert collect_rows(crud.insert_one(orders, document)) == [
        ("1", [("7", None)], "2025-01-01 00:00:00", None),
        ("2", [(None, "gift")], "[]", ("cash",)),
    ]
    assert collect_rows(crud.update_many(orders, {"id": "1"}, document)) == [
        ("2", [(None, "gift")], "[]", ("cash",))
    ]


def test_rejects_incompatible_value_for_nested_field(orders):
    with pytest.raises(TypeError, match="cannot hold"):
        crud.update_many(orders, {}, {"items": "none"})


def test_typed_collections_accept_typed_and_string_values(spark):
    schema = "id bigint, price decimal(10,2), updated_at timestamp_ntz"
    products_df = spark.createDataFrame(
        [(1, Decimal(5), datetime(2025, 3, 9, 2, 30))], schema
    )
    assert crud.find(products_df, {"id": "1"}).isEmpty()
    criteria = {"id": 1, "updated_at": datetime(2025, 3, 9, 2, 30)}
    updated_df = crud.update_one(
        products_df, criteria, {"price": "4.50", "updated_at": []}
    )
    assert collect_rows(updated_df) == [(1, Decimal("4.50"), None)]
    with pytest.raises(ConstraintViolation, match="12,50"):
        crud.update_many(products_df, {}, {"price": "12,50"})


def test_insert_update_delete_round_trip_restores_stored_collection(
    spark, awkward, tmp_path
):
    def run_command(action, criteria=None, payload=None):
        result_df = run_document_command(
            spark, awkward, "categories", action, criteria, payload, str(tmp_path)
        )
        return collect_rows(result_df.orderBy("doc_no").select("document"))

    initial_rows = run_command("find", {})
    run_command(
        "insertMany",
        payload=[{"id": "77", "name": "Old", "subcategories": []}, {"id": "78"}],
    )
    run_command(
        "updateOne", {"id": "77"}, {"$set": {"name": "New", "id": "5", "rank": 3}}
    )
    expected_json = '{"id":"77","name":"New","subcategories":[],"rank":3}'
    assert run_command("find", {"name": "New"}) == [(expected_json,)]
    run_command("deleteOne", {"id": "77"})
    assert run_command("deleteMany", {"id": "78"}) == initial_rows
    with pytest.raises(ValueError, match="needs criteria"):
        run_command("deleteMany")
