"""Pure-Python reference implementations of the document command jobs, using linear scans."""

from __future__ import annotations

import json
from collections import Counter
from itertools import islice

from shopweave.schema import COLLECTIONS, TABLES
from tests.support.plain_export import build_initial_collections
from tests.support.plain_statements import get_valid_commands
from tests.support.plain_values import compact, fault, loose, parse_json, to_text, typed

INSERT_ACTIONS = ["insertOne", "insertMany"]
WRITE_ACTIONS = [*INSERT_ACTIONS, "updateOne", "updateMany", "deleteOne", "deleteMany"]
COUNT_TO_ARRAY_FIELD = {
    "subcategory_count": "subcategories",
    "address_count": "addresses",
    "item_count": "items",
}


def _find_matching_keys(store: dict, criteria: dict):
    """Yield the keys of documents matching the criteria, in storage order."""
    if all(isinstance(value, str) for value in criteria.values()):
        conditions = criteria.items()
        yield from (
            key for key, document in store.items() if conditions <= document.items()
        )


def _find_affected_keys(store: dict, command: dict) -> list:
    matching_keys = _find_matching_keys(store, command["criteria"])
    return list(
        islice(matching_keys, 1) if command["action"].endswith("One") else matching_keys
    )


def _build_initial_store(shop) -> dict[str, dict]:
    return {
        name: {(None, int(document["id"])): document for document in documents}
        for name, documents in build_initial_collections(shop).items()
    }


def _payload_documents(command):
    return (
        [command["payload"]] if command["action"] == "insertOne" else command["payload"]
    )


def _get_set_fields(command):
    return {
        name: value
        for name, value in command["payload"]["$set"].items()
        if name != "id"
    }


def _execute(store: dict, command: dict) -> list[dict]:
    """Apply a write command in place and return any deleted documents."""
    if command["action"] in INSERT_ACTIONS:
        for doc_no, document in enumerate(_payload_documents(command), 1):
            store[command["command_id"], doc_no] = document
    elif command["action"].startswith("update"):
        for key in _find_affected_keys(store, command):
            store[key].update(_get_set_fields(command))
    else:
        return [store.pop(key) for key in _find_affected_keys(store, command)]
    return []


def _get_nested_field(value, name):
    return value.get(name) if isinstance(value, dict) else None


def _project_fields(document: dict, names: str) -> list:
    def project_field(name):
        if name in COUNT_TO_ARRAY_FIELD:
            elements = document.get(COUNT_TO_ARRAY_FIELD[name])
            return len(elements) if isinstance(elements, list) else None
        if name == "payment_status":
            return to_text(_get_nested_field(document.get("payment"), "status"))
        return to_text(document.get(name))

    return [project_field(name) for name in names.split()]


def replay_document_log(shop):
    for name, store in _build_initial_store(shop).items():
        for command in get_valid_commands(shop, name, WRITE_ACTIONS):
            _execute(store, command)
        yield from ((name, *key, compact(document)) for key, document in store.items())


def _replay_crud(shop, name, output_fields):
    store = _build_initial_store(shop)[name]
    id_counts = Counter()
    for command in get_valid_commands(
        shop, name, [*INSERT_ACTIONS, "updateOne", "deleteOne"]
    ):
        if command["action"] in INSERT_ACTIONS or list(command["criteria"]) == ["id"]:
            _execute(store, command)
    for (insert_command_id, _), document in store.items():
        doc_id = to_text(document.get("id"))
        id_counts[doc_id] += 1
        yield doc_id, id_counts[doc_id], insert_command_id, *_project_fields(
            document, output_fields
        )


def crud_categories(shop):
    return _replay_crud(shop, "categories", "name active subcategory_count updated_at")


def crud_users(shop):
    return _replay_crud(
        shop, "users", "email name role active address_count updated_at"
    )


def crud_products(shop):
    return _replay_crud(shop, "products", "name price stock brand color updated_at")


def crud_orders(shop):
    return _replay_crud(
        shop,
        "orders",
        "user_id status total item_count payment_status created_at updated_at",
    )


def _apply_update_batch(shop, name, action, output_fields):
    store = _build_initial_store(shop)[name]
    match_counts = Counter()
    planned_updates = [
        (command, _find_affected_keys(store, command))
        for command in get_valid_commands(shop, name, [action])
    ]
    for command, keys in planned_updates:
        match_counts.update(keys)
        for key in keys:
            store[key].update(_get_set_fields(command))
    return [
        (key[1], *_project_fields(document, output_fields), match_counts[key])
        for key, document in store.items()
    ]


def update_first_match(shop):
    return _apply_update_batch(
        shop, "orders", "updateOne", "status updated_at item_count"
    )


def update_many_products(shop):
    return _apply_update_batch(
        shop, "products", "updateMany", "price stock brand active color updated_at"
    )


def delete_first_match(shop):
    store = _build_initial_store(shop)["orders"]
    for command in get_valid_commands(shop, "orders", ["deleteOne"]):
        deleted = [
            (int(order["id"]), len(order["items"]))
            for order in _execute(store, command)
        ]
        yield command["command_id"], *(deleted[0] if deleted else (None, None))


def delete_many_orders(shop):
    store = _build_initial_store(shop)["orders"]
    for command in get_valid_commands(shop, "orders", ["deleteMany"]):
        _execute(store, command)
    return [
        (key[1], *_project_fields(order, "user_id status total item_count"))
        for key, order in store.items()
    ]


def find_documents(shop):
    stores = _build_initial_store(shop)
    criteria_by_id = {
        entry["command_id"]: entry["criteria"] for entry in shop["command_log"]
    }
    find_commands = get_valid_commands(shop, actions=["find"])
    for (name, criteria_json), request_count in Counter(
        (c["target"], criteria_by_id[c["command_id"]]) for c in find_commands
    ).items():
        matching_keys = list(
            _find_matching_keys(stores[name], parse_json(criteria_json))
        )
        yield from (
            (name, criteria_json, key[1], request_count, compact(stores[name][key]))
            for key in matching_keys
        )
        if not matching_keys:
            yield name, criteria_json, None, request_count, None


def _iter_field_paths(document):
    for name, value in document.items():
        if value is not None:
            yield name
        for element in value if isinstance(value, list) else [value]:
            if isinstance(element, dict):
                yield from (
                    f"{name}.{child}"
                    for child, leaf in element.items()
                    if leaf is not None
                )


def insert_documents_widen_schema(shop):
    for name, store in _build_initial_store(shop).items():
        for command in get_valid_commands(shop, name, INSERT_ACTIONS):
            _execute(store, command)
        initial_counts, inserted_counts = Counter(), Counter()
        for (insert_command_id, _), document in store.items():
            (initial_counts if insert_command_id is None else inserted_counts).update(
                set(_iter_field_paths(document))
            )
        yield from (
            (name, path, initial_counts[path], inserted_counts[path], len(store))
            for path in initial_counts + inserted_counts
        )


def read_order_collection(shop):
    def cast_fields(table, row, names):
        return [
            typed(TABLES[table].field(name), _get_nested_field(row, name))
            for name in names.split()
        ]

    for command in get_valid_commands(shop, "orders", INSERT_ACTIONS):
        for doc_no, order in enumerate(_payload_documents(command), 1):
            order_values = cast_fields("orders", order, "id user_id order_date total")
            order_values.append(
                to_text(_get_nested_field(order.get("shipping_address"), "city"))
            )
            order_values.append(
                to_text(_get_nested_field(order.get("payment"), "method"))
            )
            items = order.get("items") if isinstance(order.get("items"), list) else []
            for item_no, item in list(enumerate(items, 1)) or [(0, None)]:
                item_values = cast_fields(
                    "order_item", item, "product_id quantity unit_price"
                )
                yield command[
                    "command_id"
                ], doc_no, item_no, *order_values, *item_values


def stream_product_commands(shop):
    state = {
        document["id"]: (document, None)
        for document in build_initial_collections(shop)["products"]
    }
    for command in get_valid_commands(
        shop, "products", [*INSERT_ACTIONS, "updateOne", "deleteOne"]
    ):
        if command["action"] in INSERT_ACTIONS:
            for document in _payload_documents(command):
                if isinstance(document.get("id"), str):
                    state[document["id"]] = document, command["command_id"]
        elif (
            list(command["criteria"]) == ["id"]
            and (key := command["criteria"]["id"]) in state
        ):
            document, _ = state.pop(key)
            if command["action"] == "updateOne":
                state[key] = document | _get_set_fields(command), command["command_id"]
    return [
        (*_project_fields(document, "id name price stock brand"), last_command_id)
        for document, last_command_id in state.values()
    ]


def lookup_stored_documents(shop):
    lookups = [
        ("order", "orders", "id", "1"),
        ("user_orders", "orders", "user_id", "3"),
        ("user", "users", "id", "4"),
    ]
    for name, insert_command_id, doc_no, document_json in replay_document_log(shop):
        for lookup, collection, field, value in lookups:
            if name == collection and json.loads(document_json).get(field) == value:
                yield lookup, insert_command_id, doc_no, document_json


def audit_document_store(shop):
    audited_fields = {
        "category": "id name",
        "users": "id email role",
        "product": "id subcategory_id price stock",
        "orders": "id user_id status total",
        "order_item": "product_id quantity unit_price",
    }

    def get_array(document, name):
        return document[name] if isinstance(document.get(name), list) else []

    def get_string(record, name):
        return (
            value if isinstance(value := _get_nested_field(record, name), str) else None
        )

    cells, existing_ids = [], set()
    for *key, document_json in replay_document_log(shop):
        document, root = json.loads(document_json), COLLECTIONS[key[0]].root
        existing_ids.add((root, get_string(document, "id")))
        if root == "category":
            existing_ids |= {
                ("subcategory", get_string(s, "id"))
                for s in get_array(document, "subcategories")
            }
        items = get_array(document, "items") if root == "orders" else []
        for item_no, record in enumerate([document, *items]):
            table = TABLES["order_item" if item_no else root]
            for name in audited_fields[table.name].split():
                value = get_string(record, name)
                unique_key = (root, name, value if name == "id" else loose(value))
                cells.append(
                    ((*key, item_no, name), table.field(name), value, unique_key)
                )

    key_counts = Counter(unique_key for *_, unique_key in cells)
    for location, field, value, unique_key in cells:
        if fault(field, value):
            yield *location, "invalid"
        if (
            value is not None
            and field.name in ("id", "email", "name")
            and key_counts[unique_key] > 1
        ):
            yield *location, "duplicate"
        if (
            value is not None
            and field.parent
            and (field.parent, value) not in existing_ids
        ):
            yield *location, "dangling"


def publish_collection_folders(shop):
    for name, documents in build_initial_collections(shop).items():
        for doc_no, document in enumerate(
            sorted(documents, key=lambda doc: int(doc["id"])), 1
        ):
            array_json = json.dumps([document], indent=2, ensure_ascii=False)
            yield name, int(document["id"]), doc_no, array_json[
                len("[\n  ") : -len("\n]")
            ]
