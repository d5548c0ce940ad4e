"""Pure-Python reference implementations of the export jobs."""

from __future__ import annotations

from collections import defaultdict

from shopweave.schema import COLLECTIONS, TABLES
from tests.support.plain_values import (
    MalformedCellError,
    as_cells,
    compact,
    fault,
    is_row_list,
    loose,
    parse_cell,
    parse_json,
    stringify_row,
    typed,
)

ROOT_TABLES = {
    "categories": "category",
    "users": "users",
    "orders": "orders",
    "products": "product",
}
SINGLE_CHILD_TABLES = ("payment", "bill", "shipment")


def parse_table_entries(body: str) -> list[dict] | None:
    entries = parse_json(body)
    if not is_row_list(entries):
        return None
    tables = [entry for entry in entries if entry.get("type") == "table"]
    return (
        tables
        if all(e.get("data") is None or is_row_list(e["data"]) for e in tables)
        else None
    )


def export_rows(shop) -> dict[str, list[tuple[int, int, dict]]]:
    rows = defaultdict(list)
    for file in sorted(shop["export_files"], key=lambda file: file["file_id"]):
        rows_by_table = {
            entry["name"]: entry.get("data") or []
            for entry in parse_table_entries(file["body"]) or []
        }
        for name, table_rows in rows_by_table.items():
            rows[name] += [
                (file["file_id"], row_no, as_cells(row))
                for row_no, row in enumerate(table_rows, 1)
            ]
    return rows


def get_declared_table_rows(shop):
    rows = export_rows(shop)
    return [
        (table, *export_row)
        for table in TABLES.values()
        for export_row in rows[table.name]
    ]


def build_collections(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Denormalize table rows into the four document collections, preserving input order."""

    def build_index(table, key):
        index = defaultdict(list)
        for row in tables[table]:
            if row.get(key) is not None:
                index[row[key]].append(row)
        return index

    def drop_fields(row, *names):
        return {name: value for name, value in row.items() if name not in names}

    def add_field(rows, field, value_fn):
        return [drop_fields(row, field) | {field: value_fn(row)} for row in rows]

    def embed_children(rows, field, table, foreign_key):
        index = build_index(table, foreign_key)
        return add_field(
            rows,
            field,
            lambda row: [
                drop_fields(child, foreign_key) for child in index[row.get("id")]
            ],
        )

    def embed_last_match(rows, field, table, right_key, left_key):
        index = build_index(table, right_key)
        return add_field(rows, field, lambda row: [None, *index[row.get(left_key)]][-1])

    orders = embed_last_match(
        tables["orders"], "shipping_address", "address", "id", "address_id"
    )
    orders = embed_children(
        [drop_fields(row, "address_id") for row in orders],
        "items",
        "order_item",
        "order_id",
    )
    for child in SINGLE_CHILD_TABLES:
        orders = embed_last_match(orders, child, child, "order_id", "id")
    return {
        "categories": embed_children(
            tables["category"], "subcategories", "subcategory", "category_id"
        ),
        "users": embed_children(tables["users"], "addresses", "address", "user_id"),
        "orders": orders,
        "products": tables["product"],
    }


def build_initial_collections(shop):
    sorted_tables = {
        name: sorted(shop[name], key=lambda row: row["id"]) for name in TABLES
    }
    return build_collections(
        {
            name: [stringify_row(row) for row in rows]
            for name, rows in sorted_tables.items()
        }
    )


def build_exported_collections(shop):
    rows = export_rows(shop)
    return build_collections(
        {name: [cells for _, _, cells in rows[name]] for name in TABLES}
    )


def latest(documents):
    return {
        document["id"]: document
        for document in documents
        if document.get("id") is not None
    }


def migrate_export(shop):
    rows = export_rows(shop)
    for name, documents in build_exported_collections(shop).items():
        for (file_id, row_no, cells), document in zip(
            rows[ROOT_TABLES[name]], documents
        ):
            yield name, file_id, row_no, cells.get("id"), compact(document)


def _child_ids(order):
    return [(order[child] or {}).get("id") for child in SINGLE_CHILD_TABLES]


def stream_migrate_orders(shop):
    file_ids = {
        cells.get("id"): file_id for file_id, _, cells in export_rows(shop)["orders"]
    }
    for key, order in latest(build_exported_collections(shop)["orders"]).items():
        order_values = order.get("status"), order.get("total"), len(order["items"])
        yield key, file_ids[key], *order_values, (order["shipping_address"] or {}).get(
            "city"
        ), *_child_ids(order)


def upsert_order_snapshots(shop):
    store = latest(build_initial_collections(shop)["orders"])
    actions = dict.fromkeys(store, "kept")
    for key, incoming in latest(build_exported_collections(shop)["orders"]).items():
        actions[key] = "updated" if key in store else "inserted"
        order = store.setdefault(key, incoming)
        order.update(
            status=incoming.get("status"), updated_at=incoming.get("updated_at")
        )
        order.update(
            {
                child: incoming[child]
                for child in SINGLE_CHILD_TABLES
                if incoming[child] is not None
            }
        )
    for key, order in store.items():
        immutable_values = (order["shipping_address"] or {}).get("number"), len(
            order["items"]
        )
        yield key, actions[key], order["status"], order[
            "updated_at"
        ], *immutable_values, *_child_ids(order)


def brand_revenue_from_documents(shop):
    collections = build_exported_collections(shop)
    item_table = TABLES["order_item"]
    products = latest(collections["products"])
    sales_by_brand = defaultdict(list)
    for order in latest(collections["orders"]).values():
        if order.get("status") is None or order["status"].upper() in (
            "CART",
            "CANCELLED",
        ):
            continue
        for item in order["items"]:
            units, price = (
                typed(item_table.field(name), item.get(name))
                for name in item_table.columns[-2:]
            )
            if item.get("product_id") in products and None not in (units, price):
                brand = products[item["product_id"]].get("brand")
                sales_by_brand[loose(brand)].append((brand, units, units * price))
    for key, sales in sales_by_brand.items():
        brand_variants, units, amounts = zip(*sales)
        yield None if key is None else min(brand_variants), sum(units), sum(amounts)


def export_manifest(shop):
    for file in shop["export_files"]:
        entries = parse_table_entries(file["body"])
        row_counts_by_table = defaultdict(list)
        for entry in entries or []:
            row_counts_by_table[entry["name"]].append(len(entry.get("data") or []))
        for name, row_counts in row_counts_by_table.items():
            yield file["file_id"], name, True, len(row_counts), row_counts[-1], sum(
                row_counts[:-1]
            )
        if not entries:
            yield file["file_id"], None, entries is not None, 0, 0, 0


def export_schema_drift(shop):
    rows = export_rows(shop)
    for name in {*rows, *TABLES}:
        declared_columns = TABLES[name].columns if name in TABLES else []
        for column in {
            *declared_columns,
            *(column for _, _, cells in rows[name] for column in cells),
        }:
            occurrences = [
                (file_id, cells[column])
                for file_id, _, cells in rows[name]
                if column in cells
            ]
            null_count = sum(cell is None for _, cell in occurrences)
            counts = (
                len(occurrences) - null_count,
                null_count,
                len(rows[name]) - len(occurrences),
            )
            yield name, column, column in declared_columns, *counts, (
                occurrences[0][0] if occurrences else None
            )


def _group_rows_by_id(shop):
    groups = defaultdict(list)
    for table, file_id, row_no, cells in get_declared_table_rows(shop):
        if (key := typed(table.field("id"), cells.get("id"))) is not None:
            values = {column: cells.get(column) for column in table.columns[1:]}
            groups[table.name, key].append((file_id, row_no, values))
    return groups


def export_table_diff(shop):
    existing_rows = {
        (name, row["id"]): stringify_row(row) for name in TABLES for row in shop[name]
    }
    for key, versions in _group_rows_by_id(shop).items():
        if key not in existing_rows:
            yield *key, "new", None
            continue
        changed_columns = [
            column
            for column, cell in versions[-1][2].items()
            if cell != existing_rows[key][column]
        ]
        yield *key, "changed" if changed_columns else "same", ",".join(
            changed_columns
        ) or None


def check_primary_keys(shop):
    for key, versions in _group_rows_by_id(shop).items():
        if len(versions) > 1:
            yield *key, len(versions), len(
                {compact(values) for *_, values in versions}
            ), *versions[-1][:2]


def migration_row_balance(shop):
    rows = export_rows(shop)
    parents = {
        "subcategory": ("category", "category_id"),
        "address": ("users", "user_id"),
    }
    for name in TABLES:
        orphaned = superseded = 0
        if name not in ROOT_TABLES.values():
            parent, foreign_key = parents.get(name, ("orders", "order_id"))
            parent_ids = {cells.get("id") for *_, cells in rows[parent]} - {None}
            matched_keys = [
                cells[foreign_key]
                for *_, cells in rows[name]
                if cells.get(foreign_key) in parent_ids
            ]
            orphaned = len(rows[name]) - len(matched_keys)
            superseded = (
                len(matched_keys) - len(set(matched_keys))
                if name in SINGLE_CHILD_TABLES
                else 0
            )
        yield name, len(rows[name]), len(
            rows[name]
        ) - orphaned - superseded, orphaned, superseded


def check_required_cells(shop):
    for table, file_id, row_no, cells in get_declared_table_rows(shop):
        for field in table.fields:
            if fault(field, cells.get(field.name)) == "missing":
                yield table.name, file_id, row_no, field.name, cells.get(
                    "id"
                ), field.name not in cells


def check_cell_types(shop):
    for table, file_id, row_no, cells in get_declared_table_rows(shop):
        for field in table.fields:
            if (cell := cells.get(field.name)) is not None:
                try:
                    parse_cell(field, cell)
                except MalformedCellError as error:
                    yield table.name, file_id, row_no, field.name, str(error), cell


def _get_rejection_reason(table, cells):
    for reason in ("missing", "malformed", "check"):
        for field in table.fields:
            if fault(field, cells.get(field.name)) == reason:
                return reason, field.name
    return None


def _cast_row(table, cells):
    return {field.name: typed(field, cells.get(field.name)) for field in table.fields}


def load_export_typed(shop):
    loaded_keys = set()
    for table, file_id, row_no, cells in reversed(get_declared_table_rows(shop)):
        row = _cast_row(table, cells)
        if rejection := _get_rejection_reason(table, cells):
            yield table.name, file_id, row_no, *rejection, None
        elif (table.name, row["id"]) in loaded_keys:
            yield table.name, file_id, row_no, "superseded", None, None
        else:
            loaded_keys.add((table.name, row["id"]))
            yield table.name, file_id, row_no, "loaded", None, compact(
                stringify_row(row)
            )


def upsert_products_from_export(shop):
    product_table = TABLES["product"]
    valid_rows = [
        cells
        for *_, cells in export_rows(shop)["product"]
        if not _get_rejection_reason(product_table, cells)
    ]
    candidates = sorted(
        (_cast_row(product_table, cells) for cells in valid_rows),
        key=lambda row: row["updated_at"],
    )
    merged = {row["id"]: (row, "kept") for row in shop["product"]}
    for key, latest_row in latest(candidates).items():
        if key not in merged:
            merged[key] = latest_row, "inserted"
        elif latest_row["updated_at"] > merged[key][0]["updated_at"]:
            merged[key] = latest_row, "updated"
    return [(*row.values(), action) for row, action in merged.values()]


def _extract_declared_fields(value, table, without, embeddings=()):
    """Return an object's declared fields and the count of its undeclared non-null fields."""
    if isinstance(value, list):
        results = [
            _extract_declared_fields(element, table, without) for element in value
        ]
        return [element_fields for element_fields, _ in results], sum(
            count for _, count in results
        )
    if value is None:
        return None, 0
    fields = {
        name: value.get(name) for name in TABLES[table].columns if name not in without
    }
    undeclared_count = 0
    for embedding in embeddings:
        fields[embedding.into], nested_count = _extract_declared_fields(
            value[embedding.into], embedding.table, embedding.dropped_keys
        )
        undeclared_count += nested_count
    return fields, undeclared_count + sum(
        value[name] is not None for name in value.keys() - fields.keys()
    )


def serve_collections_by_name(shop):
    current_collections = {}
    for load_no, loaded_collections in enumerate(
        [build_initial_collections(shop), build_exported_collections(shop)], 1
    ):
        current_collections |= {
            name: documents
            for name, documents in loaded_collections.items()
            if documents
        }
        for name, documents in current_collections.items():
            collection = COLLECTIONS[name]
            for document in documents:
                fields, undeclared_count = _extract_declared_fields(
                    document,
                    collection.root,
                    collection.replaced_keys,
                    collection.embeddings,
                )
                yield load_no, name, fields["id"], compact(fields), undeclared_count
