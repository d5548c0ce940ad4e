"""Pure-Python reference implementations of the table statement jobs, run sequentially."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from shopweave.schema import COLLECTIONS, FOREIGN_KEYS, NOW, TABLES
from tests.support.plain_values import (
    as_cells,
    compact,
    fault,
    is_row_list,
    loose,
    parse_json,
    to_text,
    stringify_row,
    typed,
)

ID = TABLES["users"].field("id")


def _is_valid_command(target, action, criteria, payload) -> bool:
    has_criteria = isinstance(criteria, dict)
    has_id_criteria = (
        has_criteria
        and list(criteria) == ["id"]
        and typed(ID, to_text(criteria["id"])) is not None
    )
    is_object = isinstance(payload, dict)
    has_set = (
        is_object and list(payload) == ["$set"] and isinstance(payload["$set"], dict)
    )
    valid_by_action = {
        "INSERT": is_row_list(payload),
        "UPDATE": has_id_criteria and is_object,
        "DELETE": has_id_criteria,
        "insertOne": is_object,
        "insertMany": is_row_list(payload),
        **dict.fromkeys(["find", "deleteOne", "deleteMany"], has_criteria),
        **dict.fromkeys(["updateOne", "updateMany"], has_criteria and has_set),
    }
    return valid_by_action.get(action, False) and target in (
        TABLES if action.isupper() else COLLECTIONS
    )


def get_valid_commands(shop, target=None, actions=None):
    """Yield deduplicated valid commands in ID order, with criteria and payload parsed."""
    for _, entry in sorted(
        {entry["command_id"]: entry for entry in shop["command_log"]}.items()
    ):
        if target in (None, entry["target"]) and entry["action"] in (
            actions or [entry["action"]]
        ):
            parsed = {
                column: parse_json(entry[column]) for column in ("criteria", "payload")
            }
            if _is_valid_command(entry["target"], entry["action"], **parsed):
                yield entry | parsed


def stream_command_intake(shop):
    valid_ids = {command["command_id"] for command in get_valid_commands(shop)}
    groups = defaultdict(list)
    for entry in shop["command_log"]:
        hour = entry["issued_at"].replace(minute=0, second=0)
        groups[hour, entry["target"], entry["action"]].append(entry["command_id"])
    return [
        (*key, len(ids), len(set(ids)), len(set(ids) - valid_ids))
        for key, ids in groups.items()
    ]


def _build_valid_row(table, cells, now, ids):
    """Build a typed row from the cells, or return None if a row-level constraint is violated."""
    row = {}
    for field in table.fields[1:]:
        cell = cells.get(
            field.name, str(now) if field.default == NOW else field.default
        )
        if field.name == "password" and cell is not None:
            cell = hashlib.sha256(cell.encode()).hexdigest()
        row[field.name] = typed(field, cell)
        if (
            fault(field, cell)
            or field.parent
            and row[field.name] not in ids[field.parent]
        ):
            return None
    return (
        row if abs(row.get("quantity", 0) * row.get("unit_price", 0)) < 10**10 else None
    )


def load_insert_statements(shop):
    ids = {name: {row["id"] for row in shop[name]} for name in TABLES}

    def get_unique_keys(table, rows):
        return [
            tuple(loose(row[name]) for name in table.unique)
            for row in rows
            if table.unique
        ]

    for name, table in TABLES.items():
        existing_keys = set(get_unique_keys(table, shop[name]))
        last_id = max(ids[name], default=0)
        for command in get_valid_commands(shop, name, ["INSERT"]):
            now = command["issued_at"]
            rows = [
                _build_valid_row(table, as_cells(cells), now, ids)
                for cells in command["payload"]
            ]
            new_keys = get_unique_keys(table, filter(None, rows))
            if None in rows or len(set(new_keys) - existing_keys) < len(new_keys):
                yield from (
                    (command["command_id"], i + 1, name, None, None)
                    for i in range(len(rows))
                )
                continue
            existing_keys.update(new_keys)
            for row_no, row in enumerate(rows, 1):
                last_id += 1
                ids[name].add(last_id)
                yield command["command_id"], row_no, name, last_id, compact(
                    stringify_row({"id": last_id, **row})
                )


def apply_update_statements(shop):
    for name in ("users", "product", "orders"):
        fields = {
            f.name: f for f in TABLES[name].fields if f.name not in ("id", "updated_at")
        }
        rows = {row["id"]: dict(row) for row in shop[name]}
        change_counts = Counter()
        for command in get_valid_commands(shop, name, ["UPDATE"]):
            cells, row = as_cells(command["payload"]), rows.get(
                int(command["criteria"]["id"])
            )
            if row and all(
                column in fields and not fault(fields[column], cell)
                for column, cell in cells.items()
            ):
                values = {
                    column: typed(fields[column], cell)
                    for column, cell in cells.items()
                }
                if row | values != row:
                    row.update(values, updated_at=command["issued_at"])
                    change_counts[row["id"]] += 1
        for row_id, row in rows.items():
            yield name, row_id, change_counts[row_id], row["updated_at"], compact(
                stringify_row(row)
            )


def _product_assignments(shop, column):
    field = TABLES["product"].field(column)
    product_ids = {row["id"] for row in shop["product"]}
    for command in get_valid_commands(shop, "product", ["UPDATE"]):
        product_id = int(command["criteria"]["id"])
        cell = to_text(command["payload"].get(column))
        if product_id in product_ids and not fault(field, cell):
            yield command, product_id, typed(field, cell)


def product_price_history(shop):
    versions = {
        row["id"]: [(row["price"], row["updated_at"])] for row in shop["product"]
    }
    for command, product_id, price in _product_assignments(shop, "price"):
        if price != versions[product_id][-1][0]:
            versions[product_id].append((price, command["issued_at"]))
    for product_id, history in versions.items():
        for version_no, (version, (_, valid_to)) in enumerate(
            zip(history, [*history[1:], (None, None)]), 1
        ):
            yield product_id, version_no, *version, valid_to


def stream_low_stock_alerts(shop):
    stocks = {row["id"]: row["stock"] for row in shop["product"]}
    for command, product_id, stock in _product_assignments(shop, "stock"):
        if stocks[product_id] >= 25 > stock:
            yield command["command_id"], product_id, command["issued_at"], stocks[
                product_id
            ], stock
        stocks[product_id] = stock


def _evaluate_deletes(shop):
    """Yield each DELETE of an existing row, the rows it would remove and the rows blocking it.

    The rows to remove are the target row followed by its cascading children.
    """
    existing_rows = {(name, row["id"]) for name in TABLES for row in shop[name]}
    children = defaultdict(list)
    for child, fk in FOREIGN_KEYS:
        for row in shop[child]:
            children[fk.parent, row[fk.name], fk.cascade].append(
                (child, row["id"], fk.name)
            )
    for command in get_valid_commands(shop, actions=["DELETE"]):
        if (
            target_row := (command["target"], int(command["criteria"]["id"]))
        ) in existing_rows:
            affected = [
                target_row,
                *(child[:2] for child in children[(*target_row, True)]),
            ]
            yield command, affected, [
                child for row in affected for child in children[(*row, False)]
            ]


def delete_blockers(shop):
    return {
        (*affected[0], *row)
        for _, affected, blockers in _evaluate_deletes(shop)
        for row in blockers
    }


def delete_cascade(shop):
    deleted = {}
    for command, affected, blockers in _evaluate_deletes(shop):
        for row in [] if blockers else affected:
            deleted.setdefault(row, (command["command_id"], row != affected[0]))
    return [(*row, *cause) for row, cause in deleted.items()]
