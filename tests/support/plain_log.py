"""Pure-Python reference implementations that replay the statement log sequentially."""

from __future__ import annotations

import hashlib
from functools import cache

from shopweave.schema import FOREIGN_KEYS, NOW, TABLES
from tests.support.plain_export import build_initial_collections
from tests.support.plain_statements import get_valid_commands
from tests.support.plain_values import (
    as_cells,
    compact,
    fault,
    loose,
    stringify_row,
    typed,
)

_loose = cache(loose)


class ConstraintViolationError(Exception):
    """Raised when a statement violates a constraint."""


def _require(condition) -> None:
    if not condition:
        raise ConstraintViolationError


class ReferenceDatabase:
    """In-memory database holding the table state after replaying a shop's statement log."""

    def __init__(self, shop):
        self.rows = {name: {row["id"]: row for row in shop[name]} for name in TABLES}
        self.changed_by = {}
        self.addresses = {}
        self.rejected = set()
        handlers = {
            "INSERT": self._insert,
            "UPDATE": self._update,
            "DELETE": self._delete,
        }
        for command in get_valid_commands(
            {"command_log": shop["statement_log"]}, actions=handlers
        ):
            try:
                handlers[command["action"]](TABLES[command["target"]], command)
            except ConstraintViolationError:
                self.rejected.add(command["command_id"])

    def _insert(self, table, command):
        now, pending_rows = str(command["issued_at"]), {}
        defaults = {
            f.name: now if f.default == NOW else f.default for f in table.fields
        }
        for cells in map(as_cells, command["payload"]):
            row = self._typed(
                table, {name: cells.get(name, defaults[name]) for name in defaults}
            )
            _require(
                row["id"] not in self.rows[table.name] and row["id"] not in pending_rows
            )
            self._check(table, {}, row, pending_rows)
            pending_rows[row["id"]] = row
        for row in pending_rows.values():
            self._store(table, {}, row, command)

    def _update(self, table, command):
        cells = as_cells(command["payload"])
        _require(set(cells) <= set(table.columns) - {"id", "updated_at"})
        values = self._typed(table, cells)
        if old := self.rows[table.name].get(int(command["criteria"]["id"])):
            self._check(table, old, values, {})
            if old | values != old:
                timestamp_update = (
                    {"updated_at": command["issued_at"]} if "updated_at" in old else {}
                )
                self._store(table, old, old | values | timestamp_update, command)

    def _delete(self, table, command):
        def iter_cascade_deletes(name, row_id):
            yield name, row_id
            for child, foreign_key in FOREIGN_KEYS:
                for row in (
                    self.rows[child].values() if foreign_key.parent == name else ()
                ):
                    if row[foreign_key.name] == row_id:
                        _require(foreign_key.cascade)
                        yield from iter_cascade_deletes(child, row["id"])

        if (target_id := int(command["criteria"]["id"])) in self.rows[table.name]:
            for name, row_id in list(iter_cascade_deletes(table.name, target_id)):
                del self.rows[name][row_id]

    def _typed(self, table, cells):
        if cells.get("password") is not None:
            cells = cells | {
                "password": hashlib.sha256(cells["password"].encode()).hexdigest()
            }
        _require(
            not any(fault(table.field(name), cell) for name, cell in cells.items())
        )
        return {name: typed(table.field(name), cell) for name, cell in cells.items()}

    def _check(self, table, old, values, pending_rows):
        def get_unique_key(row):
            return [_loose(row.get(name)) for name in table.unique]

        new = old | values
        if values.keys() & {"quantity", "unit_price"}:
            _require(abs(new["quantity"] * new["unit_price"]) < 10**10)
        for foreign_key in table.foreign_keys:
            _require(
                new[foreign_key.name] == old.get(foreign_key.name)
                or new[foreign_key.name] in self.rows[foreign_key.parent]
            )
        if get_unique_key(new) != get_unique_key(old):
            _require(
                get_unique_key(new)
                not in map(
                    get_unique_key, (self.rows[table.name] | pending_rows).values()
                )
            )

    def _store(self, table, old, new, command):
        self.rows[table.name][new["id"]] = new
        self.changed_by[table.name, new["id"]] = command["command_id"]
        if new.get("address_id") != old.get("address_id"):
            self.addresses[new["id"]] = stringify_row(
                self.rows["address"][new["address_id"]]
            )


def replay_statement_log(shop):
    database = ReferenceDatabase(shop)
    for name, rows in database.rows.items():
        for row_id, row in rows.items():
            yield name, row_id, database.changed_by.get((name, row_id)), compact(
                stringify_row(row)
            )


def sync_collections_from_statements(shop):
    database = ReferenceDatabase(shop)
    final_collections = build_initial_collections(
        {n: list(rows.values()) for n, rows in database.rows.items()}
    )
    for name, initial_documents in build_initial_collections(shop).items():
        old, new = (
            {int(doc["id"]): doc for doc in docs}
            for docs in (initial_documents, final_collections[name])
        )
        yield from ((name, key, "deleted", None) for key in old.keys() - new.keys())
        for key, document in new.items():
            if name == "orders":
                address = database.addresses.get(key) or old[key]["shipping_address"]
                document = document | {"shipping_address": address}
            change_type = "replaced" if key in old else "inserted"
            yield name, key, (
                "kept" if old.get(key) == document else change_type
            ), compact(document)
