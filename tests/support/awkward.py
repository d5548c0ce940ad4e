"""Generate a random shop dataset covering edge cases and malformed input.

All names, passwords and deliberately corrupted strings here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from shopweave.schema import COLLECTIONS, TABLES, TIMESTAMP_TYPE, Field
from tests.support.plain_values import stringify_row
from tests.support.shops import Shop, make_command, make_export_file

TABLE_SIZES = {
    "users": 14,
    "address": 24,
    "category": 5,
    "subcategory": 9,
    "product": 20,
    "orders": 45,
    "order_item": 170,
    "payment": 110,
    "shipment": 60,
    "bill": 50,
}
EDGE_CASE_STRINGS = [
    "Ñandú",
    "nandu  ",
    "N\N{COMBINING TILDE}ANDU\N{COMBINING ACUTE ACCENT}",
    " nandu",
    "",
    "ELECTRÓNICA ",
    'a "b" \\ c',
    "tab\tline\n",
    "hoja 🌿",
    "\\uD83C",
    "[]",
    '{"a":"1"}',
    "null",
    "007",
    "7",
]
BAD_CELLS = [
    "",
    " 1",
    "1\n",
    "+1",
    "-1",
    "0",
    "-0",
    "0007",
    "1.",
    "1.5",
    "1.234",
    "12,50",
    "1e3",
    "true",
    "٣",
    "2147483648",
    "9223372036854775808",
    "100000000.00",
    "9" * 45,
    "pending",
    "Client",
    "ſhipped",
    "2025-02-30 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01T00:00:00",
    "0000-00-00 00:00:00",
    "🌿" * 50,
    "x" * 300,
    None,
    3,
    [],
    True,
]
# The first two timestamps fall in a DST gap in the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 3, 10, 2),
    datetime(2025, 3, 8, 23, 59, 59),
]
TIMES += [datetime(2025, 11, 1, 1, 30), datetime(2025, 12, 20, 12)]
OFFSETS = [0, 0, 1, 600, 601, 3_600, 86_400, 86_401]
LARGE_ID = 2**40


def generate_edge_case_shop(seed: int) -> Shop:
    return _ShopGenerator(seed).shop()


class _ShopGenerator(random.Random):
    def shop(self) -> Shop:
        shop = {
            name: [self.row(name, row_id) for row_id in self.ids(name)]
            for name in TABLES
        }
        for row_id, payment in enumerate(shop["payment"][:25], 500):
            created_at = payment["created_at"] + timedelta(seconds=self.choice(OFFSETS))
            shop["payment"].append({**payment, "id": row_id, "created_at": created_at})
        shop["category"][0]["name"] = "ELECTRÓNICA "
        shop["export_files"] = self.export(shop)
        shop["command_log"] = self.log()
        for rows in shop.values():
            self.shuffle(rows)
        shop["statement_log"] = self.statement_log()
        return shop

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def ids(self, table: str) -> list[int]:
        return [
            *range(1, TABLE_SIZES[table]),
            LARGE_ID if table in ("orders", "bill") else TABLE_SIZES[table] + 1,
        ]

    def some_id(self, table: str) -> int:
        """Return a random ID, skewed toward hot keys and sometimes not yet in the table."""
        return self.choice(
            [
                1,
                1,
                2,
                *self.ids(table),
                *range(TABLE_SIZES[table], TABLE_SIZES[table] + 3),
            ]
        )

    def value(self, field: Field):
        if field.nullable and self.chance(0.2):
            return None
        if field.parent:
            return self.some_id(field.parent)
        if field.labels:
            common_labels = [
                label for label in ("COMPLETED", "DELIVERED") if label in field.labels
            ]
            return self.choice(
                [*field.labels * 3, *common_labels * 10, "", field.labels[0].lower()]
            )
        if field.name == "reference":
            series = self.choice(["FA", "fa", "Ñ-b", ""])
            padding = self.choice(["", "", " ", "\n"])
            return (
                f"{series}-{self.randrange(60):0{self.choice([1, 4, 18, 19])}}{padding}"
            )
        if field.type == "string":
            add_prefix = field.name in ("email", "name") and self.chance(0.7)
            low_cardinality = field.name in ("street", "number", "city", "size")
            return add_prefix * str(self.randrange(4)) + self.choice(
                EDGE_CASE_STRINGS[:5] if low_cardinality else EDGE_CASE_STRINGS
            )
        if field.type == TIMESTAMP_TYPE:
            return self.choice(TIMES) + timedelta(seconds=self.choice(OFFSETS))
        if field.type == "boolean":
            return self.chance(0.6)
        if field.type == "int":
            return self.choice([-1, 0, 2**31 - 1, *[1, 2, 24, 25, 40] * 4])
        return Decimal(
            self.choice(
                ["-3.10", "0.00", "99999999.99", *["0.01", "5.00", "19.99"] * 6]
            )
        )

    def row(self, table: str, row_id: int) -> dict:
        return {"id": row_id} | {
            field.name: self.value(field) for field in TABLES[table].fields[1:]
        }

    def cells(self, table: str) -> dict:
        return stringify_row(self.row(table, self.some_id(table)))

    def spoil(self, cells: dict, probability: float) -> dict:
        cells = dict(cells)
        while cells and self.chance(probability):
            name = self.choice(list(cells))
            if self.chance(0.2):
                del cells[name]
            elif self.chance(0.2):
                cells = {
                    self.choice(["extra", "Name", "items", "a.b"]): self.choice(
                        EDGE_CASE_STRINGS
                    ),
                    **cells,
                }
            else:
                cells[name] = self.choice(BAD_CELLS)
        return cells

    def export(self, shop: Shop) -> list[dict]:
        def make_table_entry(name: str) -> dict:
            rows = [
                (
                    stringify_row(self.choice(shop[name]))
                    if self.chance(0.5)
                    else self.cells(name)
                )
                for _ in range(self.randrange(7))
            ]
            data = [self.spoil(cells, 0.35) for cells in rows] + [{}] * self.chance(
                0.05
            )
            return {
                "type": "table",
                "name": name,
                **self.choice([{"data": data}] * 9 + [{"data": None}, {}]),
            }

        extra_entries = [
            {"type": "header", "data": 5},
            {"type": "database", "name": "users", "data": [{"id": "1"}]},
            {"type": "table", "name": "wishlist", "data": [{"id": "1", "note": None}]},
            {"type": "table", "name": "unused"},
        ]
        bodies = [
            json.dumps(
                self.sample(extra_entries, 2)
                + [make_table_entry(name) for name in self.choices(list(TABLES), k=14)],
                ensure_ascii=self.chance(0.5),
                indent=self.choice([None, 1]),
            )
            for _ in range(12)
        ]
        valid_entry = '{"type":"table","name":"users","data":[{"id":"1"}]}'
        bodies += [
            bodies[0],
            bodies[1][:-9],
            bodies[2] + " x",
            bodies[3] + "," + bodies[3],
        ]
        bodies += [
            "",
            "[]",
            "null",
            valid_entry,
            f"[{valid_entry},3]",
            f"[{valid_entry},null]",
            f"[{valid_entry}]".replace('"', "'"),
        ]
        bodies += [
            f'[{valid_entry},{{"type":"table","name":"orders","data":{data}}}]'
            for data in (
                '[3,{"id":"1"}]',
                "[null]",
                '{"id":"1"}',
                '[{"id":"1","total":"2","id":"2"}]',
            )
        ]
        self.shuffle(bodies)
        return [
            make_export_file(3 * file_no, body)
            for file_no, body in enumerate(bodies, 1)
        ]

    def loose_value(self):
        nested = {
            "z": self.choice(EDGE_CASE_STRINGS),
            "a": [1, 12345678.9, None, {"b": "é"}],
            "status": "ODD",
        }
        return self.choice(
            [*EDGE_CASE_STRINGS, None, [], 7, False, nested, [nested, {"k": None}]]
        )

    def document(self, name: str) -> dict:
        collection = COLLECTIONS[name]
        document = self.cells(collection.root)
        for embedding in collection.embeddings:
            rows = [
                self.spoil(self.cells(embedding.table), 0.3)
                for _ in range(self.randrange(3))
            ]
            if embedding.into in ("subcategories", "addresses", "items"):
                document[embedding.into] = [3, None, "{}"] * self.chance(0.15) + rows
            elif rows:
                document[embedding.into] = rows[0]
        if self.chance(0.3):
            document[self.choice(["color", "updated_at", "created_at"])] = (
                self.loose_value()
            )
        return self.spoil(document, 0.3)

    def criteria(self, name: str, action: str) -> dict:
        cells = self.cells(COLLECTIONS[name].root)
        filterable_fields = [
            "user_id",
            "status",
            "brand",
            "active",
            "size",
            "role",
            "email",
            "name",
        ]
        fields = [field for field in filterable_fields if field in cells]
        if self.chance(0.08):
            non_matching_criteria = [
                {"id": int(cells["id"])},
                {"items": "[]"},
                {"updated_at": []},
                {"ID": "1"},
            ]
            return self.choice(
                [
                    *non_matching_criteria,
                    {"updated_at": "[]"},
                    {"color": "7"},
                    *[{}] * (action != "deleteMany"),
                ]
            )
        if self.chance(0.5 if action.endswith("One") else 0.1):
            return {"id": cells["id"]}
        field_count = 2 if action == "deleteMany" else self.choice([1, 1, 2])
        return {field: cells[field] for field in self.sample(fields, field_count)}

    def document_command(self) -> tuple:
        name = self.choice([*COLLECTIONS, "orders", "orders", "products", "products"])
        action = self.choice(
            [
                "insertOne",
                "insertMany",
                "find",
                "updateMany",
                "deleteMany",
                *["deleteOne", "updateOne"] * 3,
            ]
        )
        if action == "insertOne":
            return name, action, None, self.document(name)
        if action == "insertMany":
            return (
                name,
                action,
                None,
                [self.document(name) for _ in range(self.randrange(5))],
            )
        changes = dict(
            self.sample(
                list(self.cells(COLLECTIONS[name].root).items()), self.randrange(4)
            )
        )
        while self.chance(0.3):
            changes[
                self.choice(["color", "updated_at", "items", "payment", 'q"🌿'])
            ] = self.loose_value()
        payload = {"$set": changes} if action.startswith("update") else None
        return name, action, self.criteria(name, action), payload

    def statement(self) -> tuple:
        action = self.choice(["INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE"])
        name = self.choice(
            [*TABLES, *["product"] * 14, "users", "orders"]
            if action == "UPDATE"
            else list(TABLES)
        )
        if action == "INSERT":
            optional_columns = [
                f.name
                for f in TABLES[name].fields
                if f.default or f.nullable or f.name == "id"
            ]
            rows = [
                {
                    key: cell
                    for key, cell in self.cells(name).items()
                    if key not in optional_columns or self.chance(0.4)
                }
                for _ in range(self.choice([0, 1, 1, 2, 2, 3]))
            ]
            return name, action, None, [self.spoil(cells, 0.1) for cells in rows]
        criteria = {"id": self.choice(["", "", "0"]) + str(self.some_id(name))}
        if action == "DELETE":
            return name, action, criteria, None
        cells = self.cells(name)
        preferred_columns = [
            key for key in ("price", "stock") if key in cells and self.chance(0.7)
        ]
        changes = {
            key: cells[key]
            for key in preferred_columns + self.sample(list(cells), self.randrange(3))
        }
        return name, action, criteria, self.spoil(changes, 0.15)

    def log(self) -> list[dict]:
        log = []
        for command_no in range(1, 901):
            entry = make_command(
                7 * command_no,
                *(self.statement() if self.chance(0.5) else self.document_command()),
            )
            entry["issued_at"] = self.choice(TIMES) + timedelta(
                seconds=self.randrange(7_200)
            )
            if self.chance(0.1):
                json_column = self.choice(["criteria", "payload"])
                json_text = entry[json_column] or "{}"
                entry[json_column] = self.choice(
                    [
                        None,
                        json_text[:-1],
                        json_text + "}",
                        "[3]",
                        "[null]",
                        '{"$set":3}',
                        '"x"',
                    ]
                )
            if self.chance(0.03):
                entry.update(
                    self.choice(
                        [
                            {"action": "insert"},
                            {"target": "wishlist"},
                            {"target": "bill"},
                        ]
                    )
                )
            log += [entry] * self.choice([1] * 9 + [2, 3])
        return log

    def statement_log(self) -> list[dict]:
        log = []
        for command_no in range(1, 501):
            name, action, criteria, payload = self.statement()
            if action == "INSERT":
                candidate_ids = range(TABLE_SIZES[name] - 1, TABLE_SIZES[name] + 6)
                payload = [
                    {"id": str(self.choice(candidate_ids))} | cells for cells in payload
                ]
            entry = make_command(3 * command_no, name, action, criteria, payload)
            if self.chance(0.04):
                entry |= self.choice(
                    [{"target": "wishlist"}, {"criteria": "{", "payload": "[{"}]
                )
            log += [entry] * self.choice([1] * 9 + [2])
        self.shuffle(log)
        return log
