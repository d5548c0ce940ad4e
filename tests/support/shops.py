"""Helpers to build small in-memory shop datasets and to read and write them as Parquet."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopweave.schema import TABLES, TIMESTAMP_TYPE
from shopweave.sources.tables import SCHEMAS, file_name

Shop = dict[str, list[dict]]

START_TIME = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
_DEFAULT_VALUES = {"bigint": 1, "int": 1, "boolean": True, TIMESTAMP_TYPE: START_TIME}


def row(table: str, row_id: int, **values) -> dict:
    """Build a valid row from the given values, using defaults for the remaining columns."""

    def get_default(field):
        if field.labels:
            return "PENDING" if "PENDING" in field.labels else field.default
        if field.type == "string":
            return f"{field.name} {row_id}"[: field.length]
        return _DEFAULT_VALUES.get(field.type, Decimal("1.00"))

    return {field.name: get_default(field) for field in TABLES[table].fields} | {
        "id": row_id,
        **values,
    }


def make_command(
    command_id: int, target: str, action: str, criteria=None, payload=None
) -> dict:
    """Build a command log row. Criteria and payload are JSON-encoded unless strings or None."""

    def serialize(value):
        return value if isinstance(value, str | None) else json.dumps(value)

    return {
        "command_id": command_id,
        "issued_at": START_TIME + timedelta(minutes=command_id),
        "target": target,
        "action": action,
        "criteria": serialize(criteria),
        "payload": serialize(payload),
    }


def make_export_file(
    file_id: int, body: str | None = None, **tables: list[dict]
) -> dict:
    """Build an export file row with the given body, or with one entry per given table."""
    entries = [
        {"type": "table", "name": name, "data": rows} for name, rows in tables.items()
    ]
    return {
        "file_id": file_id,
        "file_name": f"part-{file_id}.json",
        "received_at": START_TIME,
        "body": (
            json.dumps([{"type": "header"}, *entries], indent=1)
            if body is None
            else body
        ),
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = [column.split(" ") for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = Path(data_dir) / file_name(table)
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def write_shop(data_dir: Path, shop: Shop) -> str:
    """Write a shop dataset to the data directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_table_file(data_dir, table, shop.get(table, []))
    return str(data_dir)


def read_shop(data_dir: str) -> Shop:
    return {
        table: pq.read_table(Path(data_dir) / file_name(table)).to_pylist()
        for table in SCHEMAS
    }
