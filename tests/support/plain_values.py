"""Pure-Python string conversion, cell validation and JSON helpers, independent of the library's."""

from __future__ import annotations

import json
import re
import unicodedata
from datetime import datetime
from decimal import Decimal

from shopweave.schema import TIMESTAMP_TYPE, Field

_NUMERIC_LIMITS = {
    "int": 2**31,
    "bigint": 2**63,
    "decimal(10,2)": 10**8,
    "decimal(12,2)": 10**10,
}


class MalformedCellError(ValueError):
    """Raised when a cell cannot be parsed. The argument is the reason code."""


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def is_row_list(value) -> bool:
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


def to_text(value) -> str | None:
    return value if isinstance(value, str | None) else compact(value)


def as_cells(row: dict) -> dict:
    return {name: to_text(value) for name, value in row.items()}


def loose(text):
    if not isinstance(text, str):
        return text
    decomposed = unicodedata.normalize("NFD", text.rstrip(" ").lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def stringify_row(row: dict) -> dict:
    return {
        name: (
            None
            if value is None
            else str(int(value) if isinstance(value, bool) else value)
        )
        for name, value in row.items()
    }


def parse_cell(field: Field, cell: str):
    if field.labels:
        if not cell.isascii() or cell.upper() not in field.labels:
            raise MalformedCellError("bad_label")
        return cell.upper()
    if field.length:
        if len(cell) > field.length:
            raise MalformedCellError("too_long")
        return cell
    if field.type == "boolean" and cell in ("0", "1"):
        return cell == "1"
    if field.type == TIMESTAMP_TYPE and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", cell, re.ASCII
    ):
        try:
            return datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            raise MalformedCellError("unconvertible") from None
    if field.type.endswith("int") and re.fullmatch(r"-?[0-9]+", cell):
        if not -_NUMERIC_LIMITS[field.type] <= int(cell) < _NUMERIC_LIMITS[field.type]:
            raise MalformedCellError("out_of_range")
        return int(cell)
    if field.type.startswith("decimal") and re.fullmatch(
        r"-?[0-9]+(\.[0-9][0-9]?)?", cell
    ):
        if abs(Decimal(cell)) >= _NUMERIC_LIMITS[field.type]:
            raise MalformedCellError("out_of_range")
        return Decimal(cell) + Decimal("0.00")
    raise MalformedCellError("unconvertible")


def typed(field: Field, cell):
    """Parse a cell as the field's type, or return None if it is malformed or not a string."""
    try:
        return parse_cell(field, cell) if isinstance(cell, str) else None
    except MalformedCellError:
        return None


def fault(field: Field, cell: str | None) -> str | None:
    """Return the cell's validation error ("missing", "malformed" or "check"), or None if valid."""
    if cell is None:
        return None if field.nullable else "missing"
    value = typed(field, cell)
    if value is None:
        return "malformed"
    is_negative = field.name in ("price", "stock") and value < 0
    return (
        "check"
        if is_negative or field.name in ("quantity", "amount") and value <= 0
        else None
    )
