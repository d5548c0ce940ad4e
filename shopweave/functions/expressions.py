"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build an array, map or struct literal from nested Python lists and dicts."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def first_non_null(values: Column) -> Column:
    """Return the first non-null element of an array, or null if there is none."""
    return F.get(F.array_compact(values), 0)
