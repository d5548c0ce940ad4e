"""Single-command CRUD operations on a collection of nested rows, typed or in text form.

Each write returns the next version of the collection; storage is unchanged until that version is
written. Criteria are strict equality filters on top-level fields: they are case- and
accent-sensitive, and the number 3 does not match the string "3". To apply many commands at once,
see ``batch_writes`` and ``replay``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.text_form import from_text, to_text
from shopweave.schema import ConstraintViolation
from shopweave.sources.scratch import stage

Fields = Mapping[str, Any]

# The Spark types that each Python type can be compared to. bool is first because it subclasses int.
_COMPARABLE_TYPES = (
    (bool, BooleanType),
    (str, StringType),
    ((int, float, Decimal), NumericType),
    (datetime, TimestampNTZType),
)


def matches(documents: DataFrame, criteria: Fields) -> Column:
    """Build a non-null predicate requiring all criteria. Empty criteria match every document."""

    def field_equals(name: str, value: Any) -> Column:
        if name in documents.columns and _is_comparable(
            value, documents.schema[name].dataType
        ):
            return F.col(name).eqNullSafe(_scalar_literal(value))
        return F.lit(False)

    return reduce(
        lambda acc, field: acc & field_equals(*field), criteria.items(), F.lit(True)
    )


def find(documents: DataFrame, criteria: Fields) -> DataFrame:
    """Return the documents that match the criteria, with all their fields."""
    return documents.where(matches(documents, criteria))


def insert_one(documents: DataFrame, document: Fields) -> DataFrame:
    """Append a document that may omit or add fields at any depth. Duplicate ids are allowed."""
    known = {field.name: field.dataType for field in documents.schema}
    fields = [
        _typed_literal(value, _widen_type(known.get(name), value)).alias(name)
        for name, value in document.items()
    ]
    return insert_many(
        documents, documents.sparkSession.range(1, numPartitions=1).select(*fields)
    )


def insert_many(documents: DataFrame, new_documents: DataFrame) -> DataFrame:
    """Append a batch of documents, merging the two schemas."""
    return documents.unionByName(new_documents, allowMissingColumns=True)


def update_many(documents: DataFrame, criteria: Fields, changes: Fields) -> DataFrame:
    """Set fields on every match, adding any that are missing from the schema."""
    known = {field.name: field.dataType for field in documents.schema}
    types = {
        name: _widen_type(known.get(name), value) for name, value in changes.items()
    }
    values = {
        name: _typed_literal(value, types[name]) for name, value in changes.items()
    }
    # An empty union widens the schema, including nested fields, and is optimized away.
    widened = insert_many(documents, documents.limit(0).withColumns(values))
    is_match = matches(documents, criteria)
    return widened.withColumns(
        {
            name: F.when(is_match, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_one(
    documents: DataFrame,
    criteria: Fields,
    changes: Fields,
    order_by: Column | None = None,
) -> DataFrame:
    """Set fields on the first match: by default, the one with the smallest numeric id."""
    first_match, remaining = _split_first_match(documents, criteria, order_by)
    return insert_many(update_many(first_match, {}, changes), remaining)


def delete_many(documents: DataFrame, criteria: Fields) -> DataFrame:
    """Remove every match. Documents with a null in a filtered field are kept."""
    return documents.where(~matches(documents, criteria))


def delete_one(
    documents: DataFrame, criteria: Fields, order_by: Column | None = None
) -> DataFrame:
    """Remove the first match: by default, the one with the smallest numeric id."""
    return _split_first_match(documents, criteria, order_by)[1]


def _split_first_match(
    documents: DataFrame, criteria: Fields, order_by: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Return the first match and the remaining rows, picking one row even among duplicates."""
    sort_key = F.col("id").try_cast("bigint") if order_by is None else order_by
    min_sort_key = find(documents, criteria).select(F.min(sort_key)).scalar()
    is_tied = matches(documents, criteria) & sort_key.eqNullSafe(min_sort_key)
    tied = stage(
        documents.where(is_tied).withColumn("_copy", F.monotonically_increasing_id())
    )
    is_first = F.col("_copy") == tied.select(F.min("_copy")).scalar()
    remaining = (
        tied.where(~is_first).drop("_copy").unionByName(documents.where(~is_tied))
    )
    return tied.where(is_first).drop("_copy"), remaining


def _is_comparable(value: Any, data_type: DataType) -> bool:
    for python_types, spark_type in _COMPARABLE_TYPES:
        if isinstance(value, python_types):
            return isinstance(data_type, spark_type)
    return False


def _scalar_literal(value: Any) -> Column:
    return timestamp_or_now(value) if isinstance(value, datetime) else F.lit(value)


def _widen_type(known: DataType | None, value: Any) -> DataType:
    """Widen the ``known`` type to accommodate ``value``. New leaf fields are strings."""
    if isinstance(value, Mapping) and isinstance(known, StructType | None):
        field_types = {field.name: field.dataType for field in known or ()}
        field_types |= {
            name: _widen_type(field_types.get(name), child)
            for name, child in value.items()
        }
        return StructType([StructField(*entry) for entry in field_types.items()])
    if isinstance(value, list) and value and isinstance(known, ArrayType | None):
        return ArrayType(reduce(_widen_type, value, known and known.elementType))
    return StringType() if known is None else known


def _typed_literal(value: Any, data_type: DataType) -> Column:
    """Build a ``data_type`` literal. A ``[]`` timestamp is "[]" in text form, null when typed."""
    if isinstance(data_type, StructType) and isinstance(value, Mapping):
        return F.struct(
            *(
                _typed_literal(value.get(f.name), f.dataType).alias(f.name)
                for f in data_type
            )
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return F.array(
            *(_typed_literal(item, data_type.elementType) for item in value)
        ).cast(data_type)
    if value is None:
        return F.lit(None).cast(data_type)
    if not isinstance(data_type, AtomicType):
        raise TypeError(
            f"A field of type {data_type.simpleString()} cannot hold {value!r}"
        )
    if isinstance(value, Mapping | list):
        value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    text = to_text(
        _scalar_literal(value), "boolean" if isinstance(value, bool) else "string"
    )
    typed = from_text(text, data_type.simpleString())
    is_null_timestamp = value == "[]" and isinstance(data_type, TimestampNTZType)
    if not isinstance(data_type, StringType) and not is_null_timestamp:
        if (
            SparkSession.active()
            .range(1, numPartitions=1)
            .where(typed.isNotNull())
            .isEmpty()
        ):
            raise ConstraintViolation(
                f"{value!r} is not a valid {data_type.simpleString()}"
            )
    return typed
