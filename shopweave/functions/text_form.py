"""Conversion between typed values and the string format used by exports and documents.

In this format, integers are base 10, money has two decimal places, booleans are ``1`` or ``0`` and
timestamps are ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shopweave.schema import TIMESTAMP_TYPE, Table

_FORMAT_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
    "boolean": r"[01]",
    TIMESTAMP_TYPE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches_type_format(text: Column, data_type: str) -> Column:
    """Check whether a string matches the type's format, without trimming or range checks."""
    pattern = _FORMAT_PATTERNS.get(data_type.partition("(")[0])
    return text.rlike(rf"\A{pattern}\z") if pattern else text.isNotNull()


def from_text(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``; return null if it is malformed, invalid or out of range."""
    if data_type == "string":
        return text
    return F.when(matches_type_format(text, data_type), text.try_cast(data_type))


def to_text(value: Column, data_type: str) -> Column:
    """Format a typed value as a string."""
    return (value.cast("int") if data_type == "boolean" else value).cast("string")


def normalize(text: Column, data_type: str) -> Column:
    """Return a valid string's canonical form, else null. Only numbers have multiple forms."""
    value = from_text(text, data_type)
    return (
        F.when(value.isNotNull(), text)
        if data_type == TIMESTAMP_TYPE
        else to_text(value, data_type)
    )


def columns_as_strings(table: Table, without: Container[str] = ()) -> list[Column]:
    """Return a typed table's declared columns formatted as strings, in schema order."""
    selected_fields = [field for field in table.fields if field.name not in without]
    cast_templates = {"boolean": "string(int({0})) AS {0}"}
    return [
        F.expr(cast_templates.get(f.type, "string({0}) AS {0}").format(f.name))
        for f in selected_fields
    ]


def to_raw(df: DataFrame) -> DataFrame:
    """Format every leaf field of a flat or nested DataFrame as a string."""
    return _convert_rows(df, df.schema, to_text)


def to_typed(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Recursively parse string fields as the types in ``schema``; other columns pass through.

    A malformed value, such as ``[]`` in a timestamp field, becomes null.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _convert_rows(df, target_schema, from_text)


def _convert_rows(
    df: DataFrame, schema: StructType, convert_leaf: Callable[[Column, str], Column]
) -> DataFrame:
    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: convert(element, data_type.elementType)
            )
        if isinstance(data_type, StructType):
            fields = [
                convert(value[f.name], f.dataType).alias(f.name) for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        return convert_leaf(value, data_type.simpleString())

    return df.withColumns(
        {
            f.name: convert(df[f.name], f.dataType)
            for f in schema
            if f.name in df.columns
        }
    )
