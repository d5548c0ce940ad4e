"""A fixed nested schema for each collection, so SQL can query it regardless of storage format.

Declared fields are string columns, embedded rows are structs or arrays of structs, and every object
ends with an ``extra`` map of its undeclared fields. Non-string leaf values are stored as compact
JSON. An embedded field that contains anything other than rows is null, with its content in ``extra``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.json_text import (
    JSON_OBJECT_TYPE,
    split_json_array,
    drop_fields,
    parse_json_strict,
    string_fields,
    text_cells,
    to_compact_json,
)
from shopweave.operators.frames import evaluate_once
from shopweave.schema import TABLES, Collection, EmbedMode, Embedding

EXTRA_COLUMN = "extra"


def to_nested_form(collection: Collection, df: DataFrame) -> DataFrame:
    """Convert a collection stored as JSON strings, cell maps or structs to the nested schema."""
    if "document" in df.columns:
        df = _opened(collection, df.select("document"))
    has_cells = "cells" in df.columns

    def project_fields(
        row: Column, table_name: str, excluded: Sequence[str]
    ) -> list[Column]:
        names = [name for name in TABLES[table_name].columns if name not in excluded]
        extra = (
            drop_fields(row, *names)
            if has_cells
            else F.create_map().cast(JSON_OBJECT_TYPE)
        )
        return [*(row[name].alias(name) for name in names), extra.alias(EXTRA_COLUMN)]

    def build_embedded_column(part: Embedding) -> Column:
        def to_struct(row: Column) -> Column:
            return F.when(
                row.isNotNull(),
                F.struct(*project_fields(row, part.table, part.dropped_keys)),
            )

        return _transform_embedded(part, F.col(part.into), to_struct).alias(part.into)

    root = F.col("cells") if has_cells else F.struct(*df.columns)
    root_columns = project_fields(root, collection.root, collection.replaced_keys)
    return df.select(*root_columns, *map(build_embedded_column, collection.embeddings))


def to_declared_documents(collection: Collection, nested_df: DataFrame) -> DataFrame:
    """Return each row's ``id``, declared fields as a JSON ``document``, and ``extra_cells`` count."""

    def count_non_null(extra: Column) -> Column:
        return F.coalesce(F.array_size(F.array_compact(F.map_values(extra))), F.lit(0))

    extra_cells = count_non_null(F.col(EXTRA_COLUMN)).cast("bigint")
    declared_columns = {}
    for part in collection.embeddings:
        embedded_rows = (
            F.col(part.into) if part.how is EmbedMode.ALL else F.array(part.into)
        )
        extra_count = F.aggregate(
            embedded_rows,
            F.lit(0),
            lambda acc, row: acc + count_non_null(row[EXTRA_COLUMN]),
        )
        extra_cells += F.coalesce(extra_count, F.lit(0))
        declared_columns[part.into] = _transform_embedded(
            part, F.col(part.into), lambda row: row.dropFields(EXTRA_COLUMN)
        )
    fields = [
        declared_columns.get(name, F.col(name)).alias(name)
        for name in nested_df.drop(EXTRA_COLUMN).columns
    ]
    document = to_compact_json(F.struct(*fields))
    return nested_df.select(
        "id", document.alias("document"), extra_cells.alias("extra_cells")
    )


def _transform_embedded(
    part: Embedding, value: Column, convert: Callable[[Column], Column]
) -> Column:
    return F.transform(value, convert) if part.how is EmbedMode.ALL else convert(value)


def _opened(collection: Collection, documents_df: DataFrame) -> DataFrame:
    """Parse JSON documents into a root ``cells`` map and one column of cells per embedding."""
    document = F.col("document")
    cells = F.col("cells")

    def parse_embedded(part: Embedding) -> Column:
        raw_json = F.when(F.col("strings")[part.into].isNull(), cells[part.into])
        if part.how is not EmbedMode.ALL:
            return text_cells(F.when(raw_json.startswith("{"), raw_json))
        is_object_array = F.forall(
            parse_json_strict(raw_json, f"array<{JSON_OBJECT_TYPE}>"), F.isnotnull
        )
        return F.when(
            is_object_array, F.transform(split_json_array(raw_json), text_cells)
        )

    parsed_df = evaluate_once(
        documents_df, cells=text_cells(document), strings=string_fields(document)
    )
    for part in collection.embeddings:
        is_malformed = F.isnull(part.into) & cells[part.into].isNotNull()
        remaining_cells = F.when(is_malformed, cells).otherwise(
            drop_fields(cells, part.into)
        )
        parsed_df = evaluate_once(
            parsed_df, **{part.into: parse_embedded(part)}
        ).withColumn("cells", remaining_cells)
    return parsed_df
