"""Convert between normalized tables and the declared nested document collections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopweave.functions.expressions import nested_literal
from shopweave.functions.json_text import drop_fields, concat_objects, to_compact_json
from shopweave.functions.text_form import columns_as_strings
from shopweave.operators.embedding import embed_lookup, embed_many, embed_one
from shopweave.operators.frames import last_per_key
from shopweave.schema import TABLES, Collection, EmbedMode, Embedding
from shopweave.sources.export import EXPORT_ORDER
from shopweave.sources.tables import Tables

_EMBEDDERS = {
    EmbedMode.ALL: embed_many,
    EmbedMode.LAST: embed_one,
    EmbedMode.SNAPSHOT: embed_lookup,
}


def nest_tables(collection: Collection, tables: Tables) -> DataFrame:
    """Build a collection from typed tables as structs with string leaves, children ordered by id.

    Numbers and timestamps are far smaller than their string forms, so they are cast after the joins.
    """

    def build_embedded_struct(embedding: Embedding) -> Column:
        fields = [
            f
            for f in TABLES[embedding.table].fields
            if f.name not in embedding.dropped_keys
        ]
        exprs = (
            f"int({f.name}) AS {f.name}" if f.type == "boolean" else f.name
            for f in fields
        )
        return F.struct(*map(F.expr, exprs))

    root_cols = columns_as_strings(
        TABLES[collection.root], without=collection.replaced_keys
    )
    schema = StructType.fromDDL(document_schema(collection, typed=False))
    embedded_cols = (
        F.col(name).cast(schema[name].dataType) for name in collection.added_fields
    )
    return _nest(collection, tables, ["id"], build_embedded_struct).select(
        *root_cols, *embedded_cols
    )


def nest_export(collection: Collection, tables: Tables) -> DataFrame:
    """Build a collection from split export tables, with children in export order.

    Rows are kept as maps of cells to preserve unknown cells, missing cells and cell order. The
    output columns are ``file_id``, ``row_no``, ``id``, the root's ``cells`` and one per embedding.
    """

    def get_embedded_cells(embedding: Embedding) -> Column:
        return (
            drop_fields("cells", embedding.key)
            if embedding.how is EmbedMode.ALL
            else F.col("cells")
        )

    added_fields = collection.added_fields
    cells = drop_fields("cells", *collection.replaced_keys, *added_fields)
    nested = _nest(collection, tables, EXPORT_ORDER, get_embedded_cells)
    return nested.select(*EXPORT_ORDER, "id", cells.alias("cells"), *added_fields)


def nest_latest(collection: Collection, tables: Tables) -> DataFrame:
    """Like :func:`nest_export`, but deduplicate root rows by id, keeping the last one exported."""
    latest_roots = last_per_key(
        tables[collection.root].dropna(subset="id"), ["id"], EXPORT_ORDER
    )
    return nest_export(collection, {**tables, collection.root: latest_roots})


def render_cells(collection: Collection) -> Column:
    """Serialize a document built by :func:`nest_export` as compact JSON."""
    root_json = to_compact_json("cells")
    added_fields = collection.added_fields
    return (
        concat_objects(root_json, to_compact_json(F.struct(*added_fields)))
        if added_fields
        else root_json
    )


def structs_to_cells(collection: Collection, documents: DataFrame) -> DataFrame:
    """Convert struct documents with string leaves to the map layout of :func:`nest_export`."""

    def to_cell_map(names: list[str], get_field: Callable[[str], Column]) -> Column:
        return F.map_from_arrays(
            nested_literal(names, "array<string>"), F.array(*map(get_field, names))
        )

    def convert_embedded(name: str) -> Column:
        data_type = documents.schema[name].dataType
        if isinstance(data_type, ArrayType):
            return F.transform(
                name, lambda row: to_cell_map(data_type.elementType.names, row.getField)
            )
        return F.when(
            F.isnotnull(name), to_cell_map(data_type.names, F.col(name).getField)
        )

    added_fields = collection.added_fields
    root_cells = to_cell_map(
        [name for name in documents.columns if name not in added_fields], F.col
    )
    return documents.select(
        "id",
        root_cells.alias("cells"),
        *(convert_embedded(name).alias(name) for name in added_fields),
    )


def document_schema(collection: Collection, typed: bool = True) -> str:
    """Return the DDL schema of a collection's documents, with typed or string leaf fields."""

    def build_fields_ddl(table: str, exclude: Sequence[str]) -> str:
        fields = [field for field in TABLES[table].fields if field.name not in exclude]
        return ", ".join(
            f"{field.name} {field.type if typed else 'string'}" for field in fields
        )

    def build_embedding_ddl(embedding: Embedding) -> str:
        row_type = (
            f"struct<{build_fields_ddl(embedding.table, embedding.dropped_keys)}>"
        )
        return f"{embedding.into} " + (
            f"array<{row_type}>" if embedding.how is EmbedMode.ALL else row_type
        )

    root_ddl = build_fields_ddl(collection.root, collection.replaced_keys)
    return ", ".join([root_ddl, *map(build_embedding_ddl, collection.embeddings)])


def unnest(collection: Collection, documents: DataFrame) -> dict[str, DataFrame]:
    """Flatten struct documents into their tables, converting snapshots back to foreign keys."""
    tables, foreign_keys = {}, {}
    for embedding in collection.embeddings:
        field_name = embedding.into
        table = embedding.table
        key = embedding.key
        if embedding.how is EmbedMode.SNAPSHOT:
            foreign_keys[key] = F.col(field_name)["id"]
        elif embedding.how is EmbedMode.ALL:
            tables[table] = documents.select(
                F.col("id").alias(key), F.inline(field_name)
            )
        else:
            tables[table] = documents.dropna(subset=field_name).select(
                f"{field_name}.*"
            )
    tables[collection.root] = documents.withColumns(foreign_keys)
    return {name: df.select(*TABLES[name].columns) for name, df in tables.items()}


def compute_document_sizes(collection: Collection, tables: Tables) -> DataFrame:
    """Compute each document's size as compact JSON, returning ``size_bytes`` per ``id``.

    Sums the sizes of the component rows, so even very large documents are never materialized.
    """

    def compute_row_sizes(
        table: str, keys: Sequence[str], exclude: Sequence[str]
    ) -> DataFrame:
        row = F.struct(*columns_as_strings(TABLES[table], exclude))
        size = F.octet_length(to_compact_json(row)).cast("bigint")
        return tables[table].select("id", *keys, size.alias("size_bytes"))

    sizes = compute_row_sizes(
        collection.root, collection.replaced_keys, exclude=collection.replaced_keys
    )
    for embedding in collection.embeddings:
        key, size = embedding.key, F.col("size_bytes")
        if embedding.how is EmbedMode.ALL:
            # Each element is followed by a comma or the closing bracket.
            array_size = (F.sum(size + 1) + 1).alias("part")
            by_parent = compute_row_sizes(
                embedding.table, [key], exclude=[key]
            ).groupBy(F.col(key).alias("id"))
            sizes = sizes.join(by_parent.agg(array_size), "id", "left")
            empty_json = "[]"
        else:
            keys = [key] if embedding.how is EmbedMode.LAST else []
            related = compute_row_sizes(embedding.table, keys, exclude=[])
            embed = _EMBEDDERS[embedding.how]
            sizes = embed(sizes, related, "id", key, "part", ["id"], size)
            empty_json = "null"
        field_size = F.coalesce("part", F.lit(len(empty_json))) + len(
            f',"{embedding.into}":'
        )
        sizes = sizes.withColumn("size_bytes", size + field_size).drop("part")
    return sizes


def _nest(
    collection: Collection,
    tables: Tables,
    order_by: Sequence[str],
    value: Callable[[Embedding], Column],
) -> DataFrame:
    documents = tables[collection.root]
    for embedding in collection.embeddings:
        embed = _EMBEDDERS[embedding.how]
        related = tables[embedding.table]
        if embedding.how is EmbedMode.ALL:
            embed = partial(embed, keys=tables[collection.root])
        documents = embed(
            documents,
            related,
            "id",
            embedding.key,
            embedding.into,
            order_by,
            value(embedding),
        )
    return documents
