"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shopweave.llm.words import WORD_PATTERN, chunk_slices, release_unused_memory
from shopweave.operators.frames import top_per_key

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators' tasks expect."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the text that sorts last. Rows with a null id are kept.

    The ids are checked first, so that texts are shuffled only if there are duplicates.
    """
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rank_col = unique_column_name(docs, "rank")
    deduplicated = top_per_key(
        docs_with_id, ["doc_id"], [F.desc("text")], 1, rank_col
    ).drop(rank_col)
    return deduplicated.union(docs.where(F.isnull("doc_id")))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` in chunks, sized by the first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        release_unused_memory()
        chunks = chunk_slices(columns[0])
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    _set_default_batch_size(SparkSession.active())
    udf = F.arrow_udf(apply, from_arrow_type(return_type))
    return lambda text, *extra_cols: udf(text.cast("string"), *extra_cols)


def add_computed_columns(
    df: DataFrame,
    kernel: Callable[..., dict],
    schema: pa.Schema,
    *columns: Column,
    **aliases: str,
) -> DataFrame:
    """Add the ``schema`` fields that ``kernel`` computes from a text column and any extra columns.

    Keyword arguments map field names to alternative output column names.
    """

    def as_struct(*arrays: pa.Array) -> pa.Array:
        return pa.record_batch(kernel(*arrays), schema=schema).to_struct_array()

    result_struct = make_text_udf(as_struct, pa.struct(schema))(*columns)
    return df.withColumns(
        {aliases.get(name, name): result_struct[name] for name in schema.names}
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[..., Iterator[dict | list[dict]]],
    schema: pa.Schema,
    *args,
) -> DataFrame:
    """Run ``kernel(batches, *args)`` on each partition.

    The kernel yields dicts of columns or lists of rows. Missing fields are filled with nulls.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        for output in kernel(batches, *args):
            if isinstance(output, list):
                yield pa.RecordBatch.from_pylist(output, schema=schema)
            else:
                num_rows = len(next(iter(output.values())))
                null_columns = {
                    field.name: pa.nulls(num_rows, field.type) for field in schema
                }
                yield pa.record_batch(null_columns | output, schema=schema)

    _set_default_batch_size(df.sparkSession)
    apply.__name__ = kernel.__name__
    return df.mapInArrow(apply, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., dict],
    schema: pa.Schema,
    *args,
) -> DataFrame:
    """Run ``kernel(table, *args)``, which returns a dict of columns, on groups of bounded size."""

    def apply(group):
        release_unused_memory()
        return pa.table(kernel(group, *args), schema=schema)

    apply.__name__ = kernel.__name__
    return df.groupBy(*keys).applyInArrow(apply, from_arrow_schema(schema))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 7 MB, unless the session already configures a limit.

    The setting is not restored, because Spark reads it at execution time. It does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "7m")
