"""Read and write a database export that is sharded across JSON files.

Each file is a JSON array of entries. Entries of type ``table`` have a ``name`` and ``data``, an
array of rows whose cells are strings or null. Rows are ordered by ``file_id``, then ``row_no``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.expressions import let
from shopweave.functions.json_text import (
    JSON_OBJECT_TYPE,
    deduplicate_keys,
    parse_json_strict,
    to_compact_json,
)
from shopweave.functions.text_form import to_raw
from shopweave.operators.frames import (
    evaluate_once,
    join_summary,
    last_per_key,
    spread,
    union_all,
    skew_safe_anti_join,
)
from shopweave.operators.ordering import number_rows
from shopweave.schema import TABLES
from shopweave.sources.json_arrays import (
    find_malformed_files,
    split_entries_and_rows,
    split_at_braces,
)
from shopweave.sources.scratch import scratch_scope, stage
from shopweave.sources.tables import Source, Tables, open_tables

EXPORT_ORDER = ["file_id", "row_no"]

_DATA_SCHEMA = f"array<{JSON_OBJECT_TYPE}>"
_ENTRIES_SCHEMA_TEMPLATE = "array<struct<type string, name string, data {data}>>"


@dataclass(frozen=True)
class Export:
    """A parsed export: its ``(table_name, file_id, row_no, cells)`` rows and unreadable files."""

    rows: DataFrame
    unreadable_files: DataFrame


def read_export(
    spark: SparkSession, source: Source, tables: Iterable[str] = TABLES
) -> Export:
    """Parse the given tables of an export, from JSON files or from a table of file contents."""
    if _is_json_path(source):
        return scan_export(spark, source, tables)
    return load_export(open_export(spark, source), tables)


def read_export_rows(spark: SparkSession, source: Source) -> DataFrame:
    """The rows of all readable files, unknown tables included, for a job that reads them once."""
    if _is_json_path(source):
        return scan_export(spark, source, tables=None).rows
    rows = _explode_rows_outer(open_export(spark, source))
    return rows.where(F.isnotnull("row_no")).drop("readable")


def read_entry_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``file_id``, ``readable``, ``pos``, ``name`` and ``size`` for every table entry.

    ``pos`` orders the entries within a file, including superseded ones. A file that is unreadable
    or has no table entries yields one row with null ``pos`` and ``name``. Files are scanned in
    parallel tasks.
    """
    if not _is_json_path(source):
        entries = parse_table_entries(open_export(spark, source)).select(
            "file_id",
            F.isnotnull("entries").alias("readable"),
            F.posexplode_outer("entries"),
        )
        size_expr = "coalesce(array_size(col.data), 0L) AS size"
        return entries.selectExpr("file_id", "readable", "pos", "col.name", size_expr)
    with scratch_scope() as retain:
        files, entries, rows = _scan_files(spark, source)
        entry_sizes = entries.join(
            rows.groupBy("file_path", "run").count(), ["file_path", "run"], "left"
        )
        file_entries = files.join(entry_sizes, "file_id", "left").withColumn(
            "readable", F.isnotnull("sound")
        )
        size_expr = "coalesce(count, 0L) AS size"
        return retain(
            file_entries.selectExpr(
                "file_id", "readable", "element AS pos", "name", size_expr
            )
        )


def scan_export(
    spark: SparkSession, paths: str | list[str], tables: Iterable[str] | None = TABLES
) -> Export:
    """Parse the given tables from export files of any size or layout, splitting files across tasks.

    Entry metadata alone determines which table a run of rows belongs to and whether a later entry
    supersedes it. A file with any malformed content yields no rows.
    """
    with scratch_scope() as retain:
        files, entries, rows = _scan_files(spark, paths)
        is_selected = F.lit(True) if tables is None else F.col("name").isin(*tables)
        runs = stage(
            last_per_key(entries, ["file_path", "name"], ["element"]).where(is_selected)
        )
        table_rows = join_summary(rows, runs, ["file_path", "run"]).select(
            F.col("name").alias("table_name"),
            "file_id",
            (F.col("position") - F.col("before")).alias("row_no"),
            deduplicate_keys(F.col("cells")).alias("cells"),
        )
        # Rows stay in file order, so a table with a single run is already clustered.
        if runs.count() > len(TABLES):
            table_rows = table_rows.sortWithinPartitions("table_name")
        return Export(
            rows=retain(stage(table_rows, "zstd")),
            unreadable_files=retain(
                files.where(F.isnull("sound")).select("file_id", "file_name")
            ),
        )


def open_export(spark: SparkSession, source: Source) -> DataFrame:
    """Return the files of an export as ``(file_id, file_name, received_at, body)`` rows.

    A source ending in ``.json``, such as ``dump/*.json``, is a path to the files themselves. Any
    other source must provide them in its ``export_files`` table.
    """
    if _is_json_path(source):
        return read_export_files(spark, source)
    return spread(open_tables(spark, source)["export_files"])


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each export file into a single row, assigning file ids in path order."""
    bodies = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("body"),
    )
    file_ids = _list_files_with_ids(spark, paths)
    empty_files = file_ids.join(bodies.select("file_name"), "file_name", "left_anti")
    files = union_all([bodies.join(file_ids, "file_name"), empty_files]).fillna(
        {"body": ""}
    )
    return files.select("file_id", "file_name", "received_at", "body")


def parse_table_entries(files: DataFrame) -> DataFrame:
    """Return the array of table ``entries`` per ``file_id``, or null if the file is unreadable."""
    return evaluate_once(files, entries=_parse_body(F.col("body"))).select(
        "file_id", "entries"
    )


def load_export(files: DataFrame, tables: Iterable[str] = TABLES) -> Export:
    """Parse an export into a scratch table, for jobs that read the given tables repeatedly."""
    is_selected = F.col("table_name").isin(*tables) & F.isnotnull("row_no")
    parsed = _explode_rows_outer(files).where(is_selected | ~F.col("readable"))
    # Sort so that reading one table can skip the Parquet pages of the others.
    parsed = stage(parsed.sortWithinPartitions("table_name"))
    return Export(
        rows=parsed.where("readable").drop("readable"),
        unreadable_files=files.join(
            parsed.where("NOT readable"), "file_id", "left_semi"
        ),
    )


def split_tables(
    rows: DataFrame, table_names: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    """Split export rows by table, extracting each schema column as a string and keeping ``cells``."""
    return {
        name: rows.where(F.col("table_name") == name).selectExpr(
            *EXPORT_ORDER,
            *(f"cells['{column}'] AS {column}" for column in TABLES[name].columns),
            "cells",
        )
        for name in table_names
    }


def render_export(tables: Tables, rows_per_file: int) -> DataFrame:
    """Serialize typed tables to ``(file_id, body)`` export files, with rows ordered by id."""
    rows = union_all(
        to_raw(tables[name].select(*table.columns)).select(
            F.lit(name).alias("table_name"),
            F.col("id").cast("bigint"),
            to_compact_json(F.struct("*")).alias("row"),
        )
        for name, table in TABLES.items()
    )

    def concat_ordered(order_col: str, text_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ",\n"
        )

    entry = F.format_string(
        '{"type":"table","name":"%s","data":[%s]}',
        "table_name",
        concat_ordered("place", "row"),
    )
    return (
        number_rows(rows, ["table_name", "id"], "place")
        .withColumn("file_id", F.expr(f"(place - 1) DIV {int(rows_per_file)} + 1"))
        .repartition("file_id")
        .groupBy("file_id", "table_name")
        .agg(entry.alias("entry"))
        .groupBy("file_id")
        .agg(
            F.format_string("[%s]", concat_ordered("table_name", "entry")).alias("body")
        )
    )


def _is_json_path(source: Source) -> bool:
    return isinstance(source, str) and source.endswith(".json")


def _scan_files(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all files, the table entries of valid (``sound``) files, and the rows of each ``run``."""
    entries, rows = split_entries_and_rows(split_at_braces(spark, paths))
    body_as_array = F.concat(F.lit("["), "body", F.lit("]"))
    entries = stage(entries.withColumn("tables", _parse_body(body_as_array)))
    malformed = [
        find_malformed_files(entries),
        entries.where("body IS NOT NULL AND tables IS NULL"),
        rows.where(F.isnull("cells")),
    ]
    malformed = union_all(df.select("file_path") for df in malformed)
    readable_files = skew_safe_anti_join(
        entries.where("element = 1"), malformed, ["file_path"]
    )
    files = _list_files_with_ids(spark, paths).withColumn(
        "file_path", F.col("file_name")
    )
    files = stage(
        files.join(readable_files.select("file_path", "sound"), "file_path", "left")
    )

    marker_cols = (
        F.get("data", 0)[key].cast("bigint").alias(key) for key in ("run", "before")
    )
    table_entries = (
        entries.select("file_path", "element", F.inline("tables"))
        .join(files.where("sound"), "file_path")
        .select("file_path", "file_id", "element", "name", *marker_cols)
    )
    return files, table_entries, rows


def _list_files_with_ids(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Assign file ids from Spark's input file listing, because a scan would skip empty files."""
    file_names = sorted(spark.read.text(paths).inputFiles())
    columns = {
        "file_id": pa.array(range(1, len(file_names) + 1)),
        "file_name": pa.array(file_names),
    }
    return stage(
        spark.createDataFrame(pa.table(columns), "file_id bigint, file_name string")
    )


def _explode_rows_outer(files: DataFrame) -> DataFrame:
    """Explode files into export rows. A file or entry with no rows yields one null ``row_no``."""
    table_names = F.col("entries.name")
    last_entry_per_table = F.filter(
        "entries",
        lambda entry, index: F.array_position(F.reverse(table_names), entry["name"])
        == F.size(table_names) - index,
    )
    entries = parse_table_entries(files).select(
        "file_id",
        F.isnotnull("entries").alias("readable"),
        F.inline_outer(last_entry_per_table),
    )
    return entries.select(
        "file_id", "readable", "name", F.posexplode_outer("data")
    ).select(
        F.col("name").alias("table_name"),
        "file_id",
        (F.col("pos") + 1).alias("row_no"),
        deduplicate_keys(F.col("col")).alias("cells"),
        "readable",
    )


def _parse_body(body: Column) -> Column:
    def parse_tables(data_type: str) -> Column:
        entries = parse_json_strict(
            body, _ENTRIES_SCHEMA_TEMPLATE.format(data=data_type)
        )
        return let(
            entries,
            lambda parsed: F.when(
                F.forall(parsed, F.isnotnull),
                F.filter(parsed, lambda entry: entry["type"] == "table"),
            ),
        )

    def parse_data(entry: Column) -> Column:
        invalid_sentinel = F.array(F.lit(None).cast(JSON_OBJECT_TYPE))
        rows = F.coalesce(
            parse_json_strict(entry["data"], _DATA_SCHEMA), invalid_sentinel
        )
        return entry.withField("data", F.when(entry["data"].isNotNull(), rows))

    def is_valid_entry(entry: Column) -> Column:
        has_only_objects = F.coalesce(F.forall(entry["data"], F.isnotnull), F.lit(True))
        return entry["name"].isNotNull() & has_only_objects

    # Non-table entries may hold arbitrary ``data``, which requires the slower two-step parse.
    entries = F.coalesce(
        parse_tables(_DATA_SCHEMA), F.transform(parse_tables("string"), parse_data)
    )
    return let(entries, lambda parsed: F.when(F.forall(parsed, is_valid_entry), parsed))
