"""Bulk validation of multi-row INSERT statements against the schema constraints.

The result is the same as running the statements sequentially, parent tables first. Statements are
atomic: one invalid row rejects the whole statement, which has no side effects and consumes no ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.cells import (
    apply_defaults,
    declarations,
    first_problem,
    inspect_cells,
    normal_cells,
    typed_columns,
)
from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.expressions import nested_literal
from shopweave.functions.json_text import JSON_OBJECT_TYPE, deduplicate_keys
from shopweave.functions.money import subtotal
from shopweave.functions.text_form import to_text
from shopweave.operators.frames import evaluate_once, union_all, skew_safe_semi_join
from shopweave.operators.integrity import (
    get_row_ids,
    unique_key,
    with_generated_columns,
)
from shopweave.operators.key_conflicts import find_conflicting_statements
from shopweave.operators.ordering import number_rows, build_ordered_groups
from shopweave.schema import (
    FOREIGN_KEYS,
    PRICE_TYPE,
    TABLES,
    ConstraintViolation,
    Table,
)
from shopweave.sources.commands import filter_valid_commands
from shopweave.sources.scratch import stage, together
from shopweave.sources.tables import Tables

_UNIQUE_KEY_TABLES = [table for table in TABLES.values() if table.unique]
_TABLE_COUNTS_TYPE = "map<string,bigint>"


def submitted_rows(commands_df: DataFrame) -> DataFrame:
    """Explode valid INSERT commands into rows of ``command_id, issued_at, target, row_no, cells``."""
    statements_df = filter_valid_commands(commands_df.where("action = 'INSERT'"))
    exploded_payload = F.posexplode(
        F.from_json("payload", f"array<{JSON_OBJECT_TYPE}>")
    )
    rows_df = statements_df.select(
        "command_id", "issued_at", "target", exploded_payload
    )
    cells = deduplicate_keys(F.col("col"))
    return rows_df.withColumns({"row_no": F.col("pos") + 1, "cells": cells}).drop(
        "pos", "col"
    )


def validate_inserts(tables: Tables, submitted_df: DataFrame) -> DataFrame:
    """Return each submitted row with its new ``id`` and ``cells``, or its rejection ``reason``."""
    spark = submitted_df.sparkSession
    rows_df, max_ids = together(
        spark,
        lambda: stage(normalize_insert_rows(submitted_df)),
        lambda: _get_max_ids(tables),
    )
    statements_df, unresolved_df = together(
        spark,
        lambda: stage(_summarize_statements(tables, rows_df)),
        lambda: stage(_find_unresolved_foreign_keys(tables, rows_df)),
    )
    results_df = _resolve_dependent_statements(
        statements_df, unresolved_df, _get_unique_key_claims(rows_df), max_ids
    )

    # A statement's id offset is the table's max id plus the row count of earlier accepted statements.
    added_count = F.when(F.isnull("reason"), F.col("row_count"))
    running_totals = build_ordered_groups(
        results_df, ["target"], ["command_id"]
    ).running_sum("added", added_count)
    id_offset = (
        nested_literal(max_ids, _TABLE_COUNTS_TYPE)[F.col("target")]
        + F.col("added")
        - added_count
    )
    offsets_df = running_totals.rows.select(
        "command_id", "reason", id_offset.alias("before")
    )
    joined_df = rows_df.drop("reason").join(offsets_df, "command_id")
    return joined_df.withColumn("id", F.col("before") + F.col("row_no")).selectExpr(
        "command_id",
        "row_no",
        "target",
        "id",
        "if(id IS NULL, NULL, map_concat(map('id', string(id)), cells)) AS cells",
        "reason",
    )


def append_accepted_rows(
    tables: Tables, table_name: str, validated_df: DataFrame
) -> DataFrame:
    """Return the table with its accepted rows appended and its generated columns computed."""
    table = TABLES[table_name]
    accepted_df = validated_df.where(
        (F.col("target") == table_name) & F.isnull("reason")
    )
    new_rows_df = accepted_df.select(*typed_columns(table, "cells"))
    return with_generated_columns(
        tables[table_name].select(*table.columns).union(new_rows_df), table
    )


def insert_rows(
    tables: Tables,
    table_name: str,
    df: DataFrame,
    order_by: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Return the table after a single INSERT of ``df``. Columns may be typed, strings or omitted."""
    text_columns = [
        to_text(F.col(field.name), field.dataType.simpleString()) for field in df.schema
    ]
    submitted_df = number_rows(df, order_by, "_row_no").select(
        F.lit(0).alias("command_id"),
        timestamp_or_now(now).alias("issued_at"),
        F.lit(table_name).alias("target"),
        F.col("_row_no").alias("row_no"),
        F.map_from_arrays(F.lit(df.columns), F.array(*text_columns)).alias("cells"),
    )
    validated_df = validate_inserts(tables, submitted_df)
    if rejected_row := validated_df.where(F.isnotnull("reason")).first():
        raise ConstraintViolation(
            f"Cannot insert into {table_name}: {rejected_row.reason}"
        )
    return append_accepted_rows(tables, table_name, validated_df)


def normalize_insert_rows(submitted_df: DataFrame, own_ids: bool = False) -> DataFrame:
    """Normalize each row's ``cells`` and add its unique ``key`` and any row-level error ``reason``.

    The ``id`` cell is required if ``own_ids`` is true, and ignored otherwise.
    """
    target = F.col("target")
    cells = F.col("cells")
    inspected = F.col("inspected")
    rows_df = evaluate_once(
        submitted_df, filled=apply_defaults(target, cells, F.col("issued_at"))
    )
    cell_results = inspect_cells(target, F.col("filled"))
    if not own_ids:
        cell_results = F.filter(cell_results, lambda cell: cell["name"] != "id")
    rows_df = evaluate_once(rows_df, inspected=cell_results).withColumn(
        "cells", normal_cells(inspected)
    )

    amount = subtotal(
        cells["quantity"].try_cast("int"), cells["unit_price"].try_cast(PRICE_TYPE)
    )
    overflow_reason = F.when(
        (target == "order_item") & amount.isNull(), "subtotal: out_of_range"
    )
    keys = [
        F.when(target == table.name, _key(table, cells.getItem))
        for table in _UNIQUE_KEY_TABLES
    ]
    return rows_df.select(
        "command_id",
        "row_no",
        "target",
        "cells",
        F.coalesce(*keys).alias("key"),
        F.coalesce(first_problem(inspected), overflow_reason).alias("reason"),
    )


def _key(table: Table, get_column: Callable[[str], Column]) -> Column:
    """Encode a unique key as a string. It is unambiguous, as only the last part can be free text."""
    parts = [part.cast("string") for part in unique_key(table, get_column)]
    return F.concat_ws("/", F.lit(table.name), *parts)


def _get_unique_key_claims(rows_df: DataFrame) -> DataFrame:
    """Return the ``command_id`` and unique ``key`` of each valid row that has one."""
    return rows_df.where(F.isnull("reason") & F.isnotnull("key")).select(
        "command_id", "key"
    )


def _get_max_ids(tables: Tables) -> dict[str, int]:
    """Return each table's maximum id, or 0 if the table is empty."""
    max_id_rows = get_row_ids(tables).groupBy("table_name").agg(F.max("id")).collect()
    return dict.fromkeys(TABLES, 0) | dict(max_id_rows)


def _find_unresolved_foreign_keys(tables: Tables, rows_df: DataFrame) -> DataFrame:
    """Return the min and max foreign key with no existing parent, per statement and parent table."""
    parent_ids_df = get_row_ids(tables, sorted({fk.parent for _, fk in FOREIGN_KEYS}))
    fk_fields = F.filter(
        declarations()[F.col("target")], lambda field: field["parent"].isNotNull()
    )
    return (
        rows_df.select("command_id", "cells", F.inline(fk_fields))
        .selectExpr(
            "command_id",
            "parent AS table_name",
            "try_cast(cells[name] AS bigint) AS id",
        )
        .dropna()
        .join(parent_ids_df, ["table_name", "id"], "left_anti")
        .groupBy("command_id", "table_name")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    )


def _summarize_statements(tables: Tables, rows_df: DataFrame) -> DataFrame:
    """Return each statement's ``row_count`` and any rejection ``reason`` independent of the others."""
    existing_keys_df = union_all(
        tables[table.name].select(_key(table, F.col).alias("key"))
        for table in _UNIQUE_KEY_TABLES
    )
    claims_df = _get_unique_key_claims(rows_df)
    matched_keys_df = skew_safe_semi_join(existing_keys_df, claims_df, ["key"])
    duplicates_df = claims_df.groupBy("command_id", "key").count().where("count > 1")
    conflicts_df = union_all(
        [skew_safe_semi_join(claims_df, matched_keys_df, ["key"]), duplicates_df]
    )
    statements_df = rows_df.groupBy("command_id", "target").agg(
        F.count("*").alias("row_count"),
        F.min_by("reason", F.when(F.isnotnull("reason"), F.col("row_no"))).alias(
            "reason"
        ),
    )
    return _reject_statements(statements_df, conflicts_df, "duplicate key")


def _resolve_dependent_statements(
    statements_df: DataFrame,
    unresolved_df: DataFrame,
    claims_df: DataFrame,
    max_ids: dict[str, int],
) -> DataFrame:
    """Add the rejection reasons that depend on which other statements are accepted.

    Accepted rows have consecutive ids, so their count per table determines whether a foreign key
    references one of them. The counts are estimated and then refined. Each iteration resolves one more
    dependency level of tables, and is only needed if the estimation error affects a foreign key.
    """

    def is_dangling(row_counts: dict[str, int]) -> Column:
        parent_table = F.col("table_name")
        new_max_ids = {
            name: max_id + row_counts.get(name, 0) for name, max_id in max_ids.items()
        }
        is_too_low = (
            F.col("lowest") <= nested_literal(max_ids, _TABLE_COUNTS_TYPE)[parent_table]
        )
        return is_too_low | (
            F.col("highest")
            > nested_literal(new_max_ids, _TABLE_COUNTS_TYPE)[parent_table]
        )

    def count_accepted_rows(df: DataFrame) -> dict[str, int]:
        return dict(
            df.where(F.isnull("reason")).groupBy("target").sum("row_count").collect()
        )

    estimated_counts = count_accepted_rows(statements_df)
    while True:
        results_df = _reject_statements(
            statements_df,
            unresolved_df.where(is_dangling(estimated_counts)),
            "dangling foreign key",
        )
        valid_claims_df = claims_df.join(
            results_df.where(F.isnull("reason")), "command_id", "left_semi"
        )
        results_df = stage(
            _reject_statements(
                results_df,
                find_conflicting_statements(valid_claims_df),
                "duplicate key",
            )
        )
        accepted_counts = count_accepted_rows(results_df)
        if unresolved_df.where(
            is_dangling(estimated_counts) != is_dangling(accepted_counts)
        ).isEmpty():
            return results_df
        estimated_counts = accepted_counts


def _reject_statements(
    statements_df: DataFrame, violations_df: DataFrame, reason: str
) -> DataFrame:
    """Set ``reason`` on the statements in ``violations_df``, unless they already have one."""
    rejections_df = (
        violations_df.select("command_id")
        .distinct()
        .withColumn("offence", F.lit(reason))
    )
    joined_df = statements_df.join(rejections_df, "command_id", "left")
    return joined_df.withColumn("reason", F.coalesce("reason", "offence")).drop(
        "offence"
    )
