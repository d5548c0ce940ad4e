"""Load a SQL seed script into the typed tables without a database server."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.clock import timestamp_or_now
from shopweave.functions.json_text import to_compact_json
from shopweave.functions.text_form import from_text, columns_as_strings, to_text
from shopweave.operators.frames import join_summary, union_all, skew_safe_anti_join
from shopweave.operators.integrity import with_generated_columns
from shopweave.operators.ordering import build_ordered_groups
from shopweave.schema import NOW, TABLES, TIMESTAMP_TYPE, Field, Table
from shopweave.sources.scratch import scratch_scope, stage
from shopweave.sources.sql_script import STATEMENT_KEY, read_inserts, mask_passwords
from shopweave.sources.store import Store

log = logging.getLogger(__name__)

_SCRIPT_ORDER = [*STATEMENT_KEY, "part_no"]


@scratch_scope()
def load_sql_script(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Load a script's INSERT statements into the ten typed tables and return the loaded rows.

    Supported values are numbers, TRUE, FALSE, NULL, single-quoted strings and
    ``SHA2('text', 256)``. An omitted column takes its declared default (``now`` for timestamps),
    or null if it has none. Omitted ids are assigned from 1 per table, in script order. Key, check
    and enum constraints are not enforced; run ``check_all_rules`` on the target to validate them.

    An INSERT that is truncated, cannot be parsed or has a type mismatch is written in full to
    ``rejected_statements``. Other statement types are ignored. The tables are overwritten in one
    commit, so the load is idempotent.
    """
    statements, parts = read_inserts(spark, source)
    rows = stage(_build_typed_rows(statements, parts, now), "zstd")
    errors = union_all([statements, rows]).dropna(subset="reason")
    rejected = stage(
        errors.groupBy(*STATEMENT_KEY).agg(F.min("reason").alias("reason"))
    )
    accepted_rows = _assign_missing_ids(
        skew_safe_anti_join(rows, rejected, STATEMENT_KEY)
    )

    typed_tables = {
        name: accepted_rows.where(F.col("table_name") == name)
        .select(*table.columns)
        .transform(with_generated_columns, table)
        for name, table in TABLES.items()
    }
    rejected_parts = join_summary(parts, rejected, STATEMENT_KEY).select(
        *_SCRIPT_ORDER, mask_passwords(F.col("text")).alias("text"), "reason"
    )
    store = Store(spark, target)
    store.commit({**typed_tables, "rejected_statements": rejected_parts})

    log.info("Rows loaded per table: %s", store.counts(TABLES))
    if rejected_count := rejected.count():
        log.warning("Set %d INSERT statements aside in %s", rejected_count, store.root)
    return union_all(
        store[name].select(
            F.lit(name).alias("table_name"),
            "id",
            to_compact_json(F.struct(*columns_as_strings(table))).alias("stored"),
        )
        for name, table in TABLES.items()
    )


def _build_typed_rows(
    statements: DataFrame, parts: DataFrame, now: datetime
) -> DataFrame:
    """Return typed rows for the parsed statements, with ``reason`` set on a type mismatch."""
    parsed = statements.where(F.isnull("reason"))
    statement_no = F.col("statement_no")
    # Scripts usually group statements by table, so these bounds let each scan skip other tables.
    bounds = (
        parsed.groupBy("table_name")
        .agg(F.min(statement_no), F.max(statement_no))
        .collect()
    )
    range_filters = {
        name: statement_no.between(first, last) for name, first, last in bounds
    }

    def build_table_rows(table: Table) -> DataFrame:
        positions = (
            F.expr(f"int(array_position(columns, '{n}')) - 1 AS {n}")
            for n in table.columns
        )
        inserts = parsed.where(F.col("table_name") == table.name)
        inserts = inserts.select(
            *STATEMENT_KEY, "table_name", F.struct(*positions).alias("slots")
        )
        rows = parts.where(range_filters.get(table.name, "false")).dropna(
            subset="values"
        )
        return _typed(join_summary(rows, inserts, STATEMENT_KEY), table, now)

    return union_all(map(build_table_rows, TABLES.values()))


def _typed(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Cast ``values`` to typed columns. ``slots`` holds each column's index, or -1 if omitted."""

    def get_raw_value(field: Field) -> Column:
        return F.get("values", F.col("slots")[field.name])

    def cast_or_default(field: Field) -> Column:
        default = (
            to_text(timestamp_or_now(now), TIMESTAMP_TYPE)
            if field.default == NOW
            else F.lit(field.default)
        )
        provided = F.when(
            F.col("slots")[field.name] >= 0, from_text(get_raw_value(field), field.type)
        )
        return provided.otherwise(default.try_cast(field.type))

    type_errors = (
        F.when(
            F.isnull(field.name) & get_raw_value(field).isNotNull(),
            f"{field.name}: wrong type",
        )
        for field in table.fields
    )
    return df.withColumns(
        {field.name: cast_or_default(field) for field in table.fields}
    ).select(
        *_SCRIPT_ORDER,
        "table_name",
        *table.columns,
        F.coalesce(*type_errors).alias("reason"),
    )


def _assign_missing_ids(df: DataFrame) -> DataFrame:
    """Fill null ids sequentially per table, sorting only rows not contiguous in their statement."""
    without_id = df.where(F.isnull("id"))
    spans = without_id.groupBy("table_name", *STATEMENT_KEY).agg(
        F.count("*").alias("_count"),
        F.expr(
            "if(count(*) = max(part_no) - min(part_no) + 1, min(part_no), NULL) AS _first"
        ),
    )
    spans = build_ordered_groups(stage(spans), ["table_name"], STATEMENT_KEY)
    spans = stage(
        spans.running_sum("_last_id", F.col("_count")).rows.drop("table_name")
    )

    with_spans = join_summary(without_id, spans, STATEMENT_KEY)
    contiguous = with_spans.where("_first IS NOT NULL").withColumn(
        "_no", F.expr("part_no - _first + 1")
    )
    interleaved = build_ordered_groups(
        stage(with_spans.where("_first IS NULL")), STATEMENT_KEY, ["part_no"]
    )
    numbered = contiguous.unionByName(interleaved.numbered("_no").rows)
    numbered = numbered.withColumn("id", F.expr("_last_id - _count + _no")).select(
        *df.columns
    )
    return df.where(F.isnotnull("id")).union(numbered)
