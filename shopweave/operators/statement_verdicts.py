"""Validate a sequence of INSERT, UPDATE and DELETE statements in bulk against key constraints.

A *step* is the effect of one statement on one row. All steps are initially assumed to succeed. Each
iteration then validates every statement against the state produced by the assumed steps before it:

1. Window functions over each row's history give its key values before and after each step.
2. A row holds *tokens*: its id, its unique key, and a ``use`` of each parent it references through
   a restricting foreign key. Running sums per token (the *ledger*) show whether a parent exists,
   a unique key is taken or a delete is blocked.

The results become the next iteration's assumptions. A statement depends only on earlier ones, so
this converges to the result of sequential execution. The number of iterations equals the longest
chain of results that flip one another. A delete that matches no row is assumed not to apply, so
repeated deletes of a referenced row are all rejected at once and do not form a chain.

Only the first iteration sorts all the rows and tokens referenced by the log. Later iterations are
incremental and process a worklist: the rows of the steps that just flipped, the tokens whose
entries changed as a result, and the statements that touch either.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.money import subtotal
from shopweave.functions.text import loose_key
from shopweave.operators.frames import (
    join_summary,
    union_all,
    skew_safe_semi_join,
    skew_safe_anti_join,
)
from shopweave.operators.inserts import normalize_insert_rows, submitted_rows
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.updates import (
    ROW_KEY,
    validate_updates,
    parse_update_statements,
)
from shopweave.operators.worklists import Revisable
from shopweave.schema import FOREIGN_KEYS, PRICE_TYPE, TABLES, Field, Table
from shopweave.sources.commands import target_row_id, filter_valid_commands
from shopweave.sources.scratch import release, stage
from shopweave.sources.tables import Tables

log = logging.getLogger(__name__)

_SUBTOTAL_COLUMNS = ("quantity", "unit_price")
# Per table, the columns that can affect validation. A step stores them in its ``watched`` array.
_TRACKED_COLUMNS = {
    name: [
        f.name
        for f in table.fields
        if f.parent or f.name in (*table.unique, *_SUBTOTAL_COLUMNS)
    ]
    for name, table in TABLES.items()
}
_TRACKED_INDEXES = range(max(map(len, _TRACKED_COLUMNS.values())))
_STEP_COLUMNS = [*ROW_KEY, "command_id", "action", "watched", "owner"]
# ``detail`` is only populated for two-column unique keys.
_TOKEN_SCOPE_FIELDS = ["kind", "holder", "value"]
_TOKEN_FIELDS = [*_TOKEN_SCOPE_FIELDS, "detail"]
_FK_RESTRICT_REASON = "restricted by a foreign key"


def validate_statements(tables: Tables, commands: DataFrame) -> DataFrame:
    """Return every step of the usable statements, with a ``reason`` if its statement is rejected.

    The other columns are ``command_id``, ``issued_at``, ``action``, ``table_name``, ``id`` and the
    normalized ``cells`` written. A row removed by a cascading delete has the action ``CASCADE``.
    """
    steps = stage(_build_steps(commands))
    invalid = stage(_find_invalid_statements(steps))
    blocked_deletes = _find_blocked_deletes(tables, steps).join(
        invalid, "command_id", "left_anti"
    )
    invalid = invalid.union(stage(blocked_deletes))
    resolved = _resolve_key_constraints(
        tables, steps.join(invalid, "command_id", "left_anti")
    )
    rejected = resolved.select("command_id", "reason").dropna().distinct()
    validated = steps.drop("reason", "key").join(
        invalid.union(rejected), "command_id", "left"
    )
    cascades = resolved.where("action = 'CASCADE' AND applied").select(
        *ROW_KEY, "command_id", "action"
    )
    return stage(union_all([validated, cascades]))


def _build_steps(commands: DataFrame) -> DataFrame:
    inserts = normalize_insert_rows(submitted_rows(commands), own_ids=True).selectExpr(
        "command_id",
        "'INSERT' AS action",
        "target AS table_name",
        "bigint(cells['id']) AS id",
        "cells",
        "key",
        "reason",
    )
    updates = validate_updates(parse_update_statements(commands, clear_passwords=True))
    deletes = filter_valid_commands(commands.where("action = 'DELETE'")).select(
        "command_id",
        "action",
        F.col("target").alias("table_name"),
        target_row_id().alias("id"),
    )
    return union_all([inserts, updates.withColumn("action", F.lit("UPDATE")), deletes])


def _find_invalid_statements(steps: DataFrame) -> DataFrame:
    """Find statements that are invalid regardless of table contents, each with its ``reason``."""
    duplicates = [
        steps.dropna(subset=name)
        .groupBy("command_id", name)
        .count()
        .where("count > 1")
        .selectExpr("command_id", f"'duplicate {name}' AS reason")
        for name in ("id", "key")
    ]
    reasons = union_all([steps.select("command_id", "reason").dropna(), *duplicates])
    return reasons.groupBy("command_id").agg(F.min("reason").alias("reason"))


def _find_blocked_deletes(tables: Tables, steps: DataFrame) -> DataFrame:
    """Find deletes whose cascade is blocked by stored rows that no statement reparents or deletes.

    Rejecting them up front avoids generating a step for every pair of delete and child row.
    """

    def get_unchanged_references(
        name: str, fk: Field, exclude_deleted: bool
    ) -> DataFrame:
        updates_fk = (F.col("action") == "UPDATE") & F.map_contains_key(
            "cells", fk.name
        )
        deletes_row = (F.col("action") == "DELETE") & F.lit(exclude_deleted)
        changes = steps.where(
            (F.col("table_name") == name) & (updates_fk | deletes_row)
        )
        return skew_safe_anti_join(tables[name].select("id", fk.name), changes, ["id"])

    cascade_fks = {child: fk for child, fk in FOREIGN_KEYS if fk.cascade}
    blocked_keys = []
    for referencing_table, fk in FOREIGN_KEYS:
        if (
            cascade_fk := cascade_fks.get(fk.parent)
        ) and referencing_table not in cascade_fks:
            referenced_ids = (
                get_unchanged_references(referencing_table, fk, exclude_deleted=True)
                .select(fk.name)
                .toDF("id")
            )
            children = skew_safe_semi_join(
                get_unchanged_references(fk.parent, cascade_fk, exclude_deleted=False),
                referenced_ids,
                ["id"],
            )
            parents = skew_safe_semi_join(
                tables[cascade_fk.parent],
                children.select(cascade_fk.name).toDF("id"),
                ["id"],
            )
            blocked_keys.append(
                parents.select(F.lit(cascade_fk.parent).alias("table_name"), "id")
            )
    deletes = skew_safe_semi_join(
        steps.where("action = 'DELETE'"), union_all(blocked_keys), ROW_KEY
    )
    return deletes.select("command_id", F.lit(_FK_RESTRICT_REASON).alias("reason"))


def _resolve_key_constraints(tables: Tables, valid_steps: DataFrame) -> DataFrame:
    """Return the steps subject to key constraints, each with a ``reason`` and ``applied`` flag."""
    written_values = _coalesce_per_table(
        lambda table: _tracked_values(table, F.col("cells").getItem)
    )
    steps = stage(
        valid_steps.select(
            *ROW_KEY, "command_id", "action", written_values.alias("watched")
        ).where("action != 'UPDATE' OR size(array_compact(watched)) > 0")
    )
    stored = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"), "id", _tracked_values(table, F.col)
        )
        for name, table in TABLES.items()
    )
    steps = stage(union_all([steps, _possible_cascades(stored, steps)]))
    initial_rows = stage(
        skew_safe_semi_join(stored, steps, ROW_KEY).withColumn(
            "action", F.lit("INSERT")
        )
    )
    initial_counts = stage(
        _count_initial_tokens(stored, union_all([initial_rows, steps]))
    )
    initial_rows, steps = (
        df.withColumn("applied", F.lit(True)) for df in (initial_rows, steps)
    )
    return _iterate_to_fixed_point(initial_rows, steps, initial_counts)


def _iterate_to_fixed_point(
    starts: DataFrame, steps: DataFrame, stock: DataFrame
) -> DataFrame:
    """Revalidate the steps until each ``applied`` result matches its ``assumed`` value.

    ``starts`` holds the initial state of the affected rows, and ``stock`` the initial token counts.
    """
    max_row_steps = _max_group_size(steps, ROW_KEY) + 1
    effect_cols = [
        *_STEP_COLUMNS,
        F.col("applied").alias("assumed"),
        *_step_effect_columns(),
    ]

    def compute_effects(rows: DataFrame) -> DataFrame:
        return _with_previous_state(rows, max_row_steps).select(*effect_cols)

    effects = Revisable(compute_effects(union_all([starts, steps])), ROW_KEY)
    ledger = Revisable(
        _evaluate_ledger(union_all([stock, _build_ledger_entries(effects.rows)])),
        ["token"],
    )
    max_token_entries = _max_group_size(ledger.rows, ["token"])
    validated = _with_verdicts(effects.rows, ledger.rows)
    for iteration in count(1):
        flipped = stage(
            validated.where("applied != assumed").select(
                *ROW_KEY, "command_id", "applied"
            )
        )
        if not (num_flipped := flipped.count()):
            log.info("The verdicts settled in %d passes", iteration)
            return stage(_with_verdicts(effects.rows, ledger.rows))
        log.info("Pass %d overturned %d steps", iteration, num_flipped)

        row_keys = flipped.select(*ROW_KEY).distinct()
        stale = join_summary(
            union_all([starts.drop("applied"), effects.rows]), row_keys, ROW_KEY, "semi"
        )
        stale = stage(stale.join(flipped, [*ROW_KEY, "command_id"], "left"))
        assumption = F.coalesce("applied", "assumed", F.lit(True))
        new_effects = effects.revise(
            row_keys, compute_effects(stale.withColumn("applied", assumption))
        )

        deltas = _aggregate_entries(
            _build_ledger_entries(new_effects).union(
                _build_ledger_entries(stale, sign=-1)
            )
        )
        deltas = stage(deltas.where("net != 0 OR asked != 0"))
        tokens = deltas.select("token").distinct()
        max_token_entries += _max_group_size(deltas, ["token"])
        entries = union_all(
            [join_summary(ledger.rows, tokens, ["token"], "semi"), deltas]
        )
        new_entries = ledger.revise(
            tokens, _evaluate_ledger(entries, max_token_entries)
        )

        affected = union_all(
            [new_effects, new_entries.where("NOT reason <=> former_reason")]
        )
        affected = stage(affected.select("command_id").distinct())
        affected_dfs = (
            state.rows.join(affected, "command_id", "semi")
            for state in (effects, ledger)
        )
        validated = _with_verdicts(*affected_dfs)
        release(flipped, stale, deltas)


def _max_group_size(rows: DataFrame, keys: list[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _possible_cascades(stored: DataFrame, steps: DataFrame) -> DataFrame:
    """Build a CASCADE step per delete and each row that is ever a child of the deleted ``owner``.

    The schema declares no multi-level cascades, so only direct children are considered.
    """
    parent_links = union_all([stored, steps]).select(
        *ROW_KEY, _cascade_parent("watched").alias("owner")
    )
    deletes = steps.where("action = 'DELETE'").selectExpr(
        "command_id", "concat(table_name, '/', id) AS owner", "'CASCADE' AS action"
    )
    child_tables = [child for child, fk in FOREIGN_KEYS if fk.cascade]
    candidates = skew_safe_semi_join(
        parent_links.where(F.col("table_name").isin(child_tables)), deletes, ["owner"]
    )
    return candidates.distinct().join(deletes, "owner")


def _count_initial_tokens(stored: DataFrame, steps: DataFrame) -> DataFrame:
    """Count the stored rows holding each token that a step may check, as its initial ``net``."""
    checked_tokens = steps.select(
        F.inline(F.concat(_constraint_tokens("watched"), _delete_blocker_token()))
    )
    held_tokens = skew_safe_semi_join(
        stored.select(F.inline(_held_tokens("watched"))),
        checked_tokens,
        _TOKEN_SCOPE_FIELDS,
    )
    return held_tokens.groupBy(F.struct(*_TOKEN_FIELDS).alias("token")).agg(
        F.count("*").alias("net")
    )


def _with_previous_state(steps: DataFrame, at_most: int) -> DataFrame:
    """Add whether each step's row ``existed``, and its ``old`` and ``new`` tracked values."""
    history = build_ordered_groups(steps, ROW_KEY, ["command_id"], at_most).previous(
        "existed", F.expr("if(applied AND action != 'UPDATE', action = 'INSERT', NULL)")
    )
    for i in _TRACKED_INDEXES:
        history = history.previous(
            f"old_{i}", F.when(F.col("applied"), F.get("watched", i))
        )
    return history.rows.dropna(subset="command_id").withColumns(
        {
            "existed": F.expr("existed <=> true"),
            "old": F.array(*(f"old_{i}" for i in _TRACKED_INDEXES)),
            "new": F.array(
                *(F.coalesce(F.get("watched", i), f"old_{i}") for i in _TRACKED_INDEXES)
            ),
        }
    )


def _step_effect_columns() -> list[Column]:
    """Return the columns that describe a step's effect.

    These are whether it ``found`` its row, any row-level error (``fault``), and the tokens that it
    releases (``gives_up``), acquires (``takes``) and checks (``asks``).
    """

    def tokens_if(condition: str, tokens: Column) -> Column:
        return F.when(F.expr(condition), tokens).otherwise(F.array())

    writes_row = "action = 'INSERT' OR action = 'UPDATE' AND existed"
    found = F.col("existed") & (
        F.isnull("owner") | (F.col("owner") == _cascade_parent("old"))
    )
    changed_keys = F.array_except(
        _constraint_tokens("new"), tokens_if("existed", _constraint_tokens("old"))
    )

    quantity_idx, price_idx = (
        _TRACKED_COLUMNS["order_item"].index(name) for name in _SUBTOTAL_COLUMNS
    )
    amount = subtotal(
        F.get("new", quantity_idx).try_cast("int"),
        F.get("new", price_idx).try_cast(PRICE_TYPE),
    )
    affects_subtotal = F.coalesce(
        F.get("watched", quantity_idx), F.get("watched", price_idx)
    ).isNotNull()
    overflows = (
        F.expr(f"table_name = 'order_item' AND ({writes_row})")
        & affects_subtotal
        & amount.isNull()
    )
    error = F.when(F.expr("action = 'INSERT' AND existed"), "duplicate id")
    return [
        found.alias("found"),
        error.when(overflows, "subtotal: out_of_range").alias("fault"),
        tokens_if("applied AND existed", _held_tokens("old")).alias("gives_up"),
        tokens_if(f"applied AND ({writes_row})", _held_tokens("new")).alias("takes"),
        F.when(F.expr(writes_row), changed_keys)
        .when(found, _delete_blocker_token())
        .alias("asks"),
    ]


def _build_ledger_entries(effects: DataFrame, sign: int = 1) -> DataFrame:
    """Emit each step's ``net`` change in holders per ``token``, marking checks in ``asked``."""
    unpivot_expr = "stack(3, gives_up, -1L, 0L, takes, 1L, 0L, asks, 0L, 1L) AS (tokens, net, asked)"
    return effects.selectExpr("command_id", unpivot_expr).selectExpr(
        "command_id",
        "explode(tokens) AS token",
        f"{sign} * net AS net",
        f"{sign} * asked AS asked",
    )


def _aggregate_entries(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("net", "asked"))
    return entries.groupBy("token", "command_id").agg(*totals, *extra_aggs)


def _evaluate_ledger(entries: DataFrame, at_most: int | None = None) -> DataFrame:
    """Aggregate to one entry per token and statement, with any constraint violation ``reason``."""
    previous_reason = (
        F.max("reason") if "reason" in entries.columns else F.lit(None).cast("string")
    )
    ledger = _aggregate_entries(entries, previous_reason.alias("former_reason"))
    token_groups = build_ordered_groups(ledger, ["token"], ["command_id"], at_most)
    reason_sql = f"""CASE
        WHEN token.kind = 'id' AND after = net THEN 'dangling foreign key'
        WHEN token.kind = 'key' AND after > net THEN 'duplicate key'
        WHEN token.kind = 'use' AND after > net THEN '{_FK_RESTRICT_REASON}'
    END"""
    return (
        token_groups.running_sum("after", F.col("net"))
        .rows.withColumn("reason", F.when(F.col("asked") > 0, F.expr(reason_sql)))
        .drop("after")
    )


def _with_verdicts(effects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the statement's rejection ``reason`` and an ``applied`` flag to each step.

    The inputs must cover all steps of each statement they include. Deleting a nonexistent row is a
    no-op (``idle``): the statement is never rejected, and none of its steps is applied.
    """
    noop_expr = "if(action = 'DELETE' AND NOT found, true, NULL) AS idle"
    check_results = union_all(
        [
            ledger.where(F.isnotnull("reason")).select("command_id", "reason"),
            effects.selectExpr("command_id", "fault AS reason", noop_expr).where(
                "idle OR reason != ''"
            ),
        ]
    )
    statement_results = check_results.groupBy("command_id").agg(
        F.expr("if(max(idle), NULL, min(reason)) AS reason"),
        F.max("idle").alias("idle"),
    )
    applied_expr = (
        "reason IS NULL AND idle IS NULL AND (action != 'CASCADE' OR found) AS applied"
    )
    validated = join_summary(effects, statement_results, ["command_id"], "left")
    return validated.selectExpr(*_STEP_COLUMNS, "assumed", "reason", applied_expr)


def _coalesce_per_table(build_expr: Callable[[Table], Column]) -> Column:
    cases = (
        F.when(F.col("table_name") == name, build_expr(table))
        for name, table in TABLES.items()
    )
    return F.coalesce(*cases)


def _tracked_values(table: Table, get_column: Callable[[str], Column]) -> Column:
    """Return a row's tracked values, normalized to match how the database compares them."""
    normalized = [
        (
            loose_key(get_column(name))
            if table.field(name).type == "string"
            else get_column(name).cast("string")
        )
        for name in _TRACKED_COLUMNS[table.name]
    ]
    return F.array(*normalized).alias("watched")


def _cascade_parent(values: str) -> Column:
    """Return the key of the parent whose deletion cascades to a row with these tracked values."""
    cases = [
        f"WHEN '{child}' THEN concat('{fk.parent}/', {_tracked_value_sql(values, child, fk.name)})"
        for child, fk in FOREIGN_KEYS
        if fk.cascade
    ]
    return F.expr(f"CASE table_name {' '.join(cases)} END")


def _held_tokens(values: str) -> Column:
    """Return the tokens held by a row with these tracked values."""

    def build_id_and_use_tokens(table: Table) -> list[str]:
        restrict_fks = [fk for fk in table.foreign_keys if not fk.cascade]
        use_tokens = [
            _token_sql(
                "use", fk.parent, _tracked_value_sql(values, table.name, fk.name)
            )
            for fk in restrict_fks
        ]
        return [_token_sql("id", table.name, "string(id)"), *use_tokens]

    return _tokens_with_unique_key(values, build_id_and_use_tokens)


def _constraint_tokens(values: str) -> Column:
    """Return the tokens to check for a row with these values: its parent ids and unique key."""

    def build_parent_tokens(table: Table) -> list[str]:
        fks = table.foreign_keys
        return [
            _token_sql("id", fk.parent, _tracked_value_sql(values, table.name, fk.name))
            for fk in fks
        ]

    return _tokens_with_unique_key(values, build_parent_tokens)


def _delete_blocker_token() -> Column:
    """Return the ``use`` token that blocks a row's deletion while another row holds it."""
    return F.expr(
        "array(struct('use' kind, table_name holder, string(id) value, '' detail))"
    )


def _tokens_with_unique_key(
    values: str, build_base_tokens: Callable[[Table], list[str]]
) -> Column:
    def build_tokens_sql(table: Table) -> str:
        key_parts = [
            _tracked_value_sql(values, table.name, name) for name in table.unique
        ]
        return ", ".join(
            build_base_tokens(table)
            + ([_token_sql("key", table.name, *key_parts)] if key_parts else [])
        )

    cases = (
        f"WHEN '{name}' THEN array({build_tokens_sql(table)})"
        for name, table in TABLES.items()
    )
    return F.expr(f"CASE table_name {' '.join(cases)} END")


def _token_sql(kind: str, table_name: str, value: str, detail: str = "''") -> str:
    return (
        f"struct('{kind}' kind, '{table_name}' holder, {value} value, {detail} detail)"
    )


def _tracked_value_sql(values: str, table: str, column: str) -> str:
    return f"get({values}, {_TRACKED_COLUMNS[table].index(column)})"
