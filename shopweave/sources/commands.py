"""Read the command log of table statements and document commands (at-least-once delivery)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.expressions import let
from shopweave.functions.json_text import (
    JSON_OBJECT_TYPE,
    STRING_CONTENT_PATTERN,
    parse_json_strict,
)
from shopweave.functions.text_form import from_text
from shopweave.operators.frames import evaluate_once, spread
from shopweave.schema import COLLECTIONS, TABLES
from shopweave.sources.scratch import stage
from shopweave.sources.store import Append

STATEMENT_ACTIONS = ("INSERT", "UPDATE", "DELETE")
DOCUMENT_INSERTS = ("insertOne", "insertMany")
DOCUMENT_UPDATES = ("updateOne", "updateMany")
DOCUMENT_DELETES = ("deleteOne", "deleteMany")
DOCUMENT_WRITES = DOCUMENT_INSERTS + DOCUMENT_UPDATES + DOCUMENT_DELETES
ACTIONS = (*STATEMENT_ACTIONS, *DOCUMENT_WRITES, "find")

_PASSWORD_CELL_PATTERN = rf'("password"\s*:\s*"){STRING_CONTENT_PATTERN}'


def read_commands(
    log: DataFrame,
    actions: Iterable[str] | None = None,
    targets: Iterable[str] | None = None,
) -> DataFrame:
    """Return the selected commands, deduplicated, with a ``problem`` column that is null if valid."""
    commands = _filter_log(log, actions, targets).dropDuplicates(["command_id"])
    return _with_validation_error(spread(commands, log))


def filter_valid_commands(commands: DataFrame) -> DataFrame:
    """Return the commands that passed validation."""
    return commands.where(F.isnull("problem")).drop("problem")


def unusable(commands: DataFrame) -> DataFrame:
    """Return the invalid commands to quarantine, with passwords in their payloads masked."""
    masked_payload = F.regexp_replace("payload", _PASSWORD_CELL_PATTERN, "$1***")
    return commands.where(F.isnotnull("problem")).withColumn("payload", masked_payload)


def target_row_id() -> Column:
    """Return the id of the row targeted by a valid UPDATE or DELETE statement."""
    return F.from_json("criteria", JSON_OBJECT_TYPE)["id"].try_cast("bigint")


def read_pending_commands(
    log: DataFrame,
    store: Mapping[str, DataFrame],
    actions: Iterable[str] | None = None,
    targets: Iterable[str] | None = None,
) -> DataFrame:
    """Like :func:`read_commands`, but return only unprocessed commands, staged in a scratch table."""
    commands = _filter_unprocessed(
        _filter_log(log, actions, targets).dropDuplicates(["command_id"]), store
    )
    return stage(_with_validation_error(spread(commands, log)))


def build_ack_changes(commands: DataFrame) -> dict[str, Append]:
    """Build the changes that mark commands as processed. Commit them with the commands' effects."""
    return {
        "seen_commands": Append(
            commands.select("command_id", "target", "action", "problem")
        ),
        "unusable_commands": Append(unusable(commands)),
    }


def _filter_log(
    log: DataFrame, actions: Iterable[str] | None, targets: Iterable[str] | None
) -> DataFrame:
    """Filter by action and target. Unknown actions are kept so they are quarantined, not lost."""
    if actions is not None:
        log = log.where(~F.col("action").isin(sorted(set(ACTIONS) - set(actions))))
    if targets is not None:
        log = log.where(F.col("target").isin(*targets))
    return log


def _filter_unprocessed(
    commands: DataFrame, store: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop the commands already processed by an earlier commit to the store."""
    if "seen_commands" not in store:
        return commands
    # Ids increase over time, so this lower bound lets the scan skip files from older commits.
    min_command_id = commands.agg(F.min("command_id")).first()[0]
    recently_processed = store["seen_commands"].where(
        F.col("command_id") >= min_command_id
    )
    return commands.join(recently_processed, "command_id", "left_anti")


def _with_validation_error(commands: DataFrame) -> DataFrame:
    action, target = F.col("action"), F.col("target")
    is_known_target = F.when(
        action.isin(*STATEMENT_ACTIONS), target.isin(*TABLES)
    ).otherwise(target.isin(*COLLECTIONS))
    validation_error = (
        F.when(~action.isin(*ACTIONS), "unknown action")
        .when(~is_known_target, "unknown target")
        .when(
            ~_is_valid_criteria(action, F.col("criteria")).eqNullSafe(True),
            "broken criteria",
        )
        .when(
            ~_is_valid_payload(action, F.col("payload")).eqNullSafe(True),
            "broken payload",
        )
    )
    return evaluate_once(commands, problem=validation_error)


def _is_valid_criteria(action: Column, criteria: Column) -> Column:
    def is_valid_for_action(fields: Column) -> Column:
        is_id_filter = (F.size(fields) == 1) & from_text(
            fields["id"], "bigint"
        ).isNotNull()
        return F.when(action.isin(*STATEMENT_ACTIONS), is_id_filter).otherwise(
            fields.isNotNull()
        )

    is_insert = action.isin("INSERT", *DOCUMENT_INSERTS)
    return is_insert | let(
        parse_json_strict(criteria, JSON_OBJECT_TYPE), is_valid_for_action
    )


def _is_valid_payload(action: Column, payload: Column) -> Column:
    is_row_list = F.forall(
        parse_json_strict(payload, f"array<{JSON_OBJECT_TYPE}>"), F.isnotnull
    )
    is_set_update = let(
        parse_json_strict(payload, f"map<string,{JSON_OBJECT_TYPE}>"),
        lambda operators: (F.size(operators) == 1) & operators["$set"].isNotNull(),
    )
    return (
        F.when(action.isin("INSERT", "insertMany"), is_row_list)
        .when(
            action.isin("UPDATE", "insertOne"),
            parse_json_strict(payload, JSON_OBJECT_TYPE).isNotNull(),
        )
        .when(action.isin(*DOCUMENT_UPDATES), is_set_update)
        .otherwise(True)
    )
