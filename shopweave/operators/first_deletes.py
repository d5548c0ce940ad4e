"""Resolve a sequence of single-document deletes by ranking commands against matching documents.

Deletes with identical criteria form a *queue*, whose n-th command deletes the n-th match that is not
*lost* to another queue. Initially no match is marked as lost. Each pass ranks the matches of all
queues and assigns every document to the earliest command that claims it, until the claims converge.
No group is collected into one task: matches of low-selectivity criteria are ranked across many tasks.

A command depends only on earlier commands, so all commands before the first changed claim in their
connected component are resolved. If the claims do not converge within a few passes, those commands
and their documents are removed from the worklist. The next commands of each component, as many as
one task can process sequentially, are then resolved and removed too.
"""

from __future__ import annotations

import logging
import sys
from collections import defaultdict, deque

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.json_text import JSON_OBJECT_TYPE
from shopweave.operators import worklists
from shopweave.operators.documents import CRITERIA_KEY, DOCUMENT_KEY, match_documents
from shopweave.operators.frames import join_summary, union_all
from shopweave.operators.ordering import build_ordered_groups
from shopweave.sources.scratch import release, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

# Per-component limits for one sequential step: commands, and extra matches beyond one per command.
MAX_SEQUENTIAL_COMMANDS = 200_000
SPARE_MATCHES = 1_000_000

_CLAIM_WON_SQL = "claimed AND NOT lost"
_CLAIM_CHANGED_SQL = "claimed AND lost != assumed"


def delete_in_sequence(documents: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the result of running deletes in order, each removing its first remaining match."""
    deletes = stage(deletes.select(*CRITERIA_KEY, "command_id"))
    queues_df = deletes.groupBy(*CRITERIA_KEY).agg(
        F.min("command_id").alias("queue"), F.count("*").alias("length")
    )
    commands = join_summary(deletes, queues_df, CRITERIA_KEY).select(
        "queue", "command_id"
    )
    keyed_df = documents.select(
        "collection", F.struct(*DOCUMENT_KEY).alias("place"), "strings"
    )
    matches = match_documents(keyed_df, queues_df).selectExpr(
        "place", "queue", "length", "false AS lost"
    )

    resolved_dfs = []
    while True:
        matches, has_converged = _iterate_claims(matches, commands)
        if has_converged:
            break
        assignment_dfs, commands, matches = _prune_resolved_commands(matches, commands)
        resolved_dfs += assignment_dfs
    return union_all(
        [*resolved_dfs, matches.where(_CLAIM_WON_SQL).select("place", "command_id")]
    ).selectExpr(
        "place.*",
        "command_id AS deleted_by",
        f"cast(NULL AS {JSON_OBJECT_TYPE}) AS changes",
    )


def _iterate_claims(matches: DataFrame, commands: DataFrame) -> tuple[DataFrame, bool]:
    """Run a bounded number of passes and return the matches and whether their claims converged."""
    ranked_commands_df = stage(
        build_ordered_groups(commands, ["queue"], ["command_id"]).numbered("turn").rows
    )
    matches = stage(matches)
    match_count = matches.count()
    log.info("The passes over competing deletes read %d matches", match_count)
    for _ in range(worklists.PLAIN_PASSES):
        previous_df = matches
        matches = stage(_evaluate_claims(matches, ranked_commands_df, match_count))
        release(previous_df)
        if has_converged := matches.where(_CLAIM_CHANGED_SQL).isEmpty():
            break
    release(ranked_commands_df)
    return matches, has_converged


def _evaluate_claims(
    matches: DataFrame, ranked_commands_df: DataFrame, size: int
) -> DataFrame:
    """Pair each match with a command by rank, and flag it if an earlier command claims the document.

    Matches past the end of a queue are checked against its last command without being claimed. This
    lets a single pass detect any number of documents that the queue must skip.
    """
    ordered_matches = build_ordered_groups(
        matches.drop("command_id"), ["queue"], ["place"], at_most=size
    )
    claims_df = ordered_matches.running_sum(
        "won", 1 - F.col("lost").cast("int")
    ).rows.withColumns(
        {
            "assumed": F.col("lost"),
            "claimed": F.expr("won + int(lost) <= length"),
            "turn": F.expr("least(won + int(lost), length)"),
        }
    )
    # A document matches at most one queue per combination of filter fields.
    earliest_claim = F.expr("min(if(claimed, command_id, NULL))").over(
        Window.partitionBy("place")
    )
    is_lost = (earliest_claim < F.col("command_id")).eqNullSafe(True)
    return join_summary(claims_df, ranked_commands_df, ["queue", "turn"]).withColumn(
        "lost", is_lost
    )


def _prune_resolved_commands(
    matches: DataFrame, commands: DataFrame
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Return the resolved ``(place, command_id)`` pairs and the remaining commands and matches."""
    matches = worklists.with_components(matches, "queue", "place")
    cutoffs_df = (
        matches.where(_CLAIM_CHANGED_SQL)
        .groupBy("component")
        .agg(F.min("command_id").alias("doubt"))
    )
    with_cutoff_df = join_summary(matches, cutoffs_df, ["component"], "left")
    resolved_df = with_cutoff_df.where(
        f"{_CLAIM_WON_SQL} AND (doubt IS NULL OR command_id < doubt)"
    )
    resolved_df = stage(resolved_df.select("place", "command_id"))

    queues_df = with_cutoff_df.select("queue", "component", "doubt").distinct()
    commands = stage(
        join_summary(commands, queues_df, ["queue"]).where("command_id >= doubt")
    )
    remaining_df = matches.select("place", "queue", "component", "lost").join(
        resolved_df, "place", "left_anti"
    )
    assignments_df = stage(_resolve_components(commands, remaining_df))

    commands = commands.join(assignments_df, "command_id", "left_anti").select(
        "queue", "command_id"
    )
    queue_lengths_df = commands.groupBy("queue").agg(F.count("*").alias("length"))
    remaining_df = join_summary(
        remaining_df.join(assignments_df, "place", "left_anti"),
        queue_lengths_df,
        ["queue"],
    )
    return [resolved_df, assignments_df.dropna()], commands, remaining_df


def _resolve_components(commands: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign a document's ``place``, or null, to each of the earliest commands in every component.

    A batch of n commands consumes at most n matches, so a queue's later matches can be dropped. If
    that still leaves too many, the ``SPARE_MATCHES`` budget is split evenly between the queues.
    """
    numbered_df = (
        build_ordered_groups(commands, ["component"], ["command_id"])
        .numbered("slot")
        .rows
    )
    batch_df = numbered_df.where(F.col("slot") <= MAX_SEQUENTIAL_COMMANDS)
    batch_df = stage(batch_df.select("component", "queue", "command_id"))
    window = Window.partitionBy("component")
    extra_matches = F.least(
        F.sum("count").over(window), F.floor(SPARE_MATCHES / F.count("*").over(window))
    )
    limits_df = batch_df.groupBy("component", "queue").count()
    limits_df = limits_df.select(
        "queue", (F.col("count") + extra_matches).alias("most")
    )

    batch_matches_df = join_summary(matches, limits_df, ["queue"])
    ranked_df = (
        build_ordered_groups(batch_matches_df, ["queue"], ["place"])
        .numbered("rank")
        .rows
    )
    candidates_df = ranked_df.where("rank <= most").selectExpr(
        "component",
        "queue",
        "rank",
        "to_json(place) AS place",
        "rank = most AS cut_short",
    )
    grouped = union_all([batch_df, candidates_df]).groupBy("component")
    assignments_df = grouped.applyInArrow(
        _assign_matches_in_order, "command_id bigint, place string"
    )
    return assignments_df.withColumn(
        "place", F.from_json("place", matches.schema["place"].dataType)
    )


def _assign_matches_in_order(rows: pa.Table) -> pa.Table:
    """Assign matches to a component's commands in order, until a truncated queue runs out."""
    commands = rows.filter(rows["command_id"].is_valid()).sort_by("command_id")
    candidates = rows.filter(rows["rank"].is_valid()).sort_by("rank")
    truncated_queues = set(
        candidates.filter(candidates["cut_short"])["queue"].to_pylist()
    )
    candidates_by_queue = defaultdict(deque)
    deleted_keys = set()
    assigned_keys = []
    for queue, document_key in zip(
        candidates["queue"].to_pylist(), candidates["place"].to_pylist()
    ):
        candidates_by_queue[queue].append(document_key)
    for queue in commands["queue"].to_pylist():
        pending_keys = candidates_by_queue[queue]
        while pending_keys and pending_keys[0] in deleted_keys:
            pending_keys.popleft()
        if not pending_keys and queue in truncated_queues:
            break
        assigned_keys.append(pending_keys[0] if pending_keys else None)
        deleted_keys.add(assigned_keys[-1])
    processed_ids = commands["command_id"][: len(assigned_keys)]
    return pa.table(
        {"command_id": processed_ids, "place": pa.array(assigned_keys, pa.string())}
    )
