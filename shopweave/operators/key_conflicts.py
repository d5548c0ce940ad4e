"""Resolve unique key conflicts between statements as if they ran sequentially."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopweave.operators import worklists
from shopweave.operators.frames import evaluate_once, join_summary, union_all
from shopweave.sources.scratch import release, stage

log = logging.getLogger(__name__)


def find_conflicting_statements(claims_df: DataFrame) -> DataFrame:
    """Return the ``command_id`` of each statement sharing a ``key`` with an earlier accepted one.

    A rejected statement releases all its keys, which may allow a later statement to be accepted, and
    this can cascade. The worklist holds only claims on keys still contested by unresolved statements.
    """
    rejected_dfs = [claims_df.select("command_id").limit(0)]
    staged_dfs = []
    for iteration in count(1):
        contested_df = stage(_find_contested_claims(claims_df))
        release(*staged_dfs)
        if not (claim_count := contested_df.count()):
            return union_all(rejected_dfs)
        log.info(
            "Pass %d over competing inserts reads %d claims", iteration, claim_count
        )

        staged_dfs = [contested_df]
        is_first_for_all_keys = F.bool_and(F.col("command_id") == F.col("first")).alias(
            "leading"
        )
        accepted_df = (
            contested_df.groupBy("command_id")
            .agg(is_first_for_all_keys)
            .where("leading")
            .drop("leading")
        )
        if iteration > worklists.PLAIN_PASSES:
            contested_df = worklists.with_components(contested_df, "command_id", "key")
            accepted_df = accepted_df.union(_accept_earliest_statements(contested_df))
            staged_dfs.append(contested_df)

        accepted_claims_df = contested_df.join(accepted_df, "command_id", "left_semi")
        conflicts_df = join_summary(
            contested_df,
            accepted_claims_df.selectExpr("key", "command_id AS winner"),
            ["key"],
        )
        rejected_dfs.append(
            stage(
                conflicts_df.where("command_id != winner")
                .select("command_id")
                .distinct()
            )
        )
        claims_df = contested_df.join(rejected_dfs[-1], "command_id", "left_anti").drop(
            "first"
        )


def _find_contested_claims(claims_df: DataFrame) -> DataFrame:
    """Return claims on keys shared by multiple statements, with the earliest one's id as ``first``."""
    first_id = F.min("command_id").alias("first")
    last_id = F.max("command_id").alias("last")
    contested_keys_df = (
        claims_df.groupBy("key")
        .agg(first_id, last_id)
        .where("first < last")
        .drop("last")
    )
    return join_summary(claims_df, contested_keys_df, ["key"])


def _accept_earliest_statements(claims_df: DataFrame) -> DataFrame:
    """Accept each component's earliest statements, unless they conflict with an earlier accepted one."""
    batch_df = worklists.heads(claims_df.select("component", "command_id").distinct())
    batch_df = batch_df.selectExpr("command_id", "shiftleft(1L, slot - 1) AS bit")
    components_df = (
        claims_df.join(batch_df, "command_id")
        .withColumn("rivals", F.bit_or("bit").over(Window.partitionBy("key")))
        .groupBy("component", "command_id", "bit")
        .agg(F.bit_or("rivals").alias("rivals"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("command_id", "bit", "rivals"))).alias(
                "head"
            )
        )
    )
    accumulate_sql = "(bits, next) -> if(bits & next.rivals = 0, bits | next.bit, bits)"
    resolved_df = evaluate_once(
        components_df, accepted=F.expr(f"aggregate(head, 0L, {accumulate_sql})")
    )
    statements_df = resolved_df.select("accepted", F.inline("head"))
    return statements_df.where("accepted & bit != 0").select("command_id")
