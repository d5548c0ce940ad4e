"""Mix sources to target weights using hash-based sampling on the document id.

Each source's target is split into a number of full epochs and a remainder. The remainder is filled
with the documents whose hash is below a threshold. To find the threshold, sizes are aggregated by
source and hash bucket, and the bucket containing the cutoff is repeatedly subdivided until it holds
one document. Documents are never sorted, and the mix for a smaller budget is a subset of the mix for
any larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.llm.frames import unique_column_name, word_count
from shopweave.operators.frames import create_constant_df, union_all
from shopweave.operators.ordering import number_rows
from shopweave.sources.scratch import scratch_scope, stage

_HASH_BITS = 60
_BUCKET_BITS = 12
_PLAN_COLUMNS = ("source_size", "target", "epochs", "seed", "threshold")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize ``(doc_id, source, size)``, where ``size`` is the word count.

    Null text has size 0, and long texts are not truncated.
    """
    source = F.col("source").cast("string")
    return stage(docs.select("doc_id", source, word_count("text").alias("size")))


def assign_round_robin_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning the weights in ``cycle`` to sources round-robin.

    Sources are ordered by code point, with null last.
    """
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    numbered = number_rows(sources, ["unnamed", "source"], "place")
    weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, cycle)))[weight_index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute each source's sampling threshold for each budget, a multiple of the total size.

    ``sizes`` has ``doc_id``, ``source`` and ``size``, in any unit. Each budget is allocated across
    sources by weight. A target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed to the other sources. The size sampled from a source is within half a document
    of its rounded target.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a
    null size counts as 0. Within a source, rows with the same ``doc_id`` (including null) all count
    toward its size and are sampled together as one document. Empty input produces an empty plan.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "Give at least one budget, none negative, and allow at least one epoch"
        )
    if isinstance(weights, Mapping):
        rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weights = create_constant_df(
            sizes.sparkSession, rows, "source string, weight double"
        )
    sizes = sizes.select(
        "source",
        _sampling_hash(F.lit(seed)).alias("hash"),
        F.col("size").cast("bigint"),
    )

    with scratch_scope() as stage_output:
        sources = stage(
            union_all([sizes, weights.select("source", "weight")])
            .groupBy("source")
            .agg(
                F.sum(F.greatest("size", F.lit(0))).alias("source_size"),
                F.max(F.greatest("weight", F.lit(0.0))).alias("weight"),
            )
        )
        rounded_target = F.round("target").cast("bigint")
        search_state = (
            union_all(
                _allocate_targets(sources, budget, max_epochs)
                for budget in set(budgets)
            )
            .withColumn(
                "wanted", F.zeroifnull(F.try_mod(rounded_target, "source_size"))
            )
            .withColumns(
                {
                    "epochs": F.expr(
                        "bigint(round(target)) div greatest(source_size, 1)"
                    ),
                    "seed": F.lit(seed),
                    "threshold": F.lit(0).cast("bigint"),
                }
            )
        )
        converged = []
        for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
            pending = search_state.where("wanted > 0")
            if pending.isEmpty():
                break
            converged.append(search_state.where("wanted = 0"))
            search_state = stage(
                _refine_thresholds(sizes.where("size > 0"), pending, shift)
            )
        return stage_output(
            union_all([*converged, search_state]).select(
                "budget", "source", *_PLAN_COLUMNS
            )
        )


def with_repeats(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, the number of times each row is sampled.

    ``repeats`` is 0 for rows whose source has no plan entry for this budget.
    """
    key_column = unique_column_name(docs, "key")
    plan_column = unique_column_name(docs, "terms")
    source_plans = plan.where(F.col("budget") == float(budget)).select(
        F.col("source").alias(key_column), F.struct(*_PLAN_COLUMNS).alias(plan_column)
    )
    source_size, target, epochs, seed, threshold = (
        F.col(plan_column)[name] for name in _PLAN_COLUMNS
    )
    repeats = F.zeroifnull(epochs + (_sampling_hash(seed) < threshold).cast("int"))
    return (
        docs.join(source_plans, F.col("source").eqNullSafe(F.col(key_column)), "left")
        .withColumns({"source_size": source_size, "target": target, "repeats": repeats})
        .drop(key_column, plan_column)
    )


def mix_documents(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as the plan specifies."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    copies = F.array_repeat("row", F.col("repeats").cast("int"))
    return with_repeats(rows, plan, budget).select(F.inline(copies))


def _sampling_hash(seed: Column) -> Column:
    doc_hash = F.xxhash64(F.col("doc_id").cast("bigint"), seed.cast("bigint"))
    return F.shiftrightunsigned(doc_hash, 64 - _HASH_BITS)


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget across sources by weighted water-filling.

    The size per unit of weight is raised until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        remaining_budget = float(budget) * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(cap, size_per_weight * weight).alias("target")
    return sources.select(
        F.lit(float(budget)).alias("budget"), "source", "source_size", target
    )


def _refine_thresholds(
    sizes: DataFrame, search_state: DataFrame, shift: int
) -> DataFrame:
    """Narrow each threshold search to the bucket of ``2 ** shift`` hashes containing its cutoff."""
    parent_shift = shift + _BUCKET_BITS
    in_parent_bucket = F.col("holder").eqNullSafe(F.col("source")) & (
        F.shiftright("hash", parent_shift) == F.shiftright("threshold", parent_shift)
    )
    histogram = (
        sizes.withColumnRenamed("source", "holder")
        .join(search_state, in_parent_bucket)
        .groupBy(*search_state.columns, F.shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("mass"),
            (F.min("hash") < F.max("hash")).alias("divisible"),
        )
    )
    bucket_size = F.col("mass")
    remaining = F.col("wanted")
    preceding_size = (
        F.sum(bucket_size).over(
            Window.partitionBy("budget", "source").orderBy("bucket")
        )
        - bucket_size
    )
    needs_refinement = F.col("divisible") & (remaining < bucket_size)
    include_bucket = (~needs_refinement & (2 * remaining >= bucket_size)).cast("int")
    return (
        histogram.withColumn("wanted", remaining - preceding_size)
        .where((remaining > 0) & (remaining <= bucket_size))
        .withColumns(
            {
                "threshold": F.shiftleft(F.col("bucket") + include_bucket, shift),
                "wanted": F.when(needs_refinement, remaining).otherwise(0),
            }
        )
        .select(*search_state.columns)
    )
