"""Exact item co-occurrence statistics that tolerate heavily skewed basket sizes.

Counting is split by basket size. A *narrow* basket is counted directly, at a bounded cost per item.
A *wide* basket is never expanded into item pairs: items that appear in exactly the same wide
baskets form a *cohort*, and only cohort overlaps are counted. The two parts sum to the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import join_summary, top_per_key, union_all
from shopweave.sources.scratch import release, stage

WIDE_BASKET = 1_000
COHORTS_PER_BLOCK = 128
BASKETS_PER_LANE = 100_000
MEMBERS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Baskets:
    """Distinct ``(basket, item, size)`` rows, their wide-basket subset, and narrow pair counts.

    In ``narrow_pairs``, ``together`` counts the narrow baskets with both ``item`` and ``other``.
    """

    members: DataFrame
    wide_members: DataFrame | None
    narrow_pairs: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, basket_col: str, item_col: str, wide: int = WIDE_BASKET
    ) -> Baskets:
        """Build baskets from two columns. A basket with more than ``wide`` items is wide."""
        members = stage(
            rows.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item").distinct()
        )
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        members = stage(join_summary(members, sizes, ["basket"]))
        wide_members = members.where(F.col("size") > wide)
        narrow_pairs = (
            members.where(F.col("size").between(2, wide))
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .selectExpr("items", "posexplode(items) AS (pos, item)")
            .selectExpr("item", "explode(slice(items, 1, pos)) AS other")
            .groupBy("item", "other")
            .count()
            .selectExpr(
                "stack(2, item, other, other, item) AS (item, other)",
                "count AS together",
            )
        )
        return cls(
            members, None if wide_members.isEmpty() else wide_members, narrow_pairs
        )


def find_top_partners(baskets: Baskets, count: int, min_support: int = 1) -> DataFrame:
    """Return each item's top ``count`` co-occurring items by ``together``, with their ``rank``."""
    pairs = _count_pairs(
        baskets, min_support, lambda cohorts: cohorts.best_partners(count)
    )
    return top_per_key(pairs, ["item"], [F.desc("together"), "other"], count, "rank")


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the sorted sets of two or more ``items`` found in at least ``min_support`` baskets.

    Each itemset is mined under its least frequent item, by running FP-growth on the frequent pairs
    that this item forms in each basket. These transactions stay short even for a very large basket,
    which would otherwise cause a stack overflow in FP-growth.
    """
    members = baskets.members
    support = members.groupBy("item").count()
    pairs = stage(
        _count_pairs(
            baskets, min_support, lambda cohorts: cohorts.partners_sharing(min_support)
        )
        .join(support, "item")
        .join(support.toDF("other", "other_count"), "other")
        .where("count < other_count OR count = other_count AND item < other")
        .select("item", "other")
    )
    transactions = stage(
        members.join(pairs, "item")
        .join(members.selectExpr("basket", "item AS other"), ["basket", "other"])
        .groupBy("basket", "item")
        .agg(F.collect_list(F.array("item", "other")).alias("items"))
    )
    # Subtract 0.5 so that floating-point error cannot raise the threshold by one.
    support_ratio = min(1.0, (min_support - 0.5) / max(transactions.count(), 1))
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=support_ratio, numPartitions=num_partitions)
        .fit(transactions)
        .freqItemsets
    )
    return itemsets.selectExpr(
        "sort_array(array_distinct(flatten(items))) AS items", "freq AS baskets"
    )


def count_partners(baskets: Baskets) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) of each ``item`` that has any."""
    pairs, counts = baskets.narrow_pairs, []
    if baskets.wide_members is not None:
        cohorts = _Cohorts(baskets.wide_members)
        pairs = cohorts.with_shared(pairs).where(F.isnull("shared"))
        counts = [cohorts.reach()]
    counts.append(pairs.selectExpr("item", "1L AS partners"))
    return union_all(counts).groupBy("item").agg(F.sum("partners").alias("partners"))


def page_rank(
    baskets: Baskets, items: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Compute each item's PageRank ``score``, with edges weighted by the number of shared baskets.

    An item's contribution (``share``) is its score divided by its weighted degree (``ties``).
    Contributions are summed per basket, and each item receives that sum minus its own contribution,
    so an iteration runs in linear time and never materializes item pairs.

    Members are partitioned once by item and once by basket, so only contributions and basket sums
    are shuffled. Very frequent items are salted (``lane``) to mitigate skew.
    """
    members = baskets.members.where("size > 1")
    degrees = stage(
        members.groupBy("item").agg(
            F.expr("sum(size - 1) AS ties"), F.count("*").alias("baskets")
        )
    )
    num_items = max(items.count(), 1)
    num_members = members.count()
    num_isolated = num_items - degrees.count()
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, num_members // BASKETS_PER_LANE),
        num_members // MEMBERS_PER_TASK + 1,
    )

    salted_key = ["item", "lane"]
    num_salts = F.ceil(F.col("baskets") / BASKETS_PER_LANE)
    salted = members.join(degrees, "item").withColumn(
        "lane", F.pmod(F.xxhash64("basket"), num_salts)
    )
    by_item = (
        salted.select(*salted_key, "basket")
        .repartition(num_partitions, *salted_key)
        .sortWithinPartitions(*salted_key)
    )
    by_basket = members.select("basket", "item").repartition(num_partitions, "basket")

    # Isolated items all have the base score, which is also the teleport term for every other item.
    base_score = 1 / num_items
    scores = degrees.withColumn("score", F.lit(base_score))
    with _cached(by_item), _cached(by_basket):
        for _ in range(passes):
            contribs = scores.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            contribs = contribs.selectExpr(
                *salted_key, "score / ties AS share"
            ).repartition(num_partitions, *salted_key)
            basket_contribs = by_item.join(
                contribs.hint("shuffle_hash"), salted_key
            ).repartition(num_partitions, "basket")
            basket_sums = basket_contribs.groupBy("basket").agg(
                F.sum("share").alias("flow")
            )
            inflows = by_basket.join(basket_sums.hint("shuffle_hash"), "basket").drop(
                "basket"
            )
            self_corrections = scores.withColumn(
                "flow", F.expr("-baskets * score / ties")
            ).drop("score")

            base_score = (1 - damping + damping * num_isolated * base_score) / num_items
            score = (base_score + damping * F.sum("flow")).alias("score")
            flows_by_item = union_all([inflows, self_corrections]).groupBy("item")
            degree_cols = (F.max(name).alias(name) for name in ("ties", "baskets"))
            previous_scores, scores = scores, stage(
                flows_by_item.agg(*degree_cols, score)
            )
            release(previous_scores)
    return items.join(scores.select("item", "score"), "item", "left").fillna(
        {"score": base_score}
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` within the context, eagerly so that joins can reuse the partitioning."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


def _count_pairs(
    baskets: Baskets, min_support: int, get_wide_pairs: Callable[[_Cohorts], DataFrame]
) -> DataFrame:
    """Compute exact counts for narrow-basket pairs and those selected by ``get_wide_pairs``."""
    is_frequent = F.col("together") >= min_support
    if baskets.wide_members is None:
        return baskets.narrow_pairs.where(is_frequent)
    cohorts = _Cohorts(baskets.wide_members)
    return (
        cohorts.with_shared(baskets.narrow_pairs)
        .selectExpr("item", "other", "together + coalesce(shared, 0) AS together")
        .union(
            get_wide_pairs(cohorts)
            .where("item <> other")
            .select("item", "other", "shared")
        )
        .where(is_frequent)
        .groupBy("item", "other")
        .agg(F.max("together").alias("together"))
    )


def _count_cohort_overlaps(basket_cohorts: DataFrame) -> DataFrame:
    """Count the baskets shared by each cohort pair, splitting baskets into blocks for parallelism.

    Cohorts are joined to whole blocks, which are exploded only after repartitioning by cohort.
    """
    num_partitions = int(
        basket_cohorts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_counts = basket_cohorts.groupBy("basket").agg(
        F.ceil(F.count("*") / COHORTS_PER_BLOCK).alias("blocks")
    )
    basket_cohorts = join_summary(basket_cohorts, block_counts, ["basket"])
    blocks = basket_cohorts.groupBy(
        "basket", F.pmod(F.xxhash64("cohort"), "blocks").alias("block")
    ).agg(F.collect_list("cohort").alias("others"))
    return (
        basket_cohorts.selectExpr(
            "basket", "cohort", "explode(sequence(0, blocks - 1)) AS block"
        )
        .repartition(num_partitions, "basket", "block")
        .join(blocks, ["basket", "block"])
        .repartition(num_partitions, "cohort")
        .select("cohort", F.explode("others").alias("other_cohort"))
        .groupBy("cohort", "other_cohort")
        .agg(F.count("*").alias("shared"))
    )


class _Cohorts:
    """Each item's ``cohort`` and the number of wide baskets ``shared`` by each cohort pair."""

    def __init__(self, wide_members: DataFrame):
        # A 128-bit fingerprint identifies an item's set of wide baskets without collecting the set.
        hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2)]
        self.items = stage(
            wide_members.groupBy("item").agg(F.array(*hashes).alias("cohort"))
        )
        self.others = self.items.selectExpr("item AS other", "cohort AS other_cohort")
        basket_cohorts = (
            wide_members.join(self.items, "item").select("basket", "cohort").distinct()
        )
        self.overlaps = _count_cohort_overlaps(stage(basket_cohorts))

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared``, the number of wide baskets containing each pair, or null if none do."""
        return (
            pairs.join(self.items, "item", "left")
            .join(self.others, "other", "left")
            .join(self.overlaps, ["cohort", "other_cohort"], "left")
        )

    def best_partners(self, count: int) -> DataFrame:
        """Return each item's top partners by wide-basket count.

        No other item can reach the top ``count`` through wide baskets alone. Each cohort keeps one
        extra candidate because self-pairs are filtered out later.
        """
        top_items = top_per_key(
            self.others, ["other_cohort"], ["other"], count + 1, "rank"
        )
        candidates = join_summary(
            self.overlaps, top_items.drop("rank"), ["other_cohort"]
        )
        top_partners = top_per_key(
            candidates, ["cohort"], [F.desc("shared"), "other"], count + 1, "rank"
        )
        return join_summary(self.items, top_partners, ["cohort"])

    def partners_sharing(self, min_support: int) -> DataFrame:
        """Return the item pairs that share at least ``min_support`` wide baskets."""
        frequent_overlaps = self.overlaps.where(F.col("shared") >= min_support)
        return frequent_overlaps.join(self.items, "cohort").join(
            self.others, "other_cohort"
        )

    def reach(self) -> DataFrame:
        """Count each item's distinct ``partners`` in wide baskets."""
        sizes = self.others.groupBy("other_cohort").count()
        per_cohort = join_summary(self.overlaps, sizes, ["other_cohort"]).groupBy(
            "cohort"
        )
        partner_counts = per_cohort.agg((F.sum("count") - 1).alias("partners"))
        return join_summary(self.items, partner_counts, ["cohort"]).select(
            "item", "partners"
        )
