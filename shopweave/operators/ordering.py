"""Skew-safe row numbering and running aggregates that avoid sorting a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.expressions import nested_literal
from shopweave.operators.frames import join_summary
from shopweave.sources.scratch import stage

# A group is skewed if its row count exceeds both HOT_SHARES times the average shuffle partition
# size and SMALLEST_HOT_GROUP.
HOT_SHARES = 2
SMALLEST_HOT_GROUP = 100_000

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(
    rows: DataFrame, order_by: Sequence[str], into: str, compression: str | None = None
) -> DataFrame:
    """Assign consecutive row numbers from 1 using range partitioning and per-partition offsets."""
    partitioned = stage(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_piece", F.spark_partition_id())
        .withColumn(
            "_place", F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        ),
        compression,
    )
    # Safe to collect: there is one count per shuffle partition, regardless of the input size.
    sizes = dict(partitioned.groupBy("_piece").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=1,
    )
    row_number = nested_literal(list(offsets), "array<bigint>")[
        F.col("_piece")
    ] + F.col("_place")
    return partitioned.select(*rows.columns, row_number.alias(into))


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive ``id`` values, starting after the maximum ``id`` in ``existing``."""
    numbered = number_rows(rows, order_by, "id")
    if existing is None:
        return numbered
    max_id = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return numbered.withColumn("id", F.col("id") + max_id)


def number_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], into: str
) -> DataFrame:
    """Number each group's rows from 1, sorting only the groups with duplicate keys.

    Null keys compare equal, and ``order_by`` must be unique within a group.
    """
    keyed = rows.withColumn("_key", F.struct(*keys))
    duplicate_keys = stage(
        keyed.groupBy("_key").agg(F.count("*").alias("_size")).where("_size > 1")
    )
    max_size = duplicate_keys.agg(F.max("_size")).first()[0] or 0
    duplicates, unique = (
        join_summary(keyed, duplicate_keys, ["_key"], how) for how in ("semi", "anti")
    )
    numbered = (
        build_ordered_groups(duplicates, keys, order_by, max_size).numbered(into).rows
    )
    return numbered.union(unique.withColumn(into, F.lit(1))).select(*rows.columns, into)


def build_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    at_most: int | None = None,
) -> OrderedGroups:
    """Prepare rows for running aggregates per group. ``order_by`` must be unique within a group.

    If any group is far larger than the average partition, the rows are range-partitioned evenly
    so that the group spans many tasks. Detecting skew costs a pass over the keys, which is skipped
    if ``at_most``, a known upper bound on the group size, is small enough to rule skew out.
    """
    if at_most is not None and at_most <= SMALLEST_HOT_GROUP:
        return OrderedGroups(rows, keys, order_by, split=False)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_size, total_rows = (
        rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total_rows or max_size <= max(
        SMALLEST_HOT_GROUP, HOT_SHARES * total_rows / num_partitions
    ):
        return OrderedGroups(rows, keys, order_by, split=False)
    partitioned = rows.repartitionByRange(2 * num_partitions, *keys, *order_by)
    staged = stage(partitioned.withColumn("_piece", F.spark_partition_id()))
    return OrderedGroups(staged, keys, order_by, split=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of ordered rows, to which running aggregates are added one column at a time.

    When the groups are split, each partition is scanned independently and then combined with the
    carry-over aggregate from the group's preceding partitions.
    """

    frame: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    split: bool

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.frame.drop("_piece")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def numbered(self, into: str) -> OrderedGroups:
        """Add the row number within each group, starting at 1."""
        return self.running_sum(into, F.lit(1))

    def running_sum(self, into: str, value: Column) -> OrderedGroups:
        """Add the sum of ``value`` up to and including each row."""

        def null_safe_add(local_sum: Column, carry: Column) -> Column:
            return F.coalesce(local_sum + carry, local_sum, carry)

        return self._scan(into, value, F.sum, F.sum(value), null_safe_add)

    def running_max(self, into: str, value: Column) -> OrderedGroups:
        """Add the maximum ``value`` up to and including each row."""
        return self._scan(into, value, F.max, F.max(value), F.greatest)

    def previous(self, into: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` before each row."""
        last = F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order_by)))
        return self._scan(into, value, _last_non_null, last, F.coalesce, end=-1)

    def following(self, into: str, value: Column) -> OrderedGroups:
        """Add the nearest non-null ``value`` after each row."""
        first = F.min_by(value, F.when(value.isNotNull(), F.struct(*self.order_by)))
        return self._scan(
            into, value, _last_non_null, first, F.coalesce, end=-1, direction=F.desc
        )

    def _scan(
        self,
        into: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        partition_agg: Column,
        combine: Callable[[Column, Column], Column],
        end: int = Window.currentRow,
        direction: Callable[[str], Column] = F.asc,
    ) -> OrderedGroups:
        group_cols = [*self.keys, "_piece"] if self.split else self.keys
        row_window = Window.partitionBy(*group_cols).orderBy(
            *map(direction, self.order_by)
        )
        local_agg = agg_func(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, end)
        )
        scanned = self.frame.withColumn(into, local_agg)
        if not self.split:
            return replace(self, frame=scanned)

        carry_window = Window.partitionBy(*self.keys).orderBy(direction("_piece"))
        carry = agg_func(F.col("_total")).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # Safe to broadcast: only one group can cross each partition boundary, so there are fewer
        # carry-over rows than partitions.
        carries = (
            self.frame.groupBy(*group_cols)
            .agg(partition_agg.alias("_total"))
            .select(F.struct(*group_cols).alias("_group"), carry.alias("_carried"))
            .where(F.isnotnull("_carried"))
        )
        joined = scanned.join(
            F.broadcast(carries), F.struct(*group_cols) == F.col("_group"), "left"
        )
        combined = joined.withColumn(into, combine(F.col(into), F.col("_carried")))
        return replace(self, frame=combined.drop("_group", "_carried"))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
