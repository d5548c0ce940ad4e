"""Helpers for writing a stream to a store with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import skew_safe_semi_join
from shopweave.sources.layout import build_append_change, partitioned
from shopweave.sources.scratch import scratch_scope
from shopweave.sources.store import PART, Change, Store

BatchHandler = Callable[[DataFrame], Mapping[str, Change]]


def run_available_now(stream: DataFrame, store: Store, handler: BatchHandler) -> None:
    """Commit ``handler(batch_df)`` for each micro-batch of input since the last run, then stop.

    Spark replays a batch if the query stopped before checkpointing it. The batch id is committed
    atomically with the batch's changes, so replays are detected and skipped.
    """

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch_id", -1):
            store.commit(handler(batch_df), progress={"batch_id": batch_id})
        else:
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{store.root}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    if not store:
        store.commit(handler(store.spark.createDataFrame([], stream.schema)))


@dataclass(frozen=True)
class HistoryTable:
    """A table of a stream's previously ingested rows, partitioned by the expression ``part``.

    ``part`` must have bounded cardinality, as ``key_range`` does. A batch reads only the partitions
    that its keys map to.
    """

    store: Store
    name: str
    part: Column

    def extended(self, new_rows: DataFrame) -> dict[str, Change]:
        """Return the change that appends ``new_rows`` to the table."""
        apply_layout = partial(partitioned, part=self.part)
        return {
            self.name: build_append_change(
                self.store, self.name, new_rows, apply_layout
            )
        }

    def where(self, condition: Column, template_df: DataFrame) -> DataFrame:
        """Return stored rows matching a filter on ``PART``, with the columns of ``template_df``."""
        if self.name not in self.store:
            return template_df.limit(0)
        rows = self.store.scan(self.name)
        return (rows.where(condition) if PART in rows.columns else rows).select(
            *template_df.columns
        )

    def near(self, new_rows: DataFrame) -> DataFrame:
        """Return the stored rows in the partitions that ``new_rows`` map to."""
        return self.where(build_partition_filter(new_rows, self.part), new_rows)

    def including(self, new_rows: DataFrame, key: str) -> DataFrame:
        """Return the union of ``new_rows`` and the stored rows with the same keys."""
        return new_rows.unionByName(
            skew_safe_semi_join(self.near(new_rows), new_rows, [key])
        )


def build_partition_filter(df: DataFrame, part: Column) -> Column:
    """Build a filter that selects the partitions that the rows of ``df`` map to."""
    return F.col(PART).isin(
        [partition for [partition] in df.select(part).distinct().collect()]
    )
