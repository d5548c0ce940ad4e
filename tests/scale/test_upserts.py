"""Test that an upsert rewrites large partitions without shuffling them."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopweave.sources import store as stores
from tests.scale.plans import get_physical_plan
from tests.support.compare import assert_same_rows


def test_large_partitions_are_rewritten_without_shuffle(
    spark, tmp_path, monkeypatch, written
):
    def make_df(start: int, end: int, step: int):
        return spark.range(start, end).withColumn("step", F.lit(step))

    monkeypatch.setattr(stores, "LARGE_PART_BYTES", 1)
    store = stores.Store(spark, str(tmp_path))
    partition_expr = F.expr("id DIV 10")
    store.commit({"a": stores.PartitionedOverwrite(make_df(0, 30, 1), partition_expr)})
    store.commit(
        {
            "a": stores.Upsert(
                make_df(25, 35, 2), ["id"], partition_expr, removed=spark.range(3)
            )
        }
    )
    assert_same_rows(store["a"], [(key, 1 + (key >= 25)) for key in range(3, 35)])
    assert len(store.folders("a")) == 4
    assert not any("hashpartitioning" in get_physical_plan(df) for df in written[-2:])
