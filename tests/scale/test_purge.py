"""Test that the number of tasks used to list purged rows scales with the row count."""

from __future__ import annotations

from shopweave.operators import frames
from shopweave.plans.maintenance import purge_abandoned_carts
from tests.scale.plans import get_physical_plan
from tests.support.shops import row, write_shop


def test_both_versions_are_repartitioned_to_bound_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    source = write_shop(
        tmp_path, {"orders": [row("orders", key) for key in range(1_000)]}
    )
    assert (
        get_physical_plan(purge_abandoned_carts(spark, source)).count(
            ", 501), REPARTITION_BY_NUM"
        )
        == 2
    )
