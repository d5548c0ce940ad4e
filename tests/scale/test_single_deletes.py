"""Test that long chains of single-row deletes are resolved in few passes."""

from __future__ import annotations

import pytest

from shopweave.operators import first_deletes
from tests.support.compare import assert_same_rows
from tests.support.shops import row


@pytest.mark.parametrize("spare, served", [(0, 2), (10, 3)])
def test_resolution_stops_when_next_match_was_not_loaded(
    spark, monkeypatch, spare, served
):
    monkeypatch.setattr(first_deletes, "SPARE_MATCHES", spare)
    commands = spark.range(3).selectExpr(
        "0L AS component", "id DIV 2 AS queue", "id AS command_id"
    )
    matches = spark.range(10).selectExpr(
        "0L component", "id % 2 queue", "struct(id DIV 2 n) place"
    )
    resolved_df = first_deletes._resolve_components(commands, matches).select(
        "command_id", "place.n"
    )
    assert_same_rows(resolved_df, [(i, i) for i in range(served)])
