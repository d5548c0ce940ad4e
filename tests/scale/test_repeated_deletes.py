"""Test that repeated deletes of a referenced row need no more passes than a single attempt."""

from __future__ import annotations

import re

from shopweave.operators import statement_verdicts
from shopweave.sources.commands import read_commands
from shopweave.sources.tables import open_tables
from tests.support.compare import assert_same_rows
from tests.support.shops import make_command, row, write_shop


def test_rejected_deletes_do_not_form_dependency_chain(
    spark, tmp_path, caplog, monkeypatch
):
    cascade_counts = []
    original_possible_cascades = statement_verdicts._possible_cascades

    def record_cascade_count(*dfs):
        cascade_counts.append(original_possible_cascades(*dfs).count())
        return original_possible_cascades(*dfs)

    monkeypatch.setattr(statement_verdicts, "_possible_cascades", record_cascade_count)
    caplog.set_level("INFO", "shopweave")
    targets = (
        ["category"] * 12 + ["product"] * 12 + ["order_item", "product", "product"]
    )
    shop = {
        name: [row(name, 1), row(name, 2)]
        for name in ("category", "subcategory", "product")
    }
    shop["order_item"] = [row("order_item", 1)]
    shop["statement_log"] = [
        make_command(*entry, "DELETE", {"id": "1"}) for entry in enumerate(targets)
    ]
    tables = open_tables(spark, write_shop(tmp_path, shop))
    validated_df = statement_verdicts.validate_statements(
        tables, read_commands(tables["statement_log"])
    )
    expected_reasons = ["restricted by a foreign key"] * 24 + [None] * 3
    assert_same_rows(
        validated_df.select("command_id", "reason"), enumerate(expected_reasons)
    )
    assert int(
        re.search(r"settled in (\d+) passes", caplog.text)[1]
    ) <= 4 and cascade_counts == [0]
