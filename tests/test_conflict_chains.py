"""Tests that long chains of conflicting commands resolve exactly, with a shrinking worklist."""

from __future__ import annotations

import random
import re

import pytest
from shopweave.plans.statement_log import replay_statement_log
from shopweave.plans.statements import load_insert_statements
from tests.support.compare import assert_matches_expected
from tests.support.shops import make_command, row, write_shop

CHAIN_LENGTH = 200


@pytest.fixture
def rows_read(caplog):
    """Return a callable that lists the worklist size logged by each pass."""
    caplog.set_level("INFO", "shopweave")
    return lambda: [
        int(size) for size in re.findall(r"competing \w+ reads? (\d+)", caplog.text)
    ]


def test_resolves_chain_of_inserts_with_conflicting_unique_keys(
    spark, tmp_path, rows_read
):
    name_batches = [[f"link {i}", f"LINK {i + 1}"] for i in range(CHAIN_LENGTH + 1)]
    name_batches += [[f"pair {i // 2}"] for i in range(1_000)]
    command_log = [
        make_command(
            command_id, "category", "INSERT", payload=[{"name": name} for name in names]
        )
        for command_id, names in enumerate(name_batches)
    ]
    source = write_shop(tmp_path, {"command_log": command_log})
    assert_matches_expected(
        load_insert_statements(spark, source), source, "load_insert_statements"
    )
    sizes = rows_read()
    assert (
        sizes == sorted(set(sizes), reverse=True)
        and sizes[1] < 2 * CHAIN_LENGTH
        and len(sizes) <= 8
    )
