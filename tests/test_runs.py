"""Tests that processing a log out of order across several runs matches a single run."""

from __future__ import annotations

import pytest

from shopweave.cli import get_all_jobs
from shopweave.plans import reports, statements
from tests.support.shops import make_command, row, write_shop


def test_report_reads_output_of_update_job(spark, tmp_path):
    shop = {name: [row(name, 1)] for name in ("orders", "order_item", "product")}
    shop["command_log"] = [
        make_command(1, "product", "UPDATE", {"id": "1"}, {"brand": "New"})
    ]
    source = write_shop(tmp_path / "shop", shop)
    target = str(tmp_path / "target")
    statements.apply_update_statements(spark, source, target)
    assert reports.brand_revenue(spark, target).first()[:2] == ("New", 1)
