"""Tests for the outputs of the migration and load jobs and their use by downstream jobs."""

from __future__ import annotations

import json
from pathlib import Path

from shopweave.plans import (
    export_audit,
    integrity,
    loading,
    reports,
)
from shopweave.schema import TABLES
from shopweave.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shops import make_export_file, read_shop, row, write_shop


def read_json_lines(store: Store, table_name: str) -> list[str]:
    files = Path(store.folders(table_name)[0]).glob("part-*.json")
    return sorted(
        line for path in files for line in path.read_text("utf-8").split("\n") if line
    )


def test_manifest_lists_every_export_file_in_name_order(spark, tmp_path):
    # The empty and truncated files are synthetic test data.
    bodies = {
        "c": make_export_file(0, users=[{"id": "1"}])["body"],
        "a": "",
        "b": '[{"type":',
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
    assert_same_rows(
        export_audit.export_manifest(spark, f"{tmp_path}/*.json"),
        [
            (1, None, False, 0, 0, 0),
            (2, None, False, 0, 0, 0),
            (3, "users", True, 1, 1, 0),
        ],
    )


def test_typed_load_reconciles_row_counts_and_feeds_reports(spark, awkward, tmp_path):
    results_df = loading.load_export_typed(spark, awkward, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert sum(store.counts([*TABLES, "quarantine"]).values()) == results_df.count()
    assert store["order_item"].dtypes[-1] == ("subtotal", "decimal(12,2)")
    loaded_df = results_df.where(
        "table_name = 'product' AND verdict = 'loaded'"
    ).select("stored")
    low_stock_rows = [
        text for text, in collect_rows(loaded_df) if int(json.loads(text)["stock"]) < 25
    ]
    assert reports.low_stock(spark, str(tmp_path)).count() == len(low_stock_rows) > 0


def test_quarantine_leaves_valid_tables_without_losing_rows(spark, sample, tmp_path):
    quarantined_df = integrity.quarantine_invalid_rows(spark, sample, str(tmp_path))
    store = Store(spark, str(tmp_path))
    shop = read_shop(sample)
    assert integrity.check_all_rules(spark, store).isEmpty()
    counts = store.counts(store)
    assert all(
        counts[name] + counts[f"{name}_quarantine"] == len(shop[name])
        for name in TABLES
    )
    assert (
        sum(record[-1] for record in collect_rows(store["quarantine_counts"]))
        == quarantined_df.count()
    )


def test_reports_not_null_length_and_primary_key_violations(spark, tmp_path):
    categories = [
        row("category", 1, name=None),
        row("category", 2),
        row("category", 2, name="ñ" * 101),
    ]
    assert_same_rows(
        integrity.check_all_rules(
            spark, write_shop(tmp_path, {"category": categories})
        ),
        [
            ("category", "not_null", 1, "name"),
            ("category", "length", 2, "name"),
            ("category", "primary_key", 2, None),
        ],
    )
