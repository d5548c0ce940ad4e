"""Test that listing collections by name does not write another copy of their documents."""

from __future__ import annotations

from shopweave.plans.named_collections import serve_collections_by_name
from tests.support.compare import assert_same_rows
from tests.support.shops import make_export_file, row, write_shop


def test_first_load_is_read_from_original_files_after_reload(spark, tmp_path, written):
    shop = {
        "product": [row("product", 1)],
        "export_files": [make_export_file(1, product=[{"id": "2"}])],
    }
    listing_df = serve_collections_by_name(spark, write_shop(tmp_path, shop))
    assert_same_rows(listing_df.select("load_no", "id"), [(1, "1"), (2, "2")])
    assert not any("document" in df.columns for df in written)
