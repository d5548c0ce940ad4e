"""Test that SQL script rows are cast and numbered in the partitions that read them."""

from __future__ import annotations

import re

from shopweave.plans.seed_script import load_sql_script
from shopweave.sources.store import Store
from tests.scale.plans import get_physical_plan
from tests.support.compare import assert_same_rows


def test_omitted_ids_auto_increment_around_explicit_ids_without_writing_cell_maps(
    spark, tmp_path, written
):
    (tmp_path / "seed.sql").write_text(
        "INSERT INTO bill (order_id) VALUES (1), (2);\n"
        "INSERT INTO bill (id, order_id) VALUES (NULL, 3), (70, 70), (NULL, 4);\n"
        "INSERT INTO bill (order_id) VALUES (8), ('x');\n"
        "INSERT INTO payment (order_id) VALUES (9);\n"
        "INSERT INTO bill (id, order_id) VALUES (71, 71), (NULL, 5), (NULL, 6);\n"
    )
    load_sql_script(spark, f"{tmp_path}/seed.sql", f"{tmp_path}/tables")
    bills = Store(spark, f"{tmp_path}/tables")["bill"].select("id", "order_id")
    assert_same_rows(bills, [(key, key) for key in (*range(1, 7), 70, 71)])
    assert not any("cells" in df.columns for df in written)
    assert not any(
        re.search(r"partitioning\(file_path#\d+, offset", get_physical_plan(df))
        for df in written
    )
