"""Test that nested rows keep their native types through the joins and are cast to strings last."""

from __future__ import annotations

from shopweave.operators import nesting
from shopweave.schema import ORDERS
from shopweave.sources.tables import open_tables


def test_nested_values_are_cast_to_strings_after_joins(spark, empty, monkeypatch):
    joined_dfs, original_nest = [], nesting._nest
    monkeypatch.setattr(
        nesting,
        "_nest",
        lambda *args: joined_dfs.append(original_nest(*args)) or joined_dfs[0],
    )
    documents = nesting.nest_tables(ORDERS, open_tables(spark, empty))
    assert "amount:decimal(12,2)" in dict(joined_dfs[0].dtypes)["payment"]
    assert "amount:string" in dict(documents.dtypes)["payment"]
