"""Test that a large JSON file is split into records without shuffling its full text."""

from __future__ import annotations

import json
import re

from shopweave.sources import pieces
from shopweave.sources.json_arrays import parse_array_documents, split_at_braces
from tests.scale.plans import get_physical_plan
from tests.support.compare import assert_same_rows


def test_only_tile_boundaries_are_shuffled(spark, tmp_path, monkeypatch, written):
    monkeypatch.setattr(pieces, "TILE_BYTES", 9_000)
    documents = [
        {"id": key, "note": '{"\\' * (key % 5), "own": {"a": [{}]}}
        for key in range(900)
    ]
    (tmp_path / "all.json").write_text(json.dumps(documents))
    parsed_df, _ = parse_array_documents(split_at_braces(spark, str(tmp_path)))
    assert_same_rows(
        parsed_df.drop("file_path"), enumerate(map(json.dumps, documents), 1)
    )
    assert not any(
        re.search(r"partitioning\(file_path#\d+, offset", get_physical_plan(df))
        for df in written
    )
