"""Tests for reading one JSON file across many tasks, regardless of its formatting.

All corrupt files in this module are synthetic.
"""

from __future__ import annotations

import json
import random

import pytest

from shopweave.plans.export_audit import export_manifest
from shopweave.sources import pieces
from shopweave.sources.export import scan_export
from tests.support import plain_export
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_export import export_rows, parse_table_entries
from tests.support.plain_values import compact
from tests.support.shops import read_shop

JSON_LIKE_STRINGS = [
    "{",
    "}",
    "},\n  {",
    '"',
    "\\",
    '\\"',
    "]}",
    '{"type":"table","data":[{',
    "🌿",
    "",
]
JSON_SERIALIZERS = [
    compact,
    json.dumps,
    lambda value: json.dumps(value, indent=2).replace("\n", "\r\n"),
]


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    """Lower the size limits so that even small files span many input splits and tiles."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "500",
        }
    )
    monkeypatch.setattr(pieces, "TILE_PIECES", 7)


def generate_edge_case_documents(count: int) -> list[dict]:
    rng = random.Random(count)

    def random_text():
        return "".join(rng.choices(JSON_LIKE_STRINGS, k=rng.randrange(4)))

    def random_value():
        return rng.choice(
            [
                random_text(),
                None,
                [],
                {},
                [{random_text(): random_text()}, {}],
                {"a": {"b": [1]}},
            ]
        )

    return [
        {"id": str(i), random_text(): random_value(), "last": random_value()}
        for i in range(count)
    ] + [{}]


def test_scan_export_matches_whole_file_parsing(spark, awkward, tmp_path):
    rows = [
        {"id": doc.get("id"), "name": compact(doc)}
        for doc in generate_edge_case_documents(1_000)
    ]
    large_export = [
        {"type": "header", "data": {"a": {"b": 1}, "c": [{}, {}]}},
        {"type": "table", "name": "users", "data": rows},
        {
            "data": rows[::-1],
            "type": "table",
            "notes": [{"x": "1"}, {}],
            "name": "product",
        },
        {"type": "table", "name": "bill", "data": rows[:3]},
        {
            "type": "table",
            "name": "users",
            "data": [*rows[5:], {"id": 7, "tags": [{"a": {}}]}],
        },
        {"type": "table", "name": "bill", "data": []},
    ]
    bodies = [file["body"] for file in read_shop(awkward)["export_files"]]
    bodies += [serialize(large_export) for serialize in JSON_SERIALIZERS] + [
        compact(large_export)[:-1],
        compact(large_export)[:9_000],
    ]
    bodies += [
        compact(large_export).replace('"id":"500"', '"id":500x'),
        '[{"type":"table","data":[1]}]',
    ]
    for file_id, body in enumerate(bodies, 1):
        (tmp_path / f"part {file_id:04}.json").write_text(body)

    export = scan_export(spark, f"{tmp_path}/*.json", tables=None)
    files = [
        {"file_id": file_id, "body": body} for file_id, body in enumerate(bodies, 1)
    ]
    expected = export_rows({"export_files": files})
    assert sorted(collect_rows(export.rows)) == sorted(
        (name, *record) for name, records in expected.items() for record in records
    )
    unreadable_ids = [
        (file["file_id"],)
        for file in files
        if parse_table_entries(file["body"]) is None
    ]
    assert_same_rows(export.unreadable_files.select("file_id"), unreadable_ids)
    manifest_df = export_manifest(spark, f"{tmp_path}/*.json")
    assert not any(path.endswith(".json") for path in manifest_df.inputFiles())
    assert_same_rows(manifest_df, plain_export.export_manifest({"export_files": files}))
