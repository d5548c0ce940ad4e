"""Tests for loading SQL scripts. All scripts, passwords and malformed statements are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from shopweave.plans.reports import low_stock
from shopweave.plans.seed_script import load_sql_script
from shopweave.sources import pieces
from shopweave.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows

SCRIPT = r"""
DROP DATABASE IF EXISTS shop; /* it's gone; */ USE shop;
CREATE TABLE users (
    id INT PRIMARY KEY COMMENT "it's; the key", -- INSERT INTO users (name) VALUES ('no');
    role ENUM('ADMIN', 'CLIENT') DEFAULT 'CLIENT'
);
CREATE TRIGGER t AFTER INSERT ON users FOR EACH ROW INSERT INTO users (name) VALUES ('no');
insert into `shop`.`users`(`Name`,password,role,active)
values('O''Hara\'s',sha2('a\'b',256),'x',FALSE),
    ( 'x''); INSERT INTO users (name) VALUES (''no''); -- (' , -- the comment's (open
      SHA2
      ( 'plain' ,
        256
      ), NULL, true
    )
    ,('\\n\n\t\"\%é🌿 # /*', 'given', '', 1)
;INSERT INTO category VALUES (7, 'NULL', NULL, 0, '2025-03-09 02:30:00'); DELETE FROM users;
INSERT INTO order_item (unit_price, quantity) VALUES (-2.5, 3), (4, '2');
INSERT INTO product (name, stock) VALUES ('a', 1), ('b', 'many');
INSERT INTO product (name, stock) VALUES ('c', 1), ('d');
INSERT INTO product (name, colour) VALUES ('e', 'red');
INSERT INTO product (name, name) VALUES ('e', 'red');
INSERT INTO product (name) VALUES ('f'), (upper('g'));
INSERT INTO product (name) VALUES ('f') ('g');
INSERT INTO product (name) SELECT name FROM users;
INSERT INTO coupon (name) VALUES ('h');
INSERT INTO users (name, password) VALUES ('i', SHA2('hidden', 256)), ('j; INSERT INTO
INSERT INTO product (name) VALUES ('kept');
INSERT INTO product (name) VALUES ('k'), ('l')
"""


def test_loads_only_valid_inserts_from_handwritten_script(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "TILE_PIECES", 2)
    (tmp_path / "seed.sql").write_text(SCRIPT)
    target = str(tmp_path / "tables")
    now = datetime(2026, 3, 8, 2, 30)
    result_df = load_sql_script(spark, str(tmp_path / "seed.sql"), target, now)
    loaded = {
        (table, key): json.loads(row_json)
        for table, key, row_json in collect_rows(result_df)
    }

    def get_values(table, key, columns):
        return [loaded[table, key][column] for column in columns.split()]

    digests = [sha256(password).hexdigest() for password in (b"a'b", b"plain")]
    assert [
        get_values("users", key, "name password role active") for key in (1, 2, 3)
    ] == [
        ["O'Hara's", digests[0], "x", "0"],
        ["x'); INSERT INTO users (name) VALUES ('no'); -- (", digests[1], None, "1"],
        ['\\n\n\t"\\%é🌿 # /*', "given", "", "1"],
    ]
    assert get_values("users", 1, "email created_at") == [None, str(now)]
    assert list(loaded["category", 7].values()) == [
        "7",
        "NULL",
        None,
        "0",
        "2025-03-09 02:30:00",
    ]
    assert len(loaded) == 7 and collect_rows(low_stock(spark, target)) == [
        ("kept", None, 0)
    ]

    store = Store(spark, target)
    subtotals_df = store["order_item"].select("id", "subtotal")
    assert_same_rows(subtotals_df, [(1, Decimal("-7.50")), (2, Decimal("8.00"))])
    rejected_rows = (
        store["rejected_statements"].orderBy("statement_no", "part_no").collect()
    )
    assert list({row.statement_no: row.reason for row in rejected_rows}.values()) == [
        *("stock: wrong type", "wrong number of values"),
        *["unknown or repeated column"] * 2,
        *["unreadable"] * 3,
        *("unknown table", "cut off", "cut off"),
    ]
    rejected_sql = " ".join(row.text for row in rejected_rows)
    assert (
        "INSERT INTO product (name, stock) VALUES ('a', 1), ('b', 'many');"
        in rejected_sql
    )
    assert "hidden" not in rejected_sql


def test_long_statement_is_read_in_parallel_and_load_is_idempotent(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "40k"})
    values_sql = ",\n".join(f"  ({i}, '({i});')" for i in range(10_000))
    script_path = tmp_path / "seed.sql"
    script_path.write_text(
        f"INSERT INTO bill (order_id, reference) VALUES\n{values_sql};"
    )
    assert pieces.read_fragments(spark, str(script_path)).rdd.getNumPartitions() >= 5
    for _ in range(2):
        load_sql_script(spark, str(script_path), str(tmp_path / "tables"))
    bills_df = Store(spark, str(tmp_path / "tables"))["bill"].select(
        "id", "order_id", "reference"
    )
    assert_same_rows(bills_df, [(i + 1, i, f"({i});") for i in range(10_000)])


def test_multiline_comment_raises_instead_of_being_executed(spark, tmp_path):
    (tmp_path / "seed.sql").write_text(
        "/* old;\nINSERT INTO bill (total) VALUES (1);\n*/"
    )
    with pytest.raises(ValueError, match="several lines"):
        load_sql_script(spark, str(tmp_path / "seed.sql"))
