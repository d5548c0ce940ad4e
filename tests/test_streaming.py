"""Tests that streaming results match batch results regardless of order, batching or restarts."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopweave.cli import get_all_jobs
from shopweave.sources.layout import key_range
from shopweave.sources.store import Store
from shopweave.sources.tables import file_name
from shopweave.streaming.commands import stream_command_intake
from shopweave.streaming.orders import stream_migrate_orders
from shopweave.streaming.runner import HistoryTable
from shopweave.streaming.totals import stream_payment_methods
from tests.support.compare import assert_matches_expected, get_final_plan, collect_rows
from tests.support.plain_statements import get_valid_commands
from tests.support.shops import (
    append_table_file,
    make_export_file,
    read_shop,
    write_shop,
)

STREAMED_TABLES = {
    "stream_brand_revenue": ["order_item"],
    "stream_command_intake": ["command_log"],
    "stream_low_stock_alerts": ["command_log"],
    "stream_migrate_orders": ["export_files"],
    "stream_order_payment_match": ["orders", "payment"],
    "stream_payment_methods": ["payment"],
    "stream_product_commands": ["command_log"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_processes_input_exactly_once_after_crash_and_late_files(
    spark, awkward, tmp_path, monkeypatch, job
):
    shop = read_shop(awkward)
    streamed_tables = STREAMED_TABLES[job]
    source = write_shop(
        tmp_path / "shop", shop | {name: shop[name][::3] for name in streamed_tables}
    )
    run_job = get_all_jobs()[job]
    target = str(tmp_path / "target")
    original_publish = Store._publish

    def publish_then_crash(store, manifest):
        original_publish(store, manifest)
        raise OSError("lost the machine before Spark noted the batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_publish", publish_then_crash)
        run_job(spark, source, target)
    for name in streamed_tables:
        append_table_file(source, name, shop[name][1::3])
        append_table_file(source, name, shop[name][2::3])

    assert_matches_expected(
        run_job(spark, source, target, files_per_batch=1), awkward, job
    )
    assert Store(spark, target).version == 3


def test_intake_routes_each_command_to_exactly_one_table(spark, awkward, tmp_path):
    stream_command_intake(spark, awkward, str(tmp_path))
    shop = read_shop(awkward)
    store = Store(spark, str(tmp_path))
    valid_ids = {(command["command_id"],) for command in get_valid_commands(shop)}
    invalid_ids = {
        (command["command_id"],) for command in shop["command_log"]
    } - valid_ids
    assert sorted(collect_rows(store["commands"].select("command_id"))) == sorted(
        valid_ids
    )
    assert sorted(
        collect_rows(store["unusable_commands"].select("command_id"))
    ) == sorted(invalid_ids)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / file_name("payment")).mkdir()
    result_df = stream_payment_methods(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "pay_date",
        "method",
        "payments",
        "amount",
    ]


def test_history_lookup_prunes_partitions_by_batch_keys(spark):
    store = Store(spark)
    history = HistoryTable(store, "events", key_range(F.col("id")))
    store.commit({"events": spark.range(20_000)})
    for _ in range(2):
        store.commit(history.extended(spark.range(19_990, 20_000)))

    batch_df = spark.range(19_999, 20_001)
    assert sorted(collect_rows(history.including(batch_df, "id"))) == [
        (19_999,)
    ] * 4 + [(20_000,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*_part", get_final_plan(history.near(batch_df))
    )
    assert history.near(batch_df).count() < store["events"].count() / 5 == 20_020 / 5


def test_new_address_reads_and_rewrites_only_affected_order_partitions(
    spark, tmp_path, monkeypatch
):
    ids = [str(10**power) for power in range(3, 12)]
    orders = [{"id": key, "address_id": key} for key in ids] + [
        {"id": "5", "address_id": ids[4]}
    ]
    source = write_shop(tmp_path / "shop", {})
    target = str(tmp_path / "target")
    append_table_file(source, "export_files", [make_export_file(1, orders=orders)])
    stream_migrate_orders(spark, source, target)
    paths_before = Store(spark, target).folders("orders")
    rows_read = []
    original_where = HistoryTable.where

    def spy_where(history, *args):
        df = original_where(history, *args)
        rows_read.append(df.count())
        return df

    monkeypatch.setattr(HistoryTable, "where", spy_where)
    append_table_file(
        source,
        "export_files",
        [make_export_file(2, address=[{"id": ids[4], "city": "Cali"}])],
    )
    result_df = stream_migrate_orders(spark, source, target)
    assert sorted(collect_rows(result_df.where("city = 'Cali'").select("id"))) == [
        (ids[4],),
        ("5",),
    ]
    # Four rows are read: two entries for the address, plus one order per partition they reference.
    assert result_df.count() == 10 and sum(rows_read) == 4
    assert len(set(paths_before) - set(Store(spark, target).folders("orders"))) == 2
