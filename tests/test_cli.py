"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from shopweave import cli
from shopweave.plans.reports import low_stock
from tests.support.compare import assert_same_rows, collect_rows


def test_option_types_are_inferred_from_job_parameters():
    parse = cli.build_parser(cli.get_all_jobs()).parse_args
    options = parse(["forecast_category_demand", "data", "--cutoff", "2026-01-31"])
    assert (options.cutoff, options.days) == (date(2026, 1, 31), 28)
    assert parse(["staff_directory", "data", "--roles", "ADMIN"]).roles == ["ADMIN"]
    options = parse(
        ["run_document_command", "data", "--collection", "users", "--criteria", "{}"]
    )
    assert options.criteria == {}


def test_result_is_saved_or_printed(spark, awkward, tmp_path, capsys):
    cli.main(
        ["low_stock", awkward, "--threshold", "3", "--save", str(tmp_path / "out")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        collect_rows(low_stock(spark, awkward, 3)),
    )
    cli.main(["payment_methods", awkward])
    assert "metodo_pago" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in cli.get_all_jobs() if f"`{name}`" not in readme] == []
