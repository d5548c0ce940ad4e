"""Helpers for comparing a job's output with expected rows or its equivalent SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from shopweave.sources.tables import SCHEMAS, file_name
from shopweave.sql_checks import load_equivalent_sql, expand_includes
from tests.support import (
    plain_documents,
    plain_export,
    plain_graphs,
    plain_log,
    plain_statements,
)
from tests.support.shops import read_shop


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Compare rows as multisets: floats to a relative tolerance of 1e-9, other values exactly."""

    def drop_floats(row: tuple) -> tuple:
        return tuple(value for value in row if not isinstance(value, float))

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: repr(drop_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_rows = collect_rows(df)
    expected_rows = list(expected)
    actual_counts = Counter(map(drop_floats, actual_rows))
    expected_counts = Counter(map(drop_floats, expected_rows))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}\n"
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )
    assert extract_floats(actual_rows) == pytest.approx(
        extract_floats(expected_rows), rel=1e-9
    )


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / file_name(table)
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path_pattern}'")
    return connection.execute(expand_includes(statement))


def get_reference_implementation(job_name: str) -> Callable | None:
    """Return the job's pure-Python reference implementation, or None if it has none."""
    modules = (plain_documents, plain_export, plain_graphs, plain_log, plain_statements)
    return next(
        (getattr(module, job_name) for module in modules if hasattr(module, job_name)),
        None,
    )


def assert_matches_expected(df: DataFrame, data_dir: str, job_name: str) -> None:
    """Check job output against its equivalent SQL, falling back to its reference implementation."""
    if statement := load_equivalent_sql().get(job_name):
        result = run_sql(data_dir, statement)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(df, result.fetchall())
    else:
        assert_same_rows(
            df, get_reference_implementation(job_name)(read_shop(data_dir))
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_files(df: DataFrame) -> int:
    """Count the distinct files in the DataFrame's input partitions, assuming a single scan."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    partitions = scan.inputRDD().partitions()
    return len(
        {
            file.urlEncodedPath()
            for partition in partitions
            for file in partition.files()
        }
    )
