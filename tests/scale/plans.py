"""Helpers for inspecting a DataFrame's query plan without executing it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
