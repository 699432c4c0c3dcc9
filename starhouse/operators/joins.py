"""Joins between tables that all grow with the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sorted_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join by sorting both sides on the executors. Names and codes take many times more memory
    as rows than in their Parquet files; judged by file size such a table looks small, and would
    be gathered in the driver to be broadcast."""
    return left.join(right.hint("merge"), on, how)
