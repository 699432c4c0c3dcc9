"""Integrity checks that return violating rows.

Parquet tables do not enforce keys, NOT NULL or column widths, so each
constraint is a job that lists its violations as
(table_name, check, column_name, detail). A load publishes only when the
union of its checks is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import sorted_join

VIOLATION_COLUMNS = ["table_name", "check", "column_name", "detail"]


def _violations(df: DataFrame, table: str, check: str, column: str, detail: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.lit(column).alias("column_name"), detail.cast("string").alias("detail"))


def _describe(cols: list[str]) -> Column:
    return F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_primary_key(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    bad = counted.filter((F.col("__rows") > 1) | any_null)
    return _violations(bad, table, "primary_key", ", ".join(cols),
                       F.concat(_describe(cols), F.lit(" x"), F.col("__rows").cast("string")))


def check_foreign_key(child: DataFrame, parent: DataFrame, table: str, col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    orphans = sorted_join(child.filter(F.col(col).isNotNull()), parent.select(col), col, "left_anti")
    return _violations(orphans, table, "foreign_key", col, F.col(col))


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULLs in required columns, found in one pass."""
    flagged = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    hits = df.select(F.explode(flagged).alias("__col"))
    return hits.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check"),
                       F.col("__col").alias("column_name"), F.lit(None).cast("string").alias("detail"))


def check_widths(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Texts longer than their limit in characters."""
    return _too_wide(df, table, {c: F.length(c) > n for c, n in widths.items()})


def check_precision(df: DataFrame, table: str, decimals: dict[str, tuple[int, int]]) -> DataFrame:
    """Numbers that do not fit decimal(p, s) once rounded to scale s."""
    return _too_wide(df, table, {
        c: F.abs(F.round(F.col(c).cast("decimal(38,18)"), s)) >= F.lit(10 ** (p - s)).cast("decimal(38,0)")
        for c, (p, s) in decimals.items()})


def _too_wide(df: DataFrame, table: str, conditions: dict[str, Column]) -> DataFrame:
    """Values whose column's condition holds, found in one pass over all columns: with a pass
    for each, plans over many tables grow large in the driver's memory."""
    if not conditions:
        return empty_violations(df.sparkSession)
    found = F.array(*[F.when(wrong, F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
                      for c, wrong in conditions.items()])
    hits = df.select(F.explode(F.filter(found, lambda x: x.isNotNull())).alias("__hit"))
    return hits.select(F.lit(table).alias("table_name"), F.lit("width").alias("check"),
                       F.col("__hit.column").alias("column_name"), F.col("__hit.value").alias("detail"))


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, check string, column_name string, detail string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
