"""Surrogate keys: a dense 1..N numbering in natural-key order, distributed.

``row_number()`` over an unpartitioned window would pull every row into one
task. Instead rows are range-partitioned by the natural key, sorted,
materialized with a reliable checkpoint (so the counting pass and the
numbering pass see identical partitions, also after a lost executor), counted
per partition, and numbered as partition offset + position in partition. The
offsets table has one row per partition, so collecting the counts and
broadcasting the offsets is bounded by the partition count, not the data.
Range partitioning samples its columns into the driver, so these are the key's
alone: a whole document beside the key never gets there.

Because the numbering follows the total order of the natural key, the same
input always gets the same ids, whatever the partitioning; loads run
separately therefore agree on ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, shuffle_partitions

_PID, _MID, _OFF, _N = "__pid", "__mid", "__offset", "__n"


def with_surrogate_keys(df: DataFrame, name: str, order_cols: list[str],
                        start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: distinct consecutive longs from ``start`` in the order of
    ``order_cols`` (then all other columns, so ties are broken the same way
    every run). Rows that tie are sorted by one task. The result is checkpointed."""
    return number_ranges(in_ranges(df, order_cols, partitions), name, order_cols, start)


def in_ranges(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Partition rows by ranges of ``order_cols``. ``df`` is computed twice, first for the
    sample that sets the ranges, so costly columns are better added afterwards."""
    n = partitions or shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])


def number_ranges(df: DataFrame, name: str, order_cols: list[str], start: int = 1) -> DataFrame:
    """``with_surrogate_keys`` for rows that lie in ranges of ``order_cols``, or of the first of them."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    tiebreak = [c for c in df.columns if c not in order_cols]
    keys = [F.col(c).asc_nulls_first() for c in order_cols + tiebreak]
    ordered = df.sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias(_PID),
                            F.monotonically_increasing_id().alias(_MID))
    # One count per partition: the only data that reaches the driver, bounded
    # by the partition count whatever the table size.
    counts = sorted((r[0], r[1]) for r in
                    tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N)).collect())
    running, offset_rows = 0, []
    for pid, size in counts:
        offset_rows.append((pid, running))
        running += size
    offsets = spark.createDataFrame(offset_rows or [(0, 0)], f"{_PID} int, {_OFF} long")
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .select(*[F.col(c) for c in df.columns],
                    (F.lit(start).cast("long") + F.col(_OFF) + within).alias(name)))
