"""Consistent placement of documents on shards through a lookup table.

Each shard has its own preference order over the slots of a prime-sized table
(offset and step from a hash of its name, so the order is a permutation). The
shards take turns claiming their next free slot until the table is full; each
gets the same number of slots, give or take one. A document's hash picks a slot
and so its shard. When shards come or go, few slots change hands. The table has
a fixed size, so broadcasting it is always safe.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of the owner of each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size or not _is_prime(size):
        raise ValueError("needs distinct shard names, and a prime table size of at least their number")
    position, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode("utf-8")).digest()
        position.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner, left = [-1] * size, size
    while left:
        for k in range(len(shards)):
            while owner[position[k]] >= 0:
                position[k] = (position[k] + step[k]) % size
            owner[position[k]] = k
            left -= 1
            if not left:
                break
    return owner


def shard_names(n: int) -> list[str]:
    return [f"shard-{k:05d}" for k in range(n)]


def assign_shards(docs: DataFrame, shards: list[str], id_col: str = "doc_id", text_col: str = "text",
                  size: int = TABLE_SIZE, slot_name: str = "slot", shard_name: str = "shard") -> DataFrame:
    """``docs`` with the slot and shard of each row.

    Rows are placed by id, so repeated ids share a shard; rows without an id are
    placed by their text, and those with neither share one slot. Columns of
    ``docs`` called like the two new ones are replaced.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size))],
                                  f"`{slot_name}` int, `{shard_name}` string")
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(F.col(text_col)))
    return (docs.drop(shard_name).withColumn(slot_name, F.pmod(key, F.lit(size)).cast("int"))
            .join(F.broadcast(table), slot_name).select(
                *[c for c in docs.columns if c not in (slot_name, shard_name)], slot_name, shard_name))


def write_shards(docs: DataFrame, path: str, shard_name: str = "shard", rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard to a new path, in files of bounded size."""
    (docs.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .partitionBy(shard_name).parquet(path))
