"""Run a Python step over a table against reference data of any size.

Reference data that every row must be held against is broadcast in blocks of
bounded size. Nearly always one block is enough and the table is read once. With
more, each block gets a pass over the table, whose rows carry what earlier
blocks found, and a checkpoint between passes keeps only one block in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .cluster import prepare

BLOCK_BYTES = 64 << 20


def through_blocks(rows: DataFrame, blocks: Iterable, step: Callable, schema: str) -> DataFrame:
    """``step(batch, block)`` turns each Arrow batch of ``rows`` into one of
    ``schema``, which must equal that of ``rows``, for every block in turn."""
    sc = rows.sparkSession.sparkContext
    prepare(rows.sparkSession)
    earlier = 0
    for block in blocks:
        if earlier:
            rows = rows.checkpoint()
        shared = sc.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield step(batch, shared.value)

        rows = rows.mapInArrow(run, schema)
        earlier += 1
    return rows
