"""Steps stored in a shared folder, joins with a side whose size is checked first, and tidy workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps restart from the files, not from its plan."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` (narrow) rows, else as it is.

    Beyond that Spark shuffles both sides. The count is cheap on a stored table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, after which the worker returns the memory that Arrow and the C library hold for later use.

    Worker processes outlive their tasks, so it would be missing in steps that run in the JVM.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # that of the C library, which numpy and the tokenizers use

    return task
