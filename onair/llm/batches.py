"""Helpers for work on Arrow batches of whole texts: batch sizes and bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_BATCH = 1000
#: Rows whose dense features, several KB each, are held at a time.
ROWS_OF_FEATURES = 200
SLICE_BYTES = 4 << 20


def keep_batches_small(spark: SparkSession) -> None:
    """Send at most ``ROWS_PER_BATCH`` rows to Python at a time, since texts can be very long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) not in range(1, ROWS_PER_BATCH + 1):
        spark.conf.set(key, str(ROWS_PER_BATCH))


def unused_name(table: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``table`` has."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken or not name.startswith("_"):
        name = f"_{name}"
    return name


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null read as the empty text."""
    return pc.fill_null(texts, "")


def release_memory() -> None:
    """Give back what Arrow keeps of freed memory, since Python workers live on between tasks beside Spark's own heap."""
    pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold ``most`` bytes of text at most, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo, before = 0, 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield lo, hi
        lo, before = hi, int(ends[hi - 1])
