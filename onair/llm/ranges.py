"""Numbered ranges of a sort key, even in rows where one key has very many."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 20
BUCKETS = 1 << 30


def split_points(keys: DataFrame, parts: int) -> list:
    """``parts`` - 1 keys that cut the single column of ``keys`` into even ranges.

    About ``KEYS_PER_RANGE`` keys for each range, drawn at random, come to the
    driver, however many rows there are.  A key with more rows than a range
    holds appears several times.
    """
    name = keys.columns[0]
    rows = keys.count()
    if not rows or parts < 2:
        return []
    share = min(1.0, KEYS_PER_RANGE * parts / rows)
    drawn = sorted(r[0] for r in keys.sample(share, seed=7).where(F.col(name).isNotNull()).collect())
    return [drawn[i * len(drawn) // parts] for i in range(1, parts)] if drawn else []


def first_and_last_range(key: Column, splits: list) -> Column:
    """Struct of the ``first`` and ``last`` range that rows with this key belong to."""

    @F.arrow_udf("first int, last int")
    def find(keys: pa.Array) -> pa.Array:
        values = keys.to_pylist()
        first = [0 if k is None else bisect_left(splits, k) for k in values]
        last = [0 if k is None else bisect_right(splits, k) for k in values]
        return pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["first", "last"])

    return find(key)
