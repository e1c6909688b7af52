"""Shards of nearly equal bytes, by histogram sort.

Documents are sorted by a key that is a hash of the text, which mixes the
corpus and keeps equal texts side by side.  The keys that cut the sorted corpus
into equal parts are found without sorting: every round counts exactly how many
bytes lie below a few candidate keys and places the next candidates in the gaps
that still hold a cut.  Whole texts then move once, straight to their place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.session import shuffle_partitions, stored

#: Candidate keys a round, over all cuts together.
CANDIDATES = 1 << 15
#: A key's lower bits tell rows of one text apart, so that very many copies can be cut too.
ROW_BITS = 24
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def shuffled_key(text: Column, row: Column) -> Column:
    """A 64-bit key in random order that is close for equal texts; ``row`` tells them apart."""
    return F.shiftleft(F.shiftright(F.xxhash64(text), ROW_BITS), ROW_BITS).bitwiseOR(F.xxhash64(row).bitwiseAND((1 << ROW_BITS) - 1))


def _below(sizes: DataFrame, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each of the ascending keys."""
    bounds = np.array(keys, np.int64)

    def count(batches):
        size, rows = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(bounds, batch.column("key").to_numpy(), side="right")
            np.add.at(size, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])

    totals = np.zeros((2, len(bounds) + 1), np.int64)
    for at, size, rows in (sizes.select("key", "size").mapInArrow(count, "at int, size long, rows long")
                                .groupBy("at").agg(F.sum("size"), F.sum("rows")).collect()):
        totals[:, at] = size, rows
    return tuple(np.cumsum(totals, axis=1)[:, :-1])


def find_cuts(sizes: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys at which all parts but the first begin, and the exact rows below each.

    ``sizes`` has ``key`` and ``size``.  A cut is settled once the bytes below
    it are right to ``tolerance`` of a part, or no other key is nearer.
    """
    total, count = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    goals = [total * i // parts for i in range(1, parts)]
    low, high = [(0, LOWEST, 0)] * len(goals), [(total, HIGHEST, count)] * len(goals)  # bytes below, key, rows below
    cuts: dict[int, tuple[int, int]] = {}
    while len(cuts) < len(goals):
        gaps = {(low[i][1], high[i][1]) for i in range(len(goals)) if i not in cuts}
        each = max(1, CANDIDATES // len(gaps))
        keys = sorted({a + (b - a) * k // (each + 1) for a, b in gaps for k in range(1, each + 1)})
        size, rows = _below(sizes, keys)
        known = list(zip(size.tolist(), keys, rows.tolist()))
        for i, goal in enumerate(goals):
            if i in cuts:
                continue
            above = int(np.searchsorted(size, goal, side="right"))
            low[i], high[i] = max([low[i], *known[:above][-1:]]), min([high[i], *known[above:above + 1]])
            near = min(low[i], high[i], key=lambda cut: abs(cut[0] - goal))
            if abs(near[0] - goal) <= tolerance * total / parts or high[i][1] - low[i][1] <= 1:
                cuts[i] = near[1:]
    return sorted(cuts.values())


def write_shards(docs: DataFrame, path: str, shards: int = 8, tolerance: float = 0.01, key: Column | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as ``shards`` folders of Parquet files under ``path`` and return them as read from there.

    A row's size is its text's UTF-8 bytes (null: none) plus 1.  The new
    columns ``shard`` and ``slot``, its place there from 0, replace columns of
    these names; all others stay.  Rows are in the order of ``key``, by default
    :func:`shuffled_key`, so equal texts share a shard unless a cut falls among
    copies that are too many for one side.  Rows alike in text and id are never
    parted, nor is a text that alone is longer than a shard.  An empty table
    gives an empty one.  ``docs`` is read twice and must be the same both times.

    A shard is written by many tasks, each with its own range of keys.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = F.least(shuffled_key(F.col(text_col), F.col(id_col)) if key is None else key, F.lit(HIGHEST - 1))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    tasks = -(-shuffle_partitions(spark) // shards)
    cuts = find_cuts(stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys"), shards * tasks, tolerance)
    begins, rows_below = np.array([k for k, _ in cuts], np.int64), np.array([0, *(n for _, n in cuts)])
    first = rows_below - np.repeat(rows_below[::tasks], tasks)

    @F.arrow_udf("part int, first long")
    def find(keys: pa.Array) -> pa.Array:
        part = np.searchsorted(begins, keys.to_numpy(), side="right")
        return pa.StructArray.from_arrays([pa.array(part, pa.int32()), pa.array(first[part])], ["part", "first"])

    moved = (docs.select(F.struct(*kept).alias("row"), key.alias("key")).withColumn("to", find("key"))
                 .withColumn("shard", F.floor(F.col("to.part") / tasks).cast("int"))
                 .repartitionById(shards * tasks, F.col("to.part"))
                 .sortWithinPartitions("shard", "key", F.col("row")[id_col]))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the lower bits count a task's rows
    placed = moved.select("row.*", (F.col("to.first") + place).alias("slot"), "shard")
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
