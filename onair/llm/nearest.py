"""Exact search for the largest inner products, with a KD-tree per shard.

Vectors are placed by their position in space: median splits, fitted on a
bounded sample, cut space into regions, and a region's vectors form one or more
shards of bounded size.  In a shard, rows are split at the median of their
widest dimension down to small leaves, and every node keeps the tight bounding
box of its rows.  A query visits nodes best first, by the largest inner product
that a box allows.

Each query first searches a shard of its own region.  The k-th score found there
goes along with it: only regions whose box allows as much are searched too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onair.llm.batches import keep_batches_small
from onair.session import shuffle_partitions, stored

LEAF_ROWS = 64
#: Bytes of vectors that meet in one shard, and rows from which a table is spread over more tasks.
SHARD_BYTES, SHARD_ROWS = 16 << 20, 4096
#: Queries that pass one copy of a shard.
SHARD_QUERIES = 65536
#: Bytes of the sampled vectors, and of the boxes of all regions.
SAMPLE_BYTES = BOX_BYTES = 16 << 20
MOST_REGIONS = 4096
#: Products below this are exact in double precision, which multiplies faster.
EXACT_FLOAT = 1 << 53

SHARD = ["region", "piece", "length", "block"]
FOUND = "query_id long, vec_id long, score long, region int, low array<long>, high array<long>"


class BoxTree:
    """KD-tree over integer vectors: nodes with their rows, bounding boxes, smallest ids and children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.rows, self.children = [(0, len(ids))], []
        for lo, hi in self.rows:  # grows while it is read
            if hi - lo <= LEAF_ROWS:
                self.children.append(())
                continue
            own, middle = order[lo:hi], (hi - lo) // 2
            widest = np.argmax(np.ptp(vectors[own], axis=0))
            order[lo:hi] = own[np.argpartition(vectors[own, widest], middle)]
            self.children.append((len(self.rows), len(self.rows) + 1))
            self.rows += [(lo, lo + middle), (lo + middle, hi)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = np.stack([self.vectors[lo:hi].min(0) for lo, hi in self.rows])
        self.high = np.stack([self.vectors[lo:hi].max(0) for lo, hi in self.rows])
        self.first_id = [int(self.ids[lo:hi].min()) for lo, hi in self.rows]
        self.widest = float(max(np.abs(self.low[0]).max(), np.abs(self.high[0]).max()))
        self.exact = None

    def search_all(self, ids: list[int], queries: np.ndarray, least: list[int | None], k: int) -> Iterator[tuple[int, int, int]]:
        """``(query id, row id, score)`` of each query's ``k`` best rows that score at least its ``least``."""
        tree = self
        if float(np.abs(queries).max()) * self.widest * queries.shape[1] < EXACT_FLOAT:
            self.exact = tree = self.exact or self._as_floats()
            queries = queries.astype(np.float64)
        bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
        for query_id, query, bound, floor in zip(ids, queries, bounds.tolist(), least):
            for score, row_id in tree._search(query_id, query, bound, -math.inf if floor is None else floor, k):
                yield query_id, row_id, int(-score)

    def _as_floats(self) -> BoxTree:
        tree = object.__new__(BoxTree)
        tree.__dict__ = self.__dict__ | {name: getattr(self, name).astype(np.float64) for name in ("vectors", "low", "high")}
        return tree

    def _search(self, query_id: int, query: np.ndarray, bound: list, floor: float, k: int) -> list[tuple[int, int]]:
        best: list[tuple[int, int]] = []
        todo = [(-bound[0], self.first_id[0], 0)]
        while todo:
            reach = heappop(todo)
            if -reach[0] < floor or (len(best) == k and reach[:2] > best[-1]):
                break
            lo, hi = self.rows[reach[2]]
            for child in self.children[reach[2]]:
                heappush(todo, (-bound[child], self.first_id[child], child))
            if not self.children[reach[2]]:
                scores, ids = self.vectors[lo:hi] @ query, self.ids[lo:hi]
                fit = (ids != query_id) & (scores >= floor)
                best = sorted(best + list(zip((-scores[fit]).tolist(), ids[fit].tolist())))[:k]
                if len(best) == k:
                    floor = -best[-1][0]
        return best


class Regions:
    """Median splits of space, fitted on sampled vectors; a missing component counts as 0."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.dimension, self.cut = depth, np.zeros(2 ** depth, int), np.zeros(2 ** depth, np.int64)
        groups = [sample]
        for node in range(2 ** depth - 1):
            rows, above = groups[node], np.zeros(len(groups[node]), bool)
            if len(rows):
                self.dimension[node] = widest = np.argmax(np.ptp(rows, axis=0))
                self.cut[node] = np.partition(rows[:, widest], (len(rows) - 1) // 2)[(len(rows) - 1) // 2]
                above = rows[:, widest] > self.cut[node]
            groups += [rows[~above], rows[above]]

    def locate(self, vectors: pa.ListArray) -> np.ndarray:
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(vectors.value_lengths().to_numpy())
        starts, node = np.concatenate([[0], ends[:-1]])[:len(ends)], np.zeros(len(ends), int)
        for _ in range(self.depth):
            at = starts + self.dimension[node]
            values = np.where(at < ends, flat[np.minimum(at, len(flat) - 1)], 0)
            node = 2 * node + 1 + (values > self.cut[node])
        return node - (2 ** self.depth - 1)


def _padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _fit_regions(vectors: DataFrame, shard_bytes: int) -> tuple[Regions, int]:
    """Regions for these vectors and the length of the longest one."""
    rows, numbers, width = vectors.agg(F.count("*"), F.sum("length"), F.max("length")).first()
    if not rows:
        return Regions(np.zeros((0, 1), np.int64), 0), 1
    wanted = max(8 * numbers / shard_bytes, min(shuffle_partitions(vectors.sparkSession), rows / SHARD_ROWS), 1)
    most = max(1, min(MOST_REGIONS, BOX_BYTES // (16 * width)))
    share = min(1.0, SAMPLE_BYTES / (8 * width * rows))
    sample = vectors.select("vector").sample(share, seed=7).toArrow().column(0).combine_chunks()
    return Regions(_padded(sample, width), min(math.ceil(math.log2(wanted)), int(math.log2(most)))), width


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """What the queries find in the shards they were sent to, and a row with the bounding box of each shard."""

    def found(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        query_ids, ids, scores = zip(*rows) if rows else ([], [], [])
        none = pa.nulls(len(rows), pa.list_(pa.int64()))
        return pa.record_batch([pa.array(query_ids, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64()),
                                pa.nulls(len(rows), pa.int32()), none, none], names=names)

    def box(region: int, tree: BoxTree) -> pa.RecordBatch:
        nothing = [pa.nulls(1, pa.int64())] * 3
        corners = [pa.array([corner[0].tolist()], pa.list_(pa.int64())) for corner in (tree.low, tree.high)]
        return pa.record_batch([*nothing, pa.array([region], pa.int32()), *corners], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's vectors come first and form its tree; then its queries pass by."""
        shard, waiting, tree = None, [], None

        def plant() -> BoxTree:
            ids, rows = zip(*waiting)
            waiting.clear()
            return BoxTree(np.concatenate(ids), np.concatenate(rows))

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in (*SHARD, "asks")], axis=1)
            edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for lo, hi in pairwise([0, *edges.tolist(), len(keys)] if len(keys) else []):
                *own, asks = keys[lo].tolist()
                if waiting and (asks or own != shard):
                    tree = plant()
                    yield box(shard[0], tree)
                if own != shard:
                    shard, tree = own, None
                part = batch.slice(lo, hi - lo)
                ids = part.column("id").to_numpy()
                rows = part.column("vector").flatten().to_numpy().reshape(len(ids), -1)
                if not asks:
                    waiting.append((ids, rows))
                elif tree:
                    yield found(list(tree.search_all(ids.tolist(), rows, part.column("least").to_pylist(), k)))
        if waiting:
            yield box(shard[0], plant())

    names = ["query_id", "vec_id", "score", "region", "low", "high"]
    rows = (vectors.select(*SHARD, "id", "vector", F.lit(None).cast("long").alias("least"), F.lit(False).alias("asks"))
                   .unionByName(queries.select(*SHARD, "id", "vector", "least", F.lit(True).alias("asks"))))
    return (rows.repartition(shuffle_partitions(vectors.sparkSession), *SHARD).sortWithinPartitions(*SHARD, "asks")
                .mapInArrow(search, FOUND))


def _boxes(found: DataFrame, regions: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest corner of each region, ``BOX_BYTES`` in all at most."""
    corners = (found.where("low is not null").select("region", F.posexplode(F.arrays_zip("low", "high")))
                    .groupBy("region", "pos").agg(F.min("col.low").alias("low"), F.max("col.high").alias("high")).toArrow())
    low, high = np.zeros((2, regions, width))
    at = corners.column("region").to_numpy(), corners.column("pos").to_numpy()
    low[at], high[at] = corners.column("low").to_numpy(), corners.column("high").to_numpy()
    return low, high


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Both tables have ``id`` (long) and ``vector`` (array of long); products
    must fit in 64 bits.  Every row of ``vectors`` is searched except those
    with the query's own id, and a query gets all rows if there are fewer than
    ``k``.  Ties go to the smaller id.  Rows without an id, and vectors that
    are null or empty or hold a null, take no part; vectors of another length
    than the query's don't match it.  A query id that repeats is asked once,
    with its smallest vector.  Empty tables give no rows.
    """
    keep_batches_small(vectors.sparkSession)
    valid = "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors = vectors.where(valid).select("id", "vector", F.size("vector").alias("length"))
    queries = queries.where(valid).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    regions, width = _fit_regions(vectors, shard_bytes)

    @F.arrow_udf("int")
    def region(rows: pa.Array) -> pa.Array:
        return pa.array(regions.locate(rows), pa.int32())

    placed = vectors.withColumn("region", region("vector"))
    pieces = stored(placed.groupBy("region").agg(F.ceil(F.sum("length") * 8 / shard_bytes).cast("int").alias("pieces")), "regions")
    blocks = max(1, -(-queries.count() // SHARD_QUERIES))
    placed = (placed.join(F.broadcast(pieces), "region")  # MOST_REGIONS rows at most
                    .withColumn("piece", F.pmod(F.xxhash64("id", "vector"), F.col("pieces")).cast("int"))
                    .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("home", region("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
    at_home = asked.withColumn("region", F.col("home")).withColumn("piece", F.lit(0)).withColumn("least", F.lit(None).cast("long"))
    first = stored(_search_shards(placed, at_home, k), "home-shards")
    boxes = vectors.sparkSession.sparkContext.broadcast(_boxes(first, 2 ** regions.depth, width))

    @F.arrow_udf("array<int>")
    def promising(rows: pa.Array, least: pa.Array) -> pa.Array:
        """Regions whose box allows a product of ``least``, with room for rounding."""
        (low, high), out, step = boxes.value, [], max(1, BOX_BYTES // (8 * width))
        floors = np.array([-math.inf if x is None else x for x in least.to_pylist()], float)
        for lo in range(0, len(rows), step):
            own = _padded(rows.slice(lo, step), width).astype(float)
            bounds = np.maximum(own, 0) @ high.T + np.minimum(own, 0) @ low.T
            slack = np.abs(own) @ np.maximum(np.abs(low), np.abs(high)).T * (width + 2) * 2.0 ** -52
            out += [np.flatnonzero(fits).tolist() for fits in bounds + slack >= floors[lo:lo + step, None]]
        return pa.array(out, pa.list_(pa.int32()))

    found = first.where("query_id is not null").select("query_id", "vec_id", "score")
    reached = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    elsewhere = stored(asked.join(reached, "id", "left").withColumn("region", F.explode(promising("vector", "least")))
                            .join(F.broadcast(pieces), "region").withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
                            .where("region <> home or piece > 0"), "other-shards")
    second = _search_shards(placed.join(elsewhere.select(*SHARD).distinct(), SHARD, "left_semi"), elsewhere, k)
    found = found.unionByName(second.where("query_id is not null").select("query_id", "vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
