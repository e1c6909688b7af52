"""Dense key numbering: 1..n (plus an offset) in a total order, under any partitioning.

A global ``row_number()`` window would move every row into one task.  Instead
the rows are range-partitioned on the order (Spark samples the bounds), sorted
within each range, and tagged with ``monotonically_increasing_id`` whose upper
bits are the range index and lower bits the position inside it.  The tagged
frame is checkpointed so the numbering cannot change if a stage is recomputed;
a tiny table of per-range counts (one row per range, so its size is bounded by
the partition count chosen here) gives each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onair.session import cut_lineage, shuffle_partitions

_POS_BITS = 33


def dense_number(df: DataFrame, order: list, id_col: str, start=0,
                 partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + position (from 1) of each row in ``order``.

    ``order`` lists columns or sort expressions; rows that tie on all of them
    are numbered in an arbitrary but fixed order.  ``start`` is an int or a
    one-value Column (e.g. a scalar subquery of the largest stored key).
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    # A seeded random last key lets the range partitioner split rows that tie on the whole
    # order (a key repeated over a third of the rows, say) across ranges; the checkpoint
    # below fixes the resulting order, so a retry cannot renumber anything.
    keyed = df.withColumn("_salt", F.rand(17))
    full = [*order, F.col("_salt")]
    ranged = (keyed.repartitionByRange(n, *full)
                   .sortWithinPartitions(*full)
                   .withColumn("_tag", F.monotonically_increasing_id())
                   .drop("_salt"))
    ranged = cut_lineage(ranged)
    part = F.shiftright(F.col("_tag"), _POS_BITS)
    pos = F.col("_tag").bitwiseAND((1 << _POS_BITS) - 1)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("_part", part)
                  .join(F.broadcast(offsets), "_part")
                  .withColumn(id_col, (base + F.col("_offset") + pos + 1).cast("long"))
                  .drop("_part", "_offset", "_tag"))
