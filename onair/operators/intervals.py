"""Interval overlap join: every pair of spans in a group whose open intervals intersect.

Spans are ``[s, e)`` in whole seconds with ``s < e``.  The join runs on
(group, level, bucket).  Level ``l`` has buckets of ``bucket_seconds * 2**l``;
a span's own level is the smallest whose bucket is at least as long as the
span, so it covers at most two buckets there.  Each span is also listed, in at
most two buckets, at every coarser level in ``levels``.  A pair is found at
the own level of its longer span, in the single bucket holding the later
start, which both spans cover, so every pair comes out once.  Rows per span
grow with the number of levels present (a handful), never with its length,
and a bucket's candidates stay near the spans that actually coincide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.session import cut_lineage


def _c(name: str) -> Column:
    return F.col(name)


def own_level(start: Column, end: Column, bucket_seconds: int) -> Column:
    """The level whose buckets are the shortest at least as long as ``end - start``."""
    return F.greatest(F.lit(0), F.ceil(F.log2((end - start) / F.lit(float(bucket_seconds))))).cast("int")


def overlapping_pairs(spans: DataFrame, group: list[str], id_col: str, bucket_seconds: int,
                      levels: DataFrame | None = None) -> DataFrame:
    """Columns ``*group``, ``first_id`` < ``second_id`` and ``overlap_seconds`` for each overlapping pair.

    ``spans`` holds ``group`` columns, ``id_col`` (unique within a group) and
    ``s`` < ``e``.  ``levels`` (column ``level``) may name more levels than the
    spans own; by default they are the spans' own levels.  Either way it has
    at most 64 rows (durations below 2**63 seconds), so it is broadcast.
    """
    # Both sides of the self join read the spans: materialise them once, so whatever produced
    # them (a dedupe shuffle of the play log, say) runs one time only.
    spans = cut_lineage(spans.select(*group, _c(id_col).alias("_id"), "s", "e",
                                     own_level(_c("s"), _c("e"), bucket_seconds).alias("own")))
    if levels is None:
        levels = spans.select(_c("own").alias("level")).distinct()
    width = F.lit(bucket_seconds).cast("long") * F.expr("shiftleft(CAST(1 AS BIGINT), level)")

    def listed(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(F.array_distinct(F.array(
            F.floor(_c("s") / width), F.floor((_c("e") - 1) / width)))).alias("b"))

    longer = listed(spans.withColumn("level", _c("own")))
    shorter = listed(spans.join(F.broadcast(levels), _c("level") >= _c("own")))
    a = longer.select(*group, "level", "b", _c("_id").alias("id1"), _c("s").alias("s1"),
                      _c("e").alias("e1"), _c("own").alias("own1"))
    o = shorter.select(*group, "level", "b", _c("_id").alias("id2"), _c("s").alias("s2"),
                       _c("e").alias("e2"), _c("own").alias("own2"))
    later = F.greatest("s1", "s2")
    once = (_c("own2") < _c("own1")) | ((_c("own2") == _c("own1")) & (_c("id1") < _c("id2")))
    return (a.join(o, [*group, "level", "b"])
             .where(once & (_c("s1") < _c("e2")) & (_c("s2") < _c("e1")) & (F.floor(later / width) == _c("b")))
             .select(*group, F.least("id1", "id2").alias("first_id"), F.greatest("id1", "id2").alias("second_id"),
                     (F.least("e1", "e2") - later).cast("long").alias("overlap_seconds")))
