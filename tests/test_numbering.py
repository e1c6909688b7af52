"""Dense numbering under a hot key: ids stay 1..n in order and the tied rows spread over ranges."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from onair.operators.numbering import dense_number


def test_dense_ids_in_order_with_a_hot_key(spark):
    # a third of the rows share one key
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    out = dense_number(df, [F.col("k").asc()], "n", start=100, partitions=6)
    stats = out.agg(F.min("n"), F.max("n"), F.count_distinct("n"), F.count(F.lit(1))).first()
    assert tuple(stats) == (101, 30100, 30000, 30000)
    backwards = (out.withColumn("_prev", F.lag("k").over(Window.orderBy("n")))
                    .where(F.col("_prev") > F.col("k")).count())
    assert backwards == 0
    per_part = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_part) < 10000
