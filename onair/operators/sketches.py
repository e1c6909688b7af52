"""Approximate and heavy-hitter aggregates.

All are mergeable aggregates with map-side partial aggregation, so a hot key
is combined on each executor before anything is shuffled:

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns values present in the data;
* heavy hitters count exactly per item (a hash aggregate whose output has one
  row per distinct item) and compare against the total row count, one number
  fetched by its own small job; no row set is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: list[str], col: str, rsd: float = 0.01,
                    out: str = "distinct") -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per group (relative standard deviation ``rsd``)."""
    return (df.where(F.col(col).isNotNull())
              .groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out)))


def approx_quantiles(df: DataFrame, by: list[str], col: str, probs: list[float], names: list[str],
                     accuracy: int = 10000) -> DataFrame:
    """Exact non-NULL count ``n`` and approximate quantiles of ``col`` per group.

    Rank error is at most n / accuracy.
    """
    q = F.percentile_approx(col, probs, accuracy)
    g = (df.where(F.col(col).isNotNull())
           .groupBy(*by).agg(F.count(col).alias("n"), q.alias("_q")))
    return g.select(*by, F.col("n").cast("long").alias("n"),
                    *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, phi: float) -> DataFrame:
    """Items holding more than ``phi`` of the non-NULL rows, with their share."""
    rows = df.where(F.col(col).isNotNull())
    total: Column = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / total).cast("double")
    return counts.where(share > phi).select(col, share.alias("share"))
