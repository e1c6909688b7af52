"""Plays and listeners per clock hour of airing, kept current as the play log streams in.

Re-deliveries are dropped (the first arrival of a play id counts) and late
rows count in their hour however late they arrive, so no watermark closes a
window.  Each micro-batch appends its per-hour partial counts; the result
table is rewritten from the partials (one row per hour, bounded by the
span of airing, not by the data volume).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.functions import read_play_time
from onair.sources.store import Store
from onair.streaming.plays import new_first_arrivals, play_stream, run_available, with_new_ids


class HourlyListeners:
    """``foreachBatch`` handler maintaining ``hourly_listeners`` under ``store``."""

    def __init__(self, store: Store):
        self.store = store
        self.result_path = store.path("hourly_listeners")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = new_first_arrivals(batch)
        start = read_play_time("start_time")
        delta = (new.select(start.alias("start_ts"), "num_of_listeners").where(F.col("start_ts").isNotNull())
                    .groupBy(F.date_trunc("hour", "start_ts").alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("plays"),
                         F.coalesce(F.sum("num_of_listeners"), F.lit(0)).alias("listeners")))
        self.store.write("hourly_deltas", delta, batch_id)
        totals = (self.store.read("hourly_deltas").groupBy("hour_start")
                  .agg(F.sum("plays").cast("long").alias("plays"),
                       F.sum("listeners").cast("long").alias("listeners")))
        totals.write.mode("overwrite").parquet(self.result_path)


def hourly_listeners(spark, source: str, root: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over what ``source`` holds now and return the hourly result table."""
    store = Store(spark, root)
    handler = HourlyListeners(store)
    run_available(with_new_ids(play_stream(spark, source, glob, max_files_per_trigger)), handler, f"{root}/_checkpoint")
    return spark.read.schema("hour_start timestamp, plays bigint, listeners bigint").parquet(handler.result_path)
