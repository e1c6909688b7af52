"""Shared pieces of the play-log streams: the source, the runner and first-arrival de-duplication."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onair.operators.dedupe import arrival_order, tie_break
from onair.session import ensure_utc
from onair.sources.schemas import RAW
from onair.sources.store import Store

#: Keeps state on local disk with snapshots in the checkpoint, so that it may outgrow an executor's memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def play_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The play folder as a stream of raw play rows (declared schema, no inference)."""
    reader = spark.readStream.schema(RAW["dailysongs"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop (restartable from ``checkpoint``)."""
    ensure_utc(stream.sparkSession)
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def earlier(store: Store, table: str, batch_id: int) -> DataFrame:
    """Rows of ``table`` written by batch ids before ``batch_id``."""
    return store.read(table, with_load_id=True).where(F.col("load_id") < batch_id).drop("load_id")


def with_new_ids(rows: DataFrame, counts: Column | None = None) -> DataFrame:
    """The streamed ``rows``, and one row marked ``_new_id`` for each play id that no earlier micro-batch had.

    The ids met so far are keyed state of the stream, kept in RocksDB beside the
    tasks and versioned with the checkpoint: a micro-batch looks up its own ids
    only, and a replayed one gets the answers it got before.  With ``counts``,
    an id is met once a row of it fulfils that condition.
    """
    met = rows if counts is None else rows.where(counts)
    new = met.select("daily_song_id").dropDuplicates(["daily_song_id"]).withColumn("_new_id", F.lit(True))
    return rows.withColumn("_new_id", F.lit(False)).unionByName(new, allowMissingColumns=True)


def is_first_of_new_id(plays: DataFrame, first: list[Column]) -> Column:
    """True for one row of each new play id in a micro-batch of :func:`with_new_ids`: the first in this order."""
    of_play = Window.partitionBy("daily_song_id").orderBy(F.desc("_new_id"), *first, *arrival_order(), *tie_break(plays))
    return F.first("_new_id").over(of_play) & (F.row_number().over(of_play) == 2)  # after the row that marks the id


def new_first_arrivals(batch: DataFrame) -> DataFrame:
    """The first arrival of each play id that no earlier micro-batch had."""
    return batch.withColumn("_first", is_first_of_new_id(batch, [])).where("_first").drop("_first", "_new_id")
