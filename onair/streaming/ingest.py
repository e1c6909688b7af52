"""Play ingest as a stream: each arriving play is its own insert, accepted or quarantined.

A row is accepted when its times read (NULL allowed), its non-NULL song and
show exist in the stored catalogue, its audience is above 0 or NULL, it
starts before it ends, and its play id has not been accepted before.  For
each play id the first acceptable arrival is stored; later ones are
quarantined with rule ``primary_key``.  Accepted plays are audited with
dense ids continuing after the audit rows of earlier batches.

Lateness never matters: there is no watermark, and the ids accepted so far are
keyed state of the stream, so no micro-batch reads what is stored already.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.functions import read_play_time
from onair.plans.audit import audit_rows, load_time, loading_user
from onair.session import cut_lineage
from onair.sources.store import Store
from onair.streaming.plays import earlier, is_first_of_new_id, play_stream, run_available, with_new_ids

ARRIVAL = ["received_at", "num_of_listeners", "daily_song_id"]


def known_ids(table: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct ``key`` values of ``table`` as ``name``, with a flag ``name_ok``."""
    return table.select(F.col(key).alias(name)).distinct().withColumn(f"{name}_ok", F.lit(True))


def with_broken_rules(plays: DataFrame, song_ids: DataFrame, show_ids: DataFrame) -> DataFrame:
    """Each play row with its times as read, ``_start`` and ``_end``, and the ``rules`` that it breaks by itself."""
    start, end = read_play_time("start_time"), read_play_time("end_time")
    rows = (plays.withColumn("_start", start).withColumn("_end", end)
                 .join(song_ids, F.col("song_id") == F.col("_song"), "left")
                 .join(show_ids, F.col("show_id") == F.col("_show"), "left"))
    c = F.col
    failing = F.array(
        F.when(c("start_time").isNotNull() & c("_start").isNull(), F.lit("type_fit")),
        F.when(c("end_time").isNotNull() & c("_end").isNull(), F.lit("type_fit")),
        F.when(c("song_id").isNotNull() & c("_song_ok").isNull(), F.lit("foreign_key")),
        F.when(c("show_id").isNotNull() & c("_show_ok").isNull(), F.lit("foreign_key")),
        F.when(c("num_of_listeners") <= 0, F.lit("numeric_range")),
        F.when(c("_start") >= c("_end"), F.lit("play_interval")),
    )
    return rows.withColumn("rules", F.array_distinct(F.filter(failing, lambda r: r.isNotNull())))


class PlayIngest:
    def __init__(self, store: Store, songs: DataFrame, shows: DataFrame, who: str | None = None,
                 at: _dt.datetime | None = None):
        self.store = store
        self.song_ids = known_ids(songs, "song_id", "_song")
        self.show_ids = known_ids(shows, "show_id", "_show")
        self.who = who
        self.at = at

    def checked(self, plays: DataFrame) -> DataFrame:
        """The streamed plays with the ``rules`` they break, and the ids that are new among the others."""
        return with_new_ids(with_broken_rules(plays, self.song_ids, self.show_ids), F.size("rules") == 0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Store each new id's first acceptable arrival, quarantine the other rows.

        The order has a full tie-break, so the choice is the same on any recomputation.
        """
        spark, sound = batch.sparkSession, F.size("rules") == 0
        decided = cut_lineage(batch.withColumn("_accepted", sound & is_first_of_new_id(batch, [sound.desc()])).where("not _new_id"))
        accepted = decided.where("_accepted")
        rejected = (decided.where(~F.col("_accepted"))
                           .withColumn("rules", F.when(F.size("rules") == 0, F.array(F.lit("primary_key")))
                                                 .otherwise(F.col("rules"))))
        self.store.write("dailysongs", accepted.withColumn("start_time", F.col("_start"))
                                               .withColumn("end_time", F.col("_end")), batch_id)
        last = earlier(self.store, "ingested_batches", batch_id).agg(F.max("last_audit_id")).first()[0] or 0
        audit = audit_rows(accepted, "daily_song_id", "dailysongs_audit_id",
                           who=self.who or loading_user(spark), at=self.at or load_time(),
                           order=ARRIVAL, start=last)
        self.store.write("dailysongs_audit", audit, batch_id)
        self.store.write("ingested_batches", spark.range(1).select(F.lit(last + accepted.count()).alias("last_audit_id")), batch_id)
        self.store.write("dailysongs_quarantine", rejected, batch_id)


def ingest_plays(spark, source: str, root: str, songs: DataFrame, shows: DataFrame,
                 glob: str | None = None, max_files_per_trigger: int | None = None,
                 who: str | None = None, at: _dt.datetime | None = None) -> Store:
    """Run the ingest over what ``source`` holds now; returns the store with plays, audit and quarantine."""
    store = Store(spark, root)
    handler = PlayIngest(store, songs, shows, who, at)
    run_available(handler.checked(play_stream(spark, source, glob, max_files_per_trigger)), handler, f"{root}/_checkpoint")
    return store
