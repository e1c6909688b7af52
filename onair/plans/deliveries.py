"""Loading the play log delivery by delivery: new plays are added, changed ones corrected.

The rows received on one day (UTC) are one delivery, and its date is its load
id.  A delivery adds only rows for plays that are new or changed, so a day's
load never rewrites the store; :func:`current_plays` reads the latest version
of each play.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onair.operators.dedupe import PLAY_KEY, tie_break
from onair.plans.audit import audit_rows
from onair.plans.loads import INSERT_ORDER
from onair.session import stored
from onair.sources.store import Store
from onair.streaming.ingest import known_ids, with_broken_rules

FIGURES = ["song_id", "show_id", "num_of_listeners", "start_time", "end_time"]
OUTCOMES = ["rejected", "superseded", "inserted", "updated", "unchanged"]


def current_plays(store: Store, before: int | None = None) -> DataFrame:
    """The stored plays as their latest delivery left them, or as they were before load ``before``."""
    versions = store.read("dailysongs", with_load_id=True)
    if before is not None:
        versions = versions.where(F.col("load_id") < before)
    latest = versions.groupBy(PLAY_KEY).agg(F.max_by(F.struct(*FIGURES), "load_id").alias("play"))
    return latest.select(PLAY_KEY, "play.*")


def _judged(plays: DataFrame, known: DataFrame, songs: DataFrame, shows: DataFrame) -> DataFrame:
    """Each row of ``plays`` with its ``outcome``, given the ``known`` versions of these plays.

    The rows of a play are brought together once; both windows work on them there.
    """
    rows = with_broken_rules(plays, known_ids(songs, "song_id", "_song"), known_ids(shows, "show_id", "_show"))
    earlier = known.withColumnsRenamed({"start_time": "_start", "end_time": "_end"}).withColumn("rules", F.array().cast("array<string>"))
    rows = rows.select(*plays.columns, "_start", "_end", "rules").unionByName(earlier, allowMissingColumns=True).repartition(PLAY_KEY)

    sound = F.size("rules") == 0
    best = Window.partitionBy(PLAY_KEY, "load_id", sound).orderBy(
        F.col("received_at").desc(), F.col("num_of_listeners").desc_nulls_last(), *tie_break(plays))
    rows = rows.withColumn("outcome", F.when(~sound, "rejected").when(F.row_number().over(best) > 1, "superseded"))

    play = F.struct("song_id", "show_id", "num_of_listeners", "_start", "_end")
    before = F.lag(play).over(Window.partitionBy(PLAY_KEY, F.col("outcome").isNull()).orderBy(F.col("load_id").asc_nulls_first()))
    merged = F.when(before.isNull(), "inserted").when(before == play, "unchanged").otherwise("updated")
    return rows.withColumn("outcome", F.coalesce("outcome", merged)).where("load_id is not null")


def merge_deliveries(store: Store, plays: DataFrame, songs: DataFrame, shows: DataFrame, who: str | None = None,
                     at: _dt.datetime | None = None) -> DataFrame:
    """Merge one or more whole deliveries into ``store``; per ``delivery_date``, what became of its rows.

    A row that breaks a rule goes to quarantine and leaves the stored play
    alone.  Of the others the latest of each play counts.  All deliveries are
    merged in one pass, in which each play meets its own earlier versions in
    order.  Only added plays are audited.

    A delivery given again is compared with the store as it was before, so it
    replaces its own rows by the same ones.  One given again without a single
    sound row leaves its earlier rows in place.  Rows without ``received_at``
    belong to no delivery.
    """
    dated = plays.where("received_at is not null").withColumn("load_id", F.unix_date(F.to_date("received_at")).cast("long"))
    first = dated.agg(F.min("load_id")).first()[0]
    known = current_plays(store, before=first or 0).join(dated.select(PLAY_KEY).distinct(), PLAY_KEY, "left_semi")
    judged = stored(_judged(dated, known, songs, shows), "judged-plays")

    changed = judged.where("outcome in ('inserted', 'updated')")
    store.write_each("dailysongs", changed.withColumn("start_time", F.col("_start")).withColumn("end_time", F.col("_end")))
    store.write_each("dailysongs_quarantine", judged.where("outcome = 'rejected'"))
    added = judged.where("outcome = 'inserted'")
    last = store.read("dailysongs_audit", with_load_id=True).where(F.col("load_id") < (first or 0)).agg(F.max("dailysongs_audit_id")).first()[0]
    store.write_each("dailysongs_audit", audit_rows(added, PLAY_KEY, "dailysongs_audit_id", who=who, at=at, order=INSERT_ORDER["dailysongs"],
                                                    start=last or 0, keep=("load_id",)))

    return (judged.groupBy(F.date_from_unix_date(F.col("load_id").cast("int")).alias("delivery_date"))
                  .agg(F.count(F.lit(1)).alias("delivered"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]))
