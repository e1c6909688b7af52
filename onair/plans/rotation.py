"""How shows choose their songs: variety, songs that go together, and the audience that a song draws."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import read_play_time
from onair.operators.dedupe import latest_delivery
from onair.session import kept_together, stored

#: Sketches of 2**14 registers: a standard error of 0.8 %, whatever is merged.
SKETCH_BITS = 14


# ---------------------------------------------------------------- variety

def daily_songs(plays: DataFrame) -> DataFrame:
    """One small ``songs`` sketch per ``show_id`` and ``play_date``; sketches of any dates can be merged."""
    dated = plays.select("show_id", F.to_date(read_play_time("start_time")).alias("play_date"), "song_id")
    return dated.dropna().groupBy("show_id", "play_date").agg(F.hll_sketch_agg("song_id", SKETCH_BITS).alias("songs"))


def songs_in_period(summaries: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Estimated ``distinct_songs`` per show from ``first`` to ``last``, from the daily sketches alone."""
    within = summaries.where(F.col("play_date").between(F.lit(first), F.lit(last)))
    return within.groupBy("show_id").agg(F.hll_sketch_estimate(F.hll_union_agg("songs")).cast("double").alias("distinct_songs"))


def song_variety(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Estimated ``distinct_songs`` of each show in the ``days`` days up to each of its dates."""
    period = Window.partitionBy("show_id").orderBy(F.unix_date("play_date")).rangeBetween(1 - days, 0)
    merged = summaries.withColumn("songs", F.hll_union_agg("songs").over(period))
    return merged.select("show_id", "play_date", F.hll_sketch_estimate("songs").cast("double").alias("distinct_songs"))


# ---------------------------------------------------------------- songs played together

def songs_played_together(plays: DataFrame, min_days: int = 20) -> DataFrame:
    """Sets of ``songs`` that at least ``min_days`` days of a show contain, with ``show_days`` and ``lift``.

    Lift compares with chance: how often the set would occur if each song kept
    its share of days but fell on them independently.  Sets grow by one song a
    round: on each day, two frequent sets that differ in their last song only
    make a longer one, and the days of each are counted.  A day's songs are
    few, as a show has only so many hours, so its pairs are few as well.
    """
    dated = latest_delivery(plays).select("show_id", F.to_date(read_play_time("start_time")).alias("date"), "song_id")
    aired = stored(dated.dropna().distinct(), "aired-songs")
    total = aired.select("show_id", "date").distinct().count()
    single = stored(aired.groupBy(F.col("song_id").alias("song")).agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= min_days), "songs")

    known = aired.withColumnRenamed("song_id", "song").join(single.select("song"), "song").withColumn("head", F.array().cast("array<bigint>"))
    sets = []
    while not sets or not sets[-1].isEmpty():
        ends = stored(known.groupBy("show_id", "date", "head").agg(F.array_sort(F.collect_list("song")).alias("ends")).where("size(ends) > 1"), "show-days")
        longer = (ends.select("show_id", "date", "head", "ends", F.posexplode("ends").alias("at", "end"))
                      .select("show_id", "date", F.array_append("head", F.col("end")).alias("head"), F.explode(F.expr("slice(ends, at + 2, size(ends))")).alias("song")))
        sets.append(stored(longer.groupBy("head", "song").agg(F.count(F.lit(1)).alias("show_days")).where(F.col("show_days") >= min_days), "song-sets"))
        known = longer.join(sets[-1].select("head", "song"), ["head", "song"])

    found = reduce(DataFrame.unionByName, sets).select(F.array_append("head", F.col("song")).alias("songs"), "show_days")
    share = single.select("song", (F.col("days") / total).alias("share"))
    chance = found.select("songs", "show_days", F.explode("songs").alias("song")).join(share, "song").groupBy("songs", "show_days").agg(F.product("share").alias("chance"))
    return chance.select("songs", "show_days", (F.col("show_days") / (total * F.col("chance"))).alias("lift"))


# ---------------------------------------------------------------- pull of a song

def _hour_solver(slots: DataFrame) -> np.ndarray:
    """Turns what is left over per hour into the effects of the 24 hours, with every show fitted as well.

    ``slots`` counts plays by ``show_id`` and ``hour``.  Shows drop out of the
    equations one by one, which leaves a table of 24 by 24.
    """
    shows = slots.groupBy("show_id").agg(F.sum("plays").alias("all"), F.collect_list(F.struct("hour", "plays")).alias("hours"))
    pairs = (shows.select("all", "hours", F.explode("hours").alias("a")).select("all", "a", F.explode("hours").alias("b"))
                  .groupBy("a.hour", F.col("b.hour").alias("other")).agg(F.sum(F.col("a.plays") * F.col("b.plays") / F.col("all")).alias("shared")))
    table = np.zeros((24, 24))
    for r in pairs.collect():
        table[r.hour, r.other] -= r.shared
    for r in slots.groupBy("hour").agg(F.sum("plays").alias("plays")).collect():
        table[r.hour, r.hour] += r.plays
    return np.linalg.pinv(table, rcond=1e-10)


def _hours(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _unexplained(cells: DataFrame, value: Column) -> tuple[DataFrame, np.ndarray]:
    """What the songs leave of ``value``, a total per cell: ``rest`` per ``show_id``, and its sums for the 24 hours."""
    song = Window.partitionBy("song_id")
    valued = cells.select("song_id", "show_id", "hour", "plays", value.alias("value"))
    rest = F.col("value") - F.col("plays") * F.sum("value").over(song) / (F.sum("plays").over(song) + 1)
    sums = stored(valued.withColumn("rest", rest).groupingSets([[F.col("show_id")], [F.col("hour")]], "show_id", "hour")
                        .agg(F.sum("rest").alias("rest")), "slot-sums")
    hours = np.zeros(24)
    for r in sums.where("show_id is null").collect():
        hours[r.hour] = r.rest
    return sums.where("show_id is not null").select("show_id", "rest"), hours


def song_pull(plays: DataFrame, accuracy: float = 1e-7) -> DataFrame:
    """``song_id``, ``plays`` and ``pull``: how many times the audience of its slots a song has.

    The logarithm of a play's audience is taken as the sum of effects of its
    song, show and hour.  Least squares finds them, with the squares of the
    song effects added, so that a song played once claims little.  Songs are
    fitted exactly for given shows and hours, and conjugate gradients find
    those.  The plays, counted by song and slot, are kept together by song:
    each step reads them where they lie and moves only sums per show and hour.
    Steps end when a play's slot is off by ``accuracy`` on average.
    """
    start = read_play_time("start_time")
    heard = (latest_delivery(plays.drop("end_time")).where("num_of_listeners > 0")
             .select("song_id", "show_id", F.hour(start).alias("hour"), F.ln("num_of_listeners").alias("y")).dropna())
    cells = kept_together(heard.groupBy("song_id", "show_id", "hour").agg(F.count(F.lit(1)).alias("plays"), F.sum("y").alias("y")), "song_id")
    slots = stored(cells.groupBy("show_id", "hour").agg(F.sum("plays").alias("plays")), "slots")
    solver = _hour_solver(slots)
    total = slots.agg(F.sum("plays")).first()[0] or 0

    by_hour = F.array(*[F.sum(F.when(F.col("hour") == h, F.col("plays")).otherwise(0)) for h in range(24)])
    rest, hour_off = _unexplained(cells, F.col("y"))
    shows = (slots.groupBy("show_id").agg(F.sum("plays").alias("plays"), by_hour.alias("hours")).join(rest, "show_id")
                  .select("show_id", "plays", "hours", F.col("rest").alias("off"), F.lit(0.0).alias("effect"), F.lit(0.0).alias("way")))
    hour_effect, hour_way, before = np.zeros(24), np.zeros(24), None
    while True:
        shows = stored(shows, "shows")
        shared = shows.select(*[F.coalesce(F.sum(F.col("hours")[h] * F.col("off") / F.col("plays")), F.lit(0.0)) for h in range(24)]).first()
        hour_fit = solver @ (hour_off - np.array(shared))
        fit = (F.col("off") - sum(F.col("hours")[h] * float(hour_fit[h]) for h in range(24))) / F.col("plays")
        off = (shows.select(F.sum(F.col("off") * fit)).first()[0] or 0.0) + hour_off @ hour_fit
        if off <= total * accuracy ** 2:
            break
        turn = off / before if before else 0.0
        shows = stored(shows.withColumn("way", fit + turn * F.col("way")), "shows")
        hour_way, before = hour_fit + turn * hour_way, off
        slot = F.col("way") + _hours(hour_way)[F.col("hour")]
        rest, hour_rest = _unexplained(cells.join(shows.select("show_id", "way"), "show_id"), F.col("plays") * slot)
        shows = shows.join(rest, "show_id")
        step = float(off / (shows.select(F.sum(F.col("way") * F.col("rest"))).first()[0] + hour_way @ hour_rest))
        shows = shows.select("show_id", "plays", "hours", (F.col("off") - step * F.col("rest")).alias("off"),
                             (F.col("effect") + step * F.col("way")).alias("effect"), "way")
        hour_off, hour_effect = hour_off - step * hour_rest, hour_effect + step * hour_way

    slot = F.col("effect") + _hours(hour_effect)[F.col("hour")]
    pull = F.exp(F.sum(F.col("y") - F.col("plays") * slot) / (F.sum("plays") + 1))
    return cells.join(shows.select("show_id", "effect"), "show_id").groupBy("song_id").agg(F.sum("plays").alias("plays"), pull.alias("pull"))
