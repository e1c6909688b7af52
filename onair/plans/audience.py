"""Who listened when: audience kept over a day, simultaneous listeners and royalties by listening time.

All jobs start from the de-duplicated play log and reduce it to hours, instants
or songs per month before anything is joined or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import read_play_time
from onair.operators.dedupe import latest_delivery
from onair.session import stored


def _heard(plays: DataFrame) -> DataFrame:
    """De-duplicated plays with listeners and a readable ``start_ts`` and ``end_ts`` after it."""
    return (latest_delivery(plays)
            .withColumns({"start_ts": read_play_time("start_time"), "end_ts": read_play_time("end_time")})
            .where("num_of_listeners > 0 and start_ts < end_ts"))


def show_audience_retention(plays: DataFrame) -> DataFrame:
    """Mean audience of each show's first and last hour with plays on a day, and last divided by first."""
    start = read_play_time("start_time")
    kept = latest_delivery(plays).withColumn("start_ts", start).where(
        "show_id is not null and start_ts is not null and num_of_listeners > 0")
    hours = (kept.groupBy("show_id", F.to_date("start_ts").alias("play_date"), F.hour("start_ts").alias("hour"))
                 .agg(F.avg("num_of_listeners").alias("audience")))
    days = hours.groupBy("show_id", "play_date").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.min_by("audience", "hour").alias("first_audience"), F.max_by("audience", "hour").alias("last_audience"))
    return days.withColumn("retention", F.col("last_audience") / F.col("first_audience"))


def artist_royalty_shares(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Each month's listening time divided among the credited artists.

    A play weighs its seconds times its listeners, split equally among the
    distinct artists of its song.  Plays are summed per song and month first,
    so a song played very often meets its credits as one row a month.  Parts
    add up as decimals, so the sums do not depend on the order of the rows.
    """
    seconds = F.unix_timestamp("end_ts") - F.unix_timestamp("start_ts")
    songs = (_heard(plays).where("song_id is not null")
             .groupBy(F.trunc("start_ts", "month").alias("month"), "song_id")
             .agg(F.count("*").alias("plays"), F.sum(seconds * F.col("num_of_listeners")).alias("weight")))
    pairs = credits.where("song_id is not null and artist_id is not null").select("song_id", "artist_id").distinct()
    artists = pairs.groupBy("song_id").agg(F.count("*").alias("artists"))
    shared = songs.join(artists, "song_id").withColumn(
        "part", (F.col("weight") / F.col("artists")).cast("decimal(28,6)"))
    totals = shared.groupBy("month").agg(F.sum("weight").alias("total"))
    earned = shared.join(pairs, "song_id").groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.sum("part").cast("double").alias("listener_seconds"))
    return earned.join(totals, "month").select(
        "month", "artist_id", "plays", "listener_seconds", (F.col("listener_seconds") / F.col("total")).alias("share"))


def peak_concurrent_audience(plays: DataFrame) -> DataFrame:
    """The largest audience at one moment of each day over all shows, and the first moment it was reached.

    Starts add a play's listeners and ends take them away.  Changes are summed
    per second, so a day has at most 86,400 of them, and one running sum over
    the days' totals carries the audience past midnight.
    """
    heard = _heard(plays).select("start_ts", "end_ts", F.col("num_of_listeners").cast("long").alias("n"))
    ends = F.array(F.struct(F.col("start_ts").alias("at"), F.col("n").alias("change")),
                   F.struct(F.col("end_ts").alias("at"), (-F.col("n")).alias("change")))
    last_day = F.to_date(F.col("end_ts") - F.expr("interval 1 second"))
    nights = (heard.select(F.to_date("start_ts").alias("first"), last_day.alias("last")).where("first < last").distinct()
                   .select(F.explode(F.sequence(F.date_add("first", 1), F.col("last"))).alias("night"))
                   .select(F.col("night").cast("timestamp").alias("at"), F.lit(0).cast("long").alias("change")))
    changes = heard.select(F.inline(ends)).unionByName(nights).groupBy("at").agg(F.sum("change").alias("change"))
    changes = stored(changes.withColumn("play_date", F.to_date("at")), "audience-changes")
    earlier = Window.orderBy("play_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (changes.groupBy("play_date").agg(F.sum("change").alias("change"))
                      .select("play_date", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening")))
    so_far = F.sum("change").over(Window.partitionBy("play_date").orderBy("at"))
    levels = changes.withColumn("so_far", so_far).join(opening, "play_date").select(
        "play_date", "at", (F.col("opening") + F.col("so_far")).alias("listeners"))
    return (levels.where("listeners > 0").groupBy("play_date")
                  .agg(F.max("listeners").alias("peak_listeners"),
                       F.max_by("at", F.struct("listeners", -F.unix_timestamp("at"))).alias("peak_at")))
