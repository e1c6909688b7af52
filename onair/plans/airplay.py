"""Airplay analytics over the play log.

Most jobs start from the de-duplicated log (one row per play, the latest
delivery).  Plays are aggregated per song, show or day *before* they meet the
catalogue, so the hot song reaches every join as a single row and the
fan-out over credits and tags multiplies counts, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onair.functions import fold, read_hms, read_play_time, read_salary
from onair.operators.dedupe import latest_delivery
from onair.operators.intervals import overlapping_pairs, own_level


def _c(name: str) -> Column:
    return F.col(name)


def dedupe_play_log(plays: DataFrame) -> DataFrame:
    """One row per play id, the latest delivery; text columns unchanged."""
    return latest_delivery(plays)


def _kept_with_start(plays: DataFrame) -> DataFrame:
    return latest_delivery(plays).withColumn("start_ts", read_play_time("start_time"))


def plays_per_song(plays: DataFrame) -> DataFrame:
    """Plays, listeners and first/last readable start per non-NULL song of the de-duplicated log."""
    kept = _kept_with_start(plays).where(_c("song_id").isNotNull())
    return kept.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("num_of_listeners"), F.lit(0)).cast("long").alias("listeners"),
        F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"))


def top_songs_by_listeners(plays: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with the most listeners, ties by song id, named from the catalogue."""
    per_song = (latest_delivery(plays).where(_c("song_id").isNotNull())
                .groupBy("song_id").agg(F.coalesce(F.sum("num_of_listeners"), F.lit(0)).cast("long")
                                        .alias("listeners")))
    top = per_song.orderBy(_c("listeners").desc(), _c("song_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(_c("listeners").desc(), _c("song_id").asc())).cast("int"))
    names = songs.select("song_id", "song_name")
    return (ranked.join(names, "song_id", "left")
                  .select("rank", "song_id", "song_name", "listeners").orderBy("rank"))


def _distinct_tags(tags: DataFrame, other: str) -> DataFrame:
    return tags.select("song_id", other).where(_c(other).isNotNull()).distinct()


def genre_airplay_share(plays: DataFrame, tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Plays of songs tagged with each genre and their share of plays with a known song."""
    known = latest_delivery(plays).where(_c("song_id").isNotNull())
    per_song = known.groupBy("song_id").agg(F.count(F.lit(1)).alias("_plays"))
    total = known.select(F.count(F.lit(1))).scalar()
    per_genre = (per_song.join(_distinct_tags(tags, "genre_id"), "song_id")
                         .groupBy("genre_id").agg(F.sum("_plays").alias("plays")))
    out = genres.select("genre_id", "genre_name").join(per_genre, "genre_id", "left")
    plays_col = F.coalesce(_c("plays"), F.lit(0)).cast("long")
    return out.select("genre_id", "genre_name", plays_col.alias("plays"),
                      F.when(total > 0, plays_col / total).otherwise(F.lit(0.0)).cast("double").alias("share"))


def artist_airplay_ranking(plays: DataFrame, credits: DataFrame, artists: DataFrame, n: int = 3) -> DataFrame:
    """The n most played artists per artist country (folded), ties by artist id."""
    per_song = (latest_delivery(plays).where(_c("song_id").isNotNull())
                .groupBy("song_id").agg(F.count(F.lit(1)).alias("_plays")))
    per_artist = (per_song.join(_distinct_tags(credits, "artist_id"), "song_id")
                          .groupBy("artist_id").agg(F.sum("_plays").alias("plays")))
    country = artists.groupBy("artist_id").agg(F.min("country").alias("country"))
    rows = per_artist.join(country, "artist_id").withColumn("_k", fold("country"))
    # Each country is first ranked in 64 shares, so that one with very many artists is split; a share's
    # best rows carry its smallest spelling on to the ranking of the whole country.
    share = F.pmod(F.xxhash64("artist_id"), F.lit(64))
    for group in (Window.partitionBy("_k", share), Window.partitionBy("_k")):
        best = group.orderBy(_c("plays").desc(), _c("artist_id").asc())
        rows = (rows.withColumn("country", F.min("country").over(group))
                    .withColumn("rank", F.row_number().over(best)).where(_c("rank") <= n))
    return rows.select("country", _c("rank").cast("int").alias("rank"), "artist_id",
                       _c("plays").cast("long").alias("plays"))


def _aired_per_slot(plays: DataFrame, first_day: int) -> DataFrame:
    """Plays and aired seconds per (show_id, week_day) of the readable start."""
    kept = (_kept_with_start(plays).where(_c("show_id").isNotNull() & _c("start_ts").isNotNull())
            .withColumn("end_ts", read_play_time("end_time")))
    secs = F.when(_c("end_ts") > _c("start_ts"),
                  F.unix_timestamp("end_ts") - F.unix_timestamp("start_ts")).otherwise(F.lit(0))
    week_day = ((F.dayofweek("start_ts") - first_day + 7) % 7 + 1).cast("int")
    return (kept.select("show_id", week_day.alias("week_day"), secs.alias("_secs"))
                .groupBy("show_id", "week_day")
                .agg(F.count(F.lit(1)).alias("_plays"), F.sum("_secs").alias("_secs")))


def presenter_airtime(plays: DataFrame, show_presenter: DataFrame, first_day: int = 1) -> DataFrame:
    """Plays and aired seconds per presenter rostered on the play's show that weekday.

    ``first_day`` is the ``dayofweek`` number (1 Sunday .. 7 Saturday) of schedule day 1.
    """
    per_slot = _aired_per_slot(plays, first_day)
    roster = show_presenter.select("show_id", "week_day", "presenter_id").distinct()
    return (per_slot.join(roster, ["show_id", "week_day"])
                    .groupBy("presenter_id")
                    .agg(F.sum("_plays").cast("long").alias("plays"),
                         F.sum("_secs").cast("long").alias("airtime_seconds")))


def presenter_weekly_airtime(plays: DataFrame, shows: DataFrame, show_presenter: DataFrame,
                             first_day: int = 1) -> DataFrame:
    """Scheduled and aired time per presenter and weekday, from the roster, show hours and plays.

    One row per distinct (presenter_id, week_day) of the roster with week_day
    1 to 7: shows, the distinct shows assigned; scheduled_seconds, the sum of
    their hours (end minus start, shows whose hours read and start before they
    end); plays and aired_seconds, the plays of those shows on that weekday as
    in the presenter airtime report.  Plays are aggregated per show and
    weekday before they meet the roster, so the log never joins row by row.
    """
    hours = (shows.select("show_id", read_hms("start_hour", time_of_day=True).alias("_s"),
                          read_hms("end_hour", time_of_day=True).alias("_e"))
                  .where(_c("_s") < _c("_e"))
                  .groupBy("show_id").agg(F.max((_c("_e") - _c("_s"))).alias("_hours")))
    roster = (show_presenter.where(_c("presenter_id").isNotNull() & _c("show_id").isNotNull()
                                   & _c("week_day").between(1, 7))
                            .select("presenter_id", _c("week_day").cast("int").alias("week_day"), "show_id")
                            .distinct())
    slots = (roster.join(hours, "show_id", "left")
                   .join(_aired_per_slot(plays, first_day), ["show_id", "week_day"], "left"))
    return (slots.groupBy("presenter_id", "week_day")
                 .agg(F.count(F.lit(1)).alias("shows"),
                      F.coalesce(F.sum("_hours"), F.lit(0)).cast("long").alias("scheduled_seconds"),
                      F.coalesce(F.sum("_plays"), F.lit(0)).cast("long").alias("plays"),
                      F.coalesce(F.sum("_secs"), F.lit(0)).cast("long").alias("aired_seconds")))


def daily_show_airplay(plays: DataFrame) -> DataFrame:
    """Plays and audience per show (NULL a group) and day of the readable start."""
    kept = _kept_with_start(plays).where(_c("start_ts").isNotNull())
    return (kept.groupBy("show_id", F.to_date("start_ts").alias("play_date"))
                .agg(F.count(F.lit(1)).alias("plays"),
                     F.coalesce(F.sum("num_of_listeners"), F.lit(0)).cast("long").alias("listeners"),
                     F.avg("num_of_listeners").cast("double").alias("avg_listeners"),
                     F.max("num_of_listeners").alias("max_listeners")))


def show_listener_moving_average(plays: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily listeners per show; days without plays are skipped."""
    daily = daily_show_airplay(plays).select("show_id", "play_date", "listeners")
    day_no = F.datediff("play_date", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("show_id").orderBy(day_no).rangeBetween(-(days - 1), 0))
    return daily.withColumn("avg7", F.avg("listeners").over(w).cast("double"))


def late_play_report(plays: DataFrame, late_after: int = 3600) -> DataFrame:
    """Deliveries per day of airing, how many arrived late, and the worst delay (all rows count)."""
    aired = F.coalesce(read_play_time("end_time"), read_play_time("start_time"))
    rows = plays.select(aired.alias("aired"), "received_at").where(_c("aired").isNotNull())
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("aired")) / F.lit(1000000)).cast("long")
    return (rows.select(F.to_date("aired").alias("play_date"), delay.alias("delay"))
                .groupBy("play_date")
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.count(F.when(_c("delay") > late_after, 1)).alias("late_deliveries"),
                     F.max("delay").alias("max_delay_seconds")))


def plays_outside_show_hours(plays: DataFrame, shows: DataFrame) -> DataFrame:
    """Plays starting before their show's start hour or at/after its end hour."""
    kept = _kept_with_start(plays).where(_c("start_ts").isNotNull() & _c("show_id").isNotNull())
    hours = (shows.select("show_id", read_hms("start_hour", time_of_day=True).alias("show_start"),
                          read_hms("end_hour", time_of_day=True).alias("show_end"))
                  .where(_c("show_start") < _c("show_end")))
    tod = (F.hour("start_ts") * 3600 + F.minute("start_ts") * 60 + F.second("start_ts"))
    return (kept.join(hours, "show_id")
                .where((tod < _c("show_start")) | (tod >= _c("show_end")))
                .select("daily_song_id", "show_id", _c("start_ts").alias("start_time"), "show_start",
                        "show_end"))


def overlapping_plays(plays: DataFrame, bucket_seconds: int = 180) -> DataFrame:
    """Pairs of plays in the same show whose air times overlap (touching ends do not).

    An interval join on show and levelled time buckets (see
    :mod:`onair.operators.intervals`), so a show holding a third of all plays
    is still split into many small bucket groups.
    """
    kept = (_kept_with_start(plays).withColumn("end_ts", read_play_time("end_time"))
            .where(_c("show_id").isNotNull() & _c("start_ts").isNotNull() & _c("end_ts").isNotNull()
                   & (_c("start_ts") < _c("end_ts"))))
    spans = kept.select("show_id", "daily_song_id", F.unix_timestamp("start_ts").alias("s"),
                        F.unix_timestamp("end_ts").alias("e"))
    # Levels owned by some raw play: a superset of the kept plays' levels (an extra level only
    # lists plays where nothing matches), found by a plain scan without the dedupe shuffle.
    rs, re_ = F.unix_timestamp(read_play_time("start_time")), F.unix_timestamp(read_play_time("end_time"))
    levels = plays.where(rs < re_).select(own_level(rs, re_, bucket_seconds).alias("level")).distinct()
    return overlapping_pairs(spans, ["show_id"], "daily_song_id", bucket_seconds, levels)


def top_genres_per_month(plays: DataFrame, tags: DataFrame, n: int = 3) -> DataFrame:
    """The n most played genres per calendar month of the start, ties by genre id."""
    kept = _kept_with_start(plays).where(_c("song_id").isNotNull() & _c("start_ts").isNotNull())
    per_song = (kept.groupBy(F.trunc("start_ts", "month").alias("month"), "song_id")
                    .agg(F.count(F.lit(1)).alias("_plays")))
    per_genre = (per_song.join(_distinct_tags(tags, "genre_id"), "song_id")
                         .groupBy("month", "genre_id").agg(F.sum("_plays").cast("long").alias("plays")))
    w = Window.partitionBy("month").orderBy(_c("plays").desc(), _c("genre_id").asc())
    return (per_genre.withColumn("rank", F.row_number().over(w).cast("int")).where(_c("rank") <= n)
                     .select("month", "rank", "genre_id", "plays"))


def play_listener_corrections(plays: DataFrame) -> DataFrame:
    """Plays whose audience figure changed between deliveries: first and final figure."""
    order = F.struct(_c("received_at"), _c("num_of_listeners").isNotNull(), _c("num_of_listeners"))
    grouped = plays.groupBy("daily_song_id").agg(
        F.count_distinct("num_of_listeners").alias("_values"),
        F.max(_c("num_of_listeners").isNull().cast("int")).alias("_has_null"),
        F.min_by("num_of_listeners", order).alias("first_listeners"),
        F.max_by("num_of_listeners", order).alias("final_listeners"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return (grouped.where(_c("_values") + _c("_has_null") > 1)
                   .select("daily_song_id", "first_listeners", "final_listeners", "deliveries",
                           "first_received", "last_received"))


def songs_never_played(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Catalogue songs that no play-log row names."""
    played = plays.select("song_id").where(_c("song_id").isNotNull()).distinct()
    return songs.join(played, "song_id", "left_anti").select("song_id", "song_name", "album_id")


def artists_without_airplay(artists: DataFrame, credits: DataFrame, plays: DataFrame) -> DataFrame:
    """Artists with no credited song in the play log, and how many songs credit them."""
    played = plays.select("song_id").where(_c("song_id").isNotNull()).distinct()
    aired = credits.join(played, "song_id", "left_semi").select("artist_id").distinct()
    names = artists.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    credited = credits.groupBy("artist_id").agg(F.count_distinct("song_id").alias("credited_songs"))
    return (names.join(aired, "artist_id", "left_anti").join(credited, "artist_id", "left")
                 .select("artist_id", "artist_name",
                         F.coalesce("credited_songs", F.lit(0)).cast("long").alias("credited_songs")))


def roster_coverage(shows: DataFrame, show_presenter: DataFrame) -> DataFrame:
    """Assignments and distinct presenters per show and weekday 1..7, with gap/single/double."""
    slots = (shows.select("show_id").distinct()
                  .select("show_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("week_day")))
    counts = (show_presenter.where(_c("week_day").between(1, 7))
              .groupBy("show_id", "week_day")
              .agg(F.count(F.lit(1)).alias("assignments"), F.count_distinct("presenter_id").alias("presenters")))
    out = slots.join(counts, ["show_id", "week_day"], "left").select(
        "show_id", _c("week_day").cast("int").alias("week_day"),
        F.coalesce("assignments", F.lit(0)).cast("long").alias("assignments"),
        F.coalesce("presenters", F.lit(0)).cast("long").alias("presenters"))
    return out.withColumn("status", F.when(_c("presenters") == 0, "gap")
                                     .when(_c("presenters") == 1, "single").otherwise("double"))


def salary_by_job_title(employees: DataFrame) -> DataFrame:
    """Headcount and salary statistics per job title (trailing blanks dropped), plus a total row."""
    rows = employees.select(F.rtrim("job_title").alias("job_title"),
                            read_salary("monthly_salary").alias("salary"))
    g = rows.rollup("job_title").agg(
        F.grouping("job_title").alias("_total"), F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("paid"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"), F.sum("salary").alias("total_salary"))
    avg = F.round(_c("total_salary") / _c("paid"), 2)
    return g.select("job_title", (_c("_total") == 1).alias("is_total"), "headcount", "paid",
                    _c("min_salary").cast("decimal(10,2)").alias("min_salary"),
                    _c("max_salary").cast("decimal(10,2)").alias("max_salary"),
                    _c("total_salary").cast("decimal(20,2)").alias("total_salary"),
                    F.when(_c("paid") > 0, avg).cast("decimal(14,2)").alias("avg_salary"))


def song_rotation_gaps(plays: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per song: plays, first and last start, and the longest stretch between consecutive starts.

    Columns: song_id, plays, first_play, last_play, longest_gap_seconds (NULL
    for a single play) and gap_start, the start that opens the longest gap
    (the earliest such start on ties).

    Gaps are found in two levels so that no song's plays meet in one task:
    consecutive starts inside each (song, time bucket) first, then one row per
    bucket carries its first and last start, and the gaps across bucket
    boundaries come from a window over a song's buckets, whose number is
    bounded by the log's time span rather than by its volume.
    """
    kept = (_kept_with_start(plays).where(_c("song_id").isNotNull() & _c("start_ts").isNotNull())
            .select("song_id", F.unix_timestamp("start_ts").alias("t")))
    kept = kept.withColumn("b", F.floor(_c("t") / bucket_seconds))
    inner_w = Window.partitionBy("song_id", "b").orderBy("t")
    inner = kept.withColumn("_prev", F.lag("t").over(inner_w))
    gap = F.struct((_c("t") - _c("_prev")).alias("g"), (-_c("_prev")).alias("neg_start"))
    per_bucket = (inner.groupBy("song_id", "b")
                       .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"),
                            F.max(F.when(_c("_prev").isNotNull(), gap)).alias("inner_gap")))
    across_w = Window.partitionBy("song_id").orderBy("b")
    boundary = F.struct((_c("lo") - F.lag("hi").over(across_w)).alias("g"),
                        (-F.lag("hi").over(across_w)).alias("neg_start"))
    with_boundary = per_bucket.withColumn("_edge", F.when(F.lag("hi").over(across_w).isNotNull(), boundary))
    best = F.greatest("inner_gap", "_edge")
    per_song = (with_boundary.groupBy("song_id")
                             .agg(F.sum("n").alias("plays"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                  F.max(best).alias("_best")))
    return per_song.select(
        "song_id", _c("plays").cast("long").alias("plays"),
        F.timestamp_seconds("lo").alias("first_play"), F.timestamp_seconds("hi").alias("last_play"),
        _c("_best.g").cast("long").alias("longest_gap_seconds"),
        F.timestamp_seconds(-_c("_best.neg_start")).alias("gap_start"))


def presenter_double_bookings(shows: DataFrame, show_presenter: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Presenters assigned on one weekday to two different shows whose hours overlap.

    Columns: presenter_id, week_day, first_show_id, second_show_id (smaller
    first), overlap_seconds.  Repeated assignment rows count once; shows
    whose hours do not read or do not start before they end are left out.
    The pairs come from the same levelled interval join as overlapping plays,
    grouped by presenter and weekday.
    """
    hours = (shows.select("show_id", read_hms("start_hour", time_of_day=True).alias("s"),
                          read_hms("end_hour", time_of_day=True).alias("e"))
                  .where(_c("s") < _c("e")))
    slots = (show_presenter.where(_c("presenter_id").isNotNull() & _c("week_day").isNotNull()
                                  & _c("show_id").isNotNull())
                           .select("presenter_id", "week_day", "show_id").distinct()
                           .join(hours, "show_id"))
    pairs = overlapping_pairs(slots, ["presenter_id", "week_day"], "show_id", bucket_seconds)
    return pairs.select("presenter_id", _c("week_day").cast("int").alias("week_day"),
                        _c("first_id").alias("first_show_id"), _c("second_id").alias("second_show_id"),
                        "overlap_seconds")


def listener_share_by_hour(plays: DataFrame) -> DataFrame:
    """Each clock hour's share of a show's listeners on that day, to compare slots.

    Over the deduplicated log with a readable start and a non-NULL show:
    show_id, play_date, hour (0-23), plays, listeners (NULL audiences count
    0), day_listeners, and share = listeners / day_listeners (NULL when the
    day has no listeners).  Plays are aggregated to (show, day, hour) first,
    so the day window sees at most 24 rows per show and day.
    """
    kept = _kept_with_start(plays).where(_c("show_id").isNotNull() & _c("start_ts").isNotNull())
    hourly = (kept.groupBy("show_id", F.to_date("start_ts").alias("play_date"), F.hour("start_ts").alias("hour"))
                  .agg(F.count(F.lit(1)).cast("long").alias("plays"),
                       F.coalesce(F.sum("num_of_listeners"), F.lit(0)).cast("long").alias("listeners")))
    day = Window.partitionBy("show_id", "play_date")
    with_day = hourly.withColumn("day_listeners", F.sum("listeners").over(day).cast("long"))
    return with_day.withColumn("share", F.when(_c("day_listeners") > 0,
                                               _c("listeners") / _c("day_listeners")).cast("double"))


def song_listener_trend(plays: DataFrame) -> DataFrame:
    """Week-on-week change in each song's average audience, to find rising and falling songs.

    Over the deduplicated log with a readable start: one row per song and
    calendar week (starting Monday) with a play: song_id, week_start, plays,
    avg_listeners (mean of non-NULL audiences), prev_avg_listeners (the
    preceding calendar week's mean, NULL when the song had no play then) and
    change = avg_listeners - prev_avg_listeners.  Aggregating per song and
    week first leaves the window at most one row per week of the log's span.
    """
    kept = _kept_with_start(plays).where(_c("song_id").isNotNull() & _c("start_ts").isNotNull())
    weekly = (kept.groupBy("song_id", F.to_date(F.date_trunc("week", "start_ts")).alias("week_start"))
                  .agg(F.count(F.lit(1)).cast("long").alias("plays"),
                       F.avg("num_of_listeners").cast("double").alias("avg_listeners")))
    w = Window.partitionBy("song_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_avg = F.when(prev_week == F.date_sub("week_start", 7), F.lag("avg_listeners").over(w))
    return (weekly.withColumn("prev_avg_listeners", prev_avg)
                  .withColumn("change", _c("avg_listeners") - _c("prev_avg_listeners")))
