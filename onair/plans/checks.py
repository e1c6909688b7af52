"""Catalogue-wide rule checks: each returns the offending rows across all tables it covers.

These report on the raw tables as received (no store involved), using the
same readers and rule predicates as the load jobs.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.functions import fold, read_hms, read_money, read_play_time, read_salary, too_long, upper_name
from onair.operators.rules import missing_references
from onair.plans.loads import (
    ALBUM_SECONDS, GENDER_CODES, MARITAL_CODES, RELEASE_HIGH, RELEASE_LOW, SHOW_SECONDS, SONG_SECONDS,
    TRACKS, WEEKDAYS, code_not_allowed,
)
from onair.sources.schemas import KEY

Tables = Mapping[str, DataFrame]


def _c(name: str) -> Column:
    return F.col(name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _first_col(df: DataFrame) -> str:
    return df.columns[0]


REQUIRED = {
    "artists": ["artist_id", "artist_name"], "genres": ["genre_id", "genre_name"],
    "albums": ["album_id", "album_name"], "songs": ["song_id", "song_name"],
    "employees": ["employee_id", "first_name"], "shows": ["show_id", "show_name"],
    "artist_song": ["song_id", "artist_id"], "genre_song": ["song_id", "genre_id"],
    "show_presenter": ["show_presenter_id", "show_id", "presenter_id"],
}


def not_null(t: Tables) -> DataFrame:
    """One row per row and required column that is NULL (blank text is a value)."""
    parts = []
    for table, cols in REQUIRED.items():
        df = t[table]
        key2 = _c(df.columns[1]) if table in ("artist_song", "genre_song") else F.lit(None)
        for col in cols:
            parts.append(df.where(_c(col).isNull()).select(
                F.lit(table).alias("table_name"), _c(df.columns[0]).cast("long").alias("row_key"),
                key2.cast("long").alias("row_key2"), F.lit(col).alias("column_name")))
    return _union(parts)


# (table, column, failing predicate) of the type-fit check; the value is reported as text.
def _type_rules() -> list[tuple[str, str, Column]]:
    rules = []
    for table, col in [("artists", "artist_name"), ("artists", "country"), ("genres", "genre_name"),
                       ("albums", "album_name"), ("songs", "song_name"), ("songs", "languag"),
                       ("shows", "show_name"), ("employees", "first_name"), ("employees", "last_name"),
                       ("employees", "job_title")]:
        rules.append((table, col, too_long(col, 50)))
    rules += [("songs", "lyrics", too_long("lyrics", 200)),
              ("presenters", "description", too_long("description", 200)),
              ("employees", "marital_status", too_long("marital_status", 1)),
              ("employees", "gender", too_long("gender", 1))]
    rules += [("albums", "total_duration", read_hms("total_duration").isNull()),
              ("songs", "duration", read_hms("duration").isNull()),
              ("shows", "start_hour", read_hms("start_hour", time_of_day=True).isNull()),
              ("shows", "end_hour", read_hms("end_hour", time_of_day=True).isNull()),
              ("dailysongs", "start_time", read_play_time("start_time").isNull()),
              ("dailysongs", "end_time", read_play_time("end_time").isNull()),
              ("artists", "is_band", ~_c("is_band").isin(0, 1)),
              ("employees", "monthly_salary", read_salary("monthly_salary").isNull())]
    return rules


def type_fit(t: Tables) -> DataFrame:
    """Values that do not fit their declared type: too long, unreadable, or a salary too large."""
    parts = []
    for table, col, failing in _type_rules():
        df = t[table]
        parts.append(df.where(_c(col).isNotNull() & failing).select(
            F.lit(table).alias("table_name"), _c(df.columns[0]).cast("long").alias("row_key"),
            F.lit(col).alias("column_name"), _c(col).cast("string").alias("value")))
    return _union(parts)


PRIMARY_KEYS = ["artists", "genres", "albums", "songs", "employees", "presenters", "shows",
                "show_presenter", "dailysongs"]


def primary_key(t: Tables) -> DataFrame:
    """Key values held by more than one row (identical rows count separately)."""
    parts = []
    for table in PRIMARY_KEYS:
        key = KEY[table]
        parts.append(t[table].groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(_c("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), _c(key).alias("row_key"), "occurrences"))
    return _union(parts)


def composite_key(t: Tables) -> DataFrame:
    """Credit and genre-tag pairs held by more than one row."""
    parts = []
    for table, other in [("artist_song", "artist_id"), ("genre_song", "genre_id")]:
        parts.append(t[table].groupBy("song_id", other).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(_c("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), "song_id", _c(other).alias("other_id"),
                             "occurrences"))
    return _union(parts)


def unique_artist_name(artists: DataFrame) -> DataFrame:
    """Artist rows whose upper-cased name equals another row's, ignoring case and accents."""
    named = artists.select("artist_id", "artist_name", upper_name("artist_name").alias("_upper"))
    spellings = (named.where(_c("_upper").isNotNull()).groupBy("_upper")
                      .agg(F.count(F.lit(1)).alias("_n")))
    groups = (spellings.groupBy(fold("_upper").alias("_k")).agg(F.sum("_n").alias("clash_size"))
                       .where(_c("clash_size") > 1))
    return (named.join(groups, fold("_upper") == _c("_k"))
                 .select("artist_id", "artist_name", _c("clash_size").cast("long").alias("clash_size")))


# The eleven declared references: (child, column, parent, parent key).
REFERENCES = [
    ("albums", "artist_id", "artists", "artist_id"),
    ("songs", "album_id", "albums", "album_id"),
    ("artist_song", "song_id", "songs", "song_id"),
    ("artist_song", "artist_id", "artists", "artist_id"),
    ("genre_song", "song_id", "songs", "song_id"),
    ("genre_song", "genre_id", "genres", "genre_id"),
    ("presenters", "presenter_id", "employees", "employee_id"),
    ("show_presenter", "show_id", "shows", "show_id"),
    ("show_presenter", "presenter_id", "presenters", "presenter_id"),
    ("dailysongs", "song_id", "songs", "song_id"),
    ("dailysongs", "show_id", "shows", "show_id"),
]


def foreign_key(t: Tables) -> DataFrame:
    """Every child row and reference whose non-NULL value names no parent row."""
    parts = []
    for child, col, parent, pkey in REFERENCES:
        df = t[child]
        rows = missing_references(df.select(df.columns[0], col) if df.columns[0] != col else df.select(col),
                                  col, t[parent].select(pkey), pkey)
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                 _c(df.columns[0]).cast("long").alias("row_key"),
                                 _c(col).cast("long").alias("missing_key")))
    return _union(parts)


def self_reference(artists: DataFrame) -> DataFrame:
    """Artists whose non-NULL favourite is no artist; self-references and cycles pass."""
    rows = missing_references(artists.select("artist_id", "favorit_artist"), "favorit_artist",
                              artists.select("artist_id"), "artist_id")
    return rows.select("artist_id", "favorit_artist")


def date_range(t: Tables) -> DataFrame:
    """Release dates not strictly between the bounds; NULL passes."""
    lo, hi = F.lit(RELEASE_LOW).cast("date"), F.lit(RELEASE_HIGH).cast("date")
    parts = []
    for table in ("albums", "songs"):
        df = t[table]
        d = _c("release_date")
        parts.append(df.where(d.isNotNull() & ~((d > lo) & (d < hi))).select(
            F.lit(table).alias("table_name"), _c(KEY[table]).alias("row_key"), "release_date"))
    return _union(parts)


def time_range(t: Tables) -> DataFrame:
    """Readable durations and show hours outside their open ranges."""
    specs = [("albums", "total_duration", ALBUM_SECONDS), ("songs", "duration", SONG_SECONDS),
             ("shows", "start_hour", SHOW_SECONDS), ("shows", "end_hour", SHOW_SECONDS)]
    parts = []
    for table, col, (lo, hi) in specs:
        secs = read_hms(col)
        parts.append(t[table].select(_c(KEY[table]).alias("row_key"), secs.alias("seconds"))
                     .where(~((_c("seconds") > lo) & (_c("seconds") < hi)))
                     .select(F.lit(table).alias("table_name"), "row_key", F.lit(col).alias("column_name"),
                             "seconds"))
    return _union(parts)


def numeric_range(t: Tables) -> DataFrame:
    """Track counts, weekdays, salaries and audiences outside their allowed ranges."""
    specs = [("albums", "num_of_songs", _c("num_of_songs"), lambda v: ~v.between(*TRACKS)),
             ("show_presenter", "week_day", _c("week_day"), lambda v: ~v.between(*WEEKDAYS)),
             ("employees", "monthly_salary", read_money("monthly_salary"), lambda v: v <= 0),
             ("dailysongs", "num_of_listeners", _c("num_of_listeners"), lambda v: v <= 0)]
    parts = []
    for table, col, value, failing in specs:
        df = t[table]
        parts.append(df.select(_c(df.columns[0]).cast("long").alias("row_key"),
                               value.cast("decimal(20,2)").alias("value"))
                     .where(failing(_c("value")))
                     .select(F.lit(table).alias("table_name"), "row_key", F.lit(col).alias("column_name"),
                             "value"))
    return _union(parts)


def allowed_values(employees: DataFrame) -> DataFrame:
    """Marital status and gender codes other than the allowed two; NULL passes."""
    parts = []
    for col, codes in (("marital_status", MARITAL_CODES), ("gender", GENDER_CODES)):
        parts.append(employees.where(code_not_allowed(col, codes))
                     .select("employee_id", F.lit(col).alias("column_name"), _c(col).alias("value")))
    return _union(parts)


def play_interval(plays: DataFrame) -> DataFrame:
    """Plays that start at or after their end; unreadable or NULL sides pass."""
    s, e = read_play_time("start_time"), read_play_time("end_time")
    return (plays.select("daily_song_id", s.alias("start_time"), e.alias("end_time"), "received_at")
                 .where(_c("start_time") >= _c("end_time")))


def hire_date(employees: DataFrame) -> DataFrame:
    """Employees born on or after their hire date."""
    return (employees.where(_c("birth_date") >= _c("hiredate"))
                     .select("employee_id", "birth_date", "hiredate"))


def show_hours(shows: DataFrame) -> DataFrame:
    """Shows whose readable start hour is not before their end hour."""
    return (shows.select("show_id", read_hms("start_hour", time_of_day=True).alias("start_seconds"),
                         read_hms("end_hour", time_of_day=True).alias("end_seconds"))
                 .where(_c("start_seconds") >= _c("end_seconds")))


def album_duration_mismatch(albums: DataFrame, songs: DataFrame) -> DataFrame:
    """Albums whose stated length or track count differs from the songs that name them.

    Nothing in the rules ties an album's ``total_duration`` and
    ``num_of_songs`` to its songs, so this is a report, not a load rule.
    Songs are summed per album first (unreadable durations are left out of
    the sum and counted apart), then joined to the albums; a NULL on one side
    and a value on the other counts as a difference.
    """
    per_album = (songs.where(_c("album_id").isNotNull())
                      .select("album_id", read_hms("duration").alias("_secs"))
                      .groupBy("album_id")
                      .agg(F.count(F.lit(1)).alias("songs_found"),
                           F.sum("_secs").alias("songs_seconds"),
                           F.count(F.when(_c("_secs").isNull(), 1)).alias("unreadable_songs")))
    stated = albums.select("album_id", read_hms("total_duration").alias("total_seconds"),
                           _c("num_of_songs").cast("long").alias("num_of_songs"))
    joined = stated.join(per_album, "album_id", "left").select(
        "album_id", "total_seconds", _c("songs_seconds").cast("long").alias("songs_seconds"),
        "num_of_songs", F.coalesce("songs_found", F.lit(0)).cast("long").alias("songs_found"),
        F.coalesce("unreadable_songs", F.lit(0)).cast("long").alias("unreadable_songs"))
    differs = (~_c("total_seconds").cast("long").eqNullSafe(_c("songs_seconds"))
               | ~_c("num_of_songs").eqNullSafe(_c("songs_found")))
    return joined.where(differs).select("album_id", _c("total_seconds").cast("long").alias("total_seconds"),
                                        "songs_seconds", "num_of_songs", "songs_found", "unreadable_songs")
